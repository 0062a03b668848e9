"""Near and exact duplicates against plain Python over small tables with odd rows."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from tidepool.llm import exact_dedup, ngram_join, words
from tidepool.llm.graph import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, component_id string, kept int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies by the dozen, exact copies, short, long, empty and null ones."""
    random.seed(4)
    syllables = ["ka", "lo", "mi", "ru", "te", "É", "ß"]
    word = lambda: "".join(random.choices(syllables, k=random.randint(1, 4)))
    out = [None, "", " \n\t", "one", "One", "one two", "a b c d e", "A B  c d\ne", "x" * 100_000]
    for _ in range(12):
        base = [word() for _ in range(random.randint(5, 150))]
        for _ in range(random.randint(1, 9)):
            copy = list(base)
            for _ in range(random.randint(0, 8)):
                copy[random.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    return out + out[9:14]


def grams(text, n=5):
    found = WORD.findall(lower(text))
    return {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} or ({tuple(found)} if found else set())


@pytest.mark.parametrize("part_ngrams", [ngram_join.PART_NGRAMS, 150])
def test_components_equal_brute_force(spark, texts, part_ngrams):
    sets = [grams(t) for t in texts]
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], DOCS).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(docs, part_ngrams=part_ngrams).collect()}
    assert got == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_large_group_is_linked_through_its_members():
    chain = [np.arange(i, i + 40, dtype=np.uint64) for i in range(0, 60, 3)]
    label = ngram_join.link_components(np.full(len(chain), 40), chain, 75)
    assert len(set(label)) == 1


def test_large_block_is_linked_in_parts(spark):
    """Windows over one sequence link only with their neighbours; a gap parts them, and strays share n-grams without links."""
    spans = [(i, range(i, i + 40)) for i in range(0, 300, 3)] + [(i, range(i + 30, i + 70)) for i in range(301, 600, 3)]
    spans += [(1000 + i, [*range(i, i + 20), *range(9000 + 50 * i, 9020 + 50 * i)]) for i in range(0, 300, 25)]
    sets = spark.createDataFrame([(i, 40, np.array(s, np.uint64).tobytes()) for i, s in spans], "doc_id long, size long, grams binary")
    blocks = sets.selectExpr("doc_id", "0L AS block")
    whole, parts = (
        {r.node: r.component for r in components(ngram_join.block_links(sets, blocks, 75, n)).collect()} for n in (10**6, 400)
    )
    assert whole == parts
    assert set(whole.values()) == {0, 301}


def test_exact_copies(spark, texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(lower(t), []).append(i)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.mark_duplicates(docs).collect()}
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert got == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert ngram_join.ngram_components(docs).count() == 0
    assert exact_dedup.mark_duplicates(docs).count() == 0


@pytest.mark.parametrize("n", [1, 2, 10, 5_000])
def test_filter_holds_its_keys(n):
    keys = words.mix(np.arange(2 * n, dtype=np.uint64))
    built = exact_dedup.build_filter(keys[:n])
    assert exact_dedup.may_hold(keys[:n], *built).all()
    assert exact_dedup.may_hold(keys[n:], *built).mean() < 0.02 or n < 1_000
