"""Removal of repeated passages against a plain search over small made-up texts."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidepool.llm import suffix_dedup

DOCS = "doc_id long, text string, n_bytes int, chunk string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages of all lengths, with null, empty, very long and periodic ones."""
    random.seed(11)
    letters = "abcdefgh É\n\0"
    passage = lambda n: "".join(random.choices(letters, k=n))
    passages = [passage(n) for n in (20, 45, 49, 50, 51, 60, 80, 200)]
    out = [None, "", "a", "-" * 49, "-" * 50, "-" * 300, "ab" * 90, "ba" * 60, passage(49), passage(50)]
    for _ in range(70):
        parts = [random.choice(passages)[random.choice([0, 0, 7]):] if random.random() < 0.6 else passage(random.randint(0, 70)) for _ in range(5)]
        out.append("".join(parts))
    long = passage(100_000)
    return out + [long, passage(30) + long[500:60_000] + passage(30), out[30], out[30]]


def brute_force(rows):
    """rows of (doc_id, text) to what each keeps, its removed bytes and its removed stretches."""
    first = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, text in data:
        for at in range(len(text) - 49):
            key = text[at : at + 50]
            first[key] = min(i, first.get(key, i))
    out = []
    for i, text in data:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < i:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(1 for at, g in enumerate(gone) if g and not (at and gone[at - 1]))
        out.append((i, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("common", [suffix_dedup.COMMON_GRAM, 3])
@pytest.mark.parametrize("chunk", [suffix_dedup.CHUNK_BYTES, 500])
def test_equals_plain_search(spark, texts, common, chunk, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", chunk)
    order = list(range(len(texts)))
    random.Random(3).shuffle(order)
    rows = [(i, texts[i]) for i in order] + [(20, texts[20]), (21, texts[40])]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], DOCS).repartition(4)
    got = suffix_dedup.without_repeats(docs, common).withColumn("kept", F.sha2("kept", 256))
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows)


def test_row_without_id_is_last_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "x" * 60, 0, ""), (1, "x" * 60, 0, "")], DOCS)
    got = {r.doc_id: r.n_removed for r in suffix_dedup.without_repeats(docs).collect()}
    assert got == {None: 60, 1: 0}
    assert suffix_dedup.without_repeats(docs.limit(0)).count() == 0


def test_blocks_do_not_change_the_result(monkeypatch):
    import numpy as np

    random.seed(2)
    data = np.frombuffer("".join(random.choices("ab", k=3000)).encode(), np.uint8)
    ends = np.array([0, 700, 720, 3000])
    held = lambda: {s + i: p for s, e, p, _ in zip(*suffix_dedup.held_strings(data, ends)) for i in range(e - s + 1)}
    whole = held()
    monkeypatch.setattr(suffix_dedup, "BLOCK", 64)
    assert held() == whole
    assert sorted(whole) == [*range(651), *range(720, 2951)]


def test_merge_gives_order_and_shared_lengths():
    random.seed(7)
    strings = [bytes(random.choices(b"ab", k=random.randint(0, 12))) for _ in range(300)]
    runs = []
    for low in (0, 40, 40, 170, 299):
        run = sorted(strings[low:][:130])
        runs.append((run, [0] + [suffix_dedup.shared_length(a, b) for a, b in zip(run, run[1:])]))
    runs.append(([], []))
    taken, out, shares = [iter(run) for run, _ in runs], [], []
    for run, share in suffix_dedup.merge_runs(runs):
        out.append(next(taken[run]))
        shares.append(share)
    assert out == sorted(s for run, _ in runs for s in run)
    assert shares[1:] == [suffix_dedup.shared_length(a, b) for a, b in zip(out, out[1:])]
