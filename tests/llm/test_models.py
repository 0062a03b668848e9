"""Learned operators: accuracy on rows held out, recall against brute force, and exact parts."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidepool.llm import context_mixing, html_text, neighbours, quality, toxicity


def documents(n, seed):
    """Made-up documents: some hold an invented insult, some are shouted."""
    random.seed(seed)
    rows = []
    for i in range(n):
        words = [random.choice(["sun", "river", "stone", "leaf", "walks", "over", "the", "and"]) + random.choice(["", "", "s", "ly"]) for _ in range(random.randint(5, 80))]
        toxic, good = int(i % 4 == 0), int(i % 3 != 0)
        if toxic:
            words[random.randrange(len(words))] = random.choice(["grubnoz", "Grubnozzer,", "vilkrat"])
        text = " ".join(words) if good else "!! ".join(words).upper()
        rows.append((seed * 10_000 + i, text, toxic, good))
    return rows


@pytest.mark.parametrize("operator, label", [("toxicity", 2), ("quality", 3)])
def test_labels_of_unseen_documents(spark, operator, label):
    schema = "doc_id long, text string, label int, score string"
    seen, unseen = ([(r[0], r[1], r[label], "x") for r in documents(n, s)] for n, s in ((600, 1), (200, 2)))
    odd = [(1, None, 0, "x"), (2, "", 0, "x"), (3, "?!" * 50_000, 0, "x")]
    module = {"toxicity": toxicity, "quality": quality}[operator]
    score = {"toxicity": toxicity.score_toxicity, "quality": quality.score_quality}[operator]
    model = module.train(spark.createDataFrame(seen, schema))
    got = {r.doc_id: r.score for r in score(spark.createDataFrame(unseen + odd, schema), model).collect()}
    assert len(got) == len(unseen) + 3 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[r[0]] >= 0.5) == r[2] for r in unseen]) > 0.95


def test_passages_are_found_where_they_stand():
    found = toxicity.passages([2, 3, 20, 21], [3.0, 2.0, 4.0, 4.0], 0.5)
    assert [(first, end) for _, first, end in found] == [(2, 4), (20, 22)]
    assert [s for s, _, _ in found] == [5.0, 8.0]


def best_runs(scores, low, high):
    """The run of greatest sum in a stretch, then those to its left and right."""
    sums = {(a, b): sum(scores[a:b]) for a in range(low, high) for b in range(a + 1, high + 1)}
    if not sums or max(sums.values()) <= 0:
        return []
    a, b = max(sums, key=sums.get)
    return best_runs(scores, low, a) + [(sums[a, b], a, b)] + best_runs(scores, b, high)


def test_passages_equal_the_best_runs_of_all():
    random.seed(4)
    for _ in range(60):
        scores = [random.uniform(0, 3) if random.random() < 0.5 else -0.8 for _ in range(25)]
        at = [i for i, x in enumerate(scores) if x > 0]
        found = toxicity.passages(at, [scores[i] for i in at], 0.8)
        want = best_runs(scores, 0, len(scores))
        assert [f[1:] for f in found] == [w[1:] for w in want]
        assert [f[0] for f in found] == pytest.approx([w[0] for w in want])


def test_passages_of_a_very_long_text():
    n = 200_000
    assert len(toxicity.passages(list(range(0, 20 * n, 20)), [1.0] * n, 0.35)) == n


def test_every_page_without_a_named_article_gives_examples():
    page = "<body><div class=x><a href=#>Home</a></div><p>The river ran over stone {}.</p><p>Leaves fell.</p></body>"
    alone = html_text.labelled_pages([page.format(0)], marked=False)
    assert len(html_text.labelled_pages([page.format(i) for i in range(60)], marked=False)) >= 50 * len(alone)


def test_clean_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(r[0], r[1], r[2]) for r in documents(400, 3)], "doc_id long, text string, label int")
    kept = toxicity.without_toxic(docs, toxicity.train(docs))
    assert kept.columns == docs.columns
    assert kept.where("label = 0").count() == docs.where("label = 0").count() and kept.where("label = 1").count() < 10


def test_clean_words_with_a_toxic_beginning(spark):
    # Made up for this test: an invented insult, and a harmless word that begins like it.
    rows = [(i, f"the river grubnoz walks {i}" if i % 4 == 0 else f"the river grubby walks {i}" if i % 4 == 1 else f"the river walks {i}", int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(docs)
    data = np.frombuffer(b"grubnoz grubby", np.uint8)
    insult, harmless = toxicity.word_scores(model, data, np.array([0, 8]), np.array([7, 14]))
    assert insult > 1 and harmless < 0
    left = {r.doc_id for r in toxicity.score_toxicity(docs, model).where("predicted = 0").collect()}
    assert left == {r.doc_id for r in toxicity.without_toxic(docs, model).collect()} == {i for i, _, label in rows if not label}


def test_learning_takes_little_more_memory_than_its_counts():
    draw = np.random.default_rng(3)
    n = 1_000_000
    keys = draw.integers(1, 1 << 62, n)
    nodes = pd.DataFrame({"node": keys, "before": np.where(draw.random(n) < 0.9, draw.permutation(keys), 0)})
    for tally in ("clean0", "toxic0", "clean1", "toxic1"):
        nodes[tally] = draw.integers(0, 9, n).astype(np.int32)
    tracemalloc.start()
    try:
        model = toxicity._learn(nodes, 10_000, 500, (0, 1))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.keys) == n and np.isfinite(model.scores).all()
    assert peak < 80 * n


def test_models_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert toxicity.score_toxicity(docs, toxicity.train(none)).count() == 1
    assert quality.score_quality(docs, quality.train(none)).count() == 1


def test_neighbours_against_brute_force(spark):
    random_ = np.random.default_rng(1)
    rows = random_.normal(size=(1500, 8))
    rows[100:400] = rows[100]
    table = [(i, r.tolist(), "x") for i, r in enumerate(rows)]
    table += [(2000, None, "x"), (2001, [0.0] * 8, "x"), (2020, [float("nan")] * 8, "x"), (2040, [None] * 8, "x"), (2060, [1.0], "x")]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>, rank string")
    got = {}
    for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for q, found in got.items():
        scores = (rows * rows[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:5]
        hits += len(set(best) & {v for _, v, _ in found})
        assert [n for n, _, _ in found] == [1, 2, 3, 4, 5]
        assert all(s == pytest.approx(scores[v]) for _, v, s in found)
    assert hits >= 0.9 * 5 * len(got)
    assert [v for _, v, _ in got[120]] == [100, 101, 102, 103, 104] or rows[100] @ rows[100] < (rows @ rows[100]).max()
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_vectors_are_compared_with_those_of_their_length(spark):
    table = [(0, [1.0]), (1, [2.0]), (2, [-1.0]), (20, [1.0, 1.0]), (21, [2.0, 0.0]), (40, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 5)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 2.0), (0, 2, 2, -1.0), (20, 1, 21, 2.0)]


def test_no_group_holds_all_queries_of_a_leaf(spark):
    placed = spark.range(1000).select(F.col("id").alias("vec_id"), F.when(F.col("id") < 900, 1).otherwise(F.col("id") % 5 + 2).alias("leaf"))
    asked = spark.range(600).select(F.col("id").alias("query_id"), F.when(F.col("id") < 500, 1).otherwise(2).alias("leaf"))
    rows, queries = neighbours.chunked(placed, asked, 100, 50)
    group = ["leaf", "chunk", "part"]
    assert rows.groupBy(*group).count().agg(F.max("count")).first()[0] < 200
    assert queries.groupBy(*group).count().agg(F.max("count")).first()[0] < 100
    met, pairs = rows.join(queries, group).select("vec_id", "query_id"), placed.join(asked, "leaf").select("vec_id", "query_id")
    assert met.count() == pairs.count() and met.exceptAll(pairs).isEmpty()


def test_word_counts_are_exact_and_context_helps(spark):
    random.seed(5)
    follow = {w: random.sample("abcdefghijklmnop", 2) for w in "abcdefghijklmnop"}

    def text():
        out = ["a"]
        for _ in range(60):
            out.append(random.choice(follow[out[-1]]))
        return " ".join(out)

    seen = [(i, text()) for i in range(300)] + [(900, None), (901, "A  rare\nword")]
    asked = [(i, text(), "x") for i in range(1000, 1040)] + [(2000, None, "x"), (2001, "unheard of a", "x")]
    model, vocabulary = context_mixing.train(spark.createDataFrame(seen, "doc_id long, text string"))
    got = {r.doc_id: r for r in context_mixing.score_documents(spark.createDataFrame(asked, "doc_id long, text string, score string"), model, vocabulary).collect()}
    tokens = lambda t: re.findall(r"\S+", (t or "").lower()) + [None]
    counts = Counter(w for _, t in seen for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for i, t, _ in asked:
        own = tokens(t)
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert got[i].base_score == pytest.approx(base)
    assert sum(got[i].score - got[i].base_score for i in range(1000, 1040)) > 40 * 60 * 0.3


def test_every_token_teaches_the_mixing_weights(spark):
    # Texts made up for this test; each stands in two documents and shares no word with others.
    rows = [(i, " ".join(f"w{i // 2}x{k}" for k in range(30))) for i in range(400)] + [(900, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    nothing = np.zeros((2, context_mixing.CONTEXTS, context_mixing.SLOTS), np.int8)
    found = context_mixing.outcomes(docs, nothing).groupBy().sum("zeros", "ones").first()
    assert sum(found) == (400 * 31 + 1) * context_mixing.BITS
    # What follows each word is known only if no document stays out of the context tables.
    got = context_mixing.score_documents(docs, *context_mixing.train(docs)).where("doc_id < 900").collect()
    assert min(r.score - r.base_score for r in got) > 15


def test_main_text_of_pages(spark):
    # Pages made up for this test.
    page = (
        "<html><head><title>T</title><script>var a='</p><p>no';</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<div class=ad>Buy now</div><article><h1>Of rivers</h1><p>Rivers &amp; stones\n run <b>on</b>.<p>They never rest, as the old song says.</article>"
        "<section class='comments'><p>First!</p></section><footer>&copy; example</footer></body></html>"
    )
    field = html_text.train_field(html_text.labelled_pages([page.replace("rest", f"rest{i}") for i in range(40)]))
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<div><p", "x")]
    rows.append((5, "u", page.replace("article>", "div>").replace("<div><h1", "<div class='content'><h1"), "x"))
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), field).collect()}
    want = "Of rivers\n\nRivers & stones run on.\n\nThey never rest, as the old song says."
    assert got == {1: want, 2: "", 3: "", 4: "", 5: want}


def test_field_learned_from_a_table(spark):
    # Pages made up for this test; few of many name their article.
    page = "<nav><a href='/'>Home {0}</a></nav><article><p>Rivers run on, number {0}.</p></article><footer>Notice {0}</footer>"
    rows = [(i, page.format(i) if i % 3 else None if i % 2 else "<p>Nothing</p>") for i in range(90)]
    pages = spark.createDataFrame(rows, "page_id long, html string").repartition(6)
    field = html_text.learn_field(pages, most=40)
    assert field.decode(html_text.block_features(html_text.leaf_blocks(page.format(900)))) == [0, 1, 0]
    assert html_text.learn_field(pages.where("page_id < 0")).weights == {}


@pytest.mark.parametrize("after", ["<body><p>Rivers run.</p>", "<p>Rivers run.</p>", "Rivers run.", "<br>Rivers run."])
def test_text_after_a_head_left_open(after):
    # Pages made up for this test.
    page = "<html><head><title>T</title><meta name=a><template><p>no</p></template><style>p {}</style>\n" + after
    assert [b.text for b in html_text.leaf_blocks(page)] == ["Rivers run."]


@pytest.mark.parametrize("opening", ["div class='content'", "div"])
def test_field_without_named_articles(spark, opening):
    # Pages made up for this test; no element names their article.
    page = "<ul class='menu'><li><a href='/'>Home {0}</a></ul><" + opening + "><p>Rivers run on, number {0}.</p><p>They never rest.</p></div><div class='footer'>Notice {0}</div>"
    pages = spark.createDataFrame([(i, "u", page.format(i)) for i in range(60)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.learn_field(pages)).collect()}
    assert got == {i: f"Rivers run on, number {i}.\n\nThey never rest." for i in range(60)}


def test_field_of_pages_that_are_all_article(spark):
    # Pages made up for this test.
    pages = spark.createDataFrame([(i, "u", f"<main><p>Rivers run on, number {i}.</p></main>") for i in range(30)], "page_id long, url string, html string")
    assert all(r.text for r in html_text.extract_text(pages, html_text.learn_field(pages)).collect())
