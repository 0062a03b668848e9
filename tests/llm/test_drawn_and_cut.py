"""Resampling towards a target and rearranging for infilling, against plain Python over made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import infilling, resampling

DOCS = "doc_id long, text string, rank string, n int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with lines, marks, long words, null and empty ones."""
    random.seed(8)
    pieces = ["Ab", "c9", "É", "ß", "\n", "\n\n", " ", ", ", "_", "x" * 40, "😀", "\r\n", "zz"]
    out = [None, "", "\n", "\n" * 70_000, "a", "no <P> here", "a\nb", "a\nb\n", "q " * 90_000 + "\n"]
    return out + ["".join(random.choices(pieces, k=random.randint(1, 120))) for _ in range(150)]


def drawn(seed, doc_id):
    return hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()


def test_draw_equals_plain_python(spark, texts):
    target = ["Ab zz zz c9", None, "ß 1"]
    words = lambda t: WORD.findall(lower(t))
    bucket = lambda w: zlib.crc32(w.encode()) % 10_000
    s, t = (Counter(bucket(w) for text in all_ for w in words(text)) for all_ in (texts, target))
    S, T = sum(s.values()), sum(t.values())
    rows = []
    for i, text in enumerate(texts):
        found = words(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(drawn(2024, i)[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) // 10], 1):
        row[4] = rank
    docs = spark.createDataFrame([(i, x, "", 0) for i, x in enumerate(texts)], DOCS).repartition(3)
    got = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(list, got.collect()), key=lambda r: r[0]) == rows
    assert len(able) > 50


@pytest.mark.parametrize("block", [7, resampling.BLOCK_ROWS])
def test_radix_ranks(spark, block, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_ROWS", block)
    random.seed(1)
    rows = [(random.randint(-3, 2) * 1000, random.randint(0, 5000)) for _ in range(300)]
    rows += rows[:5]
    got = resampling.radix_ranked(spark.createDataFrame(rows, "a long, b long").repartition(5), ["a", "b"])
    assert [tuple(r)[:2] for r in got.orderBy("rank").collect()] == sorted(rows)
    assert sorted(r.rank for r in got.collect()) == list(range(1, 306))


def test_equal_keys_and_empty_tables_in_draw(spark):
    same = spark.createDataFrame([(4, 4)] * 5, "a long, b long")
    assert sorted(r.rank for r in resampling.radix_ranked(same, ["a", "b"]).collect()) == [1, 2, 3, 4, 5]
    docs = spark.createDataFrame([], DOCS)
    assert resampling.resample(docs, docs.select("text")).count() == 0
    one = spark.createDataFrame([(None, "a b " * 200, "", 0)] * 10, DOCS)
    assert [r.rank for r in resampling.resample(one, docs.select("text")).collect() if r.rank] == [1]


def test_infilling_equals_plain_python(spark, texts):
    want = []
    for i, text in enumerate(texts):
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        n = len(lines)
        h = [int(drawn(7, i)[8 * j : 8 * j + 8], 16) for j in range(4)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        if not text or "<P>" in text:
            want.append((i, n, "plain", None, None, text, text))
        elif h[3] % 100 < 50:
            want.append((i, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text))
        else:
            want.append((i, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text))
    docs = spark.createDataFrame([(i, x, "", 0) for i, x in enumerate(texts)], DOCS)
    got = infilling.fill_in_middle(docs).withColumn("text", infilling.restored(F.col("output"), F.col("form")))
    assert sorted(map(tuple, got.collect())) == want
    assert {w[2] for w in want} == {"plain", "spm", "psm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_marks_that_could_be_misread_are_refused(spark):
    docs = spark.createDataFrame([(1, "a", "", 0)], DOCS)
    for marks in (("<P>", "<P>", "<M>"), ("aa", "b", "c"), ("", "b", "c")):
        with pytest.raises(ValueError):
            infilling.fill_in_middle(docs, marks=marks)


@pytest.mark.parametrize("kind, positions", [
    ("array", np.arange(0, 60_000, 31)), ("bitmap", np.arange(0, 60_000, 3)), ("runs", np.arange(5, 60_000)),
])
def test_boundary_set_selects(kind, positions):
    several = np.concatenate([positions, positions + (9 << 16)])
    held = infilling.BoundarySet(several)
    assert {c[0] for c in held.containers} == {kind}
    assert len(held) == len(several)
    for nth in [0, 1, len(positions) - 1, len(positions), len(several) - 1, 777]:
        assert held.select(nth) == several[nth]
