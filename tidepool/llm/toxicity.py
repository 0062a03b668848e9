"""Toxic passages and a toxicity score for whole documents.

Each word has a score: how much more often it stands in toxic documents than in
others, as log-odds with a Dirichlet prior. A word's prior is what is known of
its beginning, so inflected forms and compounds share what their stem has
shown. Runs of words whose sum is greatest are passages; one linear scan finds
them all. Chance alone gives longer documents higher sums, which an
extreme-value distribution fitted to clean documents takes out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.llm.labelled import isotonic, labelled_sample, remainder
from tidepool.sources.tables import read_input

#: Bytes that part words here: all ASCII characters but letters and digits.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
STEMS = tuple(range(4, 13))
PRIOR = 2.0
DRIFT = 0.35
LEAST = 1.0
LIMIT = 60.0
SLICE_NODES = 1 << 17
#: Where the median and the 98th percentile of a standard extreme-value distribution lie.
GUMBEL = (0.3665, 3.902)


@dataclass
class Model:
    """Scores by hash of word or stem, the fitted extreme-value distribution, and the calibration of the evidence."""

    keys: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    log_k: float = 0.0
    steps: np.ndarray = field(default_factory=lambda: np.zeros(1))
    values: np.ndarray = field(default_factory=lambda: np.full(1, 0.5))


def _nodes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> list[np.ndarray]:
    """Hashes of each word's stems, shortest first, and of the word itself; 0 where a word is not longer than a stem."""
    found = []
    for size in STEMS:
        longer = stop - start > size
        hashes = np.zeros(len(start), np.uint64)
        hashes[longer] = words.span_hashes(data, start[longer], start[longer] + size) ^ np.uint64(size)
        found.append(hashes)
    return found + [words.span_hashes(data, start, stop)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word or stem, the one before it, and the documents of either label and half that hold it."""
    for batch in words.slices(batches):
        data, offsets = words.text_bytes(batch.column(1))
        start, stop, counts = words.word_spans(data, offsets, BETWEEN)
        kind = np.asarray(batch.column(2)) + 2 * (words.mix(np.asarray(batch.column(0)).astype(np.uint64)) & np.uint64(1)).astype(int)
        doc = np.repeat(np.arange(len(counts)), counts)
        before, rows = np.zeros(len(start), np.uint64), []
        for node in _nodes(data, start, stop):
            at = np.flatnonzero(node)
            order = at[np.lexsort((doc[at], node[at]))]
            fresh = np.r_[True, (node[order][1:] != node[order][:-1]) | (doc[order][1:] != doc[order][:-1])][: len(order)]
            order = order[fresh]
            keys, first, inverse = np.unique(node[order], return_index=True, return_inverse=True)
            tally = np.bincount(inverse * 4 + kind[doc[order]], minlength=4 * len(keys)).reshape(-1, 4)
            rows.append((keys, before[order][first], tally))
            before = np.where(node != 0, node, before)
        columns = [np.concatenate([r[i] for r in rows]) for i in range(2)]
        tally = np.concatenate([r[2] for r in rows])
        arrays = [pa.array(c.view(np.int64)) for c in columns] + [pa.array(tally[:, k].astype(np.int64)) for k in range(4)]
        yield pa.RecordBatch.from_arrays(arrays, ["node", "before", "clean0", "toxic0", "clean1", "toxic1"])


def _learn(nodes: pd.DataFrame, clean: int, toxic: int, halves: tuple[int, ...]) -> Model:
    """Log-odds of every word and stem, each drawn to what its beginning has shown."""
    if nodes.empty:
        return Model(np.zeros(0, np.uint64), np.zeros(0))
    c, t = (sum(nodes[f"{k}{h}"] for h in halves).to_numpy() for k in ("clean", "toxic"))
    keys, before = (nodes[k].to_numpy().view(np.uint64) for k in ("node", "before"))
    order = np.argsort(keys)
    parent = order[np.minimum(np.searchsorted(keys[order], before), len(keys) - 1)]
    known = keys[parent] == before

    def drawn(prior: np.ndarray, c: np.ndarray, t: np.ndarray) -> np.ndarray:
        rate = np.maximum(t, 0) / max(toxic, 1), np.maximum(c, 0) / max(clean, 1)
        share = np.divide(rate[0], sum(rate), out=np.full(len(t), 0.5), where=sum(rate) > 0)
        seen = np.maximum(t, 0) + np.maximum(c, 0)
        return (seen * share + PRIOR * prior) / (seen + PRIOR)

    # In slices, so that what is worked out on the way takes little memory.
    cuts = [slice(low, low + SLICE_NODES) for low in range(0, len(keys), SLICE_NODES)]
    prior = np.full(len(keys), 0.5)
    for _ in STEMS:  # what a beginning has shown in other words than this one
        shown = np.empty(len(keys))
        for own in cuts:
            up = parent[own]
            shown[own] = np.where(known[own], drawn(prior[up], c[up] - c[own], t[up] - t[own]), 0.5)
        prior = shown
    scores = np.empty(len(keys))
    for own in cuts:
        estimate = drawn(prior[own], c[own], t[own])
        scores[own] = np.log(estimate) - np.log1p(-estimate)
    return Model(keys[order], scores[order])


def word_scores(model: Model, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Each word's log-odds: its own, or that of its longest known stem; 0 if nothing is known."""
    whole = words.span_hashes(data, start, stop)
    _, first, inverse = np.unique(whole, return_index=True, return_inverse=True)
    order = np.argsort(first)
    first, rank = first[order], np.argsort(order)
    found = np.zeros(len(first))
    if len(model.keys):
        for node in _nodes(data, start[first], stop[first]):
            at = np.minimum(np.searchsorted(model.keys, node), len(model.keys) - 1)
            found = np.where(model.keys[at] == node, model.scores[at], found)
    return found[rank][inverse]


def passages(positions: list[int], scores: list[float], drift: float) -> list[tuple[float, int, int]]:
    """All maximal-scoring runs of a text, as (sum, first word, end).

    Only words that count for toxicity are given; each word between them costs
    ``drift``. Every run is kept with the sums before and after it, and a new
    run joins the latest earlier one that starts lower if that ends lower. Runs
    know which one that is for them, so the search never goes back over the same
    runs, and where none starts lower all earlier runs are final.
    """
    final: list[tuple] = []
    runs: list[tuple[float, float, int, int, int]] = []
    total, last = 0.0, 0
    for position, score in zip(positions, scores):
        total -= drift * (position - last)
        low, high, first, k = total, total + score, position, len(runs) - 1
        while True:
            while k >= 0 and runs[k][0] >= low:
                k = runs[k][4]
            if k < 0:
                final += runs
                runs = []
            if k < 0 or runs[k][1] >= high:
                runs.append((low, high, first, position + 1, k))
                break
            low, _, first, _, before = runs[k]
            del runs[k:]
            k = before
        total, last = high, position + 1
    return [(high - low, first, end) for low, high, first, end, _ in final + runs]


def _evidence(model: Model, batch: pa.RecordBatch) -> Iterator[tuple[int, list[tuple[float, int, int]]]]:
    """Per text: its number of words and its passages."""
    data, offsets = words.text_bytes(batch.column(1))
    start, stop, counts = words.word_spans(data, offsets, BETWEEN)
    scores = word_scores(model, data, start, stop) - DRIFT
    at = np.flatnonzero(scores > LEAST)
    ends = np.cumsum(counts)
    cuts = np.searchsorted(at, np.r_[0, ends])
    for i, n in enumerate(counts.tolist()):
        own = at[cuts[i] : cuts[i + 1]]
        yield n, passages((own - (ends[i] - n)).tolist(), scores[own].tolist(), DRIFT) if len(own) else []


def _surprise(model: Model, n: int, sums: Iterable[float]) -> float:
    """How far a text's passages pass what chance gives in as many words, as the log of a probability."""
    chance = model.log_k + np.log(n + 1.0)
    above = [model.decay * s - chance for s in sums] or [-LIMIT]
    return float(np.clip(sum(x for x in above if x > 0) or max(above), -LIMIT, LIMIT))


def _calibrate(model: Model, texts: pd.DataFrame) -> Model:
    """Fit the extreme-value distribution to clean texts, and the share of toxic texts to the evidence."""
    best = np.array([max(sums, default=0.0) for sums in texts.sums])
    n, label = texts.n.to_numpy(float), texts.label.to_numpy(float)
    if (label == 0).any():
        middle, rare = np.quantile(best[label == 0], [0.5, 0.98])
        model.decay = float(np.clip((GUMBEL[1] - GUMBEL[0]) / max(rare - middle, 1e-9), 0.3, 2.0))
        model.log_k = float(model.decay * middle - GUMBEL[0] - np.log(n[label == 0] + 1.0).mean())
    x = np.array([_surprise(model, a, sums) for a, sums in zip(texts.n, texts.sums)])
    model.steps, model.values = isotonic(x, label)
    return model


def train(sample: DataFrame) -> Model:
    """Learn from a bounded sample with doc_id, text and label.

    Each half of the sample is scored by what the other half teaches, and those
    scores calibrate the model that learns from both.
    """
    sample = sample.select("doc_id", "text", F.col("label").cast("long").alias("label"))
    half = "doc_id long, label long"

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            side = (words.mix(np.asarray(b.column(0)).astype(np.uint64)) & np.uint64(1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(side), b.column(1)], ["doc_id", "label"])

    sizes = {(r.doc_id, r.label): r.n for r in sample.select("doc_id", "label").mapInArrow(kinds, half).groupBy("doc_id", "label").agg(F.count("*").alias("n")).collect()}
    n = lambda label, halves: sum(sizes.get((h, label), 0) for h in halves)
    tallies = [f"{k}{h}" for h in (0, 1) for k in ("clean", "toxic")]
    counted = sample.mapInArrow(_count, "node long, before long, " + ", ".join(f"{c} long" for c in tallies))
    nodes = counted.groupBy("node").agg(F.min("before").alias("before"), *(F.sum(c).cast("int").alias(c) for c in tallies))
    nodes = nodes.toArrow().to_pandas(split_blocks=True, self_destruct=True)
    crossed = sample.sparkSession.sparkContext.broadcast([_learn(nodes, n(0, (1 - h,)), n(1, (1 - h,)), (1 - h,)) for h in (0, 1)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for b in words.slices(batches):
            side = (words.mix(np.asarray(b.column(0)).astype(np.uint64)) & np.uint64(1)).astype(int)
            both = [list(_evidence(m, b)) for m in crossed.value]
            found = [both[s][i] for i, s in enumerate(side)]
            sums = [[s for s, _, _ in f] for _, f in found]
            yield pa.RecordBatch.from_arrays([b.column(2), pa.array([f[0] for f in found], pa.int64()), pa.array(sums, pa.list_(pa.float64()))], ["label", "n", "sums"])

    texts = sample.mapInArrow(score, "label long, n long, sums array<double>").toPandas()
    model = _learn(nodes, n(0, (0, 1)), n(1, (0, 1)), (0, 1))
    return _calibrate(model, texts) if len(texts) else model


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score whole texts: doc_id, score, predicted and the passages found.

    ``docs`` has doc_id and text; other columns are ignored. A passage is given
    by its first word, its end and its sum, words being runs of letters and
    digits. A null or empty text has no passages and the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("sum", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in words.slices(batches):
            found = list(_evidence(model, batch))
            score = np.interp([_surprise(model, n, [s for s, _, _ in f]) for n, f in found], model.steps, model.values)
            rows = [[dict(first=a, end=b, sum=s) for s, a, b in f] for _, f in found]
            arrays = [batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(rows, spans)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "score", "predicted", "passages"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, score double, predicted int, passages array<struct<first: long, end: long, sum: double>>")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is not predicted to be toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in words.slices(batches):
            texts = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text")], ["doc_id", "text"])
            score = np.interp([_surprise(model, n, [s for s, _, _ in f]) for n, f in _evidence(model, texts)], model.steps, model.values)
            yield batch.filter(pa.array(score < 0.5))

    return docs.mapInArrow(run, docs.schema)


def toxicity_model(spark, tables_dir: str, most: int = 20_000) -> Model:
    """A model from at most ``most`` labelled documents, one part in five left aside."""
    labels, docs = read_input(spark, tables_dir, "labels"), read_input(spark, tables_dir, "documents")
    return train(labelled_sample(docs, labels, "toxic", remainder("doc_id", 5) != 0, most))


def toxic_documents(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every document; held-out ones had no part in the learning."""
    scored = score_toxicity(read_input(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted", F.size("passages").alias("n_passages"))
