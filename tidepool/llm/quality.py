"""A quality score for documents from plain statistics of their text.

Random Fourier features stand for a Gaussian kernel over the statistics. Each
partition of the labelled sample sums its part of the normal equations, the
driver adds the few parts and solves a ridge regression, and an isotonic curve
fitted to documents left out of the regression turns its values into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.llm.graph import stored
from tidepool.llm.labelled import isotonic, labelled_sample, remainder
from tidepool.llm.ngram_join import ngram_sets
from tidepool.sources.tables import read_input

FEATURES = 256
RIDGE = 1e-2
PARTS = 8


def _kinds() -> np.ndarray:
    """For each byte, which of a few kinds of character it is."""
    marks = b".,;:'\"-()?"
    kind = [0 if chr(b).isupper() else 1 if chr(b).islower() else 2 if chr(b).isdigit() else 3 if b in marks else 4 if b == 33 else 5 if b == 10 else 6 if b <= 32 else 7 for b in range(128)]
    return np.array(kind + [8] * 128)


KINDS = _kinds()


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text: shares of character kinds, word lengths and repetition."""
    size = np.diff(offsets)
    n = np.maximum(size, 1)
    kind = KINDS[data]
    shares = []
    for k in range(9):
        total = np.r_[0, np.cumsum(kind == k)]
        shares.append((total[offsets[1:]] - total[offsets[:-1]]) / n)
    start, stop, counts = words.word_spans(data, offsets)
    hashes = words.span_hashes(data, start, stop)
    ends, many = np.cumsum(counts), np.maximum(counts, 1)
    length = np.r_[0, np.cumsum(stop - start)]
    squares = np.r_[0, np.cumsum((stop - start) ** 2)]
    mean = (length[ends] - length[ends - counts]) / many
    spread = np.sqrt(np.maximum((squares[ends] - squares[ends - counts]) / many - mean**2, 0))
    single = np.r_[0, np.cumsum(stop - start == 1)]
    letters = np.isin(kind, (0, 1, 2, 8))
    odd_end = np.r_[0, np.cumsum(~letters[stop - 1] & (kind[stop - 1] != 3))] if len(stop) else np.zeros(1)
    repeated = np.r_[0, np.cumsum(np.r_[False, hashes[1:] == hashes[:-1]])] if len(hashes) else np.zeros(1)
    distinct = np.array([len(np.unique(hashes[e - c : e])) for e, c in zip(ends.tolist(), counts.tolist())])
    grams = np.array([len(s) for s in ngram_sets(data, offsets, 5)])
    columns = shares + [
        np.log1p(counts), np.log1p(mean), np.log1p(spread),
        (single[ends] - single[ends - counts]) / many, (odd_end[ends] - odd_end[ends - counts]) / many,
        (repeated[ends] - repeated[ends - counts]) / many,
        distinct / many, grams / np.maximum(counts - 4, 1),
    ]
    return np.stack(columns, axis=1)


@dataclass
class Model:
    """Scaling of the statistics, random directions, ridge weights, and the steps of the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    values: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features, and the constant 1."""
        z = np.clip((stats - self.centre) / self.scale, -6, 6)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(z @ self.directions + self.phases)
        return np.c_[waves, np.ones(len(z))]

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probabilities that follow the ridge value along the calibration curve."""
        return np.interp(self.features(stats) @ self.weights, self.steps, self.values)


def train(sample: DataFrame, seed: int = 11) -> Model:
    """Learn from a bounded sample with doc_id, text and label; one document in four only calibrates."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            stats = statistics(*words.text_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(stats), pa.list_(pa.float64())), batch.column(2)], ["doc_id", "stats", "label"])

    sample = sample.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("label").cast("int").alias("label"))
    rows = stored(sample.mapInArrow(describe, "doc_id long, stats array<double>, label int"), "statistics")
    aside = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(4)) == 0
    wide = statistics(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]
    moments = rows.agg(*(f(F.col("stats")[k]) for k in range(wide) for f in (F.avg, F.stddev_pop))).first()
    centre, scale = (np.array([m or 0.0 for m in moments[i::2]]) for i in (0, 1))
    random = np.random.default_rng(seed)
    directions = random.normal(size=(wide, FEATURES)) * 0.35
    model = Model(centre, np.maximum(scale, 1e-3), directions, random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))

    def add(frames):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in frames:
            if batch.num_rows:
                x = model.features(np.array(batch.column(0).to_pylist()))
                total += x.T @ np.c_[x, np.asarray(batch.column(1), float)]
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

    parts = rows.where(~aside).select("stats", "label").repartition(PARTS).mapInArrow(add, "part binary").collect()
    total = sum((np.frombuffer(p.part).reshape(FEATURES + 1, -1) for p in parts), np.zeros((FEATURES + 1, FEATURES + 2)))
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])
    left = rows.where(aside).select("stats", "label").toPandas()
    if len(left):
        values = model.features(np.array(left.stats.tolist())) @ model.weights
        model.steps, model.values = isotonic(values, left.label.to_numpy(float))
    return model


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Score whole texts: doc_id and score. A null or empty text gets the score of its statistics, which are all zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            score = model.score(statistics(*words.text_bytes(batch.column(1))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, score double")


def quality_scores(spark, tables_dir: str, most: int = 20_000) -> DataFrame:
    """Quality of every document, learned from at most ``most`` labelled ones; one part in four is held out."""
    docs, part = read_input(spark, tables_dir, "documents"), remainder("doc_id", 4)
    model = train(labelled_sample(docs, read_input(spark, tables_dir, "labels"), "quality", part != 2, most))
    scored = score_quality(docs, model)
    return scored.select("doc_id", (part == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
