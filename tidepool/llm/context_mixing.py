"""Language-model scores of whole documents by logistic context mixing.

A word is coded by a few bits of its hash. Each bit is predicted from several
contexts, by counts found under a hash of the context and the bits so far. The
predictions are mixed as log-odds, with weights chosen by the bit's position
and by how much the longest contexts have seen, and a last table corrects the
mix by what it has been worth. Weights and corrections learn from all documents,
each predicted by what the half it is not in has shown. Words that share a code share its
probability by their counts, which are exact: counts of common words go to
every executor, those of rare words are looked up in the bucket that holds
them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.llm.graph import stored
from tidepool.llm.labelled import remainder
from tidepool.sources.tables import read_input

BITS = 12
CONTEXTS = 4
SLOTS = 1 << 20
CHUNKS = 512
PARTITION_CHARACTERS = 1 << 26
COMMON = 1 << 17
BUCKET_WORDS = 2_000_000
STEP = 1 / 12
#: Log-odds fall into levels parted by ``EDGES``; ``LEVEL_ODDS`` stand for them, ``LEVELS`` gives the level of each number of steps.
EDGES = np.array([0.125, 0.5, 1.0, 1.6, 2.5, 4.0, 6.5])
LEVEL_ODDS = np.array([-8.0, -5.0, -3.2, -2.0, -1.3, -0.75, -0.3, 0.0, 0.3, 0.75, 1.3, 2.0, 3.2, 5.0, 8.0, 0.0])
_steps = np.arange(256, dtype=np.uint8).view(np.int8) * STEP
LEVELS = (7 + np.sign(_steps) * np.searchsorted(EDGES, np.abs(_steps))).astype(np.uint16)
SPREAD = np.uint64(0xD6E8FEB86659FD93)
END = np.uint64(0xA5A5A5A5A5A5A5A5)


def tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with one end after each text, a hash of each word's last two bytes, and tokens per text."""
    data, offsets = words.text_bytes(batch.column(1))
    start, stop, counts = words.word_spans(data, offsets)
    hashes = words.span_hashes(data, start, stop)
    tail = words.LOWER[data[stop - 1]].astype(np.uint64) * np.uint64(256) + words.LOWER[data[np.maximum(stop - 2, start)]] if len(stop) else hashes
    ends = np.cumsum(counts)
    return np.insert(hashes, ends, END), np.insert(tail, ends, 0), counts + 1


def _contexts(hashes: np.ndarray, tail: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """A hash of what precedes each token: nothing, the end of the last two words, the last word, the last two."""
    first = np.cumsum(counts) - counts
    one, two = np.r_[END, hashes[:-1]], np.r_[np.uint64(0), tail[:-1]]
    one[first], two[first] = END, 0
    before, ahead = np.r_[END, one[:-1]], np.r_[np.uint64(0), two[:-1]]
    before[first], ahead[first] = END, 0
    found = [np.zeros(len(hashes), np.uint64), words.mix(two * np.uint64(1 << 16) + ahead + np.uint64(1)), one, words.mix(one + before * np.uint64(3))]
    return [(context ^ (context >> np.uint64(29))) * SPREAD for context in found]


def _bits(hashes: np.ndarray) -> np.ndarray:
    return (words.mix(hashes) >> np.uint64(64 - BITS)).astype(np.int64)


def _before(code: np.ndarray, bit: int) -> np.ndarray:
    """A hash of the bits that precede one."""
    return ((1 << bit) | (code >> (BITS - bit))).astype(np.uint64) * np.uint64(words.BASE) * SPREAD


def _slots(context: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Where a context keeps what it has seen of a bit, given the bits before it."""
    return ((context + before) >> np.uint64(44)).view(np.int64)


def _count(buckets: int):
    """Word counts by bucket, and counts of bits by chunk of the context tables, apart for each half of the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, one = np.zeros((CONTEXTS, 2, 2 * SLOTS), np.uint32), np.uint32(1)
        keys, many = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in words.slices(batches):
            hashes, tail, counts = tokens(batch)
            own, n = np.unique(hashes, return_counts=True)
            keys, inverse = np.unique(np.r_[keys, own], return_inverse=True)
            many = np.bincount(inverse, weights=np.r_[many, n], minlength=len(keys)).astype(np.int64)
            every, side = [_bits(hashes), *_contexts(hashes, tail, counts)], np.repeat(np.asarray(batch.column(2)), counts)
            for half in range(2):
                code, *contexts = (value[side == half] for value in every)
                for bit in range(BITS):
                    before, value = _before(code, bit), (code >> (BITS - 1 - bit)) & 1
                    for c, context in enumerate(contexts):
                        np.add.at(seen[c, half], 2 * _slots(context, before) + value, one)
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        own = TaskContext.get().partitionId()
        rows = [(int(b), own, keys[bucket == b].tobytes(), many[bucket == b].tobytes()) for b in np.unique(bucket)]
        for chunk, part in enumerate(np.split(seen, CHUNKS, axis=2)):
            if part.any():
                rows.append((-1 - chunk, own, b"", part.tobytes()))
        if len(keys):
            for row in rows:
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["bucket", "part", "words", "counts"])

    return run


def _add(kind: type):
    """Sum the counts of one bucket or chunk; those of a chunk come as ``kind`` and leave as doubles."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        bucket = frame.bucket.iloc[0]
        if bucket < 0:
            keys, many = np.zeros(0), np.zeros(CONTEXTS * 4 * SLOTS // CHUNKS)
            for part in frame.counts:
                many += np.frombuffer(part, kind)
        else:
            keys, inverse = np.unique(np.frombuffer(b"".join(frame.words), np.uint64), return_inverse=True)
            many = np.bincount(inverse, weights=np.frombuffer(b"".join(frame.counts), np.int64)).astype(np.int64)
        return pd.DataFrame({"bucket": [bucket], "words": [keys.tobytes()], "counts": [many.tobytes()]})

    return run


def _finish(frame: pd.DataFrame) -> pd.DataFrame:
    """Sum the counts of one bucket or chunk; a chunk turns into log-odds in small steps, of either half and of both."""
    total = _add(np.float64)(frame)
    if total.bucket.iloc[0] < 0:
        seen = np.frombuffer(total.counts.iloc[0]).reshape(CONTEXTS, 2, -1, 2)
        seen = np.stack([seen[:, 0], seen[:, 1], seen.sum(axis=1)])
        odds = np.log((seen[..., 1] + 0.4) / (seen[..., 0] + 0.4)) / STEP
        total["counts"] = [np.clip(np.round(odds), -127, 127).astype(np.int8).tobytes()]
    return total


@dataclass
class Model:
    """Context tables as log-odds, mixing weights by bit and confidence, corrections, and the mass of each code."""

    tables: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray
    log_mass: np.ndarray
    common: np.ndarray
    common_counts: np.ndarray
    n_tokens: int
    n_words: int

    def inputs(self, hashes: np.ndarray, tail: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each bit: its position, the predictions as log-odds, the weight set, and the bit."""
        code, contexts = _bits(hashes), _contexts(hashes, tail, counts)
        for bit in range(BITS):
            before = _before(code, bit)
            odds = np.stack([self.tables[c][_slots(context, before)] for c, context in enumerate(contexts)]).astype(np.float32) * np.float32(STEP)
            yield bit, odds, _sure(odds), (code >> (BITS - 1 - bit)) & 1

    def log_probability(self, hashes: np.ndarray, tail: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 of each token's code given what precedes it."""
        total = np.zeros(len(hashes))
        for bit, odds, sure, value in self.inputs(hashes, tail, counts):
            weights = self.weights[bit].astype(np.float32)
            mixed = sum(row * weights[:, c][sure] for c, row in enumerate(odds))
            mixed = 0.5 * (mixed + self.corrections[bit][_step(mixed)])
            total -= np.log1p(np.exp(np.where(value == 1, -mixed, mixed)))
        return total / np.log(10)


def _sure(odds: np.ndarray) -> np.ndarray:
    """Which weights to use: whether the last word, and the last two, tell much."""
    return (np.abs(odds[2]) > 1).astype(np.int8) + 2 * (np.abs(odds[3]) > 1)


def _step(mixed: np.ndarray) -> np.ndarray:
    return np.clip(np.round(mixed * 2) + 16, 0, 32).astype(np.int64)


def _halved(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"))


def outcomes(docs: DataFrame, halves: np.ndarray) -> DataFrame:
    """How often a bit was 0 and 1 by its position and the levels of its predictions, over all tokens of ``docs``.

    ``halves`` holds the context tables of either half of the documents. Each
    document is predicted from the half it is not in, as a new text would be.
    Returns place, zeros and ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LEVELS[halves])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((BITS, 2 * 16**CONTEXTS), np.int64)
        for batch in words.slices(batches):
            for half, tables in enumerate(shared.value[::-1]):
                hashes, tail, counts = tokens(batch.filter(pa.array(np.asarray(batch.column(2)) == half)))
                if not len(hashes):
                    continue
                code, contexts = _bits(hashes), _contexts(hashes, tail, counts)
                for bit in range(BITS):
                    before, cell = _before(code, bit), np.zeros(len(code), np.uint16)
                    for table, context in zip(tables, contexts):
                        cell = cell * np.uint16(16) + table[_slots(context, before)]
                    np.add.at(found[bit], 2 * cell.astype(np.int64) + ((code >> (BITS - 1 - bit)) & 1), 1)
        found = found.reshape(-1, 2)
        place = np.flatnonzero(found.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(found[place, 0]), pa.array(found[place, 1])], ["place", "zeros", "ones"])

    counted = _halved(docs).mapInArrow(run, "place long, zeros long, ones long")
    return counted.groupBy("place").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))


def _fit(found: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The mixing weights under which all outcomes are likeliest, by Newton's method, and what corrects their mix."""
    weights, centre = np.full((BITS, 4, CONTEXTS), 0.3), (np.arange(33) - 16) / 2
    right, seen = 1 / (1 + np.exp(-centre)) * 20 + np.zeros((BITS, 1)), np.full((BITS, 33), 20.0)
    place, ones = found.place.to_numpy(), found.ones.to_numpy(float)
    n, bits = found.zeros.to_numpy() + ones, place // 16**CONTEXTS
    odds = np.stack([LEVEL_ODDS[(place >> (4 * (CONTEXTS - 1 - c))) & 15] for c in range(CONTEXTS)], axis=1)
    sure = _sure(odds.T)
    for bit, s in np.ndindex(BITS, 4):
        own = (bits == bit) & (sure == s)
        x, y, many, w = odds[own], ones[own], n[own], weights[bit, s]
        for _ in range(20):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -20, 20)))
            # Ten made-up cases draw the weights to where they start.
            slope = x.T @ (y - many * p) - 10 * (w - 0.3)
            step = np.linalg.solve((x.T * (many * p * (1 - p))) @ x + 10 * np.eye(CONTEXTS), slope)
            w += step / max(1.0, 2 * np.abs(step).max())
        at = _step(x @ w)
        np.add.at(right[bit], at, y)
        np.add.at(seen[bit], at, many)
    p = right / seen
    return weights, np.log(p) - np.log1p(-p)


def train(docs: DataFrame) -> tuple[Model, DataFrame]:
    """Learn from all ``docs`` (doc_id, text); returns the model and the table of exact word counts."""
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(1, -(-size // (6 * BUCKET_WORDS)))
    counted = _halved(docs).mapInArrow(_count(buckets), "bucket long, part long, words binary, counts binary")
    summed = "bucket long, words binary, counts binary"
    groups = math.isqrt(size // PARTITION_CHARACTERS) + 1
    group = F.when(F.col("bucket") < 0, F.pmod("part", F.lit(groups))).otherwise(0)
    counted = counted.groupBy("bucket", group).applyInPandas(_add(np.uint32), summed)
    tables = stored(counted.groupBy("bucket").applyInPandas(_finish, summed), "counts")

    def about(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for keys, many in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                code = _bits(np.frombuffer(keys, np.uint64))
                found[0] += np.bincount(code, minlength=1 << BITS)
                np.add.at(found[1], code, np.frombuffer(many, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(1 << BITS)), pa.array(found[0]), pa.array(found[1])], ["code", "n_words", "n_tokens"])

    vocabulary = tables.where("bucket >= 0")
    codes = vocabulary.mapInArrow(about, "code long, n_words long, n_tokens long").groupBy("code")
    codes = codes.agg(F.sum("n_words").alias("n_words"), F.sum("n_tokens").alias("n_tokens")).toPandas()
    n_words, n_tokens, mass = int(codes.n_words.sum()), int(codes.n_tokens.sum()), np.full(1 << BITS, 0.5)
    mass[codes.code] += codes.n_tokens + 0.5 * codes.n_words
    least = max(1, n_tokens // COMMON)

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, many in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                many = np.frombuffer(many, np.int64)
                often = many > least
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(keys, np.int64)[often]), pa.array(many[often])], ["word", "n"])

    often = vocabulary.mapInArrow(common, "word long, n long").toPandas()
    order = np.argsort(often.word.to_numpy().view(np.uint64))
    odds = np.zeros((3, CONTEXTS, SLOTS), np.int8)
    for row in tables.where("bucket < 0").collect():
        np.split(odds, CHUNKS, axis=2)[-1 - row.bucket][:] = np.frombuffer(row["counts"], np.int8).reshape(3, CONTEXTS, -1)
    weights, corrections = _fit(outcomes(docs, odds[:2]).toPandas())
    model = Model(
        odds[2].copy(), weights, corrections, np.log10(mass),
        often.word.to_numpy().view(np.uint64)[order], often.n.to_numpy()[order], n_tokens, n_words,
    )
    return model, vocabulary


def _known(model: Model, hashes: np.ndarray) -> np.ndarray:
    """Counts of common words; 0 for all others."""
    if not len(model.common):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(model.common, hashes), len(model.common) - 1)
    return np.where(model.common[at] == hashes, model.common_counts[at], 0)


def _by_document(docs: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The distinct documents, and each value summed over them."""
    ids, inverse = np.unique(docs, return_inverse=True)
    return [ids, *(np.bincount(inverse, weights=v, minlength=len(ids)) for v in values)]


def score_documents(docs: DataFrame, model: Model, vocabulary: DataFrame, buckets: int | None = None) -> DataFrame:
    """Score whole texts by the mixed model and by plain word counts.

    ``docs`` has doc_id (unique) and text; other columns are ignored. A null or
    empty text is one end. Returns doc_id, n_tokens, n_known, train_tokens,
    base_score, score (both log10 of a probability) and bits_per_byte.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    buckets = buckets or vocabulary.count() or 1
    parts = "doc_id long, n_tokens long, n_known long, counted double, coded double, n_bytes long"

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in words.slices(batches):
            hashes, tail, counts = tokens(batch)
            known, first = _known(model, hashes), np.cumsum(counts) - counts
            coded = model.log_probability(hashes, tail, counts) - model.log_mass[_bits(hashes)]
            sums = [np.add.reduceat(v, first) for v in ((known > 0).astype(np.int64), np.where(known > 0, np.log10(known + 0.5), 0.0), coded)]
            size = np.diff(words.text_bytes(batch.column(1))[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), *map(pa.array, sums), pa.array(size)], [p.split()[0] for p in parts.split(", ")])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part = shared.value, TaskContext.get().partitionId() << 32
        for batch in words.slices(batches):
            part += 1
            hashes, _, counts = tokens(batch)
            left = _known(model, hashes) == 0
            hashes, doc = hashes[left], np.repeat(np.asarray(batch.column(0)), counts)[left]
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.unique(bucket).tolist():
                own = order[cuts[b] : cuts[b + 1]]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (b, part, doc[own].tobytes(), hashes[own].tobytes())], ["bucket", "part", "docs", "words"])

    def look_up(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        doc, hashes = np.frombuffer(b"".join(asked.docs), np.int64), np.frombuffer(b"".join(asked.words), np.uint64)
        n = np.zeros(len(hashes), np.int64)
        if len(held) and len(hashes):
            keys, many = np.frombuffer(held.words.iloc[0], np.uint64), np.frombuffer(held["counts"].iloc[0], np.int64)
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            n = np.where(keys[at] == hashes, many[at], 0)
        ends = np.cumsum([len(d) // 8 for d in asked.docs])
        sums = [_by_document(doc[a:b], n[a:b] > 0, np.log10(n[a:b] + 0.5)) for a, b in zip([0, *ends], ends)]
        return pd.DataFrame([(p, *(v.tobytes() for v in s)) for p, s in zip(asked.part, sums)], columns=["part", "docs", "known", "rare"])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        columns = [np.frombuffer(b"".join(frame[c]), t) for c, t in (("docs", np.int64), ("known", np.float64), ("rare", np.float64))]
        ids, known, rare = _by_document(*columns)
        return pd.DataFrame({"doc_id": ids, "known": known.astype(np.int64), "rare": rare})

    asked = docs.mapInArrow(rare, "bucket long, part long, docs binary, words binary").groupBy("bucket")
    found = asked.cogroup(vocabulary.groupBy("bucket")).applyInPandas(look_up, "part long, docs binary, known binary, rare binary")
    found = found.groupBy("part").applyInPandas(add, "doc_id long, known long, rare double")
    counted = F.col("counted") + F.coalesce("rare", F.lit(0.0))
    whole = float(np.log10(model.n_tokens + 0.5 * (model.n_words + 1)))
    score = counted + F.col("coded")
    return docs.mapInArrow(often, parts).join(found, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), (counted - F.col("n_tokens") * whole).alias("base_score"),
        score.alias("score"), F.try_divide(-score / float(np.log10(2)), F.col("n_bytes")).alias("bits_per_byte"),
    )


def scored_documents(spark, tables_dir: str) -> DataFrame:
    """Score all documents with a model that four in five of them have taught."""
    docs, held_out = read_input(spark, tables_dir, "documents").select("doc_id", "text"), remainder("doc_id", 5) == 1
    model, vocabulary = train(docs.where(~held_out))
    scored = score_documents(docs, model, vocabulary)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
