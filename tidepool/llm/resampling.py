"""Documents drawn so that their words come to resemble those of a target.

Each word falls in one of a fixed number of buckets. How much more frequent a
bucket is in the target than in the documents is its gain; a document's weight is
the mean gain of its words. Random noise of the Gumbel kind is added, so that
taking the highest sums draws documents without replacement, in proportion to
the exponential of their weights.

Ranks come from a radix sort over blocks of rows. Every pass puts the rows in
order of one more digit of their keys: blocks count their digits, running totals
of the counts give each block's destinations, and rows keep their order where
digits are equal.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.graph import stored
from tidepool.llm.words import LOWER, slices, text_bytes, word_spans
from tidepool.sources.tables import read_input

BUCKETS = 10_000
WORDS_NEEDED = 20
PERCENT = 10
SEED = 2024
DIGIT_BITS = 10
BLOCK_ROWS = 8192
SHORT_WORD = 24
# Words are digits, letters and everything beyond ASCII.
BETWEEN = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
CRC_STEP = np.array([~zlib.crc32(bytes([i]), 0xFFFFFFFF) & 0xFFFFFFFF for i in range(256)], np.uint32)
SCORED = "doc_id long, n_features long, weight long"


def word_buckets(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, in order, and the number of words of each text.

    The CRC-32 of all short words is computed together, a byte of each at a time.
    """
    data, offsets = text_bytes(column)
    data = LOWER[data]
    start, stop, counts = word_spans(data, offsets, BETWEEN)
    size = stop - start
    crc = np.full(len(start), 0xFFFFFFFF, np.uint32)
    order = np.argsort(-np.minimum(size, SHORT_WORD + 1), kind="stable")
    long = int(np.count_nonzero(size > SHORT_WORD))
    sums, at = crc[order[long:]], start[order[long:]]
    ends = np.searchsorted(-size[order[long:]], -np.arange(SHORT_WORD), "left")
    for i, n in enumerate(ends.tolist()):
        if not n:
            break
        sums[:n] = CRC_STEP[(sums[:n] ^ data[at[:n] + i]) & 0xFF] ^ (sums[:n] >> np.uint32(8))
    crc[order[long:]] = ~sums
    for word in order[:long].tolist():
        crc[word] = zlib.crc32(data[start[word] : stop[word]])
    return (crc % np.uint32(buckets)).astype(np.int64), counts


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            total += np.bincount(word_buckets(batch.column("text"), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    each = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    found = each.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[found.bucket.to_numpy(np.int64)] = found.n
    return total


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    share = (target + 1.0) * (docs.sum() + len(docs)) / ((docs + 1.0) * (target.sum() + len(docs)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_features and weight of every document: the mean gain of its words, rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, counts = word_buckets(batch.column("text"), len(gains))
            sums = np.concatenate([[0], np.cumsum(gains[found])])
            ends = np.cumsum(counts)
            weight = (sums[ends] - sums[ends - counts]) // np.maximum(counts, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), pa.array(weight)], ["doc_id", "n_features", "weight"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(weigh, SCORED)


def _sort_pass(rows: DataFrame, key: str, shift: int) -> DataFrame:
    """Put rows in stable order of one digit of ``key``; ``place`` numbers them before and after."""
    digit = F.shiftright(key, shift).bitwiseAND((1 << DIGIT_BITS) - 1)
    dealt = rows.withColumn("block", F.floor(F.col("place") / BLOCK_ROWS)).withColumn("digit", digit)
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("digit", "block").agg(F.count("*").alias("n"))
    counts = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "digits")
    # At most 2 ** DIGIT_BITS totals.
    totals = counts.groupBy("digit").agg(F.sum("n").alias("n")).orderBy("digit").toPandas()
    smaller = np.zeros(1 << DIGIT_BITS, np.int64)
    smaller[totals.digit.to_numpy(np.int64)] = np.cumsum(totals.n) - totals.n

    columns = rows.columns

    def move(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["digit", "place"])
        digits = block.digit.to_numpy()
        before = counts.set_index("digit").before.loc[digits].to_numpy()
        nth = np.arange(len(digits)) - np.searchsorted(digits, digits)
        return block.assign(place=smaller[digits] + before + nth)[columns]

    offsets = counts.select("block", "digit", "before")
    return stored(dealt.groupBy("block").cogroup(offsets.groupBy("block")).applyInPandas(move, rows.schema), "sorted")


def radix_ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Number the rows from 1 in the order of ``keys``, whole numbers that are never null, as ``rank``.

    Keys are sorted from the last to the first and each from its lowest digit up,
    so ten passes number a table of any size whose keys span 100 bits together.
    Equal rows get neighbouring ranks.
    """
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "unsorted")
    spans = rows.agg(*(f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max))).first()
    for key in reversed(keys):
        low, high = spans[f"min_{key}"], spans[f"max_{key}"]
        if low is None:
            break
        rows = rows.withColumn("_key", F.col(key) - F.lit(low))
        # The first pass also turns places into row numbers, so it runs for equal keys too.
        bits = max((high - low).bit_length(), int(key == keys[-1]))
        for shift in range(0, bits, DIGIT_BITS):
            rows = _sort_pass(rows, "_key", shift)
        rows = rows.drop("_key")
    return rows.withColumn("rank", F.col("place") + 1).drop("place")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, needed: int = WORDS_NEEDED, seed: int = SEED
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``needed`` words so that they resemble ``target``.

    ``docs`` has doc_id and text, ``target`` text; other columns are ignored.
    Returns doc_id, n_features (words), weight, score and rank of every document;
    rank counts from the highest score, ties to the smaller id, and is null for
    documents not drawn. Null and empty texts have no words and weight 0. A null
    id scores as an empty one and loses ties. Repeated rows are drawn each by
    themselves. An empty target leaves gains that favour rare words; an empty
    table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    part = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(part)))
    scored = stored(weighted(docs, gains).withColumn("score", F.col("weight") + noise), "scored")
    long_enough = scored.where(F.col("n_features") >= needed)
    n = long_enough.count() * percent // 100
    last = (1 << 63) - 1
    keyed = long_enough.withColumn("_down", -F.col("score")).withColumn("_id", F.coalesce("doc_id", F.lit(last)))
    ranked = radix_ranked(keyed, ["_down", "_id"]).withColumn("rank", F.when(F.col("rank") <= n, F.col("rank")))
    rest = scored.where(F.col("n_features") < needed).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(rest.columns).union(rest)


def resampled_documents(spark, tables_dir: str) -> DataFrame:
    """Every document with its weight towards the benchmark's words and its rank in the draw."""
    return resample(read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "benchmark"))
