"""Exact duplicates of documents that arrive in batches.

What earlier batches held is an immutable snapshot: one entry for each
distinct text, dealt over buckets, and for each bucket a static binary-fuse
filter of about nine bits an entry. A new batch is first grouped by itself.
Its distinct texts then pass the filters; only those that a filter cannot rule
out are joined with the snapshot's entries, where whole digests decide.
"""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.graph import stored
from tidepool.llm.words import mix
from tidepool.sources.tables import read_input

BUCKET_ENTRIES = 500_000
FILTER = "bucket int, seed long, segment int, segments int, prints binary"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 digest and the length of each text's UTF-8 bytes, with A to Z in lower case."""
    for batch in batches:
        texts = [(t.as_py() or "").encode().lower() for t in batch.column(1)]
        digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), digests, pa.array(map(len, texts), pa.int64())], ["doc_id", "digest", "n_bytes"])


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's three places, in neighbouring segments, and its fingerprint."""
    h = mix(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    spread = mix(h)
    inner = np.stack([(spread >> np.uint64(20 * i)) & np.uint64(segment - 1) for i in range(3)])
    places = (first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(segment) + inner
    return places.astype(np.int64), (h & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """A binary-fuse filter of distinct 64-bit keys: seed, segment length, segments, and one byte for each place.

    Keys that are alone in a place are taken out, round by round, until none is
    left; bytes are then set in the opposite order, so that a key's three bytes
    combine to its fingerprint.
    """
    n = len(keys)
    segment = 1 << min(18, max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, math.ceil(n * factor / segment) - 2)
    for seed in range(1, 1000):
        if seed % 20 == 0:
            segments += 1 + segments // 10
        places, prints = _slots(keys, seed, segment, segments)
        total = (segments + 2) * segment
        degree = np.bincount(places.ravel(), minlength=total)
        holders = np.zeros(total, np.int64)
        for row in places:
            np.bitwise_xor.at(holders, row, np.arange(n))
        rounds, done = [], 0
        alone = np.flatnonzero(degree == 1)
        while len(alone):
            key, at = np.unique(holders[alone], return_index=True)
            rounds.append((key, alone[at]))
            done += len(key)
            touched = places[:, key]
            np.subtract.at(degree, touched, 1)
            np.bitwise_xor.at(holders, touched, np.broadcast_to(key, touched.shape))
            touched = np.unique(touched)
            alone = touched[degree[touched] == 1]
        if done == n:
            table = np.zeros(total, np.uint8)
            for key, own in reversed(rounds):
                table[own] = 0
                table[own] = prints[key] ^ np.bitwise_xor.reduce(table[places[:, key]], axis=0)
            return seed, segment, segments, table.tobytes()
    raise ValueError("the keys are not distinct")


def may_hold(keys: np.ndarray, seed: int, segment: int, segments: int, prints: bytes) -> np.ndarray:
    """False where a filter rules a key out."""
    places, own = _slots(keys, seed, segment, segments)
    return np.bitwise_xor.reduce(np.frombuffer(prints, np.uint8)[places], axis=0) == own


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), np.uint64)


def _build(frame: pd.DataFrame) -> pd.DataFrame:
    seed, segment, segments, prints = build_filter(np.unique(_keys(frame.digest)))
    return pd.DataFrame({"bucket": frame.bucket[:1], "seed": seed, "segment": segment, "segments": segments, "prints": [prints]})


def _screen(batch: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if filters.empty or batch.empty:
        return batch.assign(suspect=False)
    f = filters.iloc[0]
    return batch.assign(suspect=may_hold(_keys(batch.digest), int(f.seed), int(f.segment), int(f.segments), f.prints))


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, digest and n_bytes of every document, from its text with A to Z in lower case; null counts as empty."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_digests, "doc_id long, digest binary, n_bytes long")


def text_digest(text: Column) -> Column:
    """The digest that ``mark_duplicates`` gives a text as text_sha256."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lower, 256)


def distinct_texts(batch: DataFrame, buckets: int) -> DataFrame:
    """One entry for each distinct text of a batch: its largest doc_id and its number of documents."""
    entries = batch.groupBy("digest", "n_bytes").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return entries.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int"))


def add_batch(snapshot: DataFrame, filters: DataFrame, batch: DataFrame) -> DataFrame:
    """The next snapshot: old entries, joined by those of a batch that the filters or digests show to be new."""
    screened = batch.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(
        _screen, "digest binary, n_bytes long, keep_id long, group_size long, bucket int, suspect boolean"
    )
    screened = stored(screened, "screened")
    same = ["bucket", "digest", "n_bytes"]
    known = snapshot.select(*same, F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size"))
    again = screened.where("suspect").select(*same, F.col("keep_id").alias("new_id"), F.col("group_size").alias("new_size"))
    old = known.join(again, same, "left").select(
        *same,
        F.greatest("old_id", "new_id").alias("keep_id"),
        (F.col("old_size") + F.coalesce("new_size", F.lit(0))).alias("group_size"),
    )
    columns = [*same, "keep_id", "group_size"]
    ruled_out = screened.where("not suspect").select(columns)
    unmatched = screened.where("suspect").join(known, same, "left_anti").select(columns)
    return old.union(ruled_out).union(unmatched)


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Say for every document which of its equals stays: the one with the largest doc_id.

    ``docs`` has doc_id (unique, never null) and text; other columns are
    ignored. Documents in the lower half of the range of doc_ids are the
    snapshot, later ones the new batch. Returns doc_id, keep_id, group_size,
    kept and text_sha256. Null and empty texts are equal; an empty table gives
    an empty result.
    """
    marked = stored(digests(docs), "digests")
    low, high, n = marked.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    middle = (low + high) // 2 if n else 0
    buckets = max(1, math.ceil(n / BUCKET_ENTRIES))
    snapshot = stored(distinct_texts(marked.where(F.col("doc_id") <= middle), buckets), "snapshot")
    filters = snapshot.groupBy("bucket").applyInPandas(_build, FILTER)
    merged = add_batch(snapshot, filters, distinct_texts(marked.where(F.col("doc_id") > middle), buckets))
    return marked.join(merged, ["digest", "n_bytes"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates(spark, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its equals."""
    return mark_duplicates(read_input(spark, tables_dir, "documents"))
