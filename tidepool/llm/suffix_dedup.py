"""Removal of passages that repeat across documents, by merging sorted suffix runs.

A byte goes when a string of ``SHARED`` bytes that covers it also starts in a
document of smaller id. Comparing every suffix would cost many times the text,
so each string of ``SHARED`` bytes is held by one of its grams, the leftmost of
least hash, wherever it occurs. Suffixes are taken at those grams only, and only
where the gram occurs again.

The work is a merge sort. Each chunk of documents sorts its suffixes, and sends
them front-coded: the length shared with the one before, then the rest. Groups
combine the runs they receive with a loser tree that knows how much its entries
share with the last winner, so no known prefix is compared again. The shared
lengths of the merged order then tell which strings are equal.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.graph import partitions, stored
from tidepool.llm.words import mix, slices, text_bytes
from tidepool.sources.tables import read_input

SHARED = 50
GRAM = 24
CHOICES = SHARED - GRAM + 1
CHUNK_BYTES = 4 << 20
PART_BYTES = 64 << 20
BLOCK = 1 << 15
COMMON_GRAM = 20_000
SHIFT = np.uint64(0x9E3779B97F4A7C15)
BYTES = mix(np.arange(1, 257, dtype=np.uint64) * SHIFT)
CHUNK = "doc_ids binary, ends binary, size long, text binary"
RUNS = "bucket long, chunk long, shared binary, length binary, right binary, doc_id binary, start binary, rest binary, settled binary"


def _squeeze(data: bytes) -> bytes:
    return pa.compress(data, codec="zstd", asbytes=True)


def _unsqueeze(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, codec="zstd", asbytes=True)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every few megabytes of documents."""
    held, size = [], 0

    def row() -> pa.RecordBatch:
        ends = np.cumsum(np.concatenate([lengths for _, lengths, _ in held]))
        parts = [b"".join(ids for ids, _, _ in held), ends.tobytes(), size, _squeeze(b"".join(text for _, _, text in held))]
        return pa.RecordBatch.from_arrays([pa.array([p]) for p in parts], ["doc_ids", "ends", "size", "text"])

    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + CHUNK_BYTES, "right")) - 1)
            text = data[offsets[low] : offsets[high]].tobytes()
            if held and size + len(text) > CHUNK_BYTES:
                yield row()
                held, size = [], 0
            ids = batch.column("doc_id").slice(low, high - low).to_numpy(zero_copy_only=False)
            held.append((ids.astype(np.int64).tobytes(), np.diff(offsets[low : high + 1]), text))
            size += len(text)
            low = high
    if held:
        yield row()


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from every position, built from those of half the length."""
    sums, width, kept = BYTES[data], 1, {}
    power = {n: np.uint64(pow(int(SHIFT), n, 1 << 64)) for n in range(1, GRAM)}
    while width < GRAM:
        kept[width] = sums
        if width * 2 > GRAM:
            break
        sums = sums[:-width] * power[width] + sums[width:]
        width *= 2
    left = GRAM - width
    while left:
        part = max(w for w in kept if w <= left)
        sums = sums[: len(data) - width - part + 1] * power[part] + kept[part][width : len(data) - part + 1]
        width, left = width + part, left - part
    return mix(sums)


def _least(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least of each ``CHOICES`` values in a row, without its lower 16 bits, and its place, the leftmost of equal ones."""
    values, width = values & ~np.uint64(0xFFFF) | np.arange(len(values), dtype=np.uint64), 1
    while width < CHOICES:
        step = min(width, CHOICES - width)
        values, width = np.minimum(values[:-step], values[step:]), width + step
    return values >> np.uint64(16), (values & np.uint64(0xFFFF)).astype(np.int64)


def held_strings(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Deal every string of ``SHARED`` bytes inside a document to one of its grams.

    Returns for each gram that holds any the start of the first and last string
    (they are neighbours), the gram's own place and its hash.
    """
    found = []
    begins = np.concatenate([[0], ends[:-1]])
    for low in range(0, len(data) - SHARED + 1, BLOCK):
        high = min(low + BLOCK, len(data) - SHARED + 1)
        value, place = _least(_gram_hashes(data[low : high + SHARED - 1]))
        docs = slice(np.searchsorted(ends, low, "right"), np.searchsorted(begins, high))
        inside = np.clip(ends[docs], low, high) - np.clip(begins[docs], low, high)
        whole = np.flatnonzero(np.arange(low, high) + SHARED <= np.repeat(ends[docs], inside))
        if len(whole):
            place = place[whole]
            edge = np.flatnonzero(np.diff(place)) + 1
            first, last = np.concatenate([[0], edge]), np.concatenate([edge, [len(place)]]) - 1
            found.append((low + whole[first], low + whole[last], low + place[first], value[whole[first]]))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64)
    return tuple(np.concatenate(column) for column in zip(*found))


def _codes(grams: np.ndarray, buckets: int) -> np.ndarray:
    """A gram's bucket in the upper 32 bits and its print there in the lower ones.

    Buckets grow in number with the text, so prints stay as rarely equal by chance.
    """
    grams = mix(grams)
    return (grams % np.uint64(buckets)) << np.uint64(32) | grams >> np.uint64(32)


def _split(key: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The equal stretches of a sorted array."""
    edges = np.flatnonzero(np.diff(key)) + 1
    for low, high in zip([0, *edges.tolist()], [*edges.tolist(), len(key)]):
        if high > low:
            yield int(key[low]), slice(low, high)


def _grams(buckets: int):
    """Per chunk and bucket, its different grams and how often each occurs."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, chunk = np.frombuffer(_unsqueeze(row["text"], row["size"]), np.uint8), row["chunk"]
                grams = held_strings(text, np.frombuffer(row["ends"], np.int64))[3]
                codes, times = np.unique(_codes(grams, buckets), return_counts=True)
                prints, times = codes.astype(np.uint32), np.minimum(times, 255).astype(np.uint8)
                rows = [(b, chunk, prints[at].tobytes(), times[at].tobytes()) for b, at in _split(codes >> np.uint64(32))]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column) for column in zip(*rows)], ["bucket", "chunk", "prints", "times"]
                    )

    return emit


def _again(common: int):
    """Of each chunk's grams, those that occur again anywhere, and whether more than ``common`` times."""

    def repeated(frame: pd.DataFrame) -> pd.DataFrame:
        prints = np.frombuffer(b"".join(frame.prints), np.uint32)
        times = np.frombuffer(b"".join(frame.times), np.uint8)
        different, same = np.unique(prints, return_inverse=True)
        total = np.bincount(same, weights=times, minlength=len(different))[same]
        codes = np.uint64(frame.bucket.iloc[0] << 32) | prints
        ends = np.cumsum([len(p) // 4 for p in frame.prints])
        out = []
        for chunk, low, high in zip(frame.chunk, [0, *ends[:-1]], ends):
            again = low + np.flatnonzero(total[low:high] > 1)
            if len(again):
                out.append((chunk, codes[again].tobytes(), (total[again] > common).tobytes()))
        return pd.DataFrame(out, columns=["chunk", "codes", "common"])

    return repeated


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """How many bytes two strings share at their start, when the first ``known`` are known to be equal."""
    end = min(len(a), len(b))
    differing = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (differing.bit_length() + 7) // 8


def _runs(buckets: int):
    """Per chunk and bucket, the sorted and front-coded suffixes at repeated grams.

    A suffix starts at its gram and runs to the end of the last string that the
    gram holds; what the first string has before the gram follows, backwards. A
    very common gram would gather suffixes of all documents in one group, so its
    strings are sent one by one to groups of their own. Where a chunk holds a
    suffix twice, only the smaller document is left to compare.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = [(*run, row["chunk"]) for run in _chunk_runs(row, buckets)]
                if rows:
                    names = ["bucket", "shared", "length", "right", "doc_id", "start", "rest", "settled", "chunk"]
                    out = pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)
                    yield out.select([c.split()[0] for c in RUNS.split(", ")])

    return emit


def _chunk_runs(row: dict, buckets: int) -> Iterator[tuple]:
    text, ends = _unsqueeze(row["text"], row["size"]), np.frombuffer(row["ends"], np.int64)
    again = np.frombuffer(b"".join(row["codes"]), np.uint64)
    common = np.frombuffer(b"".join(row["common"]), bool)
    order = np.argsort(again)
    again, common = again[order], common[order]
    first, last, place, gram = held_strings(np.frombuffer(text, np.uint8), ends)
    code = _codes(gram, buckets)
    at = np.minimum(np.searchsorted(again, code), len(again) - 1)
    kept = np.flatnonzero(again[at] == code)
    first, last, place, bucket, split = first[kept], last[kept], place[kept], code[kept] >> np.uint64(32), common[at[kept]]
    doc_ids = np.frombuffer(row["doc_ids"], np.int64)[np.searchsorted(ends, first, "right")]
    suffixes = []
    columns = (bucket, first, last, place, doc_ids, split)
    for bucket, low, high, middle, doc_id, alone in zip(*(c.tolist() for c in columns)):
        if not alone:
            suffixes.append((bucket, text[middle : high + SHARED] + text[low:middle][::-1], high + SHARED - middle, doc_id, low))
            continue
        for start in range(low, high + 1):
            suffix = text[middle : start + SHARED] + text[start:middle][::-1]
            suffixes.append((zlib.crc32(suffix) % buckets, suffix, start + SHARED - middle, doc_id, start))
    suffixes.sort()
    for bucket, run in groupby(suffixes, key=lambda s: s[0]):
        before, least, sent, rest, settled = b"", None, [], [], []
        for _, suffix, right, doc_id, start in run:
            if least and least[0] == suffix and least[1] == right and least[2] < doc_id:
                settled += [start, len(suffix) - SHARED + 1]
                continue
            known = shared_length(before, suffix)
            sent.append((known, len(suffix), right, doc_id, start))
            rest.append(suffix[known:])
            if not (least and least[0] == suffix and least[1] == right):
                least = (suffix, right, doc_id)
            before = suffix
        types = (np.uint8, np.uint8, np.uint8, np.int64, np.int32)
        yield bucket, *(np.array(c, t).tobytes() for c, t in zip(zip(*sent), types)), _squeeze(b"".join(rest)), np.array(settled, np.int32).tobytes()


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree; each comes with the lengths that neighbours in it share.

    Yields the run that the next string comes from and the length it shares with
    the string before. Every entry of the tree keeps the length that it shares
    with the last string put out: of two entries the one that shares more is
    smaller, and only equal ones are compared, from there on.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    heads = [strings[0] if strings else b"" for strings, _ in runs] + [b""] * (leaves - len(runs))
    shares = [0 if strings else -1 for strings, _ in runs] + [-1] * (leaves - len(runs))
    at = [0] * len(runs)

    def play(a: int, b: int) -> tuple[int, int]:
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        if shares[a] < 0:
            return a, b
        x, y = heads[a], heads[b]
        known = shared_length(x, y, shares[a])
        if known == len(x) or (known < len(y) and x[known] < y[known]):
            shares[b] = known
            return a, b
        shares[a] = known
        return b, a

    losers, winners = [0] * leaves, [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while shares[best] >= 0:
        yield best, shares[best]
        at[best] += 1
        strings, known = runs[best]
        if at[best] < len(strings):
            heads[best], shares[best] = strings[at[best]], known[at[best]]
        else:
            shares[best] = -1
        node = (best + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _decode(shared: bytes, length: bytes, rest: bytes) -> list[bytes]:
    strings, before, at = [], b"", 0
    rest = _unsqueeze(rest, sum(length) - sum(shared))
    for known, size in zip(shared, length):
        before = before[:known] + rest[at : at + size - known]
        at += size - known
        strings.append(before)
    return strings


def _repeated(frame: pd.DataFrame) -> pd.DataFrame:
    """Per chunk, the starts of strings that a smaller document holds too, as firsts and counts of neighbours."""
    runs = [(_decode(*r), list(r[0])) for r in zip(frame.shared, frame.length, frame.rest)]
    sizes = np.array([len(known) for _, known in runs])
    merged = np.array(list(merge_runs(runs)), np.int64)
    run, known = merged[:, 0], merged[:, 1]
    nth = np.empty(len(run), np.int64)
    order = np.argsort(run, kind="stable")
    nth[order] = np.arange(len(run))
    column = lambda name, kind: np.frombuffer(b"".join(frame[name]), kind)[nth].astype(np.int64)
    length, right, doc_id, start = column("length", np.uint8), column("right", np.uint8), column("doc_id", np.int64), column("start", np.int32)
    text = np.frombuffer(b"".join(s for strings, _ in runs for s in strings), np.uint8)
    ends = np.cumsum(np.frombuffer(b"".join(frame.length), np.uint8).astype(np.int64))
    left_at = ends[nth] - length + right

    hits, left = [], np.zeros(len(run), np.int64)
    for before in range(CHOICES):
        # Strings that start ``before`` bytes ahead of the gram: equal when the
        # suffixes share the rest and the bytes ahead are the same.
        alive = np.flatnonzero(length - right >= before)
        if before:
            left[alive] = np.unique(left[alive] * 256 + text[left_at[alive] + before - 1], return_inverse=True)[1]
        alive = alive[right[alive] >= SHARED - before]
        if not len(alive):
            continue
        same = np.cumsum(known < SHARED - before)[alive] * (len(run) + 1) + left[alive]
        order = np.lexsort((doc_id[alive], same))
        new = np.concatenate([[True], np.diff(same[order]) != 0])
        least = doc_id[alive][order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        hit = alive[order][doc_id[alive][order] > least]
        hits.append(np.stack([run[hit], start[hit] + (length - right)[hit] - before]))
    hits = np.concatenate(hits, axis=1)
    hits = hits[:, np.lexsort((hits[1], hits[0]))]
    ends = np.searchsorted(hits[0], np.arange(len(sizes)), "right")
    out = []
    for chunk, settled, low, high in zip(frame.chunk, frame.settled, [0, *ends[:-1]], ends):
        starts = hits[1, low:high]
        edge = np.flatnonzero(np.diff(starts) != 1) + 1
        first = np.concatenate([[0], edge]) if len(starts) else np.zeros(0, np.int64)
        counts = np.diff(np.append(first, len(starts)))
        spans = np.stack([starts[first], counts], axis=1).astype(np.int32).tobytes() + settled
        if spans:
            out.append((chunk, spans))
    return pd.DataFrame(out, columns=["chunk", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document without its repeated strings."""
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.frombuffer(row["ends"], np.int64)
            spans = np.frombuffer(b"".join(row["spans"] or []), np.int32).reshape(-1, 2).astype(np.int64)
            spans = spans[np.argsort(spans[:, 0], kind="stable")]
            low, high = spans[:, 0], np.maximum.accumulate(spans.sum(axis=1) + SHARED - 1)
            doc = np.searchsorted(ends, low, "right")
            new = np.flatnonzero(np.concatenate([[True], (low[1:] > high[:-1]) | (np.diff(doc) > 0)])) if len(low) else np.zeros(0, np.int64)
            low, high, doc = low[new], high[np.append(new, len(low))[1:] - 1], doc[new]
            first = np.searchsorted(doc, np.arange(len(ends) + 1))
            text, kept, removed = _unsqueeze(row["text"], row["size"]), [], np.zeros(len(ends), np.int64)
            np.add.at(removed, doc, high - low)
            begins = np.concatenate([[0], ends[:-1]])
            for i, (begin, end) in enumerate(zip(begins.tolist(), ends.tolist())):
                cuts = slice(first[i], first[i + 1])
                pieces = zip([begin, *high[cuts].tolist()], [*low[cuts].tolist(), end])
                kept.append(b"".join(text[a:b] for a, b in pieces))
            yield pa.RecordBatch.from_arrays(
                [np.frombuffer(row["doc_ids"], np.int64), ends - begins, removed, np.diff(first), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def without_repeats(docs: DataFrame, common: int = COMMON_GRAM) -> DataFrame:
    """Every document without the bytes that lie in a string shared with a document of smaller id.

    ``docs`` has doc_id and text; other columns are ignored. Strings are
    ``SHARED`` bytes of UTF-8 within one document, judged on the texts as given.
    Returns doc_id, n_bytes, n_removed, n_spans (stretches removed) and kept, the
    remaining bytes, which may part a character. Null texts count as empty. Rows
    that share an id leave each other alone. A row without an id counts as the
    last document. An empty table gives an empty result.
    """
    last = (1 << 63) - 1
    docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    chunks = stored(docs.mapInArrow(_pack, CHUNK).withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    size = chunks.agg(F.sum("size")).first()[0] or 0
    buckets = max(partitions(docs.sparkSession), size // PART_BYTES)
    # The filter changes nothing, but with it both joins below read one shuffle of the texts.
    texts = chunks.where("chunk is not null").repartition(max(partitions(docs.sparkSession), size // PART_BYTES), "chunk")

    grams = chunks.select("chunk", "ends", "size", "text").mapInArrow(_grams(buckets), "bucket long, chunk long, prints binary, times binary")
    again = grams.groupBy("bucket").applyInPandas(_again(common), "chunk long, codes binary, common binary")
    again = again.groupBy("chunk").agg(F.collect_list("codes").alias("codes"), F.collect_list("common").alias("common"))
    runs = texts.join(again.hint("shuffle_hash"), "chunk").mapInArrow(_runs(buckets), RUNS)
    spans = runs.groupBy("bucket").applyInPandas(_repeated, "chunk long, spans binary")
    spans = spans.groupBy("chunk").agg(F.collect_list("spans").alias("spans"))
    cut = texts.join(spans.hint("shuffle_hash"), "chunk", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(last)))


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    left = without_repeats(read_input(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
