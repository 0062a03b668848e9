"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Documents are the rows and n-grams the columns of a sparse incidence matrix;
the product of the matrix with its transpose counts the n-grams two documents
share. The columns are dealt over buckets, and each bucket keeps only the
n-grams that occur in two or more documents. A document that keeps too few of
its n-grams cannot reach the threshold with any other and leaves: that is the
first bound derived from sizes. Those left are blocked by their rarest shared
n-grams, and each block multiplies its rows in slices, comparing the counts
with the bound for the two sizes.

Neither a very common n-gram nor a very large block meets in one task. A packed
block of texts reports an n-gram once, with its count, however many of its texts
hold it. A large block is cut into parts that are linked separately; a few
documents searched for in every part join most of them, and all documents that
are then outside the block's largest group are searched for in every part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.llm.graph import components, stored
from tidepool.sources.tables import read_input

BLOCK_NGRAMS = 1_000_000
BUCKET_NGRAMS = 3_000_000
PRODUCT_CELLS = 4_000_000
PART_NGRAMS = 3_000_000
PROBES = 32
REPEATED = np.uint32(1 << 31)
PACKED = "block long, docs binary, sizes binary, rows binary, grams binary"
DEALT = f"bucket int, {PACKED}"
EMPTY = b""


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """The distinct word n-grams of each text as sorted hashes; a shorter text has its whole sequence as one."""
    hashes, counts = words.word_hashes(data, offsets)
    ends = np.cumsum(counts)
    factor = words.mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    grams = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for k in range(n):
        grams += hashes[k : k + len(grams)] * factor[k]
    grams = words.mix(grams)
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist()):
        if count >= n:
            sets.append(np.unique(grams[end - count : end - n + 1]))
        elif count:
            short = hashes[end - count : end] * factor[:count]
            sets.append(words.mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(count)))
        else:
            sets.append(hashes[:0])
    return sets


def _fingerprint(grams: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set, whatever order it is read in."""
    return int(grams.sum(dtype=np.uint64)), int(words.mix(grams ^ np.uint64(words.BASE)).sum(dtype=np.uint64))


def _describe(n: int):
    """Per document: its set's size and fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            sets = ngram_sets(*words.text_bytes(batch.column(1)), n)
            prints = np.array([_fingerprint(s) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1])],
                ["doc_id", "n_shingles", "print_a", "print_b"],
            )

    return run


def _deal(block: int, docs: np.ndarray, sizes: np.ndarray, rows: np.ndarray, grams: np.ndarray, buckets: int) -> Iterator[dict]:
    """Split the distinct n-grams of a packed block by bucket.

    An n-gram comes with the row that holds it or, if several do, with their
    number and the mark ``REPEATED``. The rows of the latter travel with the
    block's documents, in the order of their n-grams, and no bucket has to read them.
    """
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, np.int64)
    count = np.diff(np.r_[first, len(ranked)])
    again = order[np.repeat(count > 1, count)]
    # In the order of their rows, row numbers take little room once compressed.
    times = np.zeros(len(grams), np.uint32)
    times[order[first]] = count
    distinct = np.flatnonzero(times)
    own = np.where(times[distinct] > 1, times[distinct] | REPEATED, rows[distinct].astype(np.uint32))
    held = grams[distinct]
    bucket = ((held >> np.uint64(40)) % np.uint64(buckets)).astype(np.uint16 if buckets <= 65536 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0, True]) if len(order) else np.zeros(1, np.int64)
    for low, high in zip(cuts[:-1], cuts[1:]):
        part = order[low:high]
        yield dict(bucket=int(bucket[part[0]]), block=block, docs=EMPTY, sizes=EMPTY, rows=own[part].tobytes(), grams=held[part].tobytes())
    about = dict(docs=docs.astype(np.int64).tobytes(), sizes=sizes.astype(np.int64).tobytes())
    yield dict(bucket=block % buckets, block=block, **about, rows=rows[again].astype(np.uint32).tobytes(), grams=EMPTY)


def _deal_texts(n: int, buckets: int):
    """Pack the sets of a partition's documents in blocks; of equal sets in a partition, the first stands for all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen, docs, sets = TaskContext.get().partitionId() << 32, set(), [], []

        def full() -> Iterator[pa.RecordBatch]:
            sizes = np.array([len(s) for s in sets], np.int64)
            rows = np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)
            for row in _deal(block, np.array(docs), sizes, rows, np.concatenate(sets), buckets):
                yield pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("bucket", pa.int32()), ("block", pa.int64())] + [(c, pa.binary()) for c in ("docs", "sizes", "rows", "grams")])
        held = 0
        for batch in words.slices(batches):
            for doc, grams in zip(batch.column(0).to_pylist(), ngram_sets(*words.text_bytes(batch.column(1)), n)):
                if not len(grams) or (mark := _fingerprint(grams)) in seen:
                    continue
                seen.add(mark)
                docs.append(doc)
                sets.append(grams)
                held += len(grams)
            if held >= BLOCK_NGRAMS:
                yield from full()
                block, docs, sets, held = block + 1, [], [], 0
        if docs:
            yield from full()

    return run


def _deal_again(buckets: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples(index=False):
                rows, grams = np.frombuffer(r.rows, np.uint32), np.frombuffer(r.grams, np.uint64)
                yield pd.DataFrame(list(_deal(r.block, np.frombuffer(r.docs, np.int64), np.frombuffer(r.sizes, np.int64), rows, grams, buckets)))

    return run


def _shared(frame: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket, the n-grams that two or more documents hold, with their number of documents in ``sizes``."""
    heads = frame[frame.docs.str.len() > 0]
    body = frame[frame.docs.str.len() == 0]
    grams, rows = np.frombuffer(EMPTY.join(body.grams), np.uint64), np.frombuffer(EMPTY.join(body.rows), np.uint32)
    order = np.argsort(grams)
    ranked = grams[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, np.int64)
    held = np.where(rows >= REPEATED, rows ^ REPEATED, 1).astype(np.int64)
    count = np.zeros(len(grams), np.int64)
    if len(grams):
        count[order] = np.repeat(np.add.reduceat(held[order], first), np.diff(np.r_[first, len(ranked)]))
    out, low = list(heads[["block", "docs", "sizes", "rows", "grams"]].itertuples(index=False, name=None)), 0
    for block, length in zip(body.block, body.grams.str.len() // 8):
        part = slice(low, low + length)
        keep = count[part] > 1
        if keep.any():
            out.append((block, EMPTY, count[part][keep].tobytes(), rows[part][keep].tobytes(), grams[part][keep].tobytes()))
        low += length
    return pd.DataFrame(out, columns=["block", "docs", "sizes", "rows", "grams"])


def _gather(frame: pd.DataFrame, percent: int) -> tuple[np.ndarray, ...]:
    """Put a block together again, without the documents that keep too few n-grams to be linked."""
    head = frame[frame.docs.str.len() > 0].iloc[0]
    docs, sizes = np.frombuffer(head.docs, np.int64), np.frombuffer(head.sizes, np.int64)
    body = frame[frame.docs.str.len() == 0]
    rows, grams = np.frombuffer(EMPTY.join(body.rows), np.uint32), np.frombuffer(EMPTY.join(body.grams), np.uint64)
    count = np.frombuffer(EMPTY.join(body.sizes), np.int64)
    single = rows < REPEATED
    order = np.flatnonzero(~single)[np.argsort(grams[~single])]
    times = (rows[order] ^ REPEATED).astype(np.int64)
    rows = np.r_[rows[single], np.frombuffer(head.rows, np.uint32)]
    grams, count = (np.r_[a[single], np.repeat(a[order], times)] for a in (grams, count))
    stays = 100 * np.bincount(rows, minlength=len(docs)) >= percent * sizes
    keep = stays[rows]
    number = np.cumsum(stays) - 1
    return docs[stays], sizes[stays], number[rows[keep]].astype(np.uint32), grams[keep], count[keep]


def _survivors(percent: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        docs, sizes, rows, grams, _ = _gather(frame, percent)
        packed = [(frame.block.iloc[0], docs.tobytes(), sizes.tobytes(), rows.tobytes(), grams.tobytes())] if len(docs) else []
        return pd.DataFrame(packed, columns=["block", "docs", "sizes", "rows", "grams"])

    return run


def _rarest(percent: int):
    """Per document: its shared n-grams, and the rarest of them, one of which any linked document holds among its own."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        docs, sizes, rows, grams, count = _gather(frame, percent)
        order = np.lexsort((grams, count, rows))
        rows, grams = rows[order], grams[order]
        cuts = np.searchsorted(rows, np.arange(len(docs) + 1))
        out = []
        for i, (doc, size) in enumerate(zip(docs.tolist(), sizes.tolist())):
            own = grams[cuts[i] : cuts[i + 1]]
            free = size - -(-percent * size // 100) + 1 - (size - len(own))
            out.append((doc, size, own.tobytes(), own[:free].view(np.int64)))
        return pd.DataFrame(out, columns=["doc_id", "size", "grams", "rarest"])

    return run


class Incidence:
    """Documents by n-grams, of which rows can be multiplied with an indexed set of rows."""

    def __init__(self, sizes: np.ndarray, sets: list[np.ndarray]):
        self.sizes, self.lengths = sizes, np.array([len(s) for s in sets], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.columns = np.unique(np.concatenate(sets), return_inverse=True)[1] if len(sets) else np.zeros(0, int)

    def _cells(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.columns[words.ranges(self.starts[rows], self.lengths[rows])], np.repeat(np.arange(len(rows)), self.lengths[rows])

    def index(self, members: np.ndarray) -> None:
        """Note for each n-gram which of ``members`` hold it."""
        cells, holder = self._cells(members)
        order = np.argsort(cells, kind="stable")
        self.members, self.holder = members, holder[order]
        self.begin = np.searchsorted(cells[order], np.arange(self.columns.max(initial=0) + 2))

    def linked(self, rows: np.ndarray, percent: int) -> np.ndarray:
        """Which of the indexed members each of ``rows`` is linked with, as a matrix."""
        own, who = self._cells(rows)
        fan = self.begin[own + 1] - self.begin[own]
        width = len(self.members)
        overlap = np.zeros(len(rows) * width, np.int64)
        steps = np.searchsorted(np.cumsum(fan), np.arange(PRODUCT_CELLS, fan.sum() + PRODUCT_CELLS, PRODUCT_CELLS)) + 1
        low = 0
        for high in steps:
            cell = np.repeat(who[low:high], fan[low:high]) * width + self.holder[words.ranges(self.begin[own[low:high]], fan[low:high])]
            overlap += np.bincount(cell, minlength=len(overlap))
            low = high
        both = self.sizes[rows][:, None] + self.sizes[self.members][None, :]
        return (100 + percent) * overlap.reshape(len(rows), width) >= percent * both


def link_components(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Number the components that links make of some documents.

    Rows whose component is known are multiplied with the rows not yet reached,
    a slice at a time; each reached row is searched from in turn. The rows not
    yet reached shrink quickly where many documents are alike, so a large group
    of near copies costs about one product and not one for every pair.
    """
    matrix = Incidence(sizes, sets)
    label = np.full(len(sets), -1)
    left, indexed = np.arange(len(sets)), 0
    todo: list[int] = []
    while len(left) or todo:
        if not todo:
            label[left[0]] = left[0]
            todo, left = [left[0]], left[1:]
        if not len(left):
            break
        if not indexed or len(left) * 2 < indexed:
            indexed = len(left)
            matrix.index(left)
        members = matrix.members
        take = max(1, PRODUCT_CELLS // len(members))
        batch, todo = np.array(todo[:take]), todo[take:]
        linked = matrix.linked(batch, percent)
        linked[:, label[members] >= 0] = False
        for i in np.flatnonzero(linked.any(axis=1)):
            new = members[linked[i] & (label[members] < 0)]
            label[new] = label[batch[i]]
            todo.extend(new.tolist())
        left = left[label[left] < 0]
    return label


def _link(percent: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc_id", ignore_index=True)
        label = link_components(frame["size"].to_numpy(), [np.frombuffer(g, np.uint64) for g in frame.grams], percent)
        return pd.DataFrame({"a": frame.doc_id.to_numpy()[label], "b": frame.doc_id})

    return run


def _link_groups(percent: int):
    """Pairs of groups that a link joins, between the documents asked for and those of one part of their block."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        matrix = Incidence(frame["size"].to_numpy(), [np.frombuffer(g, np.uint64) for g in frame.grams])
        group, asked = frame.group.to_numpy(), np.flatnonzero(frame.asked)
        matrix.index(np.flatnonzero(~frame.asked))
        found, take = [np.zeros((0, 2), np.int64)], max(1, PRODUCT_CELLS // max(1, len(matrix.members)))
        for low in range(0, len(asked), take):
            rows = asked[low : low + take]
            i, j = np.nonzero(matrix.linked(rows, percent) & (group[rows][:, None] != group[matrix.members][None, :]))
            found.append(np.unique(np.c_[group[rows[i]], group[matrix.members[j]]], axis=0))
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    return run


def _search_parts(asked: DataFrame, members: DataFrame, sets: DataFrame, percent: int, part_ngrams: int) -> DataFrame:
    """Links between the groups of ``asked`` documents and all groups of their blocks.

    Both sides are cut: each part of a block meets each slice of the documents
    asked for in a group of its own.
    """
    slices = asked.groupBy("block").agg(F.ceil(F.sum("held") / part_ngrams).alias("slices"))
    number = F.pmod(F.xxhash64("doc_id", F.lit(1)), "slices").alias("slice")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    place = ["doc_id", "group", "block"]
    one = asked.join(slices, "block").select(*place, every("parts").alias("part"), number, F.lit(True).alias("asked"))
    other = members.join(slices, "block").select(*place, "part", every("slices").alias("slice"), F.lit(False).alias("asked"))
    tiles = one.union(other).join(sets.select("doc_id", "size", "grams"), "doc_id")
    return tiles.groupBy("block", "part", "slice").applyInPandas(_link_groups(percent), "a long, b long")


def block_links(sets: DataFrame, blocks: DataFrame, percent: int, part_ngrams: int = PART_NGRAMS) -> DataFrame:
    """Edges (a, b) that connect the documents of each block as their links do.

    ``sets`` has doc_id, size and grams, ``blocks`` doc_id and block. A block
    with more than ``part_ngrams`` n-grams is cut into parts, so no task holds
    more than a part and a slice of the documents searched for in it.
    """
    held = blocks.join(sets.select("doc_id", (F.length("grams") / 8).alias("held")), "doc_id")
    parts = held.groupBy("block").agg(F.ceil(F.sum("held") / part_ngrams).alias("parts"))
    placed = held.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    placed = stored(placed, "blocks")
    members = sets.select("doc_id", "size", "grams").join(placed.select("doc_id", "block", "part"), "doc_id")
    links = stored(members.groupBy("block", "part").applyInPandas(_link(percent), "a long, b long"), "links")
    large = placed.where("parts > 1")
    if large.isEmpty():
        return links

    grouped = large.join(links.select(F.col("b").alias("doc_id"), F.col("a").alias("group")), "doc_id")
    by_chance = Window.partitionBy("block").orderBy(F.xxhash64("doc_id", F.lit(2)), "doc_id")
    probes = grouped.withColumn("nth", F.row_number().over(by_chance)).where(F.col("nth") <= PROBES).drop("nth")
    joined = stored(_search_parts(probes, grouped, sets, percent, part_ngrams), "links")

    merged = components(joined).select(F.col("node").alias("group"), "component")
    grouped = grouped.join(merged, "group", "left").withColumn("group", F.coalesce("component", "group")).drop("component")
    grouped = stored(grouped, "groups")
    largest = grouped.groupBy("block", "group").count().groupBy("block").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    outside = grouped.join(largest, "block").where("group <> largest").drop("largest")
    return links.union(joined).union(_search_parts(outside, grouped, sets, percent, part_ngrams))


def ngram_components(docs: DataFrame, n: int = 5, percent: int = 75, part_ngrams: int = PART_NGRAMS) -> DataFrame:
    """Group documents whose sets of word n-grams are alike.

    ``docs`` has doc_id (unique) and text; other columns are ignored. Two
    documents link when their common n-grams are at least ``percent`` percent
    of all n-grams of the two. Returns doc_id, n_shingles (the set's size) and
    component_id, the smallest doc_id that links lead to. A null or empty text
    has no n-grams and links with nothing; equal texts always share a
    component; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    about = stored(docs.mapInArrow(_describe(n), "doc_id long, n_shingles long, print_a long, print_b long"), "ngrams")
    total = about.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(1, math.ceil(total / BUCKET_NGRAMS))

    dealt = docs.mapInArrow(_deal_texts(n, buckets), DEALT)
    first = dealt.groupBy("bucket").applyInPandas(_shared, PACKED).groupBy("block").applyInPandas(_survivors(percent), PACKED)
    again = stored(first, "survivors").mapInPandas(_deal_again(buckets), DEALT)
    second = again.groupBy("bucket").applyInPandas(_shared, PACKED).groupBy("block")
    sets = stored(second.applyInPandas(_rarest(percent), "doc_id long, size long, grams binary, rarest array<long>"), "sets")

    holds = sets.select("doc_id", F.explode("rarest").alias("gram"))
    leaders = holds.groupBy("gram").agg(F.min("doc_id").alias("leader"), F.count("*").alias("held")).where("held > 1")
    near = holds.join(leaders, "gram").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = block_links(sets, components(near).toDF("doc_id", "block"), percent, part_ngrams)

    alike = ["n_shingles", "print_a", "print_b"]
    same = about.where("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("copies"))
    copies = about.join(same.where("copies > 1"), alike).select(F.col("copy_of").alias("a"), F.col("doc_id").alias("b"))
    found = components(links.union(copies))
    return about.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Component of near duplicates for every document: five-word n-grams, three quarters alike."""
    return ngram_components(read_input(spark, tables_dir, "documents"))
