"""Packing documents into training sequences of a fixed length.

How many pieces there are of each length decides how well they pack, so the
problem is solved on that histogram, whose size depends on the sequence length
alone. A configuration is a multiset of lengths that fits one sequence. The
linear program that covers the histogram with the fewest configurations is
solved by multiplicative weights; each step prices lengths by what is still
uncovered and finds the dearest configuration with a knapsack program. Whole
copies of configurations are taken, the rest is solved again, and the last few
pieces go where they fit best.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.encoding import definition, encoder
from tidepool.llm.graph import stored
from tidepool.sources.tables import read_input

LAST_PIECES = 4_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, cell int, nth long"


def cut_lengths(total: int, size: int) -> list[int]:
    """Lengths of a document's pieces: full ones after a first that may be shorter."""
    first = total % size or min(total, size)
    return [first] + [size] * ((total - first) // size)


def _pieces(tokenizer: str, cut: str, end_id: int, size: int):
    """Per piece: its place in the document, its checksum, and its number among this task's pieces of that length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, cell, seen = encoder(tokenizer, cut).encode, TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "cell", "nth"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, start = encode(text.as_py()) + end, 0
                for number, length in enumerate(cut_lengths(len(ids) // 4, size)):
                    rows.append((doc, number, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), cell, seen[length]))
                    seen[length] += 1
                    start += length
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def dearest(price: np.ndarray, counts: np.ndarray, size: int) -> dict[int, int]:
    """The configuration of greatest total price that fits ``size``, by a knapsack program."""
    lengths = np.flatnonzero(counts)
    worth, last = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        fits = lengths[: np.searchsorted(lengths, room, "right")]
        worth[room] = worth[room - 1]
        if len(fits):
            value = price[fits] + worth[room - fits]
            best = int(value.argmax())
            if value[best] > worth[room] + 1e-12:
                worth[room], last[room] = value[best], fits[best]
    chosen, room = Counter(), size
    while room > 0:
        if last[room]:
            chosen[int(last[room])] += 1
            room -= int(last[room])
        else:
            room -= 1
    return {length: min(n, int(counts[length])) for length, n in chosen.items()}


def cover(counts: np.ndarray, size: int, steps: int = 200, rate: float = 0.5) -> list[tuple[dict[int, int], float]]:
    """Fractional numbers of configurations that cover ``counts``, by multiplicative weights."""
    price = (np.arange(size + 1) / size) ** 1.3  # long pieces first, or short ones run out that could fill up
    covered, used = np.zeros(size + 1), {}
    some = counts > 0
    for _ in range(steps):
        chosen = dearest(np.where(some, price / price[some].max(), 0), counts, size)
        take = min(counts[length] / n for length, n in chosen.items())
        key = tuple(sorted(chosen.items()))
        used[key] = used.get(key, 0.0) + take
        for length, n in chosen.items():
            share = take * n / counts[length]
            covered[length] += share
            price[length] *= np.exp(-rate * share)
    scale = max(covered[some].mean(), 1.0)
    return sorted(((dict(k), x / scale) for k, x in used.items()), key=lambda kx: (-kx[1], sorted(kx[0].items())))


def best_fit(counts: np.ndarray, size: int) -> list[tuple[dict[int, int], int]]:
    """Place pieces longest first, each where it leaves the least room.

    Sequences filled alike are held as one with their number, so the work
    depends on the lengths there are and hardly on how many pieces.
    """
    rooms: list[list[tuple[dict[int, int], int]]] = [[] for _ in range(size + 1)]
    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            room = next((r for r in range(length, size + 1) if rooms[r]), size)
            if rooms[room]:
                chosen, times = rooms[room].pop()
            else:
                chosen, times = {}, -(-left // (size // length))
            used = min(times, left)
            if used < times and chosen:
                rooms[room].append((chosen, times - used))
            rooms[room - length].append((chosen | {length: chosen.get(length, 0) + 1}, used))
            left -= used
    return [alike for room in rooms for alike in room]


def configurations(counts: np.ndarray, size: int) -> list[tuple[dict[int, int], int]]:
    """Whole numbers of configurations that hold exactly ``counts`` pieces of each length.

    Of the fractional solution, whole copies of configurations that leave next
    to no room are taken. What rounding leaves is solved again while it is many
    pieces and that still places much, then put where it fits best.
    """
    left, plan = counts.astype(np.int64).copy(), []
    if left[size]:
        plan.append(({size: 1}, int(left[size])))
        left[size] = 0
    solved = False
    while (before := int(left.sum())) > (LAST_PIECES if solved else 0):
        solved = True
        for chosen, amount in cover(left, size):
            times = min([int(amount), *(int(left[length]) // n for length, n in chosen.items())])
            if times > 0 and sum(length * n for length, n in chosen.items()) >= size - size // 500:
                plan.append((chosen, times))
                for length, n in chosen.items():
                    left[length] -= n * times
        if left.sum() > 0.8 * before:
            break
    return plan + best_fit(left, size)


def _places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Per length and configuration: first piece number, pieces in each sequence, first sequence, offset there."""
    rows, taken, sequence = [], Counter(), 0
    for chosen, times in plan:
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, taken[length], n, sequence, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(places: np.ndarray):
    starts = {int(n): places[places[:, 0] == n] for n in np.unique(places[:, 0])}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
            length, nth = frame["length"].to_numpy(), frame["nth"].to_numpy()
            for n in np.unique(length):
                at = np.flatnonzero(length == n)
                own = starts[int(n)]
                place = own[np.searchsorted(own[:, 1], nth[at], "right") - 1]
                sequence[at] = place[:, 3] + (nth[at] - place[:, 1]) // place[:, 2]
                offset[at] = place[:, 4] + (nth[at] - place[:, 1]) % place[:, 2] * n
            yield frame.drop(columns="nth").assign(sequence_id=sequence, offset=offset)

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, cut: str = "nowhere", end_id: int = 2, size: int = 1024) -> DataFrame:
    """Pack all documents into as few sequences of ``size`` tokens as the method finds.

    ``docs`` has doc_id and text; other columns are ignored. A document is its
    ids and ``end_id``; a null or empty text is the end id alone. Only
    documents longer than a sequence are cut. Returns per piece: doc_id, piece,
    start, length, ids_crc32, sequence_id and offset. Rows that repeat a doc_id
    are packed each on their own. An empty table gives no sequences.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(docs.mapInArrow(_pieces(definition(tokenizer_path), cut, end_id, size), PIECES), "pieces")
    cells = pieces.groupBy("length", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("length", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    numbered = pieces.join(cells, ["length", "cell"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("nth")
    )
    placed = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInPandas(_place(_places(configurations(counts, size))), placed)


def packed_sequences(spark, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens of the byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_input(spark, tables_dir, "documents"), path, "before spaces")
