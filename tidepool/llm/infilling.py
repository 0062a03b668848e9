"""Documents rearranged so that a model learns to fill in a missing middle.

A document is cut at two of its line ends. Which ends is drawn from its id, and
where they lie is looked up in a compressed set of the text's line ends, so one
lookup finds a cut in a text of any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.sources.tables import read_input

MARKS = ("<P>", "<S>", "<M>")
ARRAY_VALUES = 4096
CONTAINER_BITS = 16
OUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class BoundarySet:
    """A sorted set of positions in containers of 65,536 places each.

    A container holds its values as an array, as a bitmap when they are many, or
    as runs of neighbours when that is smallest. The number of values in all
    containers before each one leads ``select`` to the one to look in.
    """

    def __init__(self, positions: np.ndarray):
        high = positions >> CONTAINER_BITS
        self.keys, first = np.unique(high, return_index=True)
        self.before = np.append(first, len(positions))
        low = (positions & ((1 << CONTAINER_BITS) - 1)).astype(np.int64)
        self.containers = [self._container(low[a:b]) for a, b in zip(self.before[:-1], self.before[1:])]

    def __len__(self) -> int:
        return int(self.before[-1])

    @staticmethod
    def _container(values: np.ndarray) -> tuple:
        starts = np.flatnonzero(np.concatenate([[True], np.diff(values) != 1]))
        if 2 * len(starts) < min(len(values), ARRAY_VALUES):
            return "runs", values[starts].astype(np.uint16), starts
        if len(values) <= ARRAY_VALUES:
            return "array", values.astype(np.uint16)
        bits = np.zeros(1 << CONTAINER_BITS, bool)
        bits[values] = True
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        return "bitmap", words, np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def select(self, nth: int) -> int:
        """The position that ``nth`` others lie before."""
        at = int(np.searchsorted(self.before, nth, "right")) - 1
        kind, *parts = self.containers[at]
        nth -= int(self.before[at])
        if kind == "array":
            low = int(parts[0][nth])
        elif kind == "runs":
            values, starts = parts
            run = int(np.searchsorted(starts, nth, "right")) - 1
            low = int(values[run]) + nth - int(starts[run])
        else:
            words, before = parts
            word = int(np.searchsorted(before, nth, "right")) - 1
            bits = np.unpackbits(words[word : word + 1].view(np.uint8), bitorder="little")
            low = 64 * word + int(np.flatnonzero(bits)[nth - int(before[word])])
        return (int(self.keys[at]) << CONTAINER_BITS) + low


def line_ends(text: str) -> BoundarySet:
    """0 and the place behind every line, in characters; a last line need not end in a line feed."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(codes == 10) + 1
    if len(codes) and codes[-1] != 10:
        ends = np.append(ends, len(codes))
    return BoundarySet(np.concatenate([[0], ends]).astype(np.int64))


def _check_marks(marks: tuple[str, str, str]) -> None:
    """Refuse marks that could seem to stand where one meets the text beside it."""
    if len(set(marks)) < 3 or not all(marks) or any(mark[0] in other[1:] for mark in marks for other in marks):
        raise ValueError(f"marks must differ, and the first character of one may stand nowhere else in {marks}")


def fill_in_middle(
    docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """Rearrange documents into prefix, suffix and middle, each behind its mark.

    ``docs`` has doc_id and text; other columns are ignored. ``share`` percent of
    the documents are rearranged, and of those ``suffix_first`` percent begin with
    the suffix (form spm), the others with the prefix (psm). Empty and null texts,
    and texts that hold a mark, stay as they are (plain), with null lengths. All
    draws come from ``seed`` and the id, so reruns agree and equal rows give equal
    results; a null id draws as an empty one. Returns doc_id, n (its lines), form,
    prefix_chars, middle_chars and output, one row for each row of ``docs``.
    """
    _check_marks(marks)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *(draw(i).alias(f"draw_{i}") for i in range(4)),
    )
    prefix_mark, suffix_mark, middle_mark = marks

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, one, other, plain, order in zip(*(column.to_pylist() for column in batch.columns)):
                ends = line_ends(text)
                n = len(ends) - 1
                if not text or any(mark in text for mark in marks) or plain % 100 >= share:
                    rows.append((doc_id, n, "plain", None, None, text))
                    continue
                low, high = (ends.select(cut) for cut in sorted((one % (n + 1), other % (n + 1))))
                prefix, middle, suffix = prefix_mark + text[:low], middle_mark + text[low:high], suffix_mark + text[high:]
                form = "spm" if order % 100 < suffix_first else "psm"
                parts = suffix + prefix if form == "spm" else prefix + suffix
                rows.append((doc_id, n, form, low, high - low, parts + middle))
            if rows:
                types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in OUT.split(", ")])

    return rows.mapInArrow(rearrange, OUT)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    part = lambda i: F.get(parts, F.lit(i))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )


def infilling_documents(spark, tables_dir: str) -> DataFrame:
    """Every document rearranged, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_input(spark, tables_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
