"""Mixing sources of documents to target weights by systematic sampling.

Every document of a source expects the same number of copies: the source's
target over its size. The expectations are summed along the source from one
random offset, and a document is emitted each time the sum crosses a whole
number. Few very long documents could carry a source far from its target, so
they come first, longest before shorter, and what each one takes too much or too
little is shared by all that follow. The others are summed in order of length,
so each stretch of lengths is taken in proportion.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.graph import stored
from tidepool.sources.tables import read_input

WORD = r"[^\x20\x09-\x0D]+"
CELL_ROWS = 200_000
#: Documents that hold more than this share of their source's target are dealt one by one.
LONG = 0.001


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Share the size of all sources by weight, none above ``most`` times its own.

    ``sizes`` has source, source_size and weight; the result adds target. A source's target is its
    weight times one common level, or its limit if that is less. In order of
    limit over weight, the level that each source would see if all before it
    were at their limits rises up to the right one and falls after it.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward, whole = order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    free = F.sum("source_size").over(whole) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    levels = sizes.withColumn("level", free / F.sum("weight").over(onward))
    target = F.least(F.lit(most) * F.col("source_size"), F.col("weight") * F.max("level").over(whole))
    return levels.select("*", target.cast("double").alias("target"))


def document_size(text: Column) -> Column:
    """The number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _deal_long(most: float):
    """Deal the long documents of one source, each by what is then left of the target for the words left."""

    def deal(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        left, words, reach = float(frame.target[0]), int(frame.source_size[0]), float(frame.reach[0])
        copies, reached = [], []
        for size in frame["size"].tolist():
            crossed = math.floor(reach)
            reach += min(max(left / words, 0.0), most)
            copies.append(min(math.floor(reach) - crossed, math.floor(most)))
            reached.append(reach)
            left, words = left - copies[-1] * size, words - size
        return frame.assign(copies=copies, reach=reached)

    return deal


def copies_by_source(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = 3.0, seed: int = 7) -> DataFrame:
    """How many times a mix takes each document.

    ``docs`` has doc_id (unique), text and source; other columns are ignored.
    Sources in order of code points, null last, get ``weights`` in turn. A
    source without words gets nothing, and no document is taken more than
    ``most`` times. A source misses its target by about the size of its shortest
    documents, or by a thousandth where it has many. The same documents always
    give the same mix. Returns doc_id, source, size, source_size, target, copies
    and taken; an empty table gives an empty result.
    """
    source, text = F.col("source").cast("string").alias("source"), F.col("text").cast("string")
    sized = stored(docs.select("doc_id", source, document_size(text).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((number - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("number", number).withColumn("weight", weight)
    targets = source_targets(sources, most).withColumn("cells", F.ceil(F.col("n") / CELL_ROWS))
    offset = F.pmod(F.xxhash64("number", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    targets = stored(targets.withColumn("reach", offset), "targets")

    same = F.col("d.source").eqNullSafe(F.col("t.source"))
    rows = sized.alias("d").join(targets.alias("t"), same).select("d.*", "number", "source_size", "target", "cells", "reach")
    is_long = F.col("size") > F.lit(LONG) * F.col("target")
    columns = ["number", "doc_id", "source", "size", "source_size", "target"]
    long = rows.where(is_long & (F.col("target") > 0)).select(*columns, "reach", F.lit(0).cast("long").alias("copies"))
    long = stored(long.groupBy("number").applyInPandas(_deal_long(most), long.schema), "long")

    # What the long documents leave for the others of their source.
    dealt = long.groupBy("number").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.sum("size").alias("words"), F.max("reach").alias("reached")
    )
    expected = F.try_divide(F.col("target") - F.coalesce("taken", F.lit(0)), F.col("source_size") - F.coalesce("words", F.lit(0)))
    expected = F.least(F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)), F.lit(most))
    others = targets.join(dealt, "number", "left").select("number", expected.alias("expected"), F.coalesce("reached", "reach").alias("reach"))

    short = rows.where(~is_long | (F.col("target") <= 0)).select(
        *columns,
        F.floor(4 * F.log2(F.col("size") + F.lit(1))).alias("band"),
        F.pmod(F.xxhash64("doc_id"), F.col("cells")).alias("cell"),
    )
    cell = ["number", "band", "cell"]
    counts = short.groupBy(*cell).agg(F.count("*").alias("n"))
    before = Window.partitionBy("number").orderBy("band", "cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*cell, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy(*cell).orderBy("size", "doc_id"))
    placed = short.join(counts, cell).select(*columns, place.alias("place")).join(others, "number")
    start = F.col("reach") - F.floor("reach")
    crossed = F.floor(F.col("place") * F.col("expected") + start) - F.floor((F.col("place") - 1) * F.col("expected") + start)
    placed = placed.withColumn("copies", F.least(crossed, F.lit(math.floor(most))).cast("long"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return placed.select(*columns[1:], "copies", taken).union(long.select(*columns[1:], "copies", taken))


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """What a mix of all sources takes of every document, with weights 1, 2 and 3 in turn."""
    return copies_by_source(read_input(spark, tables_dir, "documents"))
