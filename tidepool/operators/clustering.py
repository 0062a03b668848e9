"""Storing a table so that lookups by either of two columns read few of its files.

Rows are first put in order of one column and cut into slabs, then each slab is
cut along the other column. A file so covers a small range of both, and Parquet's
own minima and maxima let Spark skip all files that cannot hold a value.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.catalog import Lakehouse

LEAST_FILES = 196
ROWS_PER_FILE = 2_000_000


def clustered(df: DataFrame, first: str, second: str, files: int) -> DataFrame:
    """Deal rows over ``files`` partitions, each with a small range of both columns.

    A value of ``first`` that fills more than a slab is continued in the next
    one, so no value is too frequent. Spark samples the rows to find the ranges.
    """
    slabs = math.isqrt(files)
    place = F.floor(F.spark_partition_id() * F.lit(slabs) / F.lit(files))
    ordered = df.repartitionByRange(files, first, second).withColumn("_slab", place)
    return ordered.repartitionByRange(files, "_slab", second).drop("_slab")


def write_clustered(lh: Lakehouse, df: DataFrame, name: str, first: str, second: str) -> DataFrame:
    """Store ``df`` as table ``name``, one file for each partition of :func:`clustered`, and return its scan.

    The number of files grows with the rows.
    """
    files = max(LEAST_FILES, math.ceil(df.count() / ROWS_PER_FILE))
    lh.write_table(clustered(df, first, second, files), name)
    return lh.read_table(name)
