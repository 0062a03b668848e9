"""Erasing the records of given keys from stored tables."""

import pytest

from tests.oracle import diff, duckdb_over, spark_rows, sql_rows
from tidepool.plans import records


def stored(lh):
    """Rows (id, key, part) over five partitions, one of them null and one with rows of key a alone."""
    rows = [(i, "abc "[i % 4].strip() or None, [0, 1, 2, None][i // 10]) for i in range(40)] + [(90, "a", 7), (91, "a", 7)]
    df = lh.spark.createDataFrame(rows, "id long, key string, part int")
    lh.write_table(df, "items", partition_by=["part"])
    return rows, lh.spark.createDataFrame([("a",), ("x",), (None,)], "key string")


def files_of(lh, name):
    return lh.spark.read.option("recursiveFileLookup", "true").parquet(*{f.rsplit("/part=", 1)[0] for f in lh.read_table(name).inputFiles()})


def test_erased_entities_equal_sql(spark, small_tables):
    got = spark_rows(records.erase_deleted_entities(spark, small_tables))
    assert diff(got, sql_rows(duckdb_over(small_tables), records.ERASE_DELETED_ENTITIES_SQL)) is None
