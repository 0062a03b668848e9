"""Lakehouses that a later session opens from their root folder alone."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tests.oracle import diff, duckdb_over, spark_rows, sql_rows
from tidepool.plans import lasting

OTHER_APPLICATION = """
import sys
from pyspark.sql import SparkSession
from tidepool.plans import lasting
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
lasting.store_and_attach(spark, sys.argv[1], sys.argv[2])
"""


def test_reopening_equals_sql(spark, small_tables):
    got = spark_rows(lasting.reopen_lakehouse(spark, small_tables))
    assert diff(got, sql_rows(duckdb_over(small_tables), lasting.ORDERS_WITH_SEGMENT_SQL)) is None
