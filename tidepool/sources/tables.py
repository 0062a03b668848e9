"""Reading the input tables a job works on.

Every job takes the folder that holds its input tables, one Parquet file or
folder per table named ``<table>.parquet``. Reads go through ``spark.read`` so
filters and column selections of the job reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """The location of input table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan input table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
