"""Operators over file listings of shortcut folders.

A listing table has one row per sighting of a file in a listing pass
(``file_id``, ``shortcut_id``, ``rel_path``, ``size_bytes``, ``modified_ts``,
``etag``, ``listed_ts``). A file's attributes are the same in every sighting,
so per-file values are taken with ``min``, which Spark aggregates partially on
the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.records import (
    RECORD_COLUMNS,
    is_hidden_path,
    partition_value,
    path_dir,
    unescape_path_value,
    wall_clock_micros,
)
from tidepool.operators.changes import dealt

# A directory path whose every segment has the form key=value.
PARTITION_DIR = r"^[^/=]+=[^/]*(/[^/=]+=[^/]*)*$"


def files_once(listing: DataFrame) -> DataFrame:
    """One row per file_id with its fixed attributes, first and last sighting and passes."""
    return listing.groupBy("file_id").agg(
        F.min("shortcut_id").alias("shortcut_id"),
        F.min("rel_path").alias("rel_path"),
        F.min("size_bytes").alias("size_bytes"),
        F.min("modified_ts").alias("modified_ts"),
        F.min("etag").alias("etag"),
        F.min("listed_ts").alias("first_listed_ts"),
        F.max("listed_ts").alias("last_listed_ts"),
        F.countDistinct("listed_ts").alias("n_passes"),
    )


def data_file_catalog(listing: DataFrame) -> DataFrame:
    """Every data file ever seen, once, leaving out hidden and temporary files."""
    return files_once(listing.where(~is_hidden_path("rel_path"))).select(
        "file_id", "shortcut_id", "rel_path", "size_bytes", "modified_ts", "etag",
        "first_listed_ts", "last_listed_ts", "n_passes",
    )


def partition_inventory(listing: DataFrame) -> DataFrame:
    """Partitions that partition recovery registers per shortcut folder, with files and bytes."""
    files = files_once(listing.where(~is_hidden_path("rel_path")))
    files = files.withColumn("partition_path", path_dir("rel_path")).where(
        F.col("partition_path").rlike(PARTITION_DIR)
    )
    return files.groupBy("shortcut_id", "partition_path").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").alias("total_bytes"),
    ).select(
        "shortcut_id",
        "partition_path",
        unescape_path_value(partition_value("partition_path", "region")).alias("region"),
        F.to_date(unescape_path_value(partition_value("partition_path", "load_date"))).alias("load_date"),
        "n_files",
        "total_bytes",
    )


def new_files_per_pass(listing: DataFrame) -> DataFrame:
    """Per listing pass and shortcut, the data files first seen in that pass."""
    files = files_once(listing.where(~is_hidden_path("rel_path")))
    return files.groupBy(F.col("first_listed_ts").alias("pass_ts"), "shortcut_id").agg(
        F.count(F.lit(1)).alias("n_new_files"),
        F.sum("size_bytes").alias("new_bytes"),
    )


def shortcut_storage_summary(listing: DataFrame) -> DataFrame:
    """Per shortcut folder: data files and bytes, hidden files, empty files, write times."""
    files = files_once(listing).withColumn("_hidden", is_hidden_path("rel_path"))
    data = ~F.col("_hidden")
    return files.groupBy("shortcut_id").agg(
        F.count(F.when(data, 1)).alias("n_data_files"),
        F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("data_bytes"),
        F.count(F.when(F.col("_hidden"), 1)).alias("n_hidden_files"),
        F.count(F.when(data & (F.col("size_bytes") == 0), 1)).alias("empty_data_files"),
        F.min(F.when(data, F.col("modified_ts"))).alias("first_modified_ts"),
        F.max(F.when(data, F.col("modified_ts"))).alias("last_modified_ts"),
    )


def late_arrivals(records: DataFrame, listing: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Per file: rows, rows whose change time is over a day before the file was first listed.

    The per-file first listing is tiny next to the records; the join is left
    to adaptive execution, which broadcasts it when its measured size allows
    and otherwise splits skewed files in a sort-merge join.
    """
    first_seen = listing.groupBy("file_id").agg(
        F.min("shortcut_id").alias("shortcut_id"),
        F.min("listed_ts").alias("first_listed_ts"),
    )
    rows = records.select("file_id", "event_ts").join(first_seen, "file_id", "left")
    late = F.col("event_ts") < F.col("first_listed_ts") - F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
    lateness_us = wall_clock_micros("first_listed_ts") - wall_clock_micros("event_ts")
    return rows.groupBy("file_id").agg(
        F.min("shortcut_id").alias("shortcut_id"),
        F.min("first_listed_ts").alias("first_listed_ts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(F.when(late, lateness_us)).alias("max_lateness_us"),
    )


def file_load_audit(records: DataFrame, listing: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per data file: rows, distinct rows, distinct keys and the range of change times.

    With ``tasks``, records are dealt to so many tasks first, which bounds their memory.
    """
    if tasks:
        records = dealt(records, ["file_id", *RECORD_COLUMNS], tasks)
    per_row = records.groupBy("file_id", *RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = per_row.groupBy("file_id").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.countDistinct("entity_key").alias("n_keys"),
        F.min("event_ts").alias("min_event_ts"),
        F.max("event_ts").alias("max_event_ts"),
    )
    files = listing.groupBy("file_id").agg(
        F.min("shortcut_id").alias("shortcut_id"),
        F.min("rel_path").alias("rel_path"),
        F.min("size_bytes").alias("size_bytes"),
    )
    return per_file.join(files, "file_id", "left").select(
        "file_id", "shortcut_id", "rel_path", "size_bytes", "n_rows", "n_distinct_rows",
        "n_keys", "min_event_ts", "max_event_ts",
    )
