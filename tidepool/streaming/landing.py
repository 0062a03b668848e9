"""Structured Streaming over landing folders.

Each shortcut folder is read as a file stream with a fixed schema (the
record columns in the files plus the folder's partition keys), so no batch
ever infers a schema, and its rows carry the same lineage as batch bronze
scans. The per-folder streams are unioned into one query.

Sinks are idempotent by batch: a micro-batch is written as its own
``batch_id`` partition with dynamic partition overwrite, or merged by key
into a state table, so a batch replayed after a restart from the checkpoint
leaves the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.catalog import Lakehouse
from tidepool.functions.records import STATE_COLUMNS, wall_clock_micros
from tidepool.operators.changes import valid_records
from tidepool.operators.landing import Target, file_schema, with_lineage
from tidepool.operators.merge import StateTable

# Files keep their landing time; any age is accepted so a restarted stream
# never skips a file that landed while it was stopped.
STREAM_OPTIONS = {"maxFileAge": "36500d"}


def folder_stream(spark: SparkSession, target: Target, options: dict | None = None) -> DataFrame:
    """A file stream over one shortcut folder, in bronze layout."""
    reader = spark.readStream.format(target.fmt).schema(file_schema(target))
    opts = dict(STREAM_OPTIONS, **(options or {}))
    if not target.partition_keys:
        opts["recursiveFileLookup"] = "true"
    stream = reader.options(**opts).load(target.location)
    return with_lineage(stream, target)


def landing_stream(spark: SparkSession, targets: Sequence[Target], options: dict | None = None) -> DataFrame:
    """The union of the folders' file streams."""
    streams = [folder_stream(spark, t, options) for t in targets]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def append_by_batch(lh: Lakehouse, table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink appending each micro-batch as partition ``batch_id``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        lh.create_table(rows, table, partition_by=["batch_id"])
        lh.write_table(rows, table, mode="overwrite", replace_partitions=True)

    return write


def merge_by_key(state: StateTable) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink merging each micro-batch's valid changes into ``state``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        state.merge(valid_records(batch).select(*STATE_COLUMNS))

    return write


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Process every file available now, then stop; the checkpoint carries progress to the next run."""
    writer = (
        stream.writeStream.foreachBatch(sink)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# Epoch-microsecond conversions between wall-clock event times (TIMESTAMP_NTZ)
# and instants (TIMESTAMP). Both are exact and ignore the session time zone,
# so hour windows fall on the wall-clock hours of the records. The day number
# and the time-of-day fields of a TIMESTAMP_NTZ never involve a zone.
NTZ_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def ntz_to_instant(col: str) -> F.Column:
    return F.timestamp_micros(wall_clock_micros(col))


def instant_to_ntz(col: str) -> F.Column:
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({col}), {NTZ_EPOCH})")


def hourly_counts(stream: DataFrame, watermark: str = "6 hours") -> DataFrame:
    """Changes per hour of event time; records older than the watermark are dropped.

    A watermark needs an instant, so the wall-clock ``event_ts`` is read as
    UTC for the aggregation and the window bounds are turned back into
    wall-clock times.
    """
    return (
        stream.where(F.col("event_ts").isNotNull())
        .withColumn("event_instant", ntz_to_instant("event_ts"))
        .withWatermark("event_instant", watermark)
        .groupBy(F.window("event_instant", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_changes"))
        .select(
            instant_to_ntz("window.start").alias("window_start"),
            instant_to_ntz("window.end").alias("window_end"),
            "n_changes",
        )
    )


def latest_window_counts(updates: DataFrame) -> DataFrame:
    """Final counts from a table of per-batch window updates: each window's latest row.

    Run in update mode, the hourly aggregation emits every window a batch
    changed, with its running count; the row of the highest ``batch_id`` is
    the window's count once all files are read.
    """
    return updates.groupBy("window_start", "window_end").agg(
        F.max_by("n_changes", "batch_id").alias("n_changes")
    )
