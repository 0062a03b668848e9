"""Streams whose findings later records may still correct.

A record can arrive weeks late, so no watermark may drop it and no time-out may
close its state. What a stream has to remember is therefore kept in lakehouse
tables and not in the state store; a batch reads only the days that it touches.
Each batch writes its own partitions, so one that is run again after a stop
leaves the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.catalog import Lakehouse
from tidepool.functions.records import wall_clock_micros
from tidepool.operators.changes import valid_records
from tidepool.operators.timelines import DAY, HOUR, daily_activity, first_within
from tidepool.sources.tables import table_path
from tidepool.streaming.landing import STREAM_OPTIONS, append_by_batch


def input_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An input table, one file or a folder of them, as a stream; at most a thousand files make a batch."""
    path = table_path(tables_dir, name)
    # Looking for folders of partitions would fail on a table that is one file.
    options = dict(STREAM_OPTIONS, maxFilesPerTrigger=1000, recursiveFileLookup=True)
    return spark.readStream.schema(spark.read.parquet(path).schema).options(**options).parquet(path)


def add_activity(lh: Lakehouse, table: str) -> Callable[[DataFrame, int], None]:
    """A sink that adds sketches of each batch's active entities to ``table``."""
    append = append_by_batch(lh, table)
    return lambda batch, batch_id: append(daily_activity(batch), batch_id)


def find_recreated(lh: Lakehouse, seen: str, found: str) -> Callable[[DataFrame, int], None]:
    """A sink that finds entities created again within an hour of their deletion.

    Table ``seen`` keeps all creations and deletions by day. A batch looks again
    at the hours next to its own records, whenever those happened, and adds what
    it finds to ``found``; :func:`recreated` reads the result from there.
    """
    append = append_by_batch(lh, found)

    def write(batch: DataFrame, batch_id: int) -> None:
        moves = valid_records(batch).where("op IN ('I', 'D')").select("entity_key", "op", "event_ts").distinct()
        moves = moves.withColumns({"day": F.to_date("event_ts"), "batch_id": F.lit(batch_id).cast("long")})
        lh.create_table(moves, seen, partition_by=["day", "batch_id"])
        lh.write_table(moves.hint("rebalance", "day"), seen, mode="overwrite", replace_partitions=True)

        # A list of days is as long as the calendar, however many records there are.
        known = batch.sparkSession.table(lh.qualify(seen))
        days = [r.day for r in known.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        days = sorted({day + dt.timedelta(n) for day in days for n in (-1, 0, 1)})
        hour = F.floor(wall_clock_micros("event_ts") / F.lit(HOUR))
        near = F.explode(F.array(hour - 1, hour, hour + 1)).alias("hour")
        touched = known.where(F.col("batch_id") == batch_id).select("entity_key", near).distinct()
        again = known.where(F.col("day").isin(days)).withColumn("hour", hour).join(touched, ["entity_key", "hour"], "left_semi")
        sides = [again.where(F.col("op") == op).select("entity_key", "event_ts").distinct() for op in "DI"]
        pairs = first_within(*sides, "entity_key", "event_ts", HOUR).where("next IS NOT NULL")
        append(pairs.select("entity_key", F.col("event_ts").alias("deleted_ts"), F.col("next").alias("recreated_ts")), batch_id)

    return write


def recreated(found: DataFrame) -> DataFrame:
    """Each deletion with the first creation found to follow it within an hour."""
    return found.groupBy("entity_key", "deleted_ts").agg(F.min("recreated_ts").alias("recreated_ts"))


def unfollowed_clicks(clicks: DataFrame, purchases: DataFrame, now: Column, span: int = DAY) -> DataFrame:
    """Clicks that no purchase of the same user followed within ``span`` microseconds, once that time is over at ``now``."""
    over = wall_clock_micros("ts") + F.lit(span) < now
    placed = clicks.where("user_id IS NOT NULL AND ts IS NOT NULL").where(over)
    return first_within(placed, purchases, "user_id", "ts", span).where("next IS NULL").select("event_id", "user_id", "ts")
