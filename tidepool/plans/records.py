"""Jobs over the change records of the landing zone.

Each job takes a Spark session and the folder holding the input tables, runs
one of the change-record operators as a Spark plan, stores what the job is
meant to keep as lakehouse tables, and returns a scan of its result table.
Stored tables get a run-unique name, so jobs sharing a session never collide.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.catalog import Lakehouse
from tidepool.functions.records import RECORD_COLUMNS, STATE_COLUMNS
from tidepool.operators import changes as ops
from tidepool.operators import listings
from tidepool.operators.erasure import erase_keys
from tidepool.operators.merge import BUCKET, StateTable
from tidepool.runtime import run_tag, storage_root
from tidepool.sources.tables import read_input

# The moment the point-in-time job reconstructs the state at.
STATE_AS_OF = dt.datetime(2026, 2, 15, 0, 0, 0)

# Reference SQL (DuckDB dialect) stating what each job returns, over the
# input tables registered as views under their own names.
_VALID = (
    "entity_key IS NOT NULL AND trim(entity_key) <> '' AND upper(trim(op)) IN ('I', 'U', 'D') "
    "AND event_ts IS NOT NULL AND seq IS NOT NULL"
)
_LATEST_ORDER = (
    "event_ts DESC, seq DESC, op DESC, region DESC NULLS LAST, amount DESC NULLS LAST, "
    "qty DESC NULLS LAST, note DESC NULLS LAST"
)

DEDUPE_CHANGE_RECORDS_SQL = """
SELECT DISTINCT entity_key, op, event_ts, seq, region, amount, qty, tags, attrs, note
FROM change_records
"""

QUARANTINE_INVALID_RECORDS_SQL = """
SELECT file_id, entity_key, op, event_ts, seq, reason FROM (
  SELECT *, CASE
    WHEN entity_key IS NULL OR trim(entity_key) = '' THEN 'missing_key'
    WHEN op IS NULL OR upper(trim(op)) NOT IN ('I', 'U', 'D') THEN 'bad_op'
    WHEN event_ts IS NULL THEN 'missing_event_ts'
    WHEN seq IS NULL THEN 'missing_seq' END AS reason
  FROM change_records)
WHERE reason IS NOT NULL
"""

CURRENT_STATE_SQL = f"""
WITH v AS (
  SELECT entity_key, upper(trim(op)) AS op, event_ts, seq, region, amount, qty, note
  FROM change_records WHERE {_VALID}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY entity_key ORDER BY {_LATEST_ORDER}) AS rn FROM v)
SELECT entity_key, op, event_ts, seq, region, amount, qty, note FROM r
WHERE rn = 1 AND op <> 'D'
"""

STATE_AS_OF_SQL = f"""
WITH v AS (
  SELECT entity_key, upper(trim(op)) AS op, event_ts, seq, region, amount, qty, note
  FROM change_records WHERE {_VALID} AND event_ts <= TIMESTAMP '2026-02-15 00:00:00'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY entity_key ORDER BY {_LATEST_ORDER}) AS rn FROM v)
SELECT entity_key, op, event_ts, seq, region, amount, qty, note FROM r
WHERE rn = 1 AND op <> 'D'
"""

_VALID_DISTINCT = f"""
  SELECT entity_key, upper(trim(op)) AS op, event_ts, seq, region, amount, qty, tags, attrs, note
  FROM (SELECT DISTINCT entity_key, op, event_ts, seq, region, amount, qty, tags, attrs, note
        FROM change_records WHERE {_VALID})
"""

ENTITY_HISTORY_SQL = f"""
WITH v AS ({_VALID_DISTINCT}),
o AS (
  SELECT *, lead(event_ts) OVER (
    PARTITION BY entity_key ORDER BY event_ts, seq, op, region NULLS FIRST, amount NULLS FIRST,
      qty NULLS FIRST, note NULLS FIRST) AS valid_to
  FROM v)
SELECT entity_key, event_ts AS valid_from, valid_to, seq, op, region, amount, qty,
       valid_to IS NULL AS is_current
FROM o WHERE op IN ('I', 'U')
"""

DAILY_REGION_TOTALS_SQL = f"""
WITH v AS ({_VALID_DISTINCT})
SELECT CAST(event_ts AS DATE) AS event_date,
       CASE WHEN trim(region) = '' THEN NULL ELSE lower(trim(region)) END AS region,
       count(*) AS n_changes, count(DISTINCT entity_key) AS n_entities,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS amount_total,
       count(*) FILTER (WHERE op = 'D') AS n_deletes
FROM v GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = """
WITH f AS (
  SELECT file_id, min(shortcut_id) AS shortcut_id, min(listed_ts) AS first_listed_ts
  FROM landed_files GROUP BY file_id),
r AS (
  SELECT c.file_id, f.shortcut_id, f.first_listed_ts, c.event_ts,
         c.event_ts < f.first_listed_ts - INTERVAL 24 HOUR AS late
  FROM change_records c LEFT JOIN f USING (file_id))
SELECT file_id, shortcut_id, first_listed_ts, count(*) AS n_rows,
       count(*) FILTER (WHERE late) AS n_late,
       max(epoch_us(first_listed_ts) - epoch_us(event_ts)) FILTER (WHERE late) AS max_lateness_us
FROM r GROUP BY file_id, shortcut_id, first_listed_ts
"""

FILE_LOAD_AUDIT_SQL = """
WITH f AS (
  SELECT file_id, min(shortcut_id) AS shortcut_id, min(rel_path) AS rel_path,
         min(size_bytes) AS size_bytes
  FROM landed_files GROUP BY file_id),
r AS (
  SELECT file_id, count(*) AS n_rows, count(DISTINCT entity_key) AS n_keys,
         min(event_ts) AS min_event_ts, max(event_ts) AS max_event_ts
  FROM change_records GROUP BY file_id),
d AS (
  SELECT file_id, count(*) AS n_distinct_rows
  FROM (SELECT DISTINCT * FROM change_records) GROUP BY file_id)
SELECT r.file_id, f.shortcut_id, f.rel_path, f.size_bytes, r.n_rows, d.n_distinct_rows,
       r.n_keys, r.min_event_ts, r.max_event_ts
FROM r JOIN d USING (file_id) LEFT JOIN f USING (file_id)
"""

TYPED_TABLE_ROUNDTRIP_SQL = """
SELECT file_id, entity_key, op, event_ts, seq, region, amount, qty, tags, attrs, note
FROM change_records
"""


ERASE_DELETED_ENTITIES_SQL = f"""
WITH v AS (SELECT entity_key, upper(trim(op)) AS op, event_ts, seq FROM change_records WHERE {_VALID}),
r AS (SELECT *, rank() OVER (PARTITION BY entity_key ORDER BY event_ts DESC, seq DESC) AS nth FROM v)
SELECT file_id, entity_key, op, event_ts, seq, region, amount, qty, tags, attrs, note
FROM change_records
WHERE entity_key IS NULL OR entity_key NOT IN (SELECT entity_key FROM r WHERE nth = 1 AND op = 'D')
"""


#: Rows that a bucket of a table stored by entity holds on average.
ROWS_PER_BUCKET = 2_000_000
#: Change records that a task compares or orders at once, on average.
ROWS_PER_TASK = 500_000
#: What a change carries besides its entity and its place in time.
PAYLOAD = [c for c in STATE_COLUMNS if c not in ("entity_key", "event_ts", "seq")]


def open_lakehouse(spark: SparkSession) -> Lakehouse:
    """The lakehouse that jobs store their tables in, default schema ``dbo``.

    ``spark.tidepool.root`` names a folder that outlives the session. Without
    it, tables lie below the session's own checkpoint directory.
    """
    return Lakehouse(spark, spark.conf.get("spark.tidepool.root", None) or storage_root(spark))


def store(lh: Lakehouse, df: DataFrame, base: str, **kwargs) -> DataFrame:
    """Store ``df`` under a new run-unique name and return a scan of the stored table."""
    name = f"{base}_{run_tag()}"
    lh.write_table(df, name, mode="error", **kwargs)
    return lh.read_table(name)


def tasks_for(records: DataFrame) -> int:
    """How many tasks to deal stored records to, so that each has about as many at any size."""
    return max(1, math.ceil(records.count() / ROWS_PER_TASK))


def dedupe_change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct change records over the ten record columns, stored as a table."""
    records = read_input(spark, tables_dir, "change_records")
    return store(open_lakehouse(spark), ops.dedupe_records(records, tasks_for(records)), "distinct_changes")


def quarantine_invalid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split change records into a clean table and a quarantine table; return the quarantine."""
    lh = open_lakehouse(spark)
    records = read_input(spark, tables_dir, "change_records")
    store(lh, ops.valid_records(records), "clean_changes")
    return store(lh, ops.quarantined_records(records), "quarantined_changes")


def first_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the first listing pass that saw it."""
    return read_input(spark, tables_dir, "landed_files").groupBy("file_id").agg(
        F.min("listed_ts").alias("first_listed_ts")
    )


def upsert_current_state(spark: SparkSession, tables_dir: str, n_buckets: int = 64) -> DataFrame:
    """Merge change records into a keyed current-state table, batch by batch.

    Records are batched by the month of their file's first listing pass,
    as a scheduled loader would see them, and merged in that order; the last
    batch is then applied a second time, which changes nothing. The input is
    reduced once, to the latest change of each entity in each batch; the merges
    read that.
    """
    lh = open_lakehouse(spark)
    records = read_input(spark, tables_dir, "change_records")
    valid = ops.valid_records(records)
    batched = valid.join(first_listing(spark, tables_dir), "file_id", "left").withColumn(
        "_batch", F.date_trunc("month", "first_listed_ts")
    )
    latest = batched.groupBy("_batch", "entity_key").agg(F.max(F.struct("event_ts", "seq", *PAYLOAD)).alias("_latest"))
    latest = latest.select("_batch", "entity_key", "_latest.*")
    batched = store(lh, latest.hint("rebalance", "_batch"), "latest_by_batch", partition_by=["_batch"])
    # The time span is fixed, so the batch list is a handful of months.
    batches = sorted(
        (r[0] for r in batched.select("_batch").distinct().collect()),
        key=lambda b: (b is None, b),
    )
    state = StateTable(lh, f"current_state_{run_tag()}", n_buckets)
    for batch in batches:
        cond = F.col("_batch").isNull() if batch is None else F.col("_batch") == F.lit(batch)
        state.merge(batched.where(cond).select(*STATE_COLUMNS))
    if batches:
        last = batches[-1]
        cond = F.col("_batch").isNull() if last is None else F.col("_batch") == F.lit(last)
        state.merge(batched.where(cond).select(*STATE_COLUMNS))
    else:
        state.merge(valid.select(*STATE_COLUMNS))
    return state.live()


def monthly_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the current state once a month and list what changed since the version before.

    A file belongs to the month that first listed it; files never listed are
    left out. Records are reduced once, to each entity's latest change of every
    month, and each version is built from that. A delete wins over other
    changes of the same time and sequence number. Every version stays readable.
    """
    lh = open_lakehouse(spark)
    month = F.trunc("first_listed_ts", "month").alias("month")
    listed = first_listing(spark, tables_dir).select("file_id", month)
    valid = ops.valid_records(read_input(spark, tables_dir, "change_records")).join(listed, "file_id")
    newest = F.max(F.struct("event_ts", "seq", (F.col("op") == "D").alias("deleted"), *PAYLOAD))
    latest = store(lh, valid.groupBy("month", "entity_key").agg(newest.alias("latest")), "latest_by_month")

    name = f"monthly_state_{run_tag()}"
    before, found = spark.createDataFrame([], "entity_key STRING, event_ts TIMESTAMP_NTZ, seq BIGINT"), []
    # The time span is fixed, so there are a handful of months.
    for version in sorted(r.month for r in latest.select("month").distinct().collect()):
        state = latest.where(F.col("month") <= F.lit(version)).groupBy("entity_key").agg(F.max("latest").alias("latest"))
        state = lh.publish(state.where("NOT latest.deleted").select("entity_key", "latest.*").drop("deleted"), name)
        found.append(ops.state_changes(before, state).select(F.lit(version).alias("version"), "*"))
        before = state
    if not found:
        return ops.state_changes(before, before).select(F.lit(None).cast("date").alias("version"), "*")
    return reduce(DataFrame.unionByName, found)


def erase_deleted_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all change records by entity, then erase every record of the entities that are deleted by now.

    An entity's records share a bucket, so an erasure rewrites as few buckets as
    there are entities to erase, and their number grows with the table.
    """
    lh = open_lakehouse(spark)
    records = read_input(spark, tables_dir, "change_records").select("file_id", *RECORD_COLUMNS)
    buckets = max(8, math.ceil(records.count() / ROWS_PER_BUCKET))
    name = f"changes_by_entity_{run_tag()}"
    bucketed = records.withColumn(BUCKET, ops.key_bucket("entity_key", buckets))
    lh.write_table(bucketed.hint("rebalance", BUCKET), name, partition_by=[BUCKET])
    erase_keys(lh, name, ops.deleted_entities(lh.read_table(name)))
    return lh.read_table(name).select(*records.columns)


def entity_history_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's version intervals, stored as a history table."""
    records = read_input(spark, tables_dir, "change_records")
    return store(open_lakehouse(spark), ops.history_intervals(records, tasks=tasks_for(records)), "entity_history")


def daily_region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily change counts, entities, deletes and amounts per normalized region."""
    return ops.daily_region_totals(read_input(spark, tables_dir, "change_records"))


def state_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entity's state as it stood at :data:`STATE_AS_OF`."""
    return ops.state_as_of(read_input(spark, tables_dir, "change_records"), STATE_AS_OF)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, rows stamped more than a day before the file was first listed."""
    return listings.late_arrivals(
        read_input(spark, tables_dir, "change_records"),
        read_input(spark, tables_dir, "landed_files"),
    )


def file_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data file: rows, distinct rows, distinct keys and change-time range."""
    records = read_input(spark, tables_dir, "change_records")
    return listings.file_load_audit(records, read_input(spark, tables_dir, "landed_files"), tasks_for(records))


def typed_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every change record in the default schema and read it back by bare name."""
    lh = open_lakehouse(spark)
    records = read_input(spark, tables_dir, "change_records").select("file_id", *RECORD_COLUMNS)
    name = f"change_records_{run_tag()}"
    lh.write_table(records, name, mode="error")
    return lh.read_table(name)
