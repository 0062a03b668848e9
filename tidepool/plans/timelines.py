"""Jobs about order in time: attribution, daily balances, rolling activity, and tables laid out for lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.records import RECORD_COLUMNS, wall_clock_micros
from tidepool.operators import timelines as ops
from tidepool.operators.clustering import write_clustered
from tidepool.plans.records import _VALID, open_lakehouse, store
from tidepool.runtime import new_run_dir, run_tag
from tidepool.sources.tables import read_input
from tidepool.streaming import timelines as streams
from tidepool.streaming.landing import append_by_batch, run_available

_REGION = "nullif(lower(trim(region)), '')"

PURCHASE_ATTRIBUTION_SQL = """
SELECT p.event_id, p.user_id, p.ts, p.value, c.event_id AS click_id, c.ts AS click_ts
FROM (SELECT * FROM events WHERE event_type = 'purchase') p
LEFT JOIN LATERAL (
  SELECT event_id, ts FROM events e
  WHERE e.event_type = 'click' AND e.user_id = p.user_id AND e.ts < p.ts
  ORDER BY ts DESC, event_id DESC LIMIT 1) c ON true
"""

DAILY_LIVE_BALANCE_SQL = f"""
WITH v AS (
  SELECT DISTINCT entity_key, upper(trim(op)) AS op, event_ts, seq, amount, {_REGION} AS region
  FROM change_records WHERE {_VALID}),
last_of_day AS (
  SELECT *, CAST(event_ts AS DATE) AS day FROM v
  QUALIFY row_number() OVER (PARTITION BY entity_key, CAST(event_ts AS DATE) ORDER BY
    event_ts DESC, seq DESC, op = 'D' DESC, amount DESC NULLS LAST, region DESC NULLS LAST) = 1),
state AS (
  SELECT d.day AS snapshot_date, l.* FROM (SELECT DISTINCT day FROM last_of_day) d
  JOIN last_of_day l ON l.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, entity_key ORDER BY l.day DESC) = 1)
SELECT snapshot_date, region, count(*) AS n_live, CAST(sum(amount) AS DECIMAL(28,2)) AS balance
FROM state WHERE op <> 'D' GROUP BY snapshot_date, region
"""

# Exact counts; the job's estimates may differ from them by 5%.
ROLLING_ACTIVE_ENTITIES_SQL = f"""
WITH v AS (
  SELECT DISTINCT entity_key, CAST(event_ts AS DATE) AS day, {_REGION} AS region FROM change_records WHERE {_VALID}),
d AS (SELECT DISTINCT day, region FROM v)
SELECT d.day AS event_date, d.region,
  CAST(count(DISTINCT CASE WHEN v.region IS NOT DISTINCT FROM d.region THEN entity_key END) AS DOUBLE) AS n_active_28d,
  CAST(count(DISTINCT entity_key) AS DOUBLE) AS n_active_28d_all
FROM d JOIN v ON v.day BETWEEN d.day - 27 AND d.day GROUP BY ALL
"""

CHANGE_RECORDS_SQL = f"SELECT file_id, {', '.join(RECORD_COLUMNS)} FROM change_records"

RECREATED_ENTITIES_SQL = f"""
WITH v AS (SELECT entity_key, upper(trim(op)) AS op, event_ts FROM change_records WHERE {_VALID})
SELECT d.entity_key, d.event_ts AS deleted_ts, min(i.event_ts) AS recreated_ts
FROM v d JOIN v i ON i.entity_key = d.entity_key AND i.event_ts > d.event_ts AND i.event_ts <= d.event_ts + INTERVAL 1 HOUR
WHERE d.op = 'D' AND i.op = 'I' GROUP BY d.entity_key, d.event_ts
"""

CLICKS_WITHOUT_PURCHASE_SQL = """
SELECT event_id, user_id, ts FROM events c
WHERE event_type = 'click' AND user_id IS NOT NULL AND ts + INTERVAL 24 HOUR < (SELECT max(ts) FROM events)
AND NOT EXISTS (SELECT 1 FROM events p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
                AND p.ts > c.ts AND p.ts <= c.ts + INTERVAL 24 HOUR)
"""


def purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase with the click that led to it, stored as a table."""
    return store(open_lakehouse(spark), ops.attributed_purchases(read_input(spark, tables_dir, "events")), "attributed_purchases")


def daily_live_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities that exist at the end of each day and the sum of their amounts, stored as daily snapshots."""
    lh = open_lakehouse(spark)
    moves = store(lh, ops.live_moves(read_input(spark, tables_dir, "change_records")), "live_moves")
    return store(lh, ops.live_balance(moves), "live_balance")


def rolling_active_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated active entities of the last 28 days, per day and region.

    A stream turns new files into daily sketches, so no record is read twice.
    """
    lh, table = open_lakehouse(spark), f"daily_activity_{run_tag()}"
    records = streams.input_stream(spark, tables_dir, "change_records")
    run_available(records, streams.add_activity(lh, table), new_run_dir(spark, "activity-checkpoint"))
    return ops.rolling_activity(lh.read_table(table)).withColumnsRenamed(
        {"n_active": "n_active_28d", "n_active_all": "n_active_28d_all"}
    )


def cluster_table_for_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all change records so that a lookup by entity or by day reads few files."""
    records = read_input(spark, tables_dir, "change_records").select("file_id", *RECORD_COLUMNS)
    return write_clustered(open_lakehouse(spark), records, f"changes_for_lookups_{run_tag()}", "entity_key", "event_ts")


def stream_recreated_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities created again within an hour of their deletion, from the stream of change records."""
    lh, tag = open_lakehouse(spark), run_tag()
    records = streams.input_stream(spark, tables_dir, "change_records")
    sink = streams.find_recreated(lh, f"creations_and_deletions_{tag}", f"recreated_{tag}")
    run_available(records, sink, new_run_dir(spark, "recreated-checkpoint"))
    return streams.recreated(lh.read_table(f"recreated_{tag}"))


def stream_clicks_without_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks that no purchase followed within a day, from a stream of clicks and one of purchases.

    Both streams are kept as tables, because a purchase may arrive at any time
    and take a click off the list.
    """
    lh, tag, kept = open_lakehouse(spark), run_tag(), []
    for kind in ("click", "purchase"):
        events = streams.input_stream(spark, tables_dir, "events").where(F.col("event_type") == kind)
        sink = append_by_batch(lh, f"{kind}s_{tag}")
        run_available(events.select("event_id", "user_id", "ts"), sink, new_run_dir(spark, f"{kind}s-checkpoint"))
        kept.append(lh.read_table(f"{kind}s_{tag}"))
    now = read_input(spark, tables_dir, "events").agg(F.max(wall_clock_micros("ts"))).first()[0]
    return store(lh, streams.unfollowed_clicks(*kept, F.lit(now)), "clicks_without_purchase")
