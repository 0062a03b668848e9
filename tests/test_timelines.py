"""Jobs about order in time against reference SQL, on the small tables and on made-up rows."""

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import diff, duckdb_over, spark_rows, sql_rows
from tidepool.functions.records import RECORD_SCHEMA
from tidepool.operators.clustering import write_clustered
from tidepool.operators.timelines import last_before, rolling_activity
from tidepool.plans import timelines
from tidepool.runtime import new_run_dir, run_tag
from tidepool.streaming import timelines as streams
from tidepool.streaming.landing import run_available

JOBS = {
    "purchase_attribution": (timelines.purchase_attribution, timelines.PURCHASE_ATTRIBUTION_SQL),
    "daily_live_balance": (timelines.daily_live_balance, timelines.DAILY_LIVE_BALANCE_SQL),
    "cluster_table_for_lookups": (timelines.cluster_table_for_lookups, timelines.CHANGE_RECORDS_SQL),
    "stream_recreated_entities": (timelines.stream_recreated_entities, timelines.RECREATED_ENTITIES_SQL),
    "stream_clicks_without_purchase": (timelines.stream_clicks_without_purchase, timelines.CLICKS_WITHOUT_PURCHASE_SQL),
}
START = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Made-up tables: few keys, times that often tie, nulls in every column, and repeated rows, in several files."""
    pick, folder = random.Random(5), str(tmp_path_factory.mktemp("tables"))

    def moment():
        return pick.choice([None] + [START + dt.timedelta(minutes=20 * pick.randrange(400)) for _ in range(20)])

    kinds = ["click", "purchase", "Click", " purchase", "view", None]
    events = [(pick.randrange(300), pick.choice([1, 1, 1, 2, 3, None]), pick.choice(kinds), moment(), pick.choice([None, 1.5])) for _ in range(600)]
    spark.createDataFrame(events + events[:80], "event_id long, user_id long, event_type string, ts timestamp_ntz, value double").repartition(3).write.parquet(f"{folder}/events.parquet")
    changes = [
        (pick.choice(["a", "a", "a", "b", "B", " ", None]), pick.choice(["I", "D", " u", "i", "d ", "x", None]), moment(), pick.choice([1, 2, None]),
         pick.choice(["eu", " EU", "Zürich", "", None]), pick.choice([None, 1, -2, 3]), None, pick.choice([None, [], ["x", None]]), None, pick.choice([None, ""]))
        for _ in range(600)
    ]
    frame = spark.createDataFrame(changes + changes[:80], RECORD_SCHEMA.simpleString().replace("decimal(18,2)", "int"))
    frame = frame.withColumn("amount", F.col("amount").cast("decimal(18,2)")).select(F.lit(1).cast("long").alias("file_id"), "*")
    frame.repartition(3).write.parquet(f"{folder}/change_records.parquet")
    return folder


def over_folders(folder):
    """A DuckDB connection over tables that are folders of files."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["small_tables", "made_up"])
def test_job_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    job, sql = JOBS[name]
    con = duckdb_over(folder) if tables == "small_tables" else over_folders(folder)
    problem = diff(spark_rows(job(spark, folder)), sql_rows(con, sql))
    assert problem is None, problem


def test_rolling_activity_is_close_to_exact_counts(spark, small_tables):
    got = {(r[0], r[1]): r[2:] for r in timelines.rolling_active_entities(spark, small_tables).collect()}
    want = {(r[0], r[1]): r[2:] for r in sql_rows(duckdb_over(small_tables), timelines.ROLLING_ACTIVE_ENTITIES_SQL)[1]}
    assert got.keys() == want.keys() and want
    for day, exact in want.items():
        assert got[day] == pytest.approx(exact, rel=0.05), day


def test_last_before_over_many_slices(spark):
    pick = random.Random(3)
    rows = [(pick.choice([1, 1, 1, 2, None]), pick.choice([None, *range(60)]), n) for n in range(300)]
    marks = [(pick.choice([1, 2, None]), pick.choice([None, *range(60)]), pick.randrange(5)) for _ in range(40)]
    found = last_before(spark.createDataFrame(rows, "k int, at long, n int"), spark.createDataFrame(marks, "k int, at long, mark int"), "k", 7)

    def brute(k, at):
        before = [(t, m) for key, t, m in marks if None not in (k, at, t) and key == k and t < at]
        return max(before)[1] if before else None

    assert sorted((r.n, r.mark) for r in found.collect()) == [(n, brute(k, at)) for k, at, n in rows]


def test_late_records_correct_recreated_entities_after_a_restart(spark, lh):
    folder, checkpoint, tag = new_run_dir(spark, "changes"), new_run_dir(spark, "checkpoint"), run_tag()
    at = lambda minute: START + dt.timedelta(minutes=minute)

    def land(*changes):
        rows = [(key, op, at(minute), 1, None, None, None, None, None, None) for key, op, minute in changes]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/change_records.parquet")
        sink = streams.find_recreated(lh, f"seen_{tag}", f"found_{tag}")
        run_available(streams.input_stream(spark, folder, "change_records"), sink, checkpoint)
        return sorted((r[0], r[1], r[2]) for r in streams.recreated(lh.read_table(f"found_{tag}")).collect())

    assert land(("a", "D", 50), ("b", "I", 1441), ("c", "D", 5)) == []
    assert land(("a", "I", 110), ("c", "I", 66)) == [("a", at(50), at(110))]
    assert land(("a", "I", 61), ("b", "D", 1439), ("a", "D", 50)) == [("a", at(50), at(61)), ("b", at(1439), at(1441))]


def test_lookups_read_few_files(spark, lh, small_tables):
    records = spark.read.parquet(f"{small_tables}/change_records.parquet")
    table = write_clustered(lh, records, f"clustered_{run_tag()}", "entity_key", "event_ts")
    day = F.to_date("event_ts")
    edges = [f(c).alias(f"{n}_{c}") for c in ("entity_key", "event_ts") for n, f in (("low", F.min), ("high", F.max))]
    files = table.groupBy("_metadata.file_path").agg(*edges).collect()
    assert len(files) >= 64
    few = records.count() / 20
    for key in [r[0] for r in records.groupBy("entity_key").count().where(F.col("count") < few).where("entity_key IS NOT NULL").collect()]:
        assert sum(f.low_entity_key is not None and f.low_entity_key <= key <= f.high_entity_key for f in files) <= len(files) / 3
    for date in [r[0] for r in records.groupBy(day.alias("day")).count().where(F.col("count") < few).where("day IS NOT NULL").collect()]:
        assert sum(f.low_event_ts is not None and f.low_event_ts.date() <= date <= f.high_event_ts.date() for f in files) <= len(files) / 3


def test_no_activity_gives_no_rows(spark):
    empty = spark.createDataFrame([], "event_date date, region string, entities binary")
    assert rolling_activity(empty).count() == 0
