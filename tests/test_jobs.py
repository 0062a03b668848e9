"""Jobs over the input tables against reference SQL, and the keyed merge on small rows."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import diff, duckdb_over, spark_rows, sql_rows
from tidepool.functions.records import STATE_COLUMNS
from tidepool.plans import listings, notebook, records

JOBS = {
    "order_status_summary": (notebook.order_status_summary, notebook.ORDER_STATUS_SUMMARY_SQL),
    "segment_order_counts": (notebook.segment_order_counts, notebook.SEGMENT_ORDER_COUNTS_SQL),
    "read_table_default_schema": (notebook.read_table_default_schema, notebook.READ_TABLE_DEFAULT_SCHEMA_SQL),
    "write_table_partitioned_roundtrip": (
        notebook.write_table_partitioned_roundtrip, notebook.WRITE_TABLE_PARTITIONED_ROUNDTRIP_SQL),
    "write_table_modes": (notebook.write_table_modes, notebook.WRITE_TABLE_MODES_SQL),
    "transform_table_steps": (notebook.transform_table_steps, notebook.TRANSFORM_TABLE_STEPS_SQL),
    "text_format_roundtrip": (notebook.text_format_roundtrip, notebook.TEXT_FORMAT_ROUNDTRIP_SQL),
    "events_text_roundtrip": (notebook.events_text_roundtrip, notebook.EVENTS_TEXT_ROUNDTRIP_SQL),
    "export_partitioned_folder": (notebook.export_partitioned_folder, notebook.EXPORT_PARTITIONED_FOLDER_SQL),
    "dedupe_change_records": (records.dedupe_change_records, records.DEDUPE_CHANGE_RECORDS_SQL),
    "quarantine_invalid_records": (records.quarantine_invalid_records, records.QUARANTINE_INVALID_RECORDS_SQL),
    "upsert_current_state": (records.upsert_current_state, records.CURRENT_STATE_SQL),
    "entity_history_intervals": (records.entity_history_intervals, records.ENTITY_HISTORY_SQL),
    "daily_region_totals": (records.daily_region_totals, records.DAILY_REGION_TOTALS_SQL),
    "state_as_of": (records.state_as_of, records.STATE_AS_OF_SQL),
    "late_arrivals": (records.late_arrivals, records.LATE_ARRIVALS_SQL),
    "file_load_audit": (records.file_load_audit, records.FILE_LOAD_AUDIT_SQL),
    "typed_table_roundtrip": (records.typed_table_roundtrip, records.TYPED_TABLE_ROUNDTRIP_SQL),
    "shortcut_validation": (listings.shortcut_validation, listings.SHORTCUT_VALIDATION_SQL),
    "effective_shortcuts": (listings.effective_shortcuts, listings.EFFECTIVE_SHORTCUTS_SQL),
    "data_file_catalog": (listings.data_file_catalog, listings.DATA_FILE_CATALOG_SQL),
    "partition_inventory": (listings.partition_inventory, listings.PARTITION_INVENTORY_SQL),
    "new_files_per_pass": (listings.new_files_per_pass, listings.NEW_FILES_PER_PASS_SQL),
    "shortcut_storage_summary": (listings.shortcut_storage_summary, listings.SHORTCUT_STORAGE_SUMMARY_SQL),
    "csv_header_check": (listings.csv_header_check, listings.CSV_HEADER_CHECK_SQL),
}


@pytest.fixture(scope="module")
def duck(small_tables):
    return duckdb_over(small_tables)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, small_tables, duck, name):
    job, sql = JOBS[name]
    problem = diff(spark_rows(job(spark, small_tables)), sql_rows(duck, sql))
    assert problem is None, problem


def test_order_status_summary_values(spark, small_tables):
    got = sorted(tuple(r) for r in notebook.order_status_summary(spark, small_tables).collect())
    assert got == [("F", 493, 12281683329), ("O", 514, 12911684509), ("P", 493, 12251311323)]


def test_jobs_run_twice_in_one_session(spark, small_tables):
    first = notebook.order_status_summary(spark, small_tables).collect()
    second = notebook.order_status_summary(spark, small_tables).collect()
    assert sorted(first) == sorted(second)


def test_nation_revenue_by_month(spark, small_tables, duck):
    columns, want = sql_rows(duck, notebook.NATION_REVENUE_BY_MONTH_SQL)
    got_columns, got = spark_rows(notebook.nation_revenue_by_month(spark, small_tables))
    assert got_columns == columns and len(want) > 100
    assert [r[:4] for r in sorted(got, key=repr)] == [r[:4] for r in sorted(want, key=repr)]
    value = {r[:3]: r[4] for r in got}
    assert value == pytest.approx({r[:3]: r[4] for r in want})


def test_text_round_trip_keeps_odd_values(spark, scratch_dir):
    # Made-up texts that text formats tend to lose.
    texts = [None, "", "\0", " edge ", 'say "hi", twice', "two\nlines", "\r\n", "\\", "\U0001f600", "null"]
    rows = [(i, t, t, None, 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, notebook.DOCUMENT_SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert sorted(map(tuple, notebook.text_format_roundtrip(spark, scratch_dir).collect())) == rows


def test_monthly_state_changes(spark, scratch_dir):
    # Made-up changes: file 1 lands in January, 2 in February, 3 in March; 4 is never listed.
    at = lambda month, day=1: dt.datetime(2026, month, day)
    changes = [
        (1, "a", "I", at(1), 1), (1, "a", "I", at(1), 1), (1, "b", "I", at(1), 1), (1, "c", " u", at(1), 1), (1, "A", "I", at(1), 1),
        (2, "a", "U", at(2), 2), (2, "b", "D", at(1), 1), (2, "c", "U", dt.datetime(2025, 12, 1), 9), (2, None, "I", at(2), 1),
        (3, "b", "I", at(3), 3), (3, "a", "?", at(3), 9), (4, "d", "I", at(1), 1),
    ]
    rows = [(*change, None, None, None, None, None, None) for change in changes]
    schema = "file_id BIGINT, entity_key STRING, op STRING, event_ts TIMESTAMP_NTZ, seq BIGINT, region STRING, amount DECIMAL(18,2), qty INT, tags ARRAY<STRING>, attrs STRING, note STRING"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/change_records.parquet")
    sightings = [(1, at(1, 31)), (1, at(2, 1)), (2, at(2, 1)), (3, at(3, 5))]
    spark.createDataFrame(sightings, "file_id BIGINT, listed_ts TIMESTAMP_NTZ").write.parquet(f"{scratch_dir}/landed_files.parquet")
    got = sorted(map(tuple, records.monthly_state_changes(spark, scratch_dir).collect()))
    assert got == [
        (dt.date(2026, 1, 1), "A", "added", at(1), 1), (dt.date(2026, 1, 1), "a", "added", at(1), 1),
        (dt.date(2026, 1, 1), "b", "added", at(1), 1), (dt.date(2026, 1, 1), "c", "added", at(1), 1),
        (dt.date(2026, 2, 1), "a", "updated", at(2), 2), (dt.date(2026, 2, 1), "b", "removed", None, None),
        (dt.date(2026, 3, 1), "b", "added", at(3), 3),
    ]


# -- keyed merge -------------------------------------------------------------------
def _change(key, op, hour, seq, amount="1.00", region="eu", qty=1, note=None):
    ts = dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)
    return (key, op, ts, seq, region, decimal.Decimal(amount) if amount else None, qty, note)


STATE_SCHEMA = (
    "entity_key STRING, op STRING, event_ts TIMESTAMP_NTZ, seq BIGINT, region STRING, "
    "amount DECIMAL(18,2), qty INT, note STRING"
)
# Made-up changes: a hot key with many versions, a delete, a late older change
# and a tie on event time broken by sequence number.
EARLY = [
    _change("hot", "I", 0, 1), _change("hot", "U", 1, 2, "2.00"), _change("hot", "U", 2, 3, "3.00"),
    _change("gone", "I", 0, 1), _change("tie", "I", 5, 1, "1.00"), _change("tie", "U", 5, 2, "9.99"),
]
LATE = [
    _change("gone", "D", 3, 2, None), _change("hot", "U", 1, 9, "0.50", note="old but late"),
    _change("new", "I", 4, 1, "-4.20", region=None, qty=None, note='say "hi", twice'),
]


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*STATE_COLUMNS).collect())


# -- late-data windows ---------------------------------------------------------------
def test_event_time_conversion_is_exact_in_any_session_zone(spark):
    from tidepool.streaming.landing import instant_to_ntz, ntz_to_instant

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:59 on this day does not exist on New York clocks; the late minute
        # also checks that no part of the sum overflows INT.
        df = spark.sql("SELECT timestamp_ntz'2026-03-08 02:59:59.123456' AS t")
        back = df.select(ntz_to_instant("t").alias("i")).select(instant_to_ntz("i").alias("t"))
        assert back.first()[0] == dt.datetime(2026, 3, 8, 2, 59, 59, 123456)
        hours = df.select(F.window(ntz_to_instant("t"), "1 hour").alias("w")).select(
            instant_to_ntz("w.start").alias("s"))
        assert hours.first()[0] == dt.datetime(2026, 3, 8, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
