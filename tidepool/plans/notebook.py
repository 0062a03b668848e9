"""Notebook jobs: the lakehouse operations applied to the order and document tables.

These jobs exercise the four lakehouse operations end to end: attaching
files in place as shortcuts, reading by bare name, storing tables with each
write mode and with partitions, applying ordered DataFrame steps, and moving
data through CSV and JSON-lines folders without losing a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType
from pyspark.sql.utils import AnalysisException

from tidepool.catalog import Lakehouse, LakehouseError
from tidepool.functions.records import RECORD_COLUMNS, to_cents
from tidepool.plans.records import open_lakehouse, store
from tidepool.runtime import new_run_dir, run_tag
from tidepool.sources.tables import read_input, table_path

DOCUMENT_SCHEMA = StructType([
    StructField("doc_id", LongType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("source", StringType()),
    StructField("n_chars", LongType()),
])
EVENT_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("ts", TimestampNTZType()),
    StructField("user_id", LongType()),
    StructField("event_type", StringType()),
    StructField("value", DoubleType()),
    StructField("props", StringType()),
])
# Timestamps in text files keep all six fraction digits and carry no zone.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# CSV options that make a written folder read back value for value. Writing
# doubles quotes, keeps edge spaces, writes null as an unquoted empty field
# and empty text as "" (Spark's default), and lets records span lines.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": TEXT_TIMESTAMP_FORMAT,
}
# Reading keeps the two apart: an unquoted empty field comes back as a
# placeholder, which maps to null, while "" stays empty text. Only a value that
# is exactly the placeholder would read back as null.
CSV_READ_OPTIONS = dict(CSV_WRITE_OPTIONS, multiLine="true", nullValue="\u0001null field\u0001", emptyValue="")
JSON_ROUNDTRIP_OPTIONS = {"timestampNTZFormat": TEXT_TIMESTAMP_FORMAT}

# Reference SQL (DuckDB dialect) stating what each job returns, over the
# input tables registered as views under their own names.
ORDER_STATUS_SUMMARY_SQL = """
SELECT o_orderstatus, count(*) AS n_orders,
       CAST(sum(CAST(round(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM orders GROUP BY o_orderstatus
"""

SEGMENT_ORDER_COUNTS_SQL = """
SELECT c_mktsegment, count(*) AS n_orders
FROM orders JOIN customer ON c_custkey = o_custkey
GROUP BY c_mktsegment
"""

NATION_REVENUE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month, r_name AS region_name, n_name AS nation_name,
       count(DISTINCT o_orderkey) AS n_orders, CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
"""

READ_TABLE_DEFAULT_SCHEMA_SQL ="SELECT o_orderkey, o_orderstatus FROM orders"

WRITE_TABLE_PARTITIONED_ROUNDTRIP_SQL = "SELECT o_orderkey, o_totalprice, o_orderstatus FROM orders"

WRITE_TABLE_MODES_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice FROM orders WHERE o_orderkey % 3 IN (0, 1)
"""

TRANSFORM_TABLE_STEPS_SQL = """
SELECT o_orderkey, o_custkey, CAST(round(o_totalprice * 100) AS BIGINT) AS cents
FROM orders WHERE o_orderstatus = 'F'
"""

TEXT_FORMAT_ROUNDTRIP_SQL = "SELECT doc_id, text, lang, source, n_chars FROM documents"

EVENTS_TEXT_ROUNDTRIP_SQL = "SELECT event_id, ts, user_id, event_type, value, props FROM events"

EXPORT_PARTITIONED_FOLDER_SQL = """
SELECT file_id, entity_key, op, event_ts, seq, CASE WHEN region = '' THEN NULL ELSE region END AS region,
       amount, qty, tags, attrs, note
FROM change_records
"""


def attach_orders(lh: Lakehouse, tables_dir: str) -> DataFrame:
    """Attach the orders files in place as ``dbo.orders``, replacing an older shortcut."""
    return lh.attach_shortcut("orders", table_path(tables_dir, "orders"), replace=True)


def order_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and total value in cents per status, stored as a new table."""
    lh = open_lakehouse(spark)
    attach_orders(lh, tables_dir)
    orders = lh.read_table("orders")
    summary = orders.groupBy("o_orderstatus").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(to_cents("o_totalprice")).cast("bigint").alias("total_cents"),
    )
    return store(lh, summary, "order_status_summary")


def segment_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per customer market segment, both tables read in place through shortcuts."""
    lh = open_lakehouse(spark)
    tag = run_tag()
    orders = lh.attach_shortcut(f"orders_{tag}", table_path(tables_dir, "orders"))
    customer = lh.attach_shortcut(f"customer_{tag}", table_path(tables_dir, "customer"))
    matched = orders.select("o_custkey").join(
        customer.select("c_custkey", "c_mktsegment"),
        F.col("o_custkey") == F.col("c_custkey"),
        "inner",
    )
    return matched.groupBy("c_mktsegment").agg(F.count(F.lit(1)).alias("n_orders"))


def nation_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders and revenue per customer nation, over five tables read in place; stored as a table.

    Lines are summed per order first, so the joins carry one row for each
    order and not one for each line.
    """
    lh = open_lakehouse(spark)
    tag = run_tag()
    lines, orders, customer, nation, region = (
        lh.attach_shortcut(f"{name}_{tag}", table_path(tables_dir, name))
        for name in ("lineitem", "orders", "customer", "nation", "region")
    )
    value = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    sold = lines.groupBy("l_orderkey").agg(F.sum(value).alias("revenue"))
    places = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey")).select(
        "n_nationkey", F.col("n_name").alias("nation_name"), F.col("r_name").alias("region_name")
    )
    placed = (
        orders.join(sold, F.col("o_orderkey") == F.col("l_orderkey"))
        .join(customer, F.col("o_custkey") == F.col("c_custkey"))
        .join(places, F.col("c_nationkey") == F.col("n_nationkey"))
    )
    month = F.trunc("o_orderdate", "month").alias("order_month")
    report = placed.groupBy(month, "region_name", "nation_name").agg(
        F.count_distinct("o_orderkey").alias("n_orders"), F.sum("revenue").cast("double").alias("revenue")
    )
    return store(lh, report, "nation_revenue_by_month")


def read_table_default_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``orders`` by bare name while a second schema and a temp view share the name."""
    lh = open_lakehouse(spark)
    current = spark.catalog.currentDatabase()
    orders = attach_orders(lh, tables_dir)
    other = f"other_{run_tag()}"
    decoy = orders.select((-F.col("o_orderkey")).alias("o_orderkey"), F.lit("X").alias("o_orderstatus"))
    lh.write_table(decoy, f"{other}.orders", mode="error")
    # A view of this name that the session already has serves as well, and stays.
    has_view = any(t.isTemporary and t.name == "orders" for t in spark.catalog.listTables())
    if not has_view:
        spark.sql("SELECT 0L AS o_orderkey, 'V' AS o_orderstatus").createTempView("orders")
    try:
        result = lh.read_table("ORDERS").select("o_orderkey", "o_orderstatus")
    finally:
        if not has_view:
            spark.catalog.dropTempView("orders")
    if spark.catalog.currentDatabase() != current:
        raise LakehouseError("reading a table changed the session's current schema")
    return result


def write_table_partitioned_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store orders partitioned by status in two writes, create then append by name."""
    lh = open_lakehouse(spark)
    orders = read_input(spark, tables_dir, "orders").select(
        "o_orderkey", "o_totalprice", "o_orderstatus"
    )
    name = f"orders_by_status_{run_tag()}"
    even = orders.where(F.col("o_orderkey") % 2 == 0)
    odd = orders.where(F.col("o_orderkey") % 2 != 0)
    lh.write_table(even, name, mode="error", partition_by=["o_orderstatus"])
    # Columns in another order: the append matches them by name.
    lh.write_table(odd.select("o_orderstatus", "o_totalprice", "o_orderkey"), name, mode="append")
    return lh.read_table(name).select("o_orderkey", "o_totalprice", "o_orderstatus")


def write_table_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the error, ignore, append and overwrite modes; return the first table's rows."""
    lh = open_lakehouse(spark)
    orders = read_input(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    name = f"orders_modes_{run_tag()}"
    lh.write_table(orders.where(F.col("o_orderkey") % 3 == 0), name, mode="error")
    try:
        lh.write_table(orders.where(F.col("o_orderkey") % 3 == 0), name, mode="error")
    except (AnalysisException, LakehouseError):
        pass
    else:
        raise LakehouseError("mode error wrote over an existing table")
    lh.write_table(orders, name, mode="ignore")
    lh.write_table(orders.where(F.col("o_orderkey") % 3 == 1), name, mode="append")

    replaced = f"orders_overwritten_{run_tag()}"
    lh.write_table(orders, replaced, mode="error")
    lh.write_table(orders.select("o_orderkey", F.lit("new").alias("marker")), replaced, mode="overwrite")

    shortcut = f"orders_source_{run_tag()}"
    lh.attach_shortcut(shortcut, table_path(tables_dir, "orders"))
    for mode in ("error", "ignore", "append", "overwrite"):
        try:
            lh.write_table(orders, shortcut, mode=mode)
        except LakehouseError:
            continue
        raise LakehouseError(f"a {mode} write to shortcut {shortcut} was not refused")
    return lh.read_table(name)


def transform_steps():
    """The notebook's steps: fulfilled orders, their value in cents, three columns."""
    return [
        lambda df: df.where(F.col("o_orderstatus") == "F"),
        lambda df: df.withColumn("cents", to_cents("o_totalprice")),
        lambda df: df.select("o_orderkey", "o_custkey", "cents"),
    ]


def transform_table_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the ordered steps to ``dbo.orders`` as one plan and store the result."""
    lh = open_lakehouse(spark)
    attach_orders(lh, tables_dir)
    return lh.transform_table("orders", transform_steps(), into=f"fulfilled_orders_{run_tag()}")


def export_partitioned_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export change records to a region-partitioned Parquet folder and attach it back."""
    lh = open_lakehouse(spark)
    records = read_input(spark, tables_dir, "change_records").select("file_id", *RECORD_COLUMNS)
    folder = new_run_dir(spark, "export-by-region")
    records.write.mode("error").partitionBy("region").parquet(folder)
    schema = StructType(
        [f for f in records.schema.fields if f.name != "region"]
        + [records.schema["region"]]
    )
    scan = lh.attach_shortcut(
        f"exported_changes_{run_tag()}", folder, schema=schema, partition_by=["region"]
    )
    return scan.select("file_id", *RECORD_COLUMNS)


def _text_roundtrip(spark: SparkSession, df: DataFrame, schema: StructType, label: str):
    lh = open_lakehouse(spark)
    csv_dir = new_run_dir(spark, f"{label}-csv")
    json_dir = new_run_dir(spark, f"{label}-json")
    df.write.mode("error").options(**CSV_WRITE_OPTIONS).csv(csv_dir)
    df.write.mode("error").options(**JSON_ROUNDTRIP_OPTIONS).json(json_dir)
    tag = run_tag()
    via_csv = lh.attach_shortcut(
        f"{label}_csv_{tag}", csv_dir, format="csv", schema=schema, options=CSV_READ_OPTIONS
    )
    via_json = lh.attach_shortcut(
        f"{label}_json_{tag}", json_dir, format="json", schema=schema, options=JSON_ROUNDTRIP_OPTIONS
    )
    if _content(via_csv) != _content(via_json):
        raise LakehouseError(f"the {label} differ between their CSV and JSON-lines folders")
    return via_csv


def _content(df: DataFrame) -> tuple:
    """The number of rows and a sum of their hashes: equal for equal rows in any order."""
    digest = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in df.columns]).cast("decimal(38,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.sum(digest)).first())


def text_format_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents through a CSV and a JSON-lines shortcut, which must agree; returns the CSV read-back."""
    docs = read_input(spark, tables_dir, "documents").select(*DOCUMENT_SCHEMA.fieldNames())
    return _text_roundtrip(spark, docs, DOCUMENT_SCHEMA, "documents")


def events_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events through a CSV and a JSON-lines shortcut, which must agree; returns the CSV read-back."""
    events = read_input(spark, tables_dir, "events").select(*EVENT_SCHEMA.fieldNames())
    return _text_roundtrip(spark, events, EVENT_SCHEMA, "events")
