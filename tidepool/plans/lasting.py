"""Jobs on lakehouses that outlive the session that made them."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.catalog import SHORTCUT_FORMATS, TEXT_FORMATS
from tidepool.lasting import LastingLakehouse
from tidepool.operators.definitions import effective_definitions
from tidepool.operators.landing import collect_targets, file_schema, landing_targets
from tidepool.plans.landing import checked_text
from tidepool.runtime import new_run_dir
from tidepool.sources.tables import read_input, table_path

ORDER_COLUMNS = ["o_orderkey", "o_orderstatus", "o_totalprice", "o_custkey"]

ORDERS_WITH_SEGMENT_SQL = """
SELECT o_orderkey, o_orderstatus, o_totalprice, c_mktsegment
FROM orders LEFT JOIN customer ON o_custkey = c_custkey
"""


def store_and_attach(spark: SparkSession, root: str, tables_dir: str) -> None:
    """Start a lakehouse: half of the orders stored by status, the customer files read in place."""
    lh = LastingLakehouse(spark, root)
    orders = read_input(spark, tables_dir, "orders").select(*ORDER_COLUMNS)
    lh.write_table(orders.where("o_orderkey % 2 = 0"), "orders", partition_by=["o_orderstatus"])
    lh.attach_shortcut("customer", table_path(tables_dir, "customer"))
    lh.close()


def append_and_match(spark: SparkSession, root: str, more: DataFrame) -> DataFrame:
    """Open the lakehouse again, add orders, and give every order its customer's market segment."""
    lh = LastingLakehouse(spark, root)
    lh.write_table(more.select(*ORDER_COLUMNS), "orders", mode="append")
    segments = lh.read_table("customer").select("c_custkey", "c_mktsegment")
    matched = lh.read_table("orders").join(segments, F.col("o_custkey") == F.col("c_custkey"), "left")
    return matched.select("o_orderkey", "o_orderstatus", "o_totalprice", "c_mktsegment")


def reopen_lakehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and attach tables in one session; append to them and read them in the next."""
    root = new_run_dir(spark, "lakehouse")
    store_and_attach(spark.newSession(), root, tables_dir)
    later = spark.newSession()
    return append_and_match(later, root, read_input(later, tables_dir, "orders").where("o_orderkey % 2 != 0"))


def deploy_shortcuts(spark: SparkSession, root: str, defs: DataFrame, listing: DataFrame) -> None:
    """Make the lakehouse at ``root`` hold the shortcuts that a list of definitions asks for.

    The latest definition of a name counts. If it can't be attached, the name
    stays unused. A shortcut that is in place already is left alone, so the order
    of the list does not matter and deploying it again changes nothing.
    """
    lh = LastingLakehouse(spark, root)
    latest = effective_definitions(defs, lh.default_schema).select("qualified_name", "shortcut_id")
    wanted = defs.join(latest, "shortcut_id", "left_semi")
    targets = collect_targets(landing_targets(wanted, listing, SHORTCUT_FORMATS, lh.default_schema))
    targets = {t.name.removesuffix(f"_{t.shortcut_id}"): t for t in targets}
    # Definitions are configuration: there are as many as someone has typed.
    for name in sorted(row.qualified_name for row in latest.collect()):
        if name not in targets:
            lh.drop_shortcut(name)
            continue
        target = targets[name]
        text = target.fmt in TEXT_FORMATS
        schema = StructType.fromDDL(target.schema_ddl) if text else file_schema(target)
        what = {
            "location": target.location, "format": target.fmt, "columns": schema.json(), "options": target.options if text else {},
            "partition_by": [] if text else list(target.partition_keys), "recursive": text or not target.partition_keys,
        }
        if {key: lh.listed.get(name, {}).get(key) for key in what} != what:
            lh.attach_shortcut(
                name, target.location, target.fmt, schema, what["options"], replace=True,
                partition_by=what["partition_by"], recursive=what["recursive"],
            )
    lh.close()


def shortcut_rows(spark: SparkSession, root: str) -> DataFrame:
    """The shortcuts of the lakehouse at ``root``: qualified_name, fmt and n_rows, the well-formed records behind each."""
    lh = LastingLakehouse(spark, root)
    shortcuts = {name: entry for name, entry in lh.listed.items() if entry["kind"] == "EXTERNAL"}
    names = spark.createDataFrame([(name, entry["format"]) for name, entry in shortcuts.items()], "qualified_name string, fmt string")
    rows = [spark.createDataFrame([], "qualified_name string")]
    for name, entry in shortcuts.items():
        if entry["format"] in TEXT_FORMATS:
            schema = StructType.fromJson(json.loads(entry["columns"]))
            scan = checked_text(spark, 0, entry["format"], entry["location"], schema, entry["options"])
            scan = None if scan is None else scan.where("well_formed")
        else:
            scan = lh.read_table(name)
        if scan is not None:
            rows.append(scan.select(F.lit(name).alias("qualified_name")))
    counts = reduce(DataFrame.union, rows).groupBy("qualified_name").agg(F.count("*").alias("n_rows"))
    return names.join(counts, "qualified_name", "left").select("qualified_name", "fmt", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def deployed_shortcuts(spark: SparkSession, root: str, defs: DataFrame) -> DataFrame:
    """What a later session finds behind each shortcut, with the definition that it comes from."""
    latest = effective_definitions(defs).select("qualified_name", "shortcut_id")
    return shortcut_rows(spark, root).join(latest, "qualified_name").select("qualified_name", "shortcut_id", "fmt", "n_rows")
