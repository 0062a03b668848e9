"""The four lakehouse operations: names, reads, writes, shortcuts and steps."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tidepool.catalog import (
    InvalidNameError,
    LakehouseError,
    ShortcutWriteError,
    TableExistsError,
    split_name,
)
from tidepool.runtime import run_tag


def _local(uri: str) -> str:
    path = uri[len("file:"):] if uri.startswith("file:") else uri
    return "/" + path.lstrip("/")


def _files_under(folder: str) -> dict[str, int]:
    root = _local(folder)
    out = {}
    for base, _, names in os.walk(root):
        for n in names:
            p = os.path.join(base, n)
            out[os.path.relpath(p, root)] = os.path.getsize(p)
    return out


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


# -- names ---------------------------------------------------------------------
@pytest.mark.parametrize(
    "name, expected",
    [("t", ("dbo", "t")), ("Sales.Orders", ("sales", "orders")), ("_a.b_1", ("_a", "b_1"))],
)
def test_names_resolve_in_default_schema(name, expected):
    assert split_name(name, "dbo") == expected


@pytest.mark.parametrize("name", ["1t", "a-b", " t", "a.b.c", "", "s.", "t "])
def test_bad_names_are_refused(name):
    with pytest.raises(InvalidNameError):
        split_name(name, "dbo")


def test_bare_name_reads_default_schema_not_view_or_other_schema(spark, lh):
    name = f"same_name_{run_tag()}"
    schema = "id BIGINT, origin STRING"
    lh.write_table(spark.createDataFrame([(1, "dbo")], schema), name)
    lh.write_table(spark.createDataFrame([(2, "other")], schema), f"other.{name}")
    spark.createDataFrame([(3, "view")], schema).createOrReplaceTempView(name)
    before = spark.catalog.currentDatabase()
    assert _rows(lh.read_table(name)) == [(1, "dbo")]
    assert _rows(lh.read_table(f"other.{name}")) == [(2, "other")]
    assert spark.catalog.currentDatabase() == before
    spark.catalog.dropTempView(name)


def test_missing_table_raises(lh):
    with pytest.raises(AnalysisException):
        lh.read_table(f"absent_{run_tag()}").collect()


# -- writes ----------------------------------------------------------------------
TYPED_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("amount", DecimalType(18, 2)),
    StructField("day", DateType()),
    StructField("tags", ArrayType(StringType())),
    StructField("attrs", MapType(StringType(), StringType())),
    StructField("point", StructType([StructField("x", IntegerType()), StructField("y", IntegerType())])),
])


def test_types_and_values_survive_a_write(spark, lh):
    rows = [
        (1, decimal.Decimal("-12.34"), dt.date(2026, 1, 31), ["a", "B "], {"k": "v"}, (1, -2)),
        (2, None, None, [], {}, None),
        (3, decimal.Decimal("9999999999999999.99"), dt.date(1970, 1, 1), None, None, (None, 3)),
    ]
    df = spark.createDataFrame(rows, TYPED_SCHEMA)
    name = f"typed_{run_tag()}"
    lh.write_table(df, name)
    back = lh.read_table(name)
    assert back.schema == TYPED_SCHEMA
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_write_modes(spark, lh):
    name = f"modes_{run_tag()}"
    first = spark.createDataFrame([(1, "a")], "id BIGINT, v STRING")
    lh.write_table(first, name, mode="error")
    with pytest.raises((AnalysisException, LakehouseError)):
        lh.write_table(first, name, mode="error")
    lh.write_table(spark.createDataFrame([(9, "z")], "id BIGINT, v STRING"), name, mode="ignore")
    assert _rows(lh.read_table(name)) == [(1, "a")]
    # Columns in another order are matched by name.
    lh.write_table(spark.createDataFrame([("b", 2)], "v STRING, id BIGINT"), name, mode="append")
    assert _rows(lh.read_table(name)) == [(1, "a"), (2, "b")]
    with pytest.raises(LakehouseError):
        lh.write_table(spark.createDataFrame([(3,)], "id BIGINT"), name, mode="append")
    lh.write_table(spark.createDataFrame([("x", 1.5)], "w STRING, d DOUBLE"), name, mode="overwrite")
    back = lh.read_table(name)
    assert back.columns == ["w", "d"]
    assert _rows(back) == [("x", 1.5)]
    with pytest.raises(LakehouseError):
        lh.write_table(first, name, mode="merge")


def test_partitioned_write_keeps_awkward_partition_values(spark, lh):
    name = f"partitioned_{run_tag()}"
    rows = [(1, "a"), (2, "a/b"), (3, None), (4, "a"), (5, " sp ace"), (6, "Zürich")]
    df = spark.createDataFrame(rows, "id BIGINT, bucket STRING")
    lh.write_table(df.where("id % 2 = 1"), name, partition_by=["bucket"])
    lh.write_table(df.where("id % 2 = 0").select("bucket", "id"), name, mode="append")
    back = lh.read_table(name)
    assert back.columns == ["id", "bucket"]
    assert _rows(back) == sorted(rows)
    assert _rows(back.where(F.col("bucket").isNull())) == [(3, None)]


def test_replace_partitions_changes_only_given_partitions(spark, lh):
    name = f"days_{run_tag()}"
    df = spark.createDataFrame([(1, "d1"), (2, "d2")], "id BIGINT, day STRING")
    lh.write_table(df, name, partition_by=["day"])
    lh.write_table(spark.createDataFrame([(3, "d2")], "id BIGINT, day STRING"), name,
                   mode="overwrite", replace_partitions=True)
    assert _rows(lh.read_table(name)) == [(1, "d1"), (3, "d2")]


def test_empty_table_keeps_schema_through_write_read_and_steps(spark, lh):
    name = f"empty_{run_tag()}"
    lh.write_table(spark.createDataFrame([], "id BIGINT"), name)
    assert lh.read_table(name).schema.simpleString() == "struct<id:bigint>"
    out = lh.transform_table(name, [lambda d: d.where("id > 0")], into=f"{name}_out")
    assert out.schema.simpleString() == "struct<id:bigint>"
    assert out.count() == 0


# -- shortcuts --------------------------------------------------------------------
def test_parquet_shortcut_reads_in_place_and_refuses_writes(spark, lh, scratch_dir):
    folder = f"{scratch_dir}/src"
    src = spark.createDataFrame([(i, f"n{i}") for i in range(20)], "id BIGINT, name STRING")
    src.write.parquet(folder)
    before = _files_under(folder)
    name = f"sc_{run_tag()}"
    scan = lh.attach_shortcut(name, folder)
    assert lh.is_shortcut(name)
    assert scan.count() == 20
    assert all(_local(f).startswith(_local(folder)) for f in scan.inputFiles())
    for mode in ("error", "ignore", "append", "overwrite"):
        with pytest.raises(ShortcutWriteError):
            lh.write_table(src, name, mode=mode)
    with pytest.raises(TableExistsError):
        lh.attach_shortcut(name, folder)
    other = f"{scratch_dir}/other"
    src.limit(3).write.parquet(other)
    assert lh.attach_shortcut(name, other, replace=True).count() == 3
    lh.drop_shortcut(name)
    assert lh.table_type(name) is None
    assert _files_under(folder) == before


def test_managed_table_cannot_be_replaced_by_a_shortcut(spark, lh, scratch_dir):
    name = f"managed_{run_tag()}"
    df = spark.createDataFrame([(1,)], "id BIGINT")
    lh.write_table(df, name)
    df.write.parquet(f"{scratch_dir}/x")
    with pytest.raises(TableExistsError):
        lh.attach_shortcut(name, f"{scratch_dir}/x", replace=True)
    assert lh.table_type(name) == "MANAGED"


def test_text_shortcuts_need_a_schema(lh, scratch_dir):
    for fmt in ("csv", "json"):
        with pytest.raises(LakehouseError):
            lh.attach_shortcut(f"nos_{run_tag()}", scratch_dir, format=fmt)
    with pytest.raises(LakehouseError):
        lh.attach_shortcut(f"bad_{run_tag()}", scratch_dir, format="xlsx")


def test_orc_shortcut(spark, lh, scratch_dir):
    folder = f"{scratch_dir}/orc"
    df = spark.createDataFrame([(1, "a"), (2, None)], "id BIGINT, v STRING")
    df.write.orc(folder)
    assert _rows(lh.attach_shortcut(f"orc_{run_tag()}", folder, format="orc")) == [(1, "a"), (2, None)]


def test_awkward_text_round_trips_through_csv_and_json(spark, lh, scratch_dir):
    from tidepool.plans.notebook import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, JSON_ROUNDTRIP_OPTIONS

    # Made-up text values chosen to break naive CSV handling.
    rows = [(1, None), (2, ""), (3, "a,b"), (4, 'say "hi"'), (5, "two\nlines"), (6, "Zürich ✓"),
            (7, "  edge  "), (8, "crlf\r\nend")]
    schema = StructType([StructField("id", LongType()), StructField("text", StringType())])
    df = spark.createDataFrame(rows, schema)
    df.write.options(**CSV_WRITE_OPTIONS).csv(f"{scratch_dir}/csv")
    df.write.options(**JSON_ROUNDTRIP_OPTIONS).json(f"{scratch_dir}/json")
    via_csv = lh.attach_shortcut(f"csv_{run_tag()}", f"{scratch_dir}/csv", format="csv",
                                 schema=schema, options=CSV_READ_OPTIONS)
    via_json = lh.attach_shortcut(f"json_{run_tag()}", f"{scratch_dir}/json", format="json",
                                  schema=schema, options=JSON_ROUNDTRIP_OPTIONS)
    assert _rows(via_csv) == sorted(rows)
    assert _rows(via_json) == sorted(rows)


def test_partitioned_folder_is_recovered_and_refreshed(spark, lh, scratch_dir):
    folder = f"{scratch_dir}/parts"
    df = spark.createDataFrame([(1, "a"), (2, "a/b"), (3, None)], "id BIGINT, bucket STRING")
    df.write.partitionBy("bucket").parquet(folder)
    name = f"parts_{run_tag()}"
    schema = "id BIGINT, bucket STRING"
    scan = lh.attach_shortcut(name, folder, schema=schema, partition_by=["bucket"])
    assert _rows(scan) == [(1, "a"), (2, "a/b"), (3, None)]
    spark.createDataFrame([(4, "new")], "id BIGINT, bucket STRING").write.mode("append") \
        .partitionBy("bucket").parquet(folder)
    assert _rows(lh.refresh_shortcut(name)) == [(1, "a"), (2, "a/b"), (3, None), (4, "new")]
    plan = lh.read_table(name).where("bucket = 'a'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "bucket" in plan


# -- steps -------------------------------------------------------------------------
def test_steps_apply_in_order_and_store_into_a_new_table(spark, lh):
    name = f"steps_{run_tag()}"
    lh.write_table(spark.createDataFrame([(i,) for i in range(10)], "x BIGINT"), name)
    steps = [lambda d: d.withColumn("x", F.col("x") * 2), lambda d: d.where("x < 10")]
    assert sorted(r.x for r in lh.transform_table(name, steps).collect()) == [0, 2, 4, 6, 8]
    assert sorted(r.x for r in lh.transform_table(name, steps[::-1]).collect()) == [0, 2, 4, 6, 8, 10, 12, 14, 16, 18]
    assert lh.transform_table(name).count() == 10
    out = lh.transform_table(name, steps, into=f"{name}_out")
    assert lh.table_type(f"{name}_out") == "MANAGED"
    assert out.count() == 5
    with pytest.raises(TableExistsError):
        lh.transform_table(name, steps, into=name)
    assert lh.read_table(name).count() == 10


def test_step_filters_and_projections_reach_the_scan(spark, lh, scratch_dir):
    folder = f"{scratch_dir}/wide"
    spark.createDataFrame([(i, f"s{i}", float(i)) for i in range(50)], "a BIGINT, b STRING, c DOUBLE") \
        .write.parquet(folder)
    name = f"wide_{run_tag()}"
    lh.attach_shortcut(name, folder)
    df = lh.transform_table(name, [lambda d: d.where("a > 40"), lambda d: d.select("a")])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(a), GreaterThan(a,40)]" in plan
    assert "ReadSchema: struct<a:bigint>" in plan
