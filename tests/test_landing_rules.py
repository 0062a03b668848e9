"""Rules of loading jobs, with expected rows written out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool.catalog import LakehouseError
from tidepool.operators import textfiles
from tidepool.operators import textrecords as tr
from tidepool.operators.landing import Target, scan_files
from tidepool.runtime import run_tag


def test_inferred_partitions_are_read(spark, lh, scratch_dir):
    spark.range(2).withColumn("day", F.col("id").cast("string")).write.partitionBy("day").parquet(scratch_dir)
    assert lh.attach_shortcut(f"inferred_{run_tag()}", scratch_dir).count() == 2


def test_mixed_folder_is_read_whole(spark, lh, scratch_dir):
    spark.range(2).write.parquet(f"{scratch_dir}/load_date=2026-01-02")
    spark.range(3).write.parquet(f"{scratch_dir}/2026/01/03")
    rows = lh.attach_shortcut(f"mixed_{run_tag()}", scratch_dir).groupBy("load_date").count()
    assert {tuple(r) for r in rows.collect()} == {("2026-01-02", 2), (None, 3)}


def test_mixed_folder_gives_values_of_its_levels(spark, lh, scratch_dir):
    values = ["a/b", " eu-west", "Zürich", "50%", "1+1", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, region string")
    rows.write.partitionBy("region").parquet(f"{scratch_dir}/load_date=2026-01-02")
    rows.selectExpr("id + 100 AS id", "region").write.parquet(f"{scratch_dir}/2026/01/03")
    name = f"mixed_{run_tag()}"
    got = lh.attach_shortcut(name, scratch_dir, schema="id long, region string, load_date date")
    day = dt.date(2026, 1, 2)
    want = {(i, v, day) for i, v in enumerate(values)} | {(i + 100, v, None) for i, v in enumerate(values)}
    assert {tuple(r) for r in got.collect()} == want
    with pytest.raises(LakehouseError):
        lh.write_table(rows, name, mode="append")
    rows.where("id = 0").write.parquet(f"{scratch_dir}/2026/01/04")
    assert lh.refresh_shortcut(name).count() == 13
    lh.drop_shortcut(name)
    assert lh.table_type(name) is None


def test_folders_side_by_side_are_one_scan(spark, lh, tmp_path, capsys):
    day, folders = "load_date=2026-01-02", ["a/x y", "a/z", "a", "a/x y"]
    listed = []
    for n, folder in enumerate(folders[:2], 1):
        spark.createDataFrame([(str(n),)] * n, "entity_key string").coalesce(1).write.parquet(f"{tmp_path}/{folder}/{day}/region=a%2Fb")
        path = next((tmp_path / folder).rglob("*.parquet"))
        listed.append((n, str(path.relative_to(tmp_path / folder))))
    # The third shortcut holds the first one's folder, the fourth is the same folder again.
    listed += [(3, f"x y/{listed[0][1]}"), (4, listed[0][1])]
    targets = [Target(n, f"t{n}", "parquet", f"file://{tmp_path}/{folder}/") for n, folder in enumerate(folders, 1)]
    files = spark.createDataFrame([*listed, (9, "of no target")], "shortcut_id long, rel_path string")
    rows = scan_files(lh, targets, files)
    got = {tuple(r) for r in rows.groupBy("shortcut_id", "rel_path", "entity_key", "region", "load_date").count().collect()}
    assert got == {(n, path, "2" if n == 2 else "1", "a/b", dt.date(2026, 1, 2), 2 if n == 2 else 1) for n, path in listed}
    scan_files(lh, targets[:2], files).explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1


def test_replacing_partitions_needs_partitions(spark, lh):
    name = f"plain_{run_tag()}"
    lh.write_table(spark.range(5), name)
    with pytest.raises(LakehouseError):
        lh.write_table(spark.range(1), name, mode="overwrite", replace_partitions=True)
    assert lh.read_table(name).count() == 5


def test_published_versions_stay_readable(spark, lh):
    name = f"totals_{run_tag()}"
    first = lh.publish(spark.range(5), name)
    lh.publish(spark.range(2), name)
    assert (first.count(), lh.read_table(name).count()) == (5, 2)


def test_header_check_knows_types_with_commas(spark):
    defs = spark.createDataFrame(
        [(1, "csv", "a STRING, b DECIMAL(18,2), c INT", '{"header": "true"}')],
        "shortcut_id long, file_format string, schema_ddl string, options_json string",
    )
    listing = spark.createDataFrame([(10, 1), (11, 1)], "file_id long, shortcut_id long")
    bodies = spark.createDataFrame([(10, "A,b,c\n1,2,3"), (11, "b,a,c\n1,2,3")], "file_id long, content string")
    got = {r.file_id: r.header_ok for r in textfiles.csv_header_check(bodies, listing, defs).collect()}
    assert got == {10: True, 11: False}


def test_a_json_line_is_one_object(spark, scratch_dir):
    # Lines made up for this test.
    lines = {
        '{"entity_key":"a"}': True,
        '{"entity_key":"b"} junk': False,
        '{"entity_key":"c"} {"entity_key":"d"}': False,
        '{"entity_key":"e"},{"entity_key":"f"}': False,
        '{"entity_key":"g"}] junk': False,
        '{"entity_key":"x","entity_key":"h"}': True,
        '{"seq":"12"}': False,
    }
    spark.createDataFrame([(k,) for k in lines], "value string").coalesce(1).write.text(scratch_dir)
    typed = tr.typed_json_lines(tr.json_lines(spark, 1, scratch_dir))
    assert {r.raw: r.well_formed for r in typed.collect()} == lines


def test_numbers_end_with_their_digits(spark):
    value = spark.createDataFrame([("12",), ("12\n",)], "v string")
    assert [r[0] for r in value.select(F.col("v").rlike(tr.INTEGER_TEXT)).collect()] == [True, False]
