"""Jobs on change records shuffle rows once and give each task a bounded number of them."""

import re

import pytest
from tidepool.operators import erasure, listings
from tidepool.runtime import run_tag


def change_rows(spark, n=400):
    return spark.range(n).selectExpr(
        "id % 7 AS file_id", "concat('e', id % 50) AS entity_key", "'I' AS op", "TIMESTAMP_NTZ'2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, id % 90) AS event_ts",
        "id % 100 AS seq", "'x' AS region", "CAST(1.25 AS DECIMAL(18,2)) AS amount", "1 AS qty", "array('t') AS tags", "CAST(null AS string) AS attrs", "'n' AS note",
    )


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    lambda rows, tasks: listings.file_load_audit(rows, rows.sparkSession.createDataFrame(
        [], "file_id long, shortcut_id long, rel_path string, size_bytes long"), tasks),
])
def test_records_are_dealt_to_tasks_before_they_are_grouped(spark, job):
    rows = change_rows(spark)
    dealt, plain = job(rows, 3), job(rows, None)
    below = plan_of(dealt).split("REPARTITION_BY_NUM")
    assert len(below) == 2 and not re.search(r"Aggregate\(key.*entity_key", below[1])
    assert sorted(map(repr, dealt.collect())) == sorted(map(repr, plain.collect()))


@pytest.mark.parametrize("sent", [erasure.KEYS_SENT, 0])
def test_erasing_few_keys_shuffles_no_rows(spark, lh, monkeypatch, sent):
    monkeypatch.setattr(erasure, "KEYS_SENT", sent)
    name, plans, write = f"items_{run_tag()}", [], type(lh).write_table

    def watched(lh, df, table, *args, **kwargs):
        if table == f"{name}_rows_left":
            plans.append(plan_of(df))
        return write(lh, df, table, *args, **kwargs)

    lh.write_table(spark.range(60).selectExpr("id", "id % 10 AS key", "id % 3 AS part"), name, partition_by=["part"])
    monkeypatch.setattr(type(lh), "write_table", watched)
    erasure.erase_keys(lh, name, spark.range(2).withColumnRenamed("id", "key"))
    assert sorted(r.id for r in lh.read_table(name).collect()) == [i for i in range(60) if i % 10 > 1]
    assert len(plans) == 1 and ("Exchange hashpartitioning" in plans[0] or "REBALANCE" in plans[0]) == (sent == 0)
