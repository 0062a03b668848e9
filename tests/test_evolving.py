"""Tables whose columns change from one drop to the next."""

import pytest

from tidepool.catalog import LakehouseError
from tidepool.operators.evolving import append_evolving, load_drops
from tidepool.runtime import run_tag


def test_columns_join_and_widen_while_files_stay(spark, lh):
    name = f"drops_{run_tag()}"
    first = append_evolving(lh, spark.createDataFrame([(1, "a"), (1, "a"), (None, "")], "n int, t string"), name)
    files = set(first.inputFiles())
    assert sorted(map(tuple, first.collect()), key=str) == sorted([(1, "a"), (1, "a"), (None, "")], key=str)

    wider = spark.createDataFrame([([], 1 << 40), (None, 2)], "tags array<string>, n long")
    narrow = spark.createDataFrame([("b", 7)], "t string, n int")
    table = load_drops(lh, [wider, narrow], name)
    assert table.dtypes == [("n", "bigint"), ("t", "string"), ("tags", "array<string>")]
    want = [(1, "a", None), (1, "a", None), (None, "", None), (1 << 40, None, []), (2, None, None), (7, "b", None)]
    assert sorted(map(tuple, table.collect()), key=str) == sorted(want, key=str)
    assert files < set(table.inputFiles())


def test_other_changes_of_type_are_refused(spark, lh):
    name = f"drops_{run_tag()}"
    append_evolving(lh, spark.createDataFrame([(1,)], "n long"), name)
    for kind in ("string", "double"):
        with pytest.raises(LakehouseError):
            append_evolving(lh, spark.createDataFrame([], f"n {kind}"), name)
    assert lh.read_table(name).count() == 1
