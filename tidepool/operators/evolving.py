"""Tables that take rows whose columns change over time, without rewriting what they hold."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tidepool.catalog import Lakehouse, LakehouseError, split_name
from tidepool.runtime import run_tag

#: Number types whose stored values can be read as another type.
WIDER = {
    ("byte", "short"), ("byte", "integer"), ("byte", "long"), ("short", "integer"), ("short", "long"), ("integer", "long"),
    ("byte", "double"), ("short", "double"), ("integer", "double"), ("float", "double"), ("decimal", "decimal"),
}


def merged_schema(lh: Lakehouse, old: StructType, new: StructType) -> StructType:
    """The columns of both, matched by name; of two number types, the one that holds all values of both.

    Parquet files with the narrower type stay readable as the wider one. Any
    other change of a column's type is refused.
    """
    before = {f.name.lower(): f.dataType for f in old}
    for f in new:
        was = before.get(f.name.lower(), f.dataType)
        if was != f.dataType and not (isinstance(was, NumericType) and isinstance(f.dataType, NumericType)):
            raise LakehouseError(f"column {f.name} cannot change from {was.simpleString()} to {f.dataType.simpleString()}")
    empty = [lh.spark.createDataFrame([], s) for s in (old, new)]
    merged = empty[0].unionByName(empty[1], allowMissingColumns=True).schema
    for f in merged:
        was = before.get(f.name.lower(), f.dataType)
        if was != f.dataType and (was.typeName(), f.dataType.typeName()) not in WIDER:
            raise LakehouseError(f"stored values of {f.name} cannot be read as {f.dataType.simpleString()}")
    return merged


def append_evolving(lh: Lakehouse, df: DataFrame, name: str) -> DataFrame:
    """Add rows to table ``name``, whose columns may be fewer, more or in another order, and return its scan.

    Columns match by name; a row has null where its drop lacked a column. Files
    only ever join the table's folder. When columns are new, a definition with
    all of them is registered over the same files, and the name points there.
    Calling this twice with the same rows adds them twice.
    """
    schema_name, table = split_name(name, lh.default_schema)
    qualified, kind = lh.qualify(name), lh.table_type(name)
    if kind not in (None, "VIEW"):
        raise LakehouseError(f"{qualified} is a table with fixed columns")
    lh.ensure_schema(schema_name)
    folder = f"{lh.root}/{schema_name}.db/{table}_drops"
    old = lh.read_table(name).schema if kind else StructType()
    schema = merged_schema(lh, old, df.schema) if kind else df.schema
    types = {f.name.lower(): f.dataType for f in schema}
    df.select(*[F.col(f"`{c}`").cast(types[c.lower()]).alias(c) for c in df.columns]).write.mode("append").parquet(folder)
    # A definition made anew also finds the new files.
    layout = f"{qualified}_layout_{run_tag()}"
    lh.spark.catalog.createTable(layout, path=folder, source="parquet", schema=schema)
    lh.spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS SELECT * FROM {layout}")
    return lh.read_table(name)


def load_drops(lh: Lakehouse, drops: Iterable[DataFrame], name: str) -> DataFrame:
    """Append drops in order to one table and return its scan."""
    for drop in drops:
        append_evolving(lh, drop, name)
    return lh.read_table(name)
