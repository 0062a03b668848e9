"""Erasing every record of given keys from a stored table.

Only partitions that hold such records are rewritten. What remains of them is
first stored as a table of its own, complete, and then put in place of the old
partitions. An erasure that stops before that leaves the table as it was. One that
stops while partitions are replaced is finished by the next one, from the stored
rows, whatever state the partitions are in. The old files are gone afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.catalog import Lakehouse, LakehouseError, sql_string


#: Up to so many keys are sent to all tasks, which then leave every other row where it is.
KEYS_SENT = 5_000_000


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> F.Column:
    """Equality of all columns, null with null."""
    return F.struct(*(left[c] for c in columns)) == F.struct(*(right[c] for c in columns))


def erase_keys(lh: Lakehouse, name: str, keys: DataFrame) -> None:
    """Erase the rows of table ``name`` whose values in the columns of ``keys`` are among its rows.

    Keys compare exactly and null matches nothing. The table must be partitioned;
    the fewer partitions a key's rows lie in, the less is rewritten. After an
    erasure that stopped, run this again before anything else writes to the table.
    """
    partitions = lh._partition_columns(lh.qualify(name))
    if lh.table_type(name) != "MANAGED" or not partitions:
        raise LakehouseError(f"{lh.qualify(name)} is not a stored table with partitions")
    _finish(lh, name, partitions)
    table, keys = lh.read_table(name), keys.persist()
    try:
        few = keys.count() <= KEYS_SENT
        sent = F.broadcast(keys) if few else keys
        held = table.join(sent, keys.columns, "left_semi").select(*partitions).distinct()
        lh.write_table(held, f"{name}_partitions_erased", mode="overwrite")
        held = lh.read_table(f"{name}_partitions_erased")
        if not held.isEmpty():
            rows = table.join(F.broadcast(held), _same(table, held, partitions), "left_semi")
            rows = rows.join(sent, keys.columns, "left_anti").select(*table.columns)
            # Joins that shuffle scatter the rows of a partition.
            rows = rows if few else rows.hint("rebalance", *partitions)
            lh.write_table(rows, f"{name}_rows_left", partition_by=partitions)
    finally:
        keys.unpersist()
    _finish(lh, name, partitions)


def _finish(lh: Lakehouse, name: str, partitions: list[str]) -> None:
    """Put stored remaining rows in place of the partitions they come from, if an erasure has got that far."""
    if lh.table_type(f"{name}_rows_left"):
        rows, held = lh.read_table(f"{name}_rows_left"), lh.read_table(f"{name}_partitions_erased")
        lh.write_table(rows, name, mode="overwrite", replace_partitions=True)
        emptied = held.join(rows.select(*partitions).distinct(), _same(held, rows, partitions), "left_anti")
        columns = ", ".join(f"`{c}`" for c in rows.columns if c not in partitions)
        for values in emptied.collect():
            which = ", ".join(f"`{c}` = {'NULL' if v is None else sql_string(v)}" for c, v in values.asDict().items())
            lh.spark.sql(
                f"INSERT OVERWRITE TABLE {lh.qualify(name)} PARTITION ({which}) "
                f"SELECT {columns} FROM {lh.qualify(name)}_rows_left WHERE false"
            )
        lh.drop_table(f"{name}_rows_left")
    if lh.table_type(f"{name}_partitions_erased"):
        lh.drop_table(f"{name}_partitions_erased")
