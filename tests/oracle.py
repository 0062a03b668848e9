"""Comparing a Spark result with the result of reference SQL run in DuckDB.

Rows are compared as multisets: both sides are turned into sorted lists of
normalized tuples, so row order never matters while repeats do.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``tables_dir`` as a view of its name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _key(t):
    return tuple((x is None, repr(type(x)), repr(x)) for x in t)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    values = pdf[columns].astype(object).where(pdf[columns].notna(), None).values.tolist()
    rows = [tuple(_norm(v) for v in row) for row in values]
    return sorted(rows, key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Columns and normalized rows of a Spark DataFrame, without Arrow type surprises."""
    columns = df.columns
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return columns, sorted(rows, key=_key)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    return columns, sorted(rows, key=_key)


def _doubles_last(row: tuple) -> tuple:
    doubles = [x for x in row if isinstance(x, float)]
    return _key(x for x in row if not isinstance(x, float)), doubles


def _close(a: tuple, b: tuple, tolerance: float) -> bool:
    both_double = lambda x, y: isinstance(x, float) and isinstance(y, float)
    return all(math.isclose(x, y, rel_tol=tolerance) if both_double(x, y) else x == y for x, y in zip(a, b))


def diff(spark_side, sql_side, limit: int = 5, tolerance: float = 0.0) -> str | None:
    """None when both sides hold the same columns and rows, else a short report.

    Sums of doubles depend on the order of addition; ``tolerance`` is the relative
    difference that doubles may show.
    """
    (sc, sr), (qc, qr) = spark_side, sql_side
    if sc != qc:
        return f"columns differ: spark {sc} vs sql {qc}"
    if sr == qr:
        return None
    if tolerance and len(sr) == len(qr):
        pairs = zip(sorted(sr, key=_doubles_last), sorted(qr, key=_doubles_last))
        if all(_close(a, b, tolerance) for a, b in pairs):
            return None
    from collections import Counter

    a, b = Counter(sr), Counter(qr)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (
        f"rows differ: spark {len(sr)} vs sql {len(qr)}; "
        f"only in spark {only_spark}; only in sql {only_sql}"
    )
