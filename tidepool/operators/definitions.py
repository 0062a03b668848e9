"""Operators over shortcut definitions as users entered them.

A definition has ``shortcut_id``, ``shortcut_name``, ``schema_name``, ``kind``,
``target_uri``, ``file_format``, ``schema_ddl``, ``options_json``, ``state`` and
``defined_ts``. These tables are small configuration, but the operators are
still plain DataFrame plans so they compose with the file tables they feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.catalog import SHORTCUT_FORMATS, TEXT_FORMATS
from tidepool.functions.records import name_ok, qualified_name
from tidepool.sources.shortcuts import FILE_KINDS


def normalized_format() -> F.Column:
    """The declared file format trimmed and lower-cased (null stays null)."""
    return F.lower(F.trim("file_format"))


def validate_definitions(defs: DataFrame, default_schema: str = "dbo") -> DataFrame:
    """Per definition: qualified name, format, whether it can be attached and why not.

    Checks, first failing one wins: ``bad_name``, ``unsupported_kind``,
    ``unsupported_format``, ``missing_schema`` (CSV or JSON without a column
    list). The ``state`` switch does not bear on the result.
    """
    schema = F.coalesce(F.col("schema_name"), F.lit(default_schema))
    fmt = normalized_format()
    reason = (
        F.when(~(name_ok(schema) & name_ok(F.col("shortcut_name"))), F.lit("bad_name"))
        .when(F.col("kind").isNull() | ~F.col("kind").isin(*FILE_KINDS), F.lit("unsupported_kind"))
        .when(fmt.isNull() | ~fmt.isin(*SHORTCUT_FORMATS), F.lit("unsupported_format"))
        .when(
            fmt.isin(*TEXT_FORMATS)
            & (F.col("schema_ddl").isNull() | (F.trim("schema_ddl") == "")),
            F.lit("missing_schema"),
        )
    )
    return defs.select(
        "shortcut_id",
        qualified_name(default_schema=default_schema).alias("qualified_name"),
        fmt.alias("fmt"),
        reason.isNull().alias("attachable"),
        reason.alias("reason"),
    )


def attachable_definitions(defs: DataFrame, fmts: tuple[str, ...] | None = None,
                           default_schema: str = "dbo") -> DataFrame:
    """The full definitions that can be attached, optionally only of some formats."""
    checked = validate_definitions(defs, default_schema).where("attachable")
    if fmts is not None:
        checked = checked.where(F.col("fmt").isin(*fmts))
    return defs.join(checked.select("shortcut_id", "qualified_name", "fmt"), "shortcut_id", "inner")


def effective_definitions(defs: DataFrame, default_schema: str = "dbo") -> DataFrame:
    """Per qualified name, the latest definition and the ids it replaced.

    Only definitions whose name parts pass the name rule take part. The
    latest has the greatest ``defined_ts``, ties going to the larger id.
    """
    named = defs.select(
        qualified_name(default_schema=default_schema).alias("qualified_name"),
        "shortcut_id",
        "target_uri",
        "defined_ts",
    ).where(F.col("qualified_name").isNotNull())
    grouped = named.groupBy("qualified_name").agg(
        F.max(F.struct("defined_ts", "shortcut_id", "target_uri")).alias("_latest"),
        F.count(F.lit(1)).alias("n_definitions"),
        F.collect_list("shortcut_id").alias("_ids"),
    )
    return grouped.select(
        "qualified_name",
        F.col("_latest.shortcut_id").alias("shortcut_id"),
        F.col("_latest.target_uri").alias("target_uri"),
        "n_definitions",
        F.array_sort(F.array_remove("_ids", F.col("_latest.shortcut_id"))).alias("replaced_ids"),
    )
