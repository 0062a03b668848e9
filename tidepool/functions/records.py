"""Column expressions for change records, file listings and shortcut definitions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed into scans where Catalyst can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The ten columns that make up one change record.
RECORD_COLUMNS = [
    "entity_key", "op", "event_ts", "seq", "region",
    "amount", "qty", "tags", "attrs", "note",
]
RECORD_SCHEMA = StructType([
    StructField("entity_key", StringType()),
    StructField("op", StringType()),
    StructField("event_ts", TimestampNTZType()),
    StructField("seq", LongType()),
    StructField("region", StringType()),
    StructField("amount", DecimalType(18, 2)),
    StructField("qty", IntegerType()),
    StructField("tags", ArrayType(StringType())),
    StructField("attrs", StringType()),
    StructField("note", StringType()),
])
# The eight columns that text (CSV and JSON) files carry.
TEXT_RECORD_COLUMNS = ["entity_key", "op", "event_ts", "seq", "region", "amount", "qty", "note"]
TEXT_RECORD_SCHEMA = StructType([f for f in RECORD_SCHEMA.fields if f.name in TEXT_RECORD_COLUMNS])
# Columns of a current-state row.
STATE_COLUMNS = ["entity_key", "op", "event_ts", "seq", "region", "amount", "qty", "note"]

# Validation rules, in the order they are checked.
RULES = ("missing_key", "bad_op", "missing_event_ts", "missing_seq")
VALID_OPS = ("I", "U", "D")


def normalized_op(op: Column | str = "op") -> Column:
    """The change kind trimmed and upper-cased."""
    return F.upper(F.trim(F.col(op) if isinstance(op, str) else op))


def invalid_reason() -> Column:
    """The first validation rule a change record breaks, or null when valid."""
    op = normalized_op()
    return (
        F.when(F.col("entity_key").isNull() | (F.trim("entity_key") == ""), F.lit("missing_key"))
        .when(op.isNull() | ~op.isin(*VALID_OPS), F.lit("bad_op"))
        .when(F.col("event_ts").isNull(), F.lit("missing_event_ts"))
        .when(F.col("seq").isNull(), F.lit("missing_seq"))
    )


def is_valid() -> Column:
    op = normalized_op()
    return (
        F.col("entity_key").isNotNull()
        & (F.trim("entity_key") != "")
        & op.isin(*VALID_OPS)
        & F.col("event_ts").isNotNull()
        & F.col("seq").isNotNull()
    )


def normalized_region(region: Column | str = "region") -> Column:
    """Region trimmed and lower-cased; null and blank become null."""
    r = F.lower(F.trim(F.col(region) if isinstance(region, str) else region))
    return F.when(r != "", r)


def is_hidden_path(rel_path: Column | str = "rel_path") -> Column:
    """True when any '/'-separated segment starts with '_' or '.'."""
    p = F.col(rel_path) if isinstance(rel_path, str) else rel_path
    return p.rlike(r"(^|/)[_.]")


def path_dir(rel_path: Column | str = "rel_path") -> Column:
    """The directory part of a relative path, without the final '/'; '' at the top."""
    p = F.col(rel_path) if isinstance(rel_path, str) else rel_path
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def unescape_path_value(value: Column) -> Column:
    """Undo Hive-style path escaping (%XX) of a partition value.

    ``__HIVE_DEFAULT_PARTITION__`` stands for null. A ``+`` is protected so
    it is not decoded as a space.
    """
    decoded = F.url_decode(F.regexp_replace(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25"), r"\+", "%2B"))
    return F.when(value == "__HIVE_DEFAULT_PARTITION__", F.lit(None).cast("string")).otherwise(decoded)


def partition_value(directory: Column | str, key: str) -> Column:
    """The raw (escaped) value of a ``key=value`` segment of a directory path, null when absent."""
    d = F.col(directory) if isinstance(directory, str) else directory
    raw = F.regexp_extract(d, rf"(?:^|/){key}=([^/]*)(?:/|$)", 1)
    has = d.rlike(rf"(?:^|/){key}=")
    return F.when(has, raw)


def name_ok(part: Column) -> Column:
    """The name rule for a schema or table name part, without trimming."""
    return part.isNotNull() & part.rlike(r"^[A-Za-z_][A-Za-z0-9_]*\z")


def qualified_name(schema_name: Column | str = "schema_name",
                   shortcut_name: Column | str = "shortcut_name",
                   default_schema: str = "dbo") -> Column:
    """``schema.name`` lower-cased, the schema defaulting; null when a part breaks the rule."""
    s = F.col(schema_name) if isinstance(schema_name, str) else schema_name
    n = F.col(shortcut_name) if isinstance(shortcut_name, str) else shortcut_name
    s = F.coalesce(s, F.lit(default_schema))
    return F.when(name_ok(s) & name_ok(n), F.concat(F.lower(s), F.lit("."), F.lower(n)))


def to_cents(price: Column | str) -> Column:
    """A money amount in whole cents, rounded half away from zero, as BIGINT."""
    p = F.col(price) if isinstance(price, str) else price
    return F.round(p * 100).cast("bigint")


def path_only(uri: str) -> str:
    """The path part of a file URI, percent-escapes decoded (``file:///a%20b/`` is ``/a b/``)."""
    from urllib.parse import unquote, urlsplit

    parts = urlsplit(uri)
    return unquote(parts.path if parts.scheme else uri)


def relative_path(file_path: Column | str, folder: str) -> Column:
    """The path of a scanned file below ``folder``, as written in the folder (not URI-escaped).

    Spark reports scanned files as URIs (``_metadata.file_path``), with spaces and
    ``%`` escaped; the result undoes that escaping so it equals the stored name,
    for example ``region=a%2Fb/part-0.parquet``.
    """
    p = F.col(file_path) if isinstance(file_path, str) else file_path
    no_scheme = F.regexp_replace(p, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    decoded = F.url_decode(F.regexp_replace(no_scheme, r"\+", "%2B"))
    prefix = path_only(folder).rstrip("/") + "/"
    return F.when(decoded.startswith(prefix), F.substring(decoded, len(prefix) + 1, 1 << 30))


def wall_clock_micros(column: str) -> Column:
    """Microseconds from 1970 to a TIMESTAMP_NTZ, whatever the session's time zone."""
    c = f"`{column}`"
    return F.expr(
        f"unix_date(to_date({c})) * 86400000000L + hour({c}) * 3600000000L "
        f"+ minute({c}) * 60000000L + CAST(date_part('SECOND', {c}) * 1000000 AS BIGINT)"
    )
