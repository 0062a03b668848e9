"""Records of CSV and JSON-lines shortcut files, checked against the declared schema.

Spark's own CSV and JSON readers convert leniently (a CSV decimal may carry
grouping commas, a JSON string may stand for a number) and lose the raw text
of a bad record. Loading jobs need a strict, stated rule and the exact text
of every record they set aside, so the files are read whole and split into
records here, and every field is checked and converted with Spark
expressions:

* JSON lines are read line by line, so large files are split between tasks,
  parsed with ``try_parse_json`` into a VARIANT and checked by the variant type
  of each field; all of it runs in the JVM.
* CSV records can span lines inside quotes, so a file is split into records
  and fields by a short sequential scan in Python, run per file inside
  ``mapInPandas``; checking and converting the fields is again Spark
  expressions.

CSV files are read whole, one row per file. Landing files are small (the
landing zone writes them at up to about 100 KB), and a CSV file whose records
span lines cannot be split between tasks anyway. Spark spreads the files
over tasks, so the work grows with the number of files, not with one task.

Rules of a well-formed record, per declared type:

* ``TIMESTAMP_NTZ``: ``yyyy-MM-dd``, a space or ``T``, ``HH:mm:ss``, then
  optionally ``.`` and 1 to 6 digits, naming a real moment.
* ``BIGINT`` and ``INT``: an optional ``-`` and digits, in range.
* ``DECIMAL(18,2)``: an optional ``-``, digits, optionally ``.`` and 1 or 2
  digits, in range. In JSON, also any JSON number, rounded to cents.
* ``STRING``: any text, kept exactly.

In CSV an unquoted empty field is null and a quoted one is empty text (null
for non-text columns). In JSON a missing field or ``null`` is null, unknown
fields are ignored, names match exactly, and a field's JSON type must fit:
strings for text and times, integers for ``BIGINT`` and ``INT``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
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

from tidepool.functions.records import TEXT_RECORD_SCHEMA, relative_path

BOM = "\ufeff"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
INTEGER_TEXT = r"^-?\d+\z"
CENTS_TEXT = r"^-?\d+(\.\d{1,2})?\z"

# Layout of a split file: one row per record, in file order.
SPLIT_SCHEMA = StructType([
    StructField("shortcut_id", LongType()),
    StructField("rel_path", StringType()),
    StructField("record_no", LongType()),
    StructField("raw", StringType()),
    StructField("fields", ArrayType(StringType())),
])


# -- reading files whole ------------------------------------------------------------
def folder_exists(spark: SparkSession, uri: str) -> bool:
    """Whether ``uri`` names an existing folder, asked of its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def whole_files(spark: SparkSession, shortcut_id: int, location: str) -> DataFrame | None:
    """One row per data file below ``location``: shortcut id, path below the folder, text.

    Hidden files (names starting with ``_`` or ``.``) are skipped by Spark's
    file listing. Returns None when the folder does not exist.
    """
    if not folder_exists(spark, location):
        return None
    files = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .load(location)
    )
    return files.select(
        F.lit(shortcut_id).cast("bigint").alias("shortcut_id"),
        relative_path(F.col("_metadata.file_path"), location).alias("rel_path"),
        F.col("value").alias("content"),
    )


# -- CSV ----------------------------------------------------------------------------
_QUOTED = re.compile(r'"((?:[^"]|"")*)"', re.S)


def split_csv(text: str, sep: str, header: bool) -> list[tuple[str, list[str | None] | None]]:
    """Split CSV text into records: (raw text, fields), fields None when the record breaks the quoting.

    A leading byte-order mark is dropped; records end at an LF or CRLF outside
    quotes; the raw text keeps inner line breaks but not the final one. Blank
    lines, and the first line when ``header``, are not records. An unquoted
    empty field is None, a quoted field has its doubled quotes undone.
    """
    if text.startswith(BOM):
        text = text[1:]
    unquoted = re.compile(r'[^"\r\n' + re.escape(sep) + r"]*")
    n, i, line = len(text), 0, 0
    out: list[tuple[str, list[str | None] | None]] = []
    while i < n:
        start, fields, ok = i, [], True
        while True:
            if text[i:i + 1] == '"':
                m = _QUOTED.match(text, i)
                if m is None:
                    ok, end, i = False, n, n
                    break
                fields.append(m.group(1).replace('""', '"'))
            else:
                m = unquoted.match(text, i)
                fields.append(m.group(0) or None)
            i = m.end()
            if sep and text.startswith(sep, i):
                i += len(sep)
                continue
            if i >= n:
                end = n
            elif text[i] == "\n":
                end, i = i, i + 1
            elif text.startswith("\r\n", i):
                end, i = i, i + 2
            else:
                # A quote inside an unquoted field, text after a closing quote or
                # a lone CR: the record runs to the end of its line.
                ok = False
                nl = text.find("\n", i)
                end, i = (n, n) if nl < 0 else (nl, nl + 1)
                if end > start and text[end - 1] == "\r":
                    end -= 1
            break
        raw = text[start:end]
        first = line == 0
        line += 1
        if (header and first) or raw == "":
            continue
        out.append((raw, fields if ok else None))
    return out


def _split_csv_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = {c: [] for c in SPLIT_SCHEMA.fieldNames()}
        for sid, path, content, sep, header in zip(
            pdf["shortcut_id"], pdf["rel_path"], pdf["content"], pdf["sep"], pdf["header"]
        ):
            for no, (raw, fields) in enumerate(split_csv(content or "", sep, bool(header))):
                rows["shortcut_id"].append(int(sid))
                rows["rel_path"].append(path)
                rows["record_no"].append(no)
                rows["raw"].append(raw)
                rows["fields"].append(fields)
        if rows["raw"]:
            yield pd.DataFrame({c: pd.Series(v, dtype=object) for c, v in rows.items()})


def csv_records(files: DataFrame) -> DataFrame:
    """Split whole CSV files (``shortcut_id, rel_path, content, sep, header``) into records."""
    return files.select("shortcut_id", "rel_path", "content", "sep", "header").mapInPandas(
        _split_csv_batches, SPLIT_SCHEMA
    )


# -- JSON lines -----------------------------------------------------------------------
def json_lines(spark: SparkSession, shortcut_id: int, location: str) -> DataFrame | None:
    """The non-empty lines of the JSON-lines files below ``location``, a CR before LF dropped.

    Returns None when the folder does not exist.
    """
    if not folder_exists(spark, location):
        return None
    lines = spark.read.format("text").options(recursiveFileLookup="true", lineSep="\n").load(location)
    return lines.select(
        F.lit(shortcut_id).cast("bigint").alias("shortcut_id"),
        relative_path(F.col("_metadata.file_path"), location).alias("rel_path"),
        F.regexp_replace("value", f"^{BOM}|\\r\\z", "").alias("raw"),
    ).where(F.col("raw") != "")


# -- checking and converting ------------------------------------------------------------
def _text_field(value: Column, dtype) -> tuple[Column, Column]:
    """(converted value, converts) for a text field under the strict rule."""
    blank = value.isNull() | (value == "")
    if isinstance(dtype, StringType):
        return value, F.lit(True)
    if isinstance(dtype, TimestampNTZType):
        converted = F.when(value.rlike(TIMESTAMP_TEXT), _try_cast(F.regexp_replace(value, "T", " "), "timestamp_ntz"))
    elif isinstance(dtype, (LongType, IntegerType)):
        converted = F.when(value.rlike(INTEGER_TEXT), _try_cast(value, dtype.simpleString()))
    elif isinstance(dtype, DecimalType):
        converted = F.when(value.rlike(CENTS_TEXT), _try_cast(value, dtype.simpleString()))
    else:
        converted = _try_cast(value, dtype.simpleString())
    ok = blank | converted.isNotNull()
    return F.when(~blank, converted), ok


def _try_cast(value: Column, type_name: str) -> Column:
    return value.try_cast(type_name)


def typed_csv_records(records: DataFrame, schema: StructType = TEXT_RECORD_SCHEMA) -> DataFrame:
    """Split CSV records with ``well_formed`` and the declared columns converted.

    A record is well-formed when it kept to the quoting, has exactly as many
    fields as the schema and each field converts to its declared type.
    """
    fields = F.col("fields")
    right_count = fields.isNotNull() & (F.size(fields) == len(schema.fields))
    values, oks = [], []
    for pos, f in enumerate(schema.fields):
        value, ok = _text_field(F.get(fields, pos), f.dataType)
        values.append(F.when(right_count, value).alias(f.name))
        oks.append(ok)
    well_formed = right_count
    for ok in oks:
        well_formed = well_formed & F.coalesce(ok, F.lit(False))
    return records.select(
        "shortcut_id", "rel_path", "raw", well_formed.alias("well_formed"), *values
    )


def _json_field(doc: Column, name: str, dtype) -> tuple[Column, Column]:
    """(converted value, fits) for field ``name`` of a parsed JSON object."""
    path = "$." + name
    field = F.try_variant_get(doc, path, "variant")
    kind = F.schema_of_variant(field)
    absent = field.isNull() | (kind == "VOID")
    if isinstance(dtype, StringType):
        converted = F.when(kind == "STRING", F.variant_get(field, "$", "string"))
    elif isinstance(dtype, TimestampNTZType):
        text = F.when(kind == "STRING", F.variant_get(field, "$", "string"))
        converted = F.when(text.rlike(TIMESTAMP_TEXT), _try_cast(F.regexp_replace(text, "T", " "), "timestamp_ntz"))
    elif isinstance(dtype, (LongType, IntegerType)):
        converted = F.when(kind == "BIGINT", F.try_variant_get(field, "$", dtype.simpleString()))
    elif isinstance(dtype, DecimalType):
        text = F.when(kind == "STRING", F.variant_get(field, "$", "string"))
        number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE", "FLOAT")
        converted = F.when(
            number, F.try_variant_get(field, "$", dtype.simpleString())
        ).when(text.rlike(CENTS_TEXT), _try_cast(text, dtype.simpleString()))
    else:
        converted = F.try_variant_get(field, "$", dtype.simpleString())
    ok = absent | converted.isNotNull()
    return F.when(~absent, converted), ok


def typed_json_lines(lines: DataFrame, schema: StructType = TEXT_RECORD_SCHEMA) -> DataFrame:
    """JSON lines with ``well_formed`` and the declared columns converted.

    A line is well-formed when all of it is one JSON object (of a repeated key
    the last value counts) and each declared field present fits its type. The
    parser ignores what follows a value, so the line is parsed as the first of
    two array elements; the second, a hash of the line, proves that it was
    reached.
    """
    mark = F.xxhash64("raw")
    key = "spark.sql.variant.allowDuplicateKeys"
    session = lines.sparkSession
    previous = session.conf.get(key)
    session.conf.set(key, "true")
    try:
        both = lines.select("*", F.try_parse_json(F.concat(F.lit("["), "raw", F.lit(","), mark, F.lit("]"))).alias("_both"))
    finally:
        session.conf.set(key, previous)
    whole = (F.try_variant_get("_both", "$[1]", "bigint") == mark) & F.try_variant_get("_both", "$[2]", "variant").isNull()
    parsed = both.withColumn("_doc", F.when(whole, F.try_variant_get("_both", "$[0]", "variant")))
    is_object = F.col("_doc").isNotNull() & F.schema_of_variant("_doc").startswith("OBJECT")
    values, oks = [], []
    for f in schema.fields:
        value, ok = _json_field(F.col("_doc"), f.name, f.dataType)
        values.append(F.when(is_object, value).alias(f.name))
        oks.append(ok)
    well_formed = is_object
    for ok in oks:
        well_formed = well_formed & F.coalesce(ok, F.lit(False))
    return parsed.select(
        "shortcut_id", "rel_path", "raw", well_formed.alias("well_formed"), *values
    )


def well_formed(typed: DataFrame, columns: Sequence[str]) -> DataFrame:
    return typed.where("well_formed").select("shortcut_id", "rel_path", *columns)


def malformed(typed: DataFrame) -> DataFrame:
    return typed.where(~F.col("well_formed")).select("shortcut_id", "rel_path", "raw")
