"""Operators over the text (CSV and JSON-lines) files of shortcut folders.

A text file arrives as one row holding its whole content. Files are small
next to a task (the landing zone writes them at up to about 100 KB), and a
CSV file whose quoted fields span lines cannot be split between tasks
anyway; Spark's own multi-line CSV reader reads such a file in one task too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BOM = "\ufeff"


def option(name: str, options_json: Column | str = "options_json") -> Column:
    """A reader option from the definition's JSON object of options, null when absent."""
    opts = F.col(options_json) if isinstance(options_json, str) else options_json
    return F.get_json_object(opts, f"$.{name}")


def with_declared_names(defs: DataFrame, alias: str) -> DataFrame:
    """Add the column names of each definition's column list (``a STRING, b INT``), or null.

    Definitions are configuration, a few rows however much data they name, so
    their distinct column lists are parsed by the driver.
    """
    lists = [r[0] for r in defs.select("schema_ddl").distinct().collect() if (r[0] or "").strip()]
    names = [(ddl, StructType.fromDDL(ddl).names) for ddl in lists]
    known = defs.sparkSession.createDataFrame(names, f"schema_ddl STRING, {alias} ARRAY<STRING>")
    return defs.join(known, "schema_ddl", "left")


def first_line(content: Column | str = "content") -> Column:
    """Text before the first line break (LF, or CRLF without the CR), byte-order mark removed."""
    c = F.col(content) if isinstance(content, str) else content
    no_bom = F.regexp_replace(c, f"^{BOM}", "")
    return F.regexp_replace(F.substring_index(no_bom, "\n", 1), "\r$", "")


def _lower_all(arr: Column) -> Column:
    return F.transform(arr, lambda x: F.lower(x))


def file_shortcuts(listing: DataFrame, defs: DataFrame) -> DataFrame:
    """Each listed file once with the definition of the shortcut whose folder holds it."""
    files = listing.select("file_id", "shortcut_id").distinct()
    return files.join(defs, "shortcut_id", "inner")


def csv_header_check(bodies: DataFrame, listing: DataFrame, defs: DataFrame) -> DataFrame:
    """Per CSV file of a shortcut declared with a header: its header line and whether it fits.

    The header fits when it splits on the shortcut's ``sep`` (``,`` when not
    given) into exactly the declared column names in order, ignoring case.
    """
    csv_defs = defs.where((F.lower(F.trim("file_format")) == "csv") & (option("header") == "true"))
    csv_defs = with_declared_names(csv_defs, "_names").select(
        "shortcut_id", F.coalesce(option("sep"), F.lit(",")).alias("_sep"), "_names"
    )
    files = file_shortcuts(listing, csv_defs)
    header = first_line()
    fields = F.split(header, F.concat(F.lit("\\Q"), F.col("_sep"), F.lit("\\E")), -1)
    ok = F.coalesce(_lower_all(fields) == _lower_all(F.col("_names")), F.lit(False))
    return bodies.join(files, "file_id", "inner").select(
        "file_id", "shortcut_id", header.alias("header_line"), ok.alias("header_ok")
    )
