"""Shortcut jobs: the life of one shortcut, and attaching the definitions of each kind.

``shortcut_lifecycle`` walks a shortcut through attach, refused write,
refused and granted replacement, and drop, and proves with a content hash of
every file that the source folders were never touched.

``attach_definitions`` attaches every definition of the given kinds whose
name, kind, format and schema pass validation and reports, per definition,
whether the attach and a first read worked and why not. Remote stores need
their Hadoop connector and credentials in the session; service sources
(``crm_export``, ``doc_share``) have no file protocol and are refused.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.catalog import LakehouseError, ShortcutWriteError, TableExistsError
from tidepool.operators.definitions import validate_definitions
from tidepool.plans.records import open_lakehouse
from tidepool.runtime import new_run_dir, run_tag
from tidepool.sources.shortcuts import REMOTE_KINDS, SERVICE_KINDS, folder_uri, reader_options, uri_scheme
from tidepool.sources.tables import read_input

CUSTOMER_COLUMNS = ["c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]
SHORTCUT_LIFECYCLE_SQL = "SELECT c_custkey, c_name, c_nationkey, c_acctbal, c_mktsegment FROM customer"


def file_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Path, length and SHA-256 of every file below ``folder``, computed by the executors."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", F.sha2("content", 256).alias("sha256"))
    )


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _refused(action, *errors) -> bool:
    try:
        action()
    except errors:
        return True
    return False


def shortcut_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach, refuse, replace and drop a shortcut; return what it read after the replacement.

    Raises ``LakehouseError`` when any refusal does not happen or a source
    file changes.
    """
    lh = open_lakehouse(spark)
    folder_a = new_run_dir(spark, "shortcut-a")
    folder_b = new_run_dir(spark, "shortcut-b")
    read_input(spark, tables_dir, "orders").write.mode("error").parquet(folder_a)
    read_input(spark, tables_dir, "customer").write.mode("error").parquet(folder_b)
    before = file_fingerprints(spark, folder_a).unionByName(file_fingerprints(spark, folder_b))
    # The hashes are cut from their lineage, so they are not recomputed from
    # the files after the steps below.
    before = before.checkpoint(eager=True)

    name = f"src_{run_tag()}"
    lh.attach_shortcut(name, folder_a)
    checks = {
        "append refused": _refused(
            lambda: lh.write_table(lh.read_table(name), name, mode="append"), ShortcutWriteError),
        "re-attach refused": _refused(lambda: lh.attach_shortcut(name, folder_b), TableExistsError),
    }
    after_replace = lh.attach_shortcut(name, folder_b, replace=True).select(*CUSTOMER_COLUMNS)
    managed = f"managed_{name}"
    lh.write_table(read_input(spark, tables_dir, "customer").limit(0), managed)
    checks["managed table kept"] = _refused(
        lambda: lh.attach_shortcut(managed, folder_a, replace=True), TableExistsError
    ) and lh.table_type(managed) == "MANAGED"
    lh.drop_shortcut(name)
    checks["name dropped"] = lh.table_type(name) is None
    after = file_fingerprints(spark, folder_a).unionByName(file_fingerprints(spark, folder_b))
    checks["files unchanged"] = _same_rows(before, after)
    failed = [k for k, ok in checks.items() if not ok]
    if failed:
        raise LakehouseError(f"shortcut lifecycle broke: {', '.join(failed)}")
    return after_replace


# -- attaching definitions by kind ------------------------------------------------------
ATTACH_STATUS_SCHEMA = (
    "shortcut_id BIGINT, qualified_name STRING, kind STRING, scheme STRING, fmt STRING, "
    "attached BOOLEAN, readable BOOLEAN, error STRING"
)


def attach_definitions(spark: SparkSession, defs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Try to attach every definition of ``kinds`` and report the outcome per definition.

    Definitions that fail validation are reported with their reason and not
    attached. A definition that passes is attached under its qualified name
    plus its id (``schema.name_<id>``), so repeated names do not replace each
    other, and read with a one-row probe. Definitions are configuration, one
    row per shortcut, so they are brought to the driver, which owns the
    catalog.
    """
    lh = open_lakehouse(spark)
    checked = validate_definitions(defs, lh.default_schema).select("shortcut_id", "qualified_name", "fmt", "reason")
    rows = (
        defs.where(F.col("kind").isin(*kinds))
        .join(checked, "shortcut_id", "inner")
        .orderBy("shortcut_id")
        .collect()
    )
    out = []
    for r in rows:
        kind, uri = r["kind"], r["target_uri"]
        status = dict(shortcut_id=int(r["shortcut_id"]), qualified_name=r["qualified_name"], kind=kind,
                      scheme=uri_scheme(uri or ""), fmt=r["fmt"], attached=False, readable=False, error=None)
        try:
            if kind in SERVICE_KINDS:
                folder_uri(kind, uri)
            if r["reason"] is not None:
                raise LakehouseError(r["reason"])
            options = reader_options(kind, json.loads(r["options_json"]) if r["options_json"] else {})
            options = {k: (str(v).lower() if isinstance(v, bool) else str(v)) for k, v in options.items()}
            name = f"{r['qualified_name']}_{r['shortcut_id']}"
            scan = lh.attach_shortcut(name, folder_uri(kind, uri), format=r["fmt"],
                                      schema=r["schema_ddl"] or None, options=options, replace=True)
            status["attached"] = True
            scan.limit(1).collect()
            status["readable"] = True
        except Exception as exc:
            status["error"] = _error_text(exc)
        out.append(status)
    return spark.createDataFrame(out, ATTACH_STATUS_SCHEMA)


def _error_text(exc: Exception) -> str:
    """The text of an error; for a JVM error, the Java exception's own message."""
    java = getattr(exc, "java_exception", None)
    return str(java.toString()) if java is not None else f"{type(exc).__name__}: {exc}"


def attach_remote_shortcuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach the definitions whose folders sit in remote object stores and report each outcome."""
    return attach_definitions(spark, read_input(spark, tables_dir, "shortcut_defs"), REMOTE_KINDS)


def attach_service_shortcuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the service-source definitions, which have no file protocol and cannot be attached."""
    return attach_definitions(spark, read_input(spark, tables_dir, "shortcut_defs"), SERVICE_KINDS)
