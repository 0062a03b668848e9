"""Loading the files of shortcut folders into bronze lakehouse tables.

A landing target is one attachable shortcut definition together with the
folder it reads (``location``, the definition's ``target_uri`` unless a
deployment maps it elsewhere) and the partition layout of that folder. Each
target is attached in place as a shortcut, its partitions recovered, and its
scan extended with lineage: the shortcut id and each record's file path
relative to the folder. The scans of all targets are unioned into one plan, so
Spark reads every folder in parallel and writes the bronze table in one job.

The partition layout comes from the folder's file listing: a shortcut whose
data files sit under ``key=value`` directories is partitioned by those keys
(``region`` is text, ``load_date`` a date); one whose files sit under
``yyyy/MM/dd`` folders is read recursively without partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType

from tidepool.catalog import Lakehouse
from tidepool.functions.records import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    is_hidden_path,
    partition_value,
    path_dir,
    path_only,
    relative_path,
    unescape_path_value,
)
from tidepool.operators.definitions import attachable_definitions

# Types of the partition keys the landing zone uses; other keys are text.
PARTITION_KEY_TYPES: dict[str, DataType] = {"region": StringType(), "load_date": DateType()}
BRONZE_COLUMNS = ["shortcut_id", "rel_path", *RECORD_COLUMNS, "load_date"]


def shortcut_layouts(listing: DataFrame) -> DataFrame:
    """Per shortcut, the ordered partition keys of its data-file directories (empty when none).

    A directory counts as partitioned when every segment has the form
    ``key=value``; files under ``yyyy/MM/dd`` folders give no keys, nor does a
    folder that mixes layouts.
    """
    dirs = (
        listing.where(~is_hidden_path("rel_path"))
        .select("shortcut_id", path_dir("rel_path").alias("_dir"))
        .distinct()
    )
    segments = F.split(F.col("_dir"), "/")
    keys = F.when(
        F.col("_dir").rlike(r"^[^/=]+=[^/]*(/[^/=]+=[^/]*)*$"),
        F.transform(segments, lambda s: F.substring_index(s, "=", 1)),
    ).otherwise(F.array().cast("array<string>"))
    layouts = dirs.groupBy("shortcut_id").agg(F.collect_set(keys).alias("_layouts"))
    mixed = F.size("_layouts") > 1
    none = F.array().cast("array<string>")
    return layouts.select("shortcut_id", F.when(mixed, none).otherwise(F.get("_layouts", F.lit(0))).alias("partition_keys"))


def landing_targets(
    defs: DataFrame, listing: DataFrame, fmts: Sequence[str], default_schema: str = "dbo"
) -> DataFrame:
    """Attachable definitions of the given formats with their folder and partition layout.

    ``defs`` may carry a ``location`` column naming the folder to read; without
    it the definition's ``target_uri`` is read.
    """
    if "location" not in defs.columns:
        defs = defs.withColumn("location", F.col("target_uri"))
    targets = attachable_definitions(defs, tuple(fmts), default_schema)
    layouts = shortcut_layouts(listing)
    return targets.join(layouts, "shortcut_id", "left").select(
        "shortcut_id",
        "qualified_name",
        "fmt",
        "location",
        "schema_ddl",
        "options_json",
        F.coalesce("partition_keys", F.array().cast("array<string>")).alias("partition_keys"),
    )


@dataclass(frozen=True)
class Target:
    """One shortcut to attach: its definition id, table name, format, folder and layout."""

    shortcut_id: int
    name: str
    fmt: str
    location: str
    partition_keys: tuple[str, ...] = ()
    schema_ddl: str | None = None
    options: dict = field(default_factory=dict, compare=False, hash=False)


def collect_targets(targets: DataFrame) -> list[Target]:
    """The targets as Python values.

    Definitions are configuration, one row per shortcut however much data the
    shortcuts hold, and attaching is a catalog operation of the driver.
    """
    import json

    out = []
    for r in targets.orderBy("shortcut_id").collect():
        schema, table = r["qualified_name"].split(".")
        opts = json.loads(r["options_json"]) if r["options_json"] else {}
        out.append(
            Target(
                shortcut_id=int(r["shortcut_id"]),
                name=f"{schema}.{table}_{r['shortcut_id']}",
                fmt=r["fmt"],
                location=r["location"].rstrip("/") + "/",
                partition_keys=tuple(r["partition_keys"] or ()),
                schema_ddl=r["schema_ddl"],
                options={str(k): str(v).lower() if isinstance(v, bool) else str(v) for k, v in opts.items()},
            )
        )
    return out


def file_schema(target: Target, record_schema: StructType = RECORD_SCHEMA) -> StructType:
    """The shortcut's table schema: record columns stored in the files, then partition keys."""
    keys = target.partition_keys
    data = [f for f in record_schema.fields if f.name not in keys]
    parts = [StructField(k, PARTITION_KEY_TYPES.get(k, StringType())) for k in keys]
    return StructType(data + parts)


def attach_target(lh: Lakehouse, target: Target, record_schema: StructType = RECORD_SCHEMA,
                  options: dict | None = None) -> DataFrame:
    """Attach the target's folder in place, partitions recovered, and return its scan."""
    return lh.attach_shortcut(
        target.name,
        target.location,
        format=target.fmt,
        schema=file_schema(target, record_schema),
        options=options,
        replace=True,
        partition_by=target.partition_keys,
        recursive=not target.partition_keys,
    )


def with_lineage(scan: DataFrame, target: Target, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """A shortcut scan in bronze layout: shortcut id, relative file path, record columns, load date.

    In a folder read without partitions, values that ``key=value`` folders
    give are taken from the file's path.
    """
    path = relative_path(F.col("_metadata.file_path"), target.location)
    return _in_bronze_layout(scan, F.lit(target.shortcut_id), path, target.partition_keys, columns)


def _in_bronze_layout(
    scan: DataFrame, shortcut_id: Column, path: Column, partition_keys: Sequence[str] = (), columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    def value(name: str) -> Column:
        stored = F.col(name) if name in scan.columns else F.lit(None).cast(PARTITION_KEY_TYPES[name])
        if name in partition_keys or name not in PARTITION_KEY_TYPES:
            return stored.alias(name)
        raw = partition_value(path_dir(path), name)
        given = unescape_path_value(raw).cast(PARTITION_KEY_TYPES[name])
        return F.when(raw.isNotNull(), given).otherwise(stored).alias(name)

    return scan.select(
        shortcut_id.cast("bigint").alias("shortcut_id"),
        path.alias("rel_path"), *map(value, columns), value("load_date"),
    )


def bronze_scan(lh: Lakehouse, targets: Sequence[Target]) -> DataFrame:
    """The union of the attached targets' scans, in bronze layout."""
    scans = [with_lineage(attach_target(lh, t), t) for t in targets]
    if not scans:
        schema = StructType(
            [StructField("shortcut_id", StringType())]
        )
        empty = lh.spark.createDataFrame([], schema).select(F.col("shortcut_id").cast("bigint"))
        return empty.select(
            "shortcut_id",
            F.lit(None).cast("string").alias("rel_path"),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields],
            F.lit(None).cast("date").alias("load_date"),
        )
    out = scans[0]
    for s in scans[1:]:
        out = out.unionByName(s)
    return out


def data_files(listing: DataFrame) -> DataFrame:
    """Per data file of a listing: its folder's shortcut, its path there, when it was written and when it was first seen."""
    return listing.where(~is_hidden_path("rel_path")).groupBy("shortcut_id", "rel_path").agg(
        F.min("modified_ts").alias("modified_ts"), F.min("listed_ts").alias("first_listed_ts")
    )


def scan_files(lh: Lakehouse, targets: Sequence[Target], files: DataFrame) -> DataFrame:
    """Exactly the given files (shortcut_id, rel_path) of the targets' folders, in bronze layout.

    No other file is opened. Their paths go through Spark's driver, as those of
    any scan do. Folders of a format that lie side by side make up one scan, in
    which a file's path tells its shortcut; shortcuts to the same folder, or to
    one within another, are scanned apart.
    """
    paths: dict[int, list[str]] = {}
    for row in files.select("shortcut_id", "rel_path").distinct().orderBy("shortcut_id", "rel_path").collect():
        paths.setdefault(row.shortcut_id, []).append(row.rel_path)
    scans: dict[tuple, dict[str, Target]] = {}
    for target in targets:
        if target.shortcut_id in paths:
            levels = [level for level in path_only(target.location).split("/") if level]
            folder, nth = "/".join(levels), 0
            while folder in scans.setdefault(key := (target.fmt, *urlsplit(target.location)[:2], len(levels), nth), {}):
                nth += 1
            scans[key][folder] = target
    out = []
    for (fmt, _, _, depth, _), folders in scans.items():
        chosen = [target.location + path for target in folders.values() for path in paths[target.shortcut_id]]
        scan = lh.spark.read.format(fmt).schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").load(chosen)
        path = relative_path("_metadata.file_path", "/")
        folder = F.substring_index(path, "/", depth) if depth else F.lit("")
        ids = F.create_map(*[F.lit(value) for name, target in folders.items() for value in (name, target.shortcut_id)])
        below = F.substring(path, F.length(folder) + (2 if depth else 1), F.length(path))
        out.append(_in_bronze_layout(scan, F.try_element_at(ids, folder), below))
    return reduce(DataFrame.unionByName, out) if out else bronze_scan(lh, [])
