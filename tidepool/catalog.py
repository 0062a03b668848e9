"""A lakehouse: named tables in schemas over one storage root.

A :class:`Lakehouse` binds a Spark session to a storage root and a default
schema (``dbo``). It offers four operations, each a thin layer over Spark's own
catalog and DataFrame API, so that every query keeps Catalyst's optimizations:

* :meth:`Lakehouse.read_table` scans a table by name,
* :meth:`Lakehouse.write_table` stores a DataFrame as a managed Parquet table,
* :meth:`Lakehouse.attach_shortcut` makes external files queryable in place,
* :meth:`Lakehouse.transform_table` applies ordered DataFrame steps to a table.

Names are resolved here rather than by the session: a bare name ``t`` always
means ``<default schema>.t``, and Spark is always given the qualified name. A
temporary view named ``t`` therefore never shadows the table, and the session's
current schema is never changed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.functions.records import path_dir, relative_path
from tidepool.runtime import run_tag

NAME_PART = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")

# Formats a shortcut can be attached with.
SHORTCUT_FORMATS = ("parquet", "orc", "csv", "json")
# Formats that carry no schema of their own and so need one declared.
TEXT_FORMATS = ("csv", "json")
# What the table of files behind a shortcut to a folder of mixed layouts is called.
FILES_SUFFIX = "__files"
WRITE_MODES = ("error", "errorifexists", "ignore", "append", "overwrite")


class LakehouseError(Exception):
    """A lakehouse operation was refused."""


class InvalidNameError(LakehouseError, ValueError):
    """A table or schema name breaks the name rule."""


class ShortcutWriteError(LakehouseError):
    """A write would change the files behind a shortcut."""


class TableExistsError(LakehouseError):
    """The target name is already taken."""


def split_name(name: str, default_schema: str) -> tuple[str, str]:
    """Split ``t`` or ``s.t`` into lower-cased (schema, table), enforcing the name rule."""
    if not isinstance(name, str):
        raise InvalidNameError(f"table name must be a string, got {type(name).__name__}")
    parts = name.split(".")
    if len(parts) == 1:
        parts = [default_schema, parts[0]]
    if len(parts) != 2:
        raise InvalidNameError(f"table name {name!r} must be 'table' or 'schema.table'")
    for part in parts:
        if not NAME_PART.fullmatch(part):
            raise InvalidNameError(
                f"name part {part!r} of {name!r} must match [A-Za-z_][A-Za-z0-9_]*"
            )
    return parts[0].lower(), parts[1].lower()


def sql_string(value: object) -> str:
    """A value as a string literal of Spark SQL."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _schema_ddl(schema: StructType | str) -> str:
    if isinstance(schema, str):
        return schema
    return ", ".join(
        f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields
    )


class Lakehouse:
    """Tables in schemas below one storage root, with a default schema."""

    def __init__(self, spark: SparkSession, root: str, default_schema: str = "dbo"):
        if not NAME_PART.fullmatch(default_schema):
            raise InvalidNameError(f"default schema {default_schema!r} breaks the name rule")
        self.spark = spark
        self.root = root.rstrip("/")
        self.default_schema = default_schema.lower()

    # -- names ---------------------------------------------------------------
    def qualify(self, name: str) -> str:
        """The qualified ``schema.table`` name Spark is given for ``name``."""
        schema, table = split_name(name, self.default_schema)
        return f"{schema}.{table}"

    def ensure_schema(self, schema: str) -> None:
        """Create ``schema`` with its folder under the storage root if it is missing."""
        if not NAME_PART.fullmatch(schema):
            raise InvalidNameError(f"schema {schema!r} breaks the name rule")
        schema = schema.lower()
        if not self.spark.catalog.databaseExists(schema):
            location = f"{self.root}/{schema}.db"
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {sql_string(location)}"
            )

    def table_type(self, name: str) -> str | None:
        """``MANAGED``, ``EXTERNAL`` (a shortcut), ``VIEW`` or None when absent."""
        qualified = self.qualify(name)
        if not self.spark.catalog.tableExists(qualified):
            return None
        kind = self.spark.catalog.getTable(qualified).tableType
        return "EXTERNAL" if kind == "VIEW" and self._reads_mixed_folder(qualified) else kind

    def is_shortcut(self, name: str) -> bool:
        return self.table_type(name) == "EXTERNAL"

    # -- O1: scan ------------------------------------------------------------
    def read_table(self, name: str) -> DataFrame:
        """Scan a table; a bare name resolves in the default schema only.

        A missing table raises Spark's ``AnalysisException``.
        """
        return self.spark.table(self.qualify(name))

    # -- O2: sink ------------------------------------------------------------
    def write_table(
        self,
        df: DataFrame,
        name: str,
        mode: str = "error",
        partition_by: Sequence[str] = (),
        replace_partitions: bool = False,
    ) -> None:
        """Store ``df`` as a managed Parquet table.

        Modes are Spark's: ``error`` fails on an existing table, ``ignore``
        leaves it unchanged, ``append`` adds rows matching columns by name and
        ``overwrite`` replaces rows and schema. With ``replace_partitions``
        (mode ``overwrite`` on an existing partitioned table) only the
        partitions present in ``df`` are replaced. Writes to shortcuts are
        refused, because they would add or remove the source files.
        """
        mode = mode.lower()
        if mode not in WRITE_MODES:
            raise LakehouseError(f"unknown write mode {mode!r}; use one of {WRITE_MODES}")
        schema, _ = split_name(name, self.default_schema)
        qualified = self.qualify(name)
        kind = self.table_type(name)
        if kind == "EXTERNAL":
            raise ShortcutWriteError(f"{qualified} is a shortcut; writes to it are refused")
        if kind == "VIEW":
            raise LakehouseError(f"{qualified} is a view")
        self.ensure_schema(schema)
        if replace_partitions and kind == "MANAGED":
            if mode != "overwrite":
                raise LakehouseError("replace_partitions needs mode 'overwrite'")
            if not self._partition_columns(qualified):
                raise LakehouseError(f"{qualified} has no partitions to replace")
            columns = self.spark.table(qualified).columns
            # The insert reads the mode from the session that owns ``df``,
            # which inside a streaming micro-batch is a clone of this one.
            session = df.sparkSession
            key = "spark.sql.sources.partitionOverwriteMode"
            previous = session.conf.get(key)
            session.conf.set(key, "dynamic")
            try:
                df.select(*columns).write.insertInto(qualified, overwrite=True)
            finally:
                session.conf.set(key, previous)
            return
        if mode == "append" and kind == "MANAGED":
            # Match columns by name, then insert into the table's own layout,
            # partition columns included.
            columns = self.spark.table(qualified).columns
            missing = sorted(set(columns) - set(df.columns))
            extra = sorted(set(df.columns) - set(columns))
            if missing or extra:
                raise LakehouseError(
                    f"append to {qualified} needs columns {columns}; missing {missing}, extra {extra}"
                )
            df.select(*columns).write.insertInto(qualified, overwrite=False)
            return
        self._store_whole(df, qualified, mode, partition_by)

    def _store_whole(self, df: DataFrame, qualified: str, mode: str, partition_by: Sequence[str]) -> None:
        """Create a table from ``df``, or replace all of it."""
        df.write.format("parquet").mode(mode).partitionBy(*partition_by).saveAsTable(qualified)

    def create_table(self, like: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table with the columns of ``like`` unless it exists.

        Jobs that must survive a stop create their table first and only ever
        insert afterwards, so files that a stopped first write leaves behind
        never stand in the way of the next one.
        """
        if self.table_type(name) is None:
            self.write_table(self.spark.createDataFrame([], like.schema), name, mode="ignore", partition_by=partition_by)

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as a new version of ``name`` and point the name at it.

        Earlier versions stay as they are, so results read from them before
        remain readable.
        """
        schema, _ = split_name(name, self.default_schema)
        version = f"{self.qualify(name)}_{run_tag()}"
        if self.table_type(name) not in (None, "VIEW"):
            raise TableExistsError(f"{self.qualify(name)} is a table without versions")
        self.write_table(df, version, mode="error")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualify(name)} AS SELECT * FROM {version}")
        return self.read_table(version)

    # -- O3: source ----------------------------------------------------------
    def attach_shortcut(
        self,
        name: str,
        uri: str,
        format: str = "parquet",
        schema: StructType | str | None = None,
        options: Mapping[str, str] | None = None,
        replace: bool = False,
        partition_by: Sequence[str] = (),
        recursive: bool = False,
    ) -> DataFrame:
        """Make the files under ``uri`` queryable as table ``name`` without copying them.

        The table is registered as an external catalog table, so dropping or
        replacing it never touches the files. Parquet and ORC take their
        schema from the files unless one is given; CSV and JSON need a
        declared schema so no inference pass reads the data. ``partition_by``
        names ``key=value`` folder levels; without it Spark infers them. The
        partitions are recovered before the scan is returned. ``recursive``
        reads files in nested folders that are not partitions (for example
        ``yyyy/MM/dd``); a folder that mixes both is read that way by itself, and
        its files take the values of the ``key=value`` levels above them.
        Reader options such as ``header``, ``sep`` or a file-system setting
        like ``fs.s3a.endpoint`` are stored with the table.
        """
        from tidepool.sources.shortcuts import check_format

        fmt = check_format(format)
        if fmt in TEXT_FORMATS and schema is None:
            raise LakehouseError(f"a {fmt} shortcut needs a declared schema")
        if partition_by and recursive:
            raise LakehouseError("a partitioned shortcut cannot also use recursive lookup")
        schema_name, _ = split_name(name, self.default_schema)
        qualified = self.qualify(name)
        kind = self.table_type(name)
        if kind is not None:
            if not replace:
                raise TableExistsError(f"{qualified} exists; pass replace=True to re-point it")
            if kind != "EXTERNAL":
                raise TableExistsError(
                    f"{qualified} is a {kind.lower()} table, not a shortcut; it cannot be replaced"
                )
            self._forget(qualified)
        self.ensure_schema(schema_name)
        opts = dict(options or {})
        mixed_keys = None if partition_by or recursive else self._mixed_keys(uri)
        if recursive or mixed_keys is not None:
            opts["recursiveFileLookup"] = "true"
        if mixed_keys:
            self._create_external(qualified + FILES_SUFFIX, uri, fmt, schema, opts)
            self._create_folder_view(qualified, uri, mixed_keys)
        else:
            self._create_external(qualified, uri, fmt, schema, opts, partition_by)
        return self.spark.table(qualified)

    def _create_external(
        self, qualified: str, uri: str, fmt: str, schema: StructType | str | None, options: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register the files under ``uri`` as an external table, with the partitions they have."""
        parts = [f"CREATE TABLE {qualified}", f"({_schema_ddl(schema)})" if schema is not None else "", f"USING {fmt}"]
        if partition_by:
            parts.append("PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")")
        if options:
            parts.append("OPTIONS (" + ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in options.items()) + ")")
        parts.append(f"LOCATION {sql_string(uri)}")
        self.spark.sql(" ".join(parts))
        if self._partition_columns(qualified):
            self.spark.catalog.recoverPartitions(qualified)

    def _create_folder_view(self, qualified: str, uri: str, keys: Sequence[str]) -> None:
        """Read a folder of mixed layouts with the values that ``key=value`` levels give each file.

        A file below such a level takes the value from there, as in a partitioned
        folder; any other keeps what it stores, or null.
        """
        fields = {f.name.lower(): f for f in self.spark.table(qualified + FILES_SUFFIX).schema.fields}
        columns = {name: f"`{f.name}`" for name, f in fields.items()}
        decoded = lambda text: f"try_url_decode(replace({text}, '+', '%2B'))"
        for key in keys:
            field = fields.get(key.lower())
            level = f"regexp_extract(_metadata.file_path, {sql_string(f'/{re.escape(quote(key))}=([^/]*)/')}, 1)"
            # The path of a file is escaped, and so are the values in it.
            value = f"coalesce({decoded(decoded(level))}, {decoded(level)})"
            given = f"contains(_metadata.file_path, {sql_string(f'/{quote(key)}=')})"
            columns[key.lower()] = (
                f"CASE WHEN {level} IN ('', '__HIVE_DEFAULT_PARTITION__') AND {given} THEN NULL WHEN {given} "
                f"THEN TRY_CAST({value} AS {field.dataType.simpleString() if field else 'string'}) "
                f"ELSE {f'`{field.name}`' if field else 'NULL'} END AS `{field.name if field else key}`"
            )
        self.spark.sql(f"CREATE VIEW {qualified} AS SELECT {', '.join(columns.values())} FROM {qualified}{FILES_SUFFIX}")

    def _reads_mixed_folder(self, qualified: str) -> bool:
        return self.spark.catalog.tableExists(qualified + FILES_SUFFIX)

    def _mixed_keys(self, uri: str) -> list[str] | None:
        """The keys of ``key=value`` levels in a folder that plain partitions can't describe; None when they can.

        Such a folder has nested levels that are no partitions, or files with other keys beside them.
        """
        try:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(uri)
            levels = F.split(path_dir(relative_path(F.col("path"), uri)), "/")
            keys = F.transform(levels, lambda level: F.when(level.contains("="), F.substring_index(level, "=", 1)).otherwise(""))
            layouts = [tuple(row[0]) for row in files.select(keys).distinct().collect() if row[0] is not None]
        except AnalysisException:  # nothing has landed there yet
            return None
        layouts = [() if keys == ("",) else keys for keys in layouts]
        if len(layouts) < 2 and not any("" in keys for keys in layouts):
            return None
        return sorted({key for keys in layouts for key in keys if key})

    def refresh_shortcut(self, name: str) -> DataFrame:
        """Pick up files and partitions that landed since the shortcut was attached."""
        qualified = self.qualify(name)
        if not self.is_shortcut(name):
            raise LakehouseError(f"{qualified} is not a shortcut")
        if self._reads_mixed_folder(qualified):
            self.spark.catalog.refreshTable(qualified + FILES_SUFFIX)
        elif self._partition_columns(qualified):
            self.spark.catalog.recoverPartitions(qualified)
        self.spark.catalog.refreshTable(qualified)
        return self.spark.table(qualified)

    def drop_shortcut(self, name: str) -> None:
        """Remove a shortcut's name; its files are left as they are."""
        qualified = self.qualify(name)
        kind = self.table_type(name)
        if kind is None:
            return
        if kind != "EXTERNAL":
            raise LakehouseError(f"{qualified} is a {kind.lower()} table, not a shortcut")
        self._forget(qualified)

    def drop_table(self, name: str) -> None:
        """Drop a stored table and its files."""
        if self.table_type(name) != "MANAGED":
            raise LakehouseError(f"{self.qualify(name)} is not a stored table")
        self.spark.sql(f"DROP TABLE {self.qualify(name)}")

    def _forget(self, qualified: str) -> None:
        """Take an external table out of the session; its files stay."""
        if self._reads_mixed_folder(qualified):
            self.spark.sql(f"DROP VIEW {qualified}")
            self.spark.sql(f"DROP TABLE {qualified}{FILES_SUFFIX}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")

    def _partition_columns(self, qualified: str) -> list[str]:
        # A description is read from the catalog alone, where listing columns runs a job.
        names = [row.col_name for row in self.spark.sql(f"DESCRIBE TABLE {qualified}").collect()]
        return names[names.index("# col_name") + 1 :] if "# col_name" in names else []

    # -- O4: dataflow --------------------------------------------------------
    def transform_table(
        self,
        name: str,
        steps: Iterable[Callable[[DataFrame], DataFrame]] = (),
        into: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``steps`` in order to table ``name`` as one lazy plan.

        With ``into`` the result is stored as a new table (mode ``error``, so
        an existing name, the input included, is refused and left as it was)
        and a scan of the stored table is returned.
        """
        df = self.read_table(name)
        for step in steps:
            df = df.transform(step)
        if into is None:
            return df
        if self.table_type(into) is not None:
            raise TableExistsError(f"{self.qualify(into)} exists; transform results need a new name")
        self.write_table(df, into, mode="error", partition_by=partition_by)
        return self.read_table(into)
