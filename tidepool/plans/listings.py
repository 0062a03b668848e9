"""Jobs over shortcut definitions and the listings of their folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import definitions, listings
from tidepool.operators.textfiles import csv_header_check as check_csv_headers
from tidepool.sources.tables import read_input

# Reference SQL (DuckDB dialect) stating what each job returns, over the
# input tables registered as views under their own names.
_NAME_RULE = "'[A-Za-z_][A-Za-z0-9_]*'"
_NAMES_OK = (
    f"regexp_full_match(coalesce(schema_name, 'dbo'), {_NAME_RULE}) "
    f"AND regexp_full_match(shortcut_name, {_NAME_RULE})"
)
_QUALIFIED = "lower(coalesce(schema_name, 'dbo')) || '.' || lower(shortcut_name)"
_HIDDEN = "regexp_matches(rel_path, '(^|/)[_.]')"

SHORTCUT_VALIDATION_SQL = f"""
SELECT shortcut_id, CASE WHEN {_NAMES_OK} THEN {_QUALIFIED} END AS qualified_name,
       fmt, reason IS NULL AS attachable, reason
FROM (
  SELECT *, lower(trim(file_format)) AS fmt, CASE
    WHEN NOT ({_NAMES_OK}) THEN 'bad_name'
    WHEN kind NOT IN ('internal', 'datalake', 's3', 's3_compatible', 'gcs', 'blob')
      THEN 'unsupported_kind'
    WHEN lower(trim(file_format)) IS NULL
      OR lower(trim(file_format)) NOT IN ('parquet', 'orc', 'csv', 'json')
      THEN 'unsupported_format'
    WHEN lower(trim(file_format)) IN ('csv', 'json')
      AND (schema_ddl IS NULL OR trim(schema_ddl) = '') THEN 'missing_schema'
    END AS reason
  FROM shortcut_defs)
"""

EFFECTIVE_SHORTCUTS_SQL = f"""
WITH n AS (
  SELECT {_QUALIFIED} AS qualified_name, shortcut_id, target_uri, defined_ts
  FROM shortcut_defs WHERE {_NAMES_OK}),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY qualified_name ORDER BY defined_ts DESC, shortcut_id DESC) AS rn
  FROM n)
SELECT qualified_name,
       max(shortcut_id) FILTER (WHERE rn = 1) AS shortcut_id,
       max(target_uri) FILTER (WHERE rn = 1) AS target_uri,
       count(*) AS n_definitions,
       coalesce(list(shortcut_id ORDER BY shortcut_id) FILTER (WHERE rn > 1), []) AS replaced_ids
FROM r GROUP BY qualified_name
"""

DATA_FILE_CATALOG_SQL = f"""
SELECT file_id, min(shortcut_id) AS shortcut_id, min(rel_path) AS rel_path,
       min(size_bytes) AS size_bytes, min(modified_ts) AS modified_ts, min(etag) AS etag,
       min(listed_ts) AS first_listed_ts, max(listed_ts) AS last_listed_ts,
       count(DISTINCT listed_ts) AS n_passes
FROM landed_files WHERE NOT {_HIDDEN} GROUP BY file_id
"""

PARTITION_INVENTORY_SQL = f"""
WITH f AS (
  SELECT DISTINCT file_id, shortcut_id, rel_path, size_bytes FROM landed_files
  WHERE NOT {_HIDDEN}),
d AS (
  SELECT *, regexp_extract(rel_path, '^(.*)/[^/]*$', 1) AS partition_path FROM f),
p AS (
  SELECT *,
    CASE WHEN regexp_matches(partition_path, '(^|/)region=')
      THEN regexp_extract(partition_path, '(^|/)region=([^/]*)', 2) END AS region_raw,
    CASE WHEN regexp_matches(partition_path, '(^|/)load_date=')
      THEN regexp_extract(partition_path, '(^|/)load_date=([^/]*)', 2) END AS load_date_raw
  FROM d WHERE regexp_full_match(partition_path, '[^/=]+=[^/]*(/[^/=]+=[^/]*)*'))
SELECT shortcut_id, partition_path,
       CASE WHEN region_raw = '__HIVE_DEFAULT_PARTITION__' THEN NULL
            ELSE url_decode(region_raw) END AS region,
       CAST(CASE WHEN load_date_raw = '__HIVE_DEFAULT_PARTITION__' THEN NULL
            ELSE url_decode(load_date_raw) END AS DATE) AS load_date,
       count(*) AS n_files, sum(size_bytes) AS total_bytes
FROM p GROUP BY shortcut_id, partition_path, region_raw, load_date_raw
"""

NEW_FILES_PER_PASS_SQL = f"""
WITH f AS (
  SELECT file_id, min(shortcut_id) AS shortcut_id, min(size_bytes) AS size_bytes,
         min(listed_ts) AS pass_ts
  FROM landed_files WHERE NOT {_HIDDEN} GROUP BY file_id)
SELECT pass_ts, shortcut_id, count(*) AS n_new_files, sum(size_bytes) AS new_bytes
FROM f GROUP BY pass_ts, shortcut_id
"""

SHORTCUT_STORAGE_SUMMARY_SQL = f"""
WITH f AS (
  SELECT file_id, min(shortcut_id) AS shortcut_id, min(rel_path) AS rel_path,
         min(size_bytes) AS size_bytes, min(modified_ts) AS modified_ts
  FROM landed_files GROUP BY file_id),
h AS (SELECT *, {_HIDDEN} AS hidden FROM f)
SELECT shortcut_id,
       count(*) FILTER (WHERE NOT hidden) AS n_data_files,
       coalesce(sum(size_bytes) FILTER (WHERE NOT hidden), 0) AS data_bytes,
       count(*) FILTER (WHERE hidden) AS n_hidden_files,
       count(*) FILTER (WHERE NOT hidden AND size_bytes = 0) AS empty_data_files,
       min(modified_ts) FILTER (WHERE NOT hidden) AS first_modified_ts,
       max(modified_ts) FILTER (WHERE NOT hidden) AS last_modified_ts
FROM h GROUP BY shortcut_id
"""

CSV_HEADER_CHECK_SQL = """
WITH d AS (
  SELECT shortcut_id, coalesce(json_extract_string(options_json, '$.sep'), ',') AS sep,
         CASE WHEN schema_ddl IS NOT NULL AND trim(schema_ddl) <> '' THEN
           list_transform(string_split(regexp_replace(schema_ddl, '[(][^)]*[)]', '', 'g'), ','),
                          lambda x: lower(split_part(trim(x), ' ', 1))) END AS names
  FROM shortcut_defs
  WHERE lower(trim(file_format)) = 'csv' AND json_extract_string(options_json, '$.header') = 'true'),
f AS (SELECT DISTINCT file_id, shortcut_id FROM landed_files),
b AS (
  SELECT file_id,
         regexp_replace(
           split_part(CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2)
                           ELSE content END, chr(10), 1),
           chr(13) || '$', '') AS header_line
  FROM text_file_bodies)
SELECT b.file_id, d.shortcut_id, b.header_line,
       coalesce(list_transform(string_split(b.header_line, d.sep), lambda x: lower(x)) = d.names,
                false) AS header_ok
FROM b JOIN f USING (file_id) JOIN d USING (shortcut_id)
"""


def shortcut_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per definition: qualified name, format, whether it can be attached and why not."""
    return definitions.validate_definitions(read_input(spark, tables_dir, "shortcut_defs"))


def effective_shortcuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest definition per qualified name and the ones it replaced."""
    return definitions.effective_definitions(read_input(spark, tables_dir, "shortcut_defs"))


def data_file_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-hidden data file ever listed, once."""
    return listings.data_file_catalog(read_input(spark, tables_dir, "landed_files"))


def partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions that partition recovery registers per shortcut folder."""
    return listings.partition_inventory(read_input(spark, tables_dir, "landed_files"))


def new_files_per_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files first seen in each listing pass, per shortcut."""
    return listings.new_files_per_pass(read_input(spark, tables_dir, "landed_files"))


def shortcut_storage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shortcut folder: data and hidden files, bytes, empty files, write times."""
    return listings.shortcut_storage_summary(read_input(spark, tables_dir, "landed_files"))


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each CSV file of a header-declaring shortcut carries the declared columns."""
    return check_csv_headers(
        read_input(spark, tables_dir, "text_file_bodies"),
        read_input(spark, tables_dir, "landed_files"),
        read_input(spark, tables_dir, "shortcut_defs"),
    )
