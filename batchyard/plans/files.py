"""Jobs over listings of landing folders.

``file_listing``: (path, modification_time, length), one row per file; paths
are URIs (``file:/data/landing/<team>/<batch>/<name>``) with spaces and
non-ASCII characters percent-encoded.  Uploads are named
``<modification seconds>-<base name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.paths import (base_name, epoch_micros, epoch_seconds, folder_prefixes,
                                       is_hidden)
from batchyard.operators import aggregates
from batchyard.sources.tables import read_table

TABLE = "file_listing"

# DuckDB statements over ``file_listing`` stating the exact results.
FOLDER_SIZE_ROLLUP_SQL = (
    "WITH s AS (SELECT path, length, string_split(path, '/') AS parts FROM file_listing), "
    "f AS (SELECT array_to_string(parts[1:i], '/') AS folder, (i - 1)::INTEGER AS depth, length "
    "FROM s, range(2, len(parts)) r(i)) "
    "SELECT folder, depth, count(*)::BIGINT AS n_files, sum(length)::BIGINT AS total_bytes "
    "FROM f GROUP BY folder, depth")


_VISIBLE_SQL = (
    "WITH n AS (SELECT path, modification_time, length, "
    "url_decode(regexp_extract(path, '[^/]*$', 0)) AS base FROM file_listing), "
    "v AS (SELECT * FROM n WHERE NOT (base LIKE '\\_%' ESCAPE '\\' OR base LIKE '.%')) ")

FILE_MANIFEST_SQL = (
    _VISIBLE_SQL + "SELECT path, concat(floor(epoch_us(modification_time) / 1000000)::BIGINT, '-', base) "
    "AS versioned_name, length::BIGINT AS size_bytes FROM v")

LATEST_FILE_VERSIONS_SQL = (
    _VISIBLE_SQL + ", r AS (SELECT *, row_number() OVER (PARTITION BY base "
    "ORDER BY modification_time DESC, path) AS rn, count(*) OVER (PARTITION BY base) AS n_versions FROM v) "
    "SELECT base AS base_name, path, modification_time, length, n_versions::BIGINT AS n_versions "
    "FROM r WHERE rn = 1")

LANDING_TOTAL_BYTES_SQL = "SELECT sum(length)::DECIMAL(38, 0) AS total_bytes FROM file_listing"

SUCCESS_MARKER = "_SUCCESS"

LANDING_BATCH_STATUS_SQL = (
    "WITH f AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, "
    "regexp_extract(path, '[^/]*$', 0) AS name, modification_time, length FROM file_listing) "
    "SELECT folder, count(*) FILTER (WHERE NOT (name LIKE '\\_%' ESCAPE '\\' OR name LIKE '.%'))::BIGINT AS n_files, "
    "coalesce(sum(length) FILTER (WHERE NOT (name LIKE '\\_%' ESCAPE '\\' OR name LIKE '.%')), 0)::BIGINT AS data_bytes, "
    "count(*) FILTER (WHERE length = 0 AND NOT (name LIKE '\\_%' ESCAPE '\\' OR name LIKE '.%'))::BIGINT AS n_empty_files, "
    "bool_or(name = '_SUCCESS') AS has_success_marker, max(modification_time) AS last_modified "
    "FROM f GROUP BY folder")


# -- building blocks --------------------------------------------------------

def manifest_rows(listing: DataFrame) -> DataFrame:
    """(path, versioned_name, size_bytes) for every non-hidden file."""
    named = listing.withColumn("base_name", base_name("path"))
    return named.filter(~is_hidden("base_name")).select(
        "path",
        F.concat(epoch_seconds("modification_time").cast("string"), F.lit("-"),
                 F.col("base_name")).alias("versioned_name"),
        F.col("length").cast("long").alias("size_bytes"))


def newest_copies(listing: DataFrame) -> DataFrame:
    """Per base name, the copy with the latest modification time (ties: the
    smallest path) and the number of copies.  ``min_by`` aggregates
    partially, so a name present in every folder is not gathered in one task."""
    named = listing.withColumn("base_name", base_name("path"))
    visible = named.filter(~is_hidden("base_name"))
    rank = F.struct(F.lit(0) - epoch_micros("modification_time"), F.col("path"))
    best = F.min_by(F.struct("path", "modification_time", "length"), rank)
    return (visible.groupBy("base_name")
            .agg(best.alias("b"), F.count(F.lit(1)).cast("long").alias("n_versions"))
            .select("base_name", "b.path", "b.modification_time", "b.length", "n_versions"))


def folder_totals(listing: DataFrame) -> DataFrame:
    """Files and bytes under every folder at every depth.  Each file is
    expanded to its few ancestor folders; the partial aggregate folds them
    before the shuffle, so the root folder holding every file stays cheap."""
    expanded = listing.select(F.explode(folder_prefixes("path")).alias("f"), "length")
    return (expanded.groupBy(F.col("f.folder").alias("folder"), F.col("f.depth").alias("depth"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_files"),
                 F.sum("length").cast("long").alias("total_bytes")))


def batch_status(listing: DataFrame) -> DataFrame:
    """Per folder directly holding files: visible data files, their bytes and
    how many are empty, whether the writer's ``_SUCCESS`` marker is there,
    and the latest modification.  A batch without the marker was not
    finished by the job that wrote it."""
    named = listing.select(
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        base_name("path").alias("name"), "modification_time", "length")
    visible = ~is_hidden("name")
    return named.groupBy("folder").agg(
        F.count_if(visible).cast("long").alias("n_files"),
        F.coalesce(F.sum(F.when(visible, F.col("length"))), F.lit(0)).cast("long").alias("data_bytes"),
        F.count_if(visible & (F.col("length") == 0)).cast("long").alias("n_empty_files"),
        F.max(F.col("name") == SUCCESS_MARKER).alias("has_success_marker"),
        F.max("modification_time").alias("last_modified"))


# -- queries ------------------------------------------------------------------

def file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return manifest_rows(read_table(spark, base_dir, TABLE))


def latest_file_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return newest_copies(read_table(spark, base_dir, TABLE))


def folder_size_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return folder_totals(read_table(spark, base_dir, TABLE))


def landing_batch_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness report of every landing batch folder."""
    return batch_status(read_table(spark, base_dir, TABLE))


def landing_total_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of all files in the landing folders, hidden and empty ones included."""
    return aggregates.sum_reduce(read_table(spark, base_dir, TABLE), "length", "total_bytes", exact_decimal=True)
