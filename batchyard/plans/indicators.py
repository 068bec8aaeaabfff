"""Jobs over wide macroeconomic indicator files.

Input table ``indicator_rows``: one row per CSV row below the header, every
cell a string: (file_name, row_no, description, population,
unemployment_rate, gdp_growth, cpi, bank_rate, notes).  A ``Units`` row holds
metadata, not data; rows equal in (file_name, row_no) are copies of a file
ingested twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard import session
from batchyard.functions.numbers import blank, is_year, parse_plain_number, trim_spaces
from batchyard.operators import aggregates, inspection, sinks, transforms
from batchyard.operators.partitioning import materialize
from batchyard.sources import csv
from batchyard.sources.tables import read_table

TABLE = "indicator_rows"
UNITS_MARKER = "Units"
KEPT_COLUMNS = ["description", "population", "unemployment_rate"]
# Columns to keep and their names in the result; the first one holds the year or the marker.
# The second mapping is for files as statistical offices publish them.
TABLE_COLUMNS = {"description": "year", "population": "population", "unemployment_rate": "unemployment_rate"}
PUBLISHED_COLUMNS = {"Description": "year", "Population (GB+NI)": "population",
                     "Unemployment rate": "unemployment_rate"}
NUMBER_COLUMNS = ["population", "unemployment_rate", "gdp_growth", "cpi", "bank_rate"]

# DuckDB statements over ``indicator_rows`` stating the exact results.
CLEAN_INDICATORS_SQL = (
    "SELECT description AS year, population, unemployment_rate FROM indicator_rows "
    "WHERE description IS DISTINCT FROM 'Units' AND description IS NOT NULL "
    "AND population IS NOT NULL AND unemployment_rate IS NOT NULL")

CLEAN_INDICATOR_FOLDER_SQL = CLEAN_INDICATORS_SQL.replace("SELECT ", "SELECT file_name AS source_file, ", 1)

UNITS_ROWS_SQL = (
    "SELECT description, population, unemployment_rate FROM indicator_rows "
    "WHERE description = 'Units'")

ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n_rows FROM indicator_rows"

COLUMN_COUNT_SQL = "SELECT count(*)::INTEGER AS n_columns FROM (DESCRIBE indicator_rows)"

DESCRIBE_SCHEMA_SQL = (
    "SELECT (row_number() OVER ())::INTEGER AS position, column_name, "
    "CASE column_type WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS data_type, "
    "true AS nullable FROM (DESCRIBE indicator_rows)")

_NUMBER_SQL = ("CASE WHEN regexp_full_match(replace(trim({c}), ',', ''), "
               "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
               "THEN replace(trim({c}), ',', '')::DOUBLE END AS {c}")

VALIDATE_INDICATORS_SQL = (
    "SELECT file_name, row_no, trim(description)::INTEGER AS year, "
    + ", ".join(_NUMBER_SQL.format(c=c) for c in NUMBER_COLUMNS)
    + " FROM (SELECT DISTINCT * FROM indicator_rows) r "
    "WHERE regexp_full_match(trim(description), '[0-9]{4}')")

INDICATOR_FILE_PROFILE_SQL = (
    "WITH r AS (SELECT DISTINCT * FROM indicator_rows), "
    "t AS (SELECT *, coalesce(regexp_full_match(trim(description), '[0-9]{4}'), false) AS is_data FROM r) "
    "SELECT file_name, count(*)::BIGINT AS n_rows, "
    "count(*) FILTER (WHERE description = 'Units')::BIGINT AS n_units_rows, "
    "count(*) FILTER (WHERE is_data)::BIGINT AS n_data_rows, "
    "min(CASE WHEN is_data THEN trim(description)::INTEGER END) AS first_year, "
    "max(CASE WHEN is_data THEN trim(description)::INTEGER END) AS last_year, "
    "count(*) FILTER (WHERE is_data AND coalesce(trim(population), '') = '')::BIGINT AS n_null_population, "
    "count(*) FILTER (WHERE is_data AND coalesce(trim(unemployment_rate), '') = '')::BIGINT AS n_null_unemployment "
    "FROM t GROUP BY file_name")

UNEMPLOYMENT_YEARLY_CHANGE_SQL = (
    f"WITH v AS ({VALIDATE_INDICATORS_SQL}), "
    "f AS (SELECT file_name, year, unemployment_rate FROM "
    "(SELECT *, row_number() OVER (PARTITION BY file_name, year ORDER BY row_no) AS rn FROM v) "
    "WHERE rn = 1 AND unemployment_rate IS NOT NULL) "
    "SELECT c.file_name, c.year, c.unemployment_rate, c.unemployment_rate - p.unemployment_rate AS change "
    "FROM f c JOIN f p ON c.file_name = p.file_name AND c.year = p.year + 1")


# -- building blocks --------------------------------------------------------

def clean_rows(raw: DataFrame, columns: Mapping[str, str] = TABLE_COLUMNS, key: str | None = None,
               marker: str = UNITS_MARKER, carried: Sequence[str] = ()) -> DataFrame:
    """Keep ``carried`` and ``columns`` (old name: new name); drop the rows whose ``key``, by
    default the first of ``columns``, is exactly ``marker``, and rows with a NULL."""
    kept = transforms.select_columns(raw, [*carried, *columns])
    no_units = transforms.drop_equal_null_safe(kept, key or next(iter(columns)), marker)
    complete = transforms.drop_nulls(no_units)
    return transforms.rename_columns(complete, columns)


def units_rows(raw: DataFrame) -> DataFrame:
    return transforms.select_columns(
        transforms.filter_equals(raw, "description", UNITS_MARKER), KEPT_COLUMNS)


def distinct_rows(raw: DataFrame) -> DataFrame:
    return transforms.dedupe_copies(raw.select("file_name", "row_no", "description", *NUMBER_COLUMNS))


def split_data_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed data rows, quarantined rows) of ``distinct_rows``.

    A data row's trimmed description is four ASCII digits; numbers are
    parsed after trimming spaces and removing ',' separators, NULL when not a
    plain decimal number.
    """
    data_flag = is_year("description")
    data = rows.filter(data_flag).select(
        "file_name", "row_no",
        trim_spaces("description").cast("int").alias("year"),
        *[parse_plain_number(c).alias(c) for c in NUMBER_COLUMNS])
    quarantine = rows.filter(~data_flag).select("file_name", "row_no", "description")
    return data, quarantine


def profile_files(raw: DataFrame) -> DataFrame:
    rows = transforms.dedupe_copies(
        raw.select("file_name", "row_no", "description", "population", "unemployment_rate"))
    data_flag = is_year("description")
    year = F.when(data_flag, trim_spaces("description").cast("int"))
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(F.col("description") == UNITS_MARKER).cast("long").alias("n_units_rows"),
        F.count_if(data_flag).cast("long").alias("n_data_rows"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.count_if(data_flag & blank("population")).cast("long").alias("n_null_population"),
        F.count_if(data_flag & blank("unemployment_rate")).cast("long").alias("n_null_unemployment"))


def yearly_change(data: DataFrame) -> DataFrame:
    """Rate change against the previous calendar year of the same file.

    Each year's rate (its smallest row_no) is sent both to its own year and
    to the next one; one aggregation on (file_name, year) then pairs each
    year with its predecessor.  A gap year finds no predecessor, there is no
    join, and a large file is never funnelled through one task.
    """
    first = data.groupBy("file_name", "year").agg(
        F.min_by("unemployment_rate", "row_no").alias("rate"))
    rates = first.filter(F.col("rate").isNotNull())
    sent = rates.select("file_name", F.explode(F.array(
        F.struct(F.col("year").alias("year"), F.lit(True).alias("own"), F.col("rate").alias("rate")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(False).alias("own"),
                 F.col("rate").alias("rate")))).alias("s"))
    paired = sent.groupBy("file_name", F.col("s.year").alias("year")).agg(
        F.max(F.when(F.col("s.own"), F.col("s.rate"))).alias("unemployment_rate"),
        F.max(F.when(~F.col("s.own"), F.col("s.rate"))).alias("previous_rate"))
    return paired.filter(F.col("unemployment_rate").isNotNull() & F.col("previous_rate").isNotNull())\
        .select("file_name", "year", "unemployment_rate",
                (F.col("unemployment_rate") - F.col("previous_rate")).alias("change"))


# -- queries ------------------------------------------------------------------

def clean_indicators_file(spark: SparkSession, source: str, target: str,
                          read_options: dict | None = None, write_options: dict | None = None,
                          columns: Mapping[str, str] = TABLE_COLUMNS, key: str | None = None,
                          marker: str = UNITS_MARKER) -> DataFrame:
    """Clean an indicator CSV (header, all strings) into one CSV file; see ``clean_rows``.

    The target folder is replaced; a target holding the source is refused.
    Returns the written file read back as strings.
    """
    read_options = dict(read_options if read_options is not None else csv.ROUND_TRIP_READ)
    write_options = dict(write_options if write_options is not None else csv.ROUND_TRIP_WRITE)
    cleaned = clean_rows(csv.read_csv_strings(spark, source, **read_options), columns, key, marker)
    sinks.write_csv(cleaned, target, header=True, mode="overwrite", single_file="shuffle", **write_options)
    return csv.read_csv_typed(spark, target, cleaned.schema, **read_options)


def clean_indicators_folder(spark: SparkSession, source: str, target: str,
                            columns: Mapping[str, str] = PUBLISHED_COLUMNS, key: str | None = None,
                            marker: str = UNITS_MARKER) -> DataFrame:
    """Clean all indicator CSV files under ``source``, whatever the order of their columns, into
    CSV part files with a header, and keep each row's source file.

    The target folder is replaced; a target holding a source file is refused.
    Returns the written rows read back as strings.
    """
    raw = csv.read_csv_folder(spark, source, list(columns), "source_file", **csv.ROUND_TRIP_READ)
    cleaned = clean_rows(raw, columns, key, marker, carried=["source_file"])
    sinks.write_csv(cleaned, target, header=True, mode="overwrite", **csv.ROUND_TRIP_WRITE)
    return csv.read_csv_typed(spark, target, cleaned.schema, **csv.ROUND_TRIP_READ)


def indicator_units_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return units_rows(read_table(spark, base_dir, TABLE))


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.row_count(read_table(spark, base_dir, TABLE))


def column_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return inspection.column_count(read_table(spark, base_dir, TABLE))


def describe_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return inspection.describe_schema(read_table(spark, base_dir, TABLE))


def validate_indicators(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write typed data rows to ``<target>/data`` and the rest to
    ``<target>/quarantine``; return the data rows read back."""
    target = target or session.scratch_path(spark, "validate-indicators")
    # stored, so that copies are removed once for both outputs
    rows = materialize(distinct_rows(read_table(spark, base_dir, TABLE)), "indicator-rows")
    data, quarantine = split_data_rows(rows)
    data.write.mode("overwrite").parquet(f"{target}/data")
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/data")


def indicator_file_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_files(read_table(spark, base_dir, TABLE))


def unemployment_yearly_change(spark: SparkSession, base_dir: str) -> DataFrame:
    data, _ = split_data_rows(distinct_rows(read_table(spark, base_dir, TABLE)))
    return yearly_change(data)
