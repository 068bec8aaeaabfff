"""The versioned-upload manifest kept current as listing files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchyard.plans.files import manifest_rows

LISTING_SCHEMA = "path string, modification_time timestamp_ntz, length bigint"


def run_manifest(spark: SparkSession, listing_dir: str, target: str, checkpoint: str,
                 max_files_per_trigger: int = 1) -> None:
    """Append manifest rows for newly seen listing files; the Parquet file
    sink commits each batch exactly once through its metadata log."""
    rows = manifest_rows(spark.readStream.schema(LISTING_SCHEMA).option("recursiveFileLookup", "true")
                         .option("maxFilesPerTrigger", max_files_per_trigger)
                         .parquet(listing_dir))
    query = (rows.writeStream.format("parquet").option("path", target)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def manifest_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)
