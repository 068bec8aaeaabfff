"""Stored intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame, label: str = "stored", **options: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    return it read back.  ``options`` are those of the Parquet writer.

    For an intermediate that several branches of a job read: it is computed
    once (unlike an RDD checkpoint of an unpersisted plan, which computes it
    twice), the branches read compact columnar data, and the lineage is cut
    so a lost executor recomputes from the stored rows.
    """
    from batchyard.session import scratch_path
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)
