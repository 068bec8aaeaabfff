"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchyard.operators.partitioning import materialize
from batchyard.sources.tables import read_table

__all__ = ["materialize", "number_rows", "parts_for", "read_table", "rows_by_verdict", "text_bytes"]


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a column ``_row`` that is never null and different in each row."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts together."""
    return docs.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]


def parts_for(spark: SparkSession, total: int, each: int) -> int:
    """Number of partitions that hold about ``each`` bytes, and at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-total // each))


def rows_by_verdict(docs: DataFrame, score: Callable[[Sequence[str], str], Callable],
                    accept: Callable[[Column], Column]) -> DataFrame:
    """The rows of ``docs`` whose score is accepted.  ``score(columns, name)`` gives the Arrow
    step that adds the score as ``name`` to ``columns``; rows keep together with their score,
    so nothing is joined or stored."""
    name = "_score"
    while name in docs.columns:
        name += "_"
    schema = T.StructType([*docs.schema, T.StructField(name, T.DoubleType())])
    return docs.mapInArrow(score(docs.columns, name), schema).where(accept(F.col(name))).drop(name)
