"""Tables from literal values and generated ranges."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def inline_rows(spark: SparkSession, rows: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """A small table from literal tuples; types come from the Python values
    (``int`` becomes bigint)."""
    return spark.createDataFrame(list(rows), list(names))


def range_source(spark: SparkSession, start: int, end: int, name: str = "id") -> DataFrame:
    """Integers in ``[start, end)``, generated on the executors."""
    frame = spark.range(start, end)
    return frame if name == "id" else frame.withColumnRenamed("id", name)


def collection_source(spark: SparkSession, values: Iterable, dtype: T.DataType,
                      name: str = "value") -> DataFrame:
    """A one-column table from a local list of scalars."""
    schema = T.StructType([T.StructField(name, dtype, True)])
    return spark.createDataFrame([(v,) for v in values], schema)
