"""Global aggregates: row counts, sums and word totals.

All run as partial aggregation on every task followed by one tiny final
merge; no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.functions.text import token_count


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row: the number of rows, duplicates and NULL rows included."""
    return df.agg(F.count(F.lit(1)).cast("long").alias(name))


def sum_reduce(df: DataFrame, column: str, name: str = "total",
               exact_decimal: bool = False) -> DataFrame:
    """One row: the sum of an integer column (NULL for an empty table).

    A bigint sum fails on overflow; ``exact_decimal`` sums as decimal(38, 0)
    for inputs that may exceed it.
    """
    value = F.col(column).cast("decimal(38,0)") if exact_decimal else F.col(column)
    return df.agg(F.sum(value).alias(name))


def total_word_count(lines: DataFrame, line_col: str = "line", name: str = "n_words") -> DataFrame:
    """One row: the number of tokens over all lines (0 for no lines)."""
    return lines.agg(F.coalesce(F.sum(token_count(line_col)), F.lit(0)).cast("long").alias(name))


def keys_shared(pairs: DataFrame, key: str, member: str, count_name: str,
                list_name: str) -> DataFrame:
    """Keys held by two or more distinct members, with the members sorted.

    ``pairs`` holds distinct (key, member) rows, so the count is a plain
    count and the list needs no de-duplication.  The list is itself the
    result, so each key's members meet in that key's final task.
    """
    return (pairs.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias(count_name),
        F.array_sort(F.collect_list(member)).alias(list_name))
        .filter(F.col(count_name) >= 2))
