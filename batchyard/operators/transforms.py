"""Projections, filters, CRUD steps, renames, joins and unions.

Everything is a column expression or a relational operator, so Catalyst pushes
filters to the scan, prunes columns and folds constants.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quoted(name: str) -> Column:
    """A column by its exact name, even with dots, spaces or parentheses."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order; names may hold punctuation."""
    return df.select(*[_quoted(n) for n in names])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals a literal, case-sensitively."""
    return df.filter(_quoted(column) == F.lit(value))


def filter_greater(df: DataFrame, column: str, bound) -> DataFrame:
    """Rows strictly above a bound; NULL never passes."""
    return df.filter(_quoted(column) > F.lit(bound))


def drop_equal_null_safe(df: DataFrame, column: str, marker) -> DataFrame:
    """Remove the rows whose column equals ``marker``; NULLs and duplicates stay.

    This is the anti join of a table with its own ``column = marker`` rows,
    written as one filter so the input is scanned once.
    """
    return df.filter(~_quoted(column).eqNullSafe(F.lit(marker)))


def update_where(df: DataFrame, condition: Column, column: str, value) -> DataFrame:
    """Set ``column`` to ``value`` on rows where ``condition`` is true; rows
    where it is false or NULL keep their value.  Column order is kept."""
    new = F.when(condition, F.lit(value) if not isinstance(value, Column) else value)\
        .otherwise(_quoted(column))
    return df.withColumn(column, new)


def keep_rows(df: DataFrame, keep: Column) -> DataFrame:
    """Delete by keeping rows where ``keep`` is true: a NULL condition deletes
    the row too (unlike SQL DELETE, which keeps it)."""
    return df.filter(keep)


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or floating NaN) in any of the columns."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by old name, keeping position and type; missing names are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    return df.toDF(*names)


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows with no right row of equal keys; left duplicates and NULL keys stay."""
    return left.join(right, list(keys), "left_anti")


def union_by_name(df: DataFrame, other: DataFrame) -> DataFrame:
    """Append rows matching columns by name, keeping duplicates; types widen."""
    return df.unionByName(other)


def dedupe_copies(df: DataFrame) -> DataFrame:
    """Collapse copied rows, for tables whose rows equal in their key are
    whole copies of each other.

    Project the needed columns first: ``distinct`` is then a hash aggregate
    keyed by those columns, with a map-side step that drops repeats before
    the shuffle and no per-row value buffers.
    """
    return df.distinct()
