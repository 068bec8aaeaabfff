"""Tokenizing by the word-count rule: split on U+0020 only.

The rule is Java's ``String.split(" ")``: empty tokens before or between
spaces count, empty tokens after the last non-space character are dropped,
an empty line is one empty token and a line of only spaces has no tokens.
Tabs, U+3000 and other white space never separate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only_spaces(line: Column) -> Column:
    # Spark's rtrim removes U+0020 only, which is exactly the separator.
    return (line != F.lit("")) & (F.rtrim(line) == F.lit(""))


def tokens(line: Column | str) -> Column:
    """``array<string>`` of the line's tokens under the split rule."""
    line = _col(line)
    return (F.when(_only_spaces(line), F.array().cast("array<string>"))
            .otherwise(F.split(F.rtrim(line), " ", -1)))


def token_count(line: Column | str) -> Column:
    """Number of tokens without building the array: spaces inside the
    right-trimmed line plus one, or zero for a line of only spaces.
    A NULL line counts zero."""
    line = _col(line)
    trimmed = F.rtrim(line)
    n_spaces = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit("")))
    counted = F.when(_only_spaces(line), F.lit(0)).otherwise(n_spaces + 1)
    return F.coalesce(counted.cast("long"), F.lit(0).cast("long"))


def words(line: Column | str) -> Column:
    """The non-empty tokens of a line, as an array."""
    return F.filter(tokens(line), lambda t: t != F.lit(""))
