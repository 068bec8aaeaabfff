"""Parsing numbers and years out of string cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or
# a bare fraction.  No exponent, no words, no markers like 'n/a' or '..'.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A year: exactly four ASCII digits.
YEAR = r"^[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(text: Column | str) -> Column:
    """Remove leading and trailing U+0020 characters."""
    return F.trim(_col(text))


def parse_plain_number(text: Column | str) -> Column:
    """Double from a cell after trimming spaces and removing ',' separators;
    NULL when the cell is NULL, empty or not a plain decimal number."""
    cleaned = F.replace(trim_spaces(text), F.lit(","), F.lit(""))
    return F.when(cleaned.rlike(PLAIN_DECIMAL), cleaned.cast("double"))


def is_year(text: Column | str) -> Column:
    """True when the trimmed cell is exactly four ASCII digits (NULL stays false)."""
    return F.coalesce(trim_spaces(text).rlike(YEAR), F.lit(False))


def blank(text: Column | str) -> Column:
    """True for NULL or a cell that is empty after trimming spaces."""
    return F.coalesce(trim_spaces(text) == F.lit(""), F.lit(True))
