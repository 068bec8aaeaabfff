"""Path expressions for file listings and landing folders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_segment(path: Column | str) -> Column:
    """The part of a path after its last '/' (the whole path if none)."""
    return F.substring_index(_col(path), "/", -1)


def percent_decode(text: Column | str) -> Column:
    """Decode %XX escapes as UTF-8, leaving '+' as it is.

    ``url_decode`` follows form encoding, where '+' means a space; file URIs
    do not, so a literal '+' is protected first.  Malformed escapes keep the
    raw text.
    """
    text = _col(text)
    protected = F.replace(text, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), text)


def base_name(path: Column | str) -> Column:
    """Percent-decoded file name of a URI path."""
    return percent_decode(last_segment(path))


def is_hidden(name: Column | str) -> Column:
    """Names starting with '_' or '.' are hidden, as Hadoop input formats treat them."""
    name = _col(name)
    return name.startswith("_") | name.startswith(".")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, the
    same in every session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(ts).cast("timestamp_ntz"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp read as
    UTC, fractions dropped (floored)."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("long")


def folder_prefixes(path: Column | str) -> Column:
    """Array of struct(folder, depth) for every folder holding the file.

    With segments ``file:``, ``data``, ``landing``, ``x.csv`` the folders are
    ``file:/data`` (depth 1) and ``file:/data/landing`` (depth 2): every
    prefix ending just before a '/' after the first one.
    """
    parts = F.split(_col(path), "/", -1)
    n = F.size(parts)
    return F.when(
        n >= 3,
        F.transform(
            F.sequence(F.lit(2), n - 1),
            lambda i: F.struct(
                F.array_join(F.slice(parts, 1, i), "/").alias("folder"),
                (i - 1).cast("int").alias("depth"))))\
        .otherwise(F.array().cast("array<struct<folder:string,depth:int>>"))
