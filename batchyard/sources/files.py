"""File listings and event-log folders as tables."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchyard import fs

LISTING_COLUMNS = ["path", "modification_time", "length"]


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List the files under ``root`` as (path, modification_time, length).

    Uses the ``binaryFile`` source without reading any content, so the
    listing is distributed across tasks.  Like every Hadoop input format it
    skips names starting with '_' or '.', and the source also skips
    zero-length files: a manifest that must show those needs a listing taken
    by the tool that lands the files.  Paths come back percent-encoded, as
    URIs are written.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return (reader.load(root)
            .select(uri_path(F.col("path")).alias("path"),
                    F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                    F.col("length")))


# Characters a URI path keeps as they are but form encoding escapes: after
# ``url_encode`` they are turned back, and '+' (a form-encoded space) becomes %20.
_URI_KEPT = {"%21": "!", "%24": "$", "%26": "&", "%27": "'", "%28": "(", "%29": ")",
             "%2B": "+", "%2C": ",", "%3B": ";", "%3D": "=", "%3A": ":", "%40": "@", "%7E": "~"}


def uri_path(path: Column) -> Column:
    """Percent-encode a Hadoop path string segment by segment, as a URI
    writes it (spaces and non-ASCII escaped, the scheme left alone)."""
    parts = F.split(path, "/", -1)

    def encode(segment):
        out = F.replace(F.url_encode(segment), F.lit("+"), F.lit("%20"))
        for escaped, char in _URI_KEPT.items():
            out = F.replace(out, F.lit(escaped), F.lit(char))
        return out
    head = F.element_at(parts, 1)
    rest = F.transform(F.slice(parts, 2, F.size(parts)), encode)
    return F.array_join(F.concat(F.array(head), rest), "/")


def file_in(spark: SparkSession, root: str, file_path: str = "_metadata.file_path") -> Column:
    """Path of a row's source file relative to the folder ``root`` that is being read, as the
    file is named; for ``root`` itself, if that is a file, its name.  The column ``file_path``
    has the source file as Spark gives it."""
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:/*"
    folder = re.sub(scheme, "", fs.qualify(spark, root)).strip("/") + "/"
    encoded = F.replace(F.col(file_path), F.lit("+"), F.lit("%2B"))
    path = F.regexp_replace(F.url_decode(encoded), scheme, "")
    return F.when(path.startswith(folder), F.substr(path, F.lit(len(folder) + 1)))\
        .otherwise(F.regexp_extract(path, "[^/]*$", 0))


def read_event_log_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Event-log files at any depth under ``log_dir`` as (file_name, line_no, line).

    Plain logs, those of running applications and the parts of rolled logs are read in one
    scan.  Files are read as ordinary splittable text, so a large log is spread over
    many tasks.  Lines are numbered without gathering a file anywhere: within
    one split the rows arrive in file order with consecutive row ids, and each
    split's first line number is one plus the line counts of the earlier splits
    of the same file, taken from a table with one row per split.  That table goes to every
    executor, so the lines themselves are never shuffled; it is about as long as the list
    of files that Spark keeps for any scan.
    ``file_name`` is the path relative to ``log_dir``.  Only a line feed ends a line.
    """
    rows = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(log_dir)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("row_id"),
                    F.col("value").alias("line")))
    splits = rows.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "block", file_in(spark, log_dir, "path").alias("file_name"),
                            (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_id") + 1).alias("offset"))
    return rows.join(F.broadcast(offsets), ["path", "block"]).select(
        "file_name", (F.col("offset") + F.col("row_id")).cast("long").alias("line_no"), "line")
