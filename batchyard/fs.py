"""Small Hadoop FileSystem helpers for commit markers and target checks.

They go through Spark's own Hadoop client, so the same code works for
``file:``, HDFS, S3A and any other Hadoop-compatible scheme.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    hpath = _path(spark, path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` (scheme and authority filled in)."""
    fs = _fs(spark, path)
    return fs.makeQualified(_path(spark, path)).toString()


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the direct children of ``folder`` that are not empty files; none if
    the folder is missing."""
    fs = _fs(spark, folder)
    hpath = _path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)
                  if status.isDirectory() or status.getLen() > 0)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new UTF-8 file; an existing file that is not empty is an error.

    The text goes to another name first and is renamed when complete, so a stop in
    between leaves no partial file under ``path``.
    """
    fs = _fs(spark, path)
    target = _path(spark, path)
    if fs.exists(target) and fs.getFileStatus(target).getLen() > 0:
        raise FileExistsError(path)
    folder, name = path.rsplit("/", 1)
    draft = _path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    jvm = spark.sparkContext._jvm
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(draft), fs.makeQualified(target), options)


def read_text(spark: SparkSession, path: str) -> str:
    fs = _fs(spark, path)
    stream = fs.open(_path(spark, path))
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created itself in the same run."""
    fs = _fs(spark, path)
    hpath = _path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def holds(spark: SparkSession, folder: str, files: list[str]) -> bool:
    """True when any of ``files``, as ``DataFrame.inputFiles`` gives them, lies inside
    ``folder`` (or is it)."""
    root = qualify(spark, folder).rstrip("/")
    for name in files:
        full = unquote(name).replace(":///", ":/", 1)
        if full == root or full.startswith(root + "/"):
            return True
    return False
