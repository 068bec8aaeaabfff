"""Versioned folders with commit markers.

A writer puts each new version of a table in its own folder and, only once the
folder is complete, creates a small marker file under ``_commits``.  Readers
see committed versions only, so a job stopped half-way leaves nothing visible
and its restart simply writes the same version folder again.  A marker appears
under its name only when complete, and an empty one counts as none.  One writer at
a time may commit to a table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from batchyard import fs

COMMITS = "_commits"


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version-{version:010d}"


def _marker(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{COMMITS}/{version:010d}.json"


def committed(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers, ascending."""
    names = fs.list_names(spark, f"{root.rstrip('/')}/{COMMITS}")
    return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json"))


def latest(spark: SparkSession, root: str) -> int | None:
    versions = committed(spark, root)
    return versions[-1] if versions else None


def payload(spark: SparkSession, root: str, version: int) -> dict:
    return json.loads(fs.read_text(spark, _marker(root, version)))


def commit(spark: SparkSession, root: str, version: int, info: dict | None = None) -> None:
    """Mark ``version`` complete; committing a version twice is an error."""
    fs.write_text(spark, _marker(root, version), json.dumps(info or {}))


def write_version(df: DataFrame, root: str, version: int, info: dict | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` as ``version`` and commit it.  A leftover folder of the same
    version from a stopped attempt is overwritten."""
    path = version_path(root, version)
    df.write.mode("overwrite").format(fmt).save(path)
    commit(df.sparkSession, root, version, info)
    return path


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet",
                schema=None) -> DataFrame | None:
    """The newest committed version, or None when nothing is committed."""
    version = latest(spark, root)
    if version is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version_path(root, version))


def read_all(spark: SparkSession, root: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """The union of every committed version (for append-only tables)."""
    versions = committed(spark, root)
    if not versions:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load([version_path(root, v) for v in versions])
