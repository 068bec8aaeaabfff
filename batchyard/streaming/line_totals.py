"""Totals over event-log lines that arrive in any order, however late, each counted once.

A micro-batch appends the few columns that its lines contribute as one committed folder,
and keeps nothing in the stream's state.  A line delivered again is found when the
totals are made up: ``fold_totals`` removes copies among the new lines and those that were
folded before, adds the others to the stored totals and remembers their keys.  Its cost
follows the new lines; the keys of earlier ones are only read.

A fold is one committed version with two folders, ``totals`` and ``lines``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators import commits
from batchyard.operators.partitioning import materialize
from batchyard.streaming.tables import EPOCH

LINE_KEY = ["file_name", "line_no"]
FOLDS = "folds"


def _folds(root: str) -> str:
    return f"{root.rstrip('/')}/{FOLDS}"


def append_lines(spark: SparkSession, root: str, epoch_id: int, rows: DataFrame) -> bool:
    """Record a micro-batch's rows; a replayed batch is skipped."""
    version = int(epoch_id) + 1
    if version in commits.committed(spark, root):
        return False
    commits.write_version(rows, root, version, {EPOCH: int(epoch_id)})
    return True


def _new_lines(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    """The distinct lines that no fold holds, and the newest batch among them."""
    folds = commits.committed(spark, _folds(root))
    covered = int(commits.payload(spark, _folds(root), folds[-1])[EPOCH]) if folds else -1
    versions = [v for v in commits.committed(spark, root) if v - 1 > covered]
    if not versions:
        return None, covered
    lines = spark.read.parquet(*[commits.version_path(root, v) for v in versions]).distinct()
    if folds:
        known = spark.read.parquet(*[f"{commits.version_path(_folds(root), v)}/lines" for v in folds])
        lines = lines.join(known, LINE_KEY, "left_anti")
    return lines, versions[-1] - 1


def _added_up(spark: SparkSession, root: str, lines: DataFrame | None, keys: Sequence[str]) -> DataFrame | None:
    latest = commits.latest(spark, _folds(root))
    parts = [] if lines is None else [lines.drop(*LINE_KEY)]
    if latest is not None:
        parts.append(spark.read.parquet(f"{commits.version_path(_folds(root), latest)}/totals"))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def current_totals(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame | None:
    """The sum of every column that is not a key, over all distinct lines so far."""
    return _added_up(spark, root, _new_lines(spark, root)[0], keys)


def fold_totals(spark: SparkSession, root: str, keys: Sequence[str]) -> int | None:
    """Bring the stored totals up to date; returns the fold's number, or None if no batch is new."""
    lines, epoch = _new_lines(spark, root)
    if lines is None:
        return None
    lines = materialize(lines, "new-lines")
    version = (commits.latest(spark, _folds(root)) or 0) + 1
    path = commits.version_path(_folds(root), version)
    _added_up(spark, root, lines, keys).write.mode("overwrite").parquet(f"{path}/totals")
    lines.select(*LINE_KEY).write.mode("overwrite").parquet(f"{path}/lines")
    commits.commit(spark, _folds(root), version, {EPOCH: epoch})
    return version


def run_totals(rows: DataFrame, keys: Sequence[str], target: str, checkpoint: str, fold_every: int = 10) -> None:
    """Process what has arrived on the stream ``rows`` (file_name, line_no, keys and numbers
    to add up) and leave the totals at ``target`` up to date."""
    spark = rows.sparkSession

    def add(batch: DataFrame, epoch_id: int) -> None:
        append_lines(spark, target, epoch_id, batch)
        if (epoch_id + 1) % fold_every == 0:
            fold_totals(spark, target, keys)

    (rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    fold_totals(spark, target, keys)
