"""Committing micro-batch results: whole versions, or per-batch change logs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators import commits

EPOCH = "epoch"


def last_epoch(spark: SparkSession, root: str) -> int:
    """Batch id of the newest committed version (-1 when none carries one)."""
    version = commits.latest(spark, root)
    if version is None:
        return -1
    return int(commits.payload(spark, root, version).get(EPOCH, -1))


def commit_batch(spark: SparkSession, root: str, epoch_id: int,
                 build: Callable[[DataFrame | None], DataFrame]) -> bool:
    """Write ``build(current table)`` as the next version tagged with
    ``epoch_id``; skip a batch that is already committed.  Returns whether it
    wrote.  The new version is written to shared storage first, so the
    current version is only read, never overwritten."""
    if epoch_id <= last_epoch(spark, root):
        return False
    current = commits.read_latest(spark, root)
    version = (commits.latest(spark, root) or 0) + 1
    commits.write_version(build(current), root, version, {EPOCH: int(epoch_id)})
    return True


def read_table(spark: SparkSession, root: str) -> DataFrame | None:
    return commits.read_latest(spark, root)


# -- change logs ----------------------------------------------------------------
#
# For streams whose state store already holds each key's full current value
# (streaming aggregations in update mode), a micro-batch only has to record
# the rows of the keys it changed.  Each batch appends its rows as one
# committed folder tagged with its batch id, so the cost of a batch follows
# the batch, not the table; the current table is the newest row per key.
# ``compact_changes`` folds the log into a snapshot so readers stay cheap.

BATCH_COL = "_batch"
SNAPSHOT = "snapshot"


def append_changes(spark: SparkSession, root: str, epoch_id: int, batch: DataFrame) -> bool:
    """Record a micro-batch's changed rows; a replayed batch is skipped."""
    version = int(epoch_id) + 1
    if version in commits.committed(spark, root):
        return False
    commits.write_version(batch.withColumn(BATCH_COL, F.lit(int(epoch_id)).cast("long")),
                          root, version, {EPOCH: int(epoch_id)})
    return True


def _snapshot_root(root: str) -> str:
    return f"{root.rstrip('/')}/{SNAPSHOT}"


def current_rows(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame | None:
    """The newest row per key over the snapshot and the batches after it.

    ``max_by`` on the batch id aggregates partially, so a key changed in very
    many batches is folded before the shuffle."""
    snapshot_version = commits.latest(spark, _snapshot_root(root))
    covered = -1
    parts = []
    if snapshot_version is not None:
        covered = int(commits.payload(spark, _snapshot_root(root), snapshot_version)[EPOCH])
        parts.append(commits.read_latest(spark, _snapshot_root(root)))
    versions = [v for v in commits.committed(spark, root) if v - 1 > covered]
    if versions:
        parts.append(spark.read.parquet(*[commits.version_path(root, v) for v in versions]))
    if not parts:
        return None
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values, BATCH_COL), BATCH_COL).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values],
                         F.col(f"_row.{BATCH_COL}").alias(BATCH_COL))


def compact_changes(spark: SparkSession, root: str, keys: Sequence[str]) -> int | None:
    """Write the current rows as a new snapshot covering every committed batch."""
    done = commits.committed(spark, root)
    rows = current_rows(spark, root, keys)
    if not done or rows is None:
        return None
    last_epoch_done = done[-1] - 1
    version = (commits.latest(spark, _snapshot_root(root)) or 0) + 1
    commits.write_version(rows, _snapshot_root(root), version, {EPOCH: last_epoch_done})
    return version
