"""Apply the people change feed as a stream.

The target is a snapshot plus a change log of later edits (merge on read,
compacted every few batches).  The snapshot keeps, per person, the version
(edited_at, edit_id) of the change it reflects and a tombstone flag for
deleted persons, so that a late edit never overrides a newer one, an older
edit never revives a deleted person and a redelivered edit changes nothing.  Rows taken over from the starting table
carry their updated_at and no edit id: an edit replaces them only when it is
strictly newer.  The final table equals a batch merge of the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators import commits
from batchyard.plans.people import IMAGE_COLUMNS, PEOPLE_COLUMNS, latest_edit_per_person
from batchyard.streaming.tables import EPOCH, append_changes

EDITS_SCHEMA = ("edit_id bigint, person_id bigint, op string, name string, age int, "
                "email string, city string, edited_at timestamp_ntz, received_at timestamp_ntz")
EDIT_COLUMNS = ["edit_id", "person_id", "op", *IMAGE_COLUMNS, "edited_at"]


def initial_state(people: DataFrame) -> DataFrame:
    return people.select(*PEOPLE_COLUMNS,
                         F.col("updated_at").alias("v_ts"),
                         F.lit(None).cast("long").alias("v_id"),
                         F.lit(False).alias("deleted"))


def apply_edits(state: DataFrame, edits: DataFrame) -> DataFrame:
    """New state after the batch's latest edit per person."""
    latest = latest_edit_per_person(edits).alias("e")
    s = state.alias("s")
    joined = s.join(latest, F.col("s.person_id") == F.col("e.person_id"), "full_outer")
    has_edit = F.col("e.person_id").isNotNull()
    has_state = F.col("s.person_id").isNotNull()
    newer = ((F.col("e.edited_at") > F.col("s.v_ts"))
             | ((F.col("e.edited_at") == F.col("s.v_ts")) & F.col("s.v_id").isNotNull()
                & (F.col("e.edit_id") > F.col("s.v_id"))))
    applies = has_edit & (~has_state | newer) & F.col("e.op").isin("insert", "update", "delete")
    deleting = F.col("e.op") == "delete"

    def pick(edit_value, state_value):
        return F.when(applies, edit_value).otherwise(state_value)

    return joined.filter(has_state | applies).select(
        F.coalesce(F.col("s.person_id"), F.col("e.person_id")).alias("person_id"),
        *[pick(F.when(~deleting, F.col(f"e.{c}")), F.col(f"s.{c}")).alias(c) for c in IMAGE_COLUMNS],
        pick(F.when(~deleting, F.col("e.edited_at")), F.col("s.updated_at")).alias("updated_at"),
        pick(F.col("e.edited_at"), F.col("s.v_ts")).alias("v_ts"),
        pick(F.col("e.edit_id"), F.col("s.v_id")).alias("v_id"),
        pick(deleting, F.col("s.deleted")).alias("deleted"))


def _snapshots(target: str) -> str:
    return f"{target.rstrip('/')}/snapshot"


def _log(target: str) -> str:
    return f"{target.rstrip('/')}/log"


def current_state(spark: SparkSession, target: str) -> DataFrame:
    """The newest snapshot with the edits of every later batch applied,
    tombstones included (merge on read)."""
    snapshots = _snapshots(target)
    version = commits.latest(spark, snapshots)
    covered = int(commits.payload(spark, snapshots, version)[EPOCH])
    state = commits.read_latest(spark, snapshots)
    pending = [v for v in commits.committed(spark, _log(target)) if v - 1 > covered]
    if pending:
        edits = spark.read.parquet(*[commits.version_path(_log(target), v) for v in pending])
        state = apply_edits(state, edits)
    return state


def compact(spark: SparkSession, target: str) -> int:
    """Fold the logged edits into a new snapshot covering every logged batch."""
    logged = commits.committed(spark, _log(target))
    snapshots = _snapshots(target)
    covered = int(commits.payload(spark, snapshots, commits.latest(spark, snapshots))[EPOCH])
    last = (logged[-1] - 1) if logged else -1
    if last <= covered:
        return commits.latest(spark, snapshots)
    version = commits.latest(spark, snapshots) + 1
    commits.write_version(current_state(spark, target), snapshots, version, {EPOCH: last})
    return version


def current_people(spark: SparkSession, target: str) -> DataFrame:
    """The people table as the target holds it (tombstones left out)."""
    return current_state(spark, target).filter(~F.col("deleted")).select(*PEOPLE_COLUMNS)


def run_people_upsert(spark: SparkSession, people: DataFrame, edits_dir: str, target: str,
                      checkpoint: str, max_files_per_trigger: int = 1,
                      compact_every: int = 10) -> None:
    """Process every edit file present under ``edits_dir`` and stop.

    Each micro-batch appends its edits to the target's change log, so a
    batch costs in proportion to its own size; every ``compact_every``
    batches the log is folded into a new snapshot.  The starting table is
    the first snapshot.  Later runs with the same ``target`` and
    ``checkpoint`` continue where the last one stopped, and a replayed batch
    finds its id committed and is skipped.
    """
    if commits.latest(spark, _snapshots(target)) is None:
        commits.write_version(initial_state(people), _snapshots(target), 1, {EPOCH: -1})

    def merge(batch: DataFrame, epoch_id: int) -> None:
        append_changes(spark, _log(target), epoch_id, batch.select(*EDIT_COLUMNS))
        if (epoch_id + 1) % compact_every == 0:
            compact(spark, target)

    query = (spark.readStream.schema(EDITS_SCHEMA).option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(edits_dir)
             .writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
