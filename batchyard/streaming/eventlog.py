"""Job, stage and host tables kept current while event-log lines arrive.

Input files hold (file_name, line_no, line) rows.  Starts and ends of jobs, which copies
do not change, live in the stream's state store; every batch appends the rows of the jobs it
changed to the target's change log.  Counts of tasks are totals over distinct lines, which
need no state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions import eventlog as E
from batchyard.plans.eventlog import JOB_FIELDS, LINE_KEY, ev, is_event, valid_events
from batchyard.streaming.line_totals import current_totals, run_totals
from batchyard.streaming.tables import append_changes, compact_changes, current_rows

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def _lines(spark: SparkSession, source_dir: str, max_files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))


def _run(spark: SparkSession, updates: DataFrame, keys: list[str], target: str,
         checkpoint: str, compact_every: int) -> None:
    """Append each batch's changed rows to the target's change log and fold
    the log into a snapshot every ``compact_every`` batches."""
    def merge(batch: DataFrame, epoch_id: int) -> None:
        append_changes(spark, target, epoch_id, batch)
        if (epoch_id + 1) % compact_every == 0:
            compact_changes(spark, target, keys)

    query = (updates.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_job_summary(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                    max_files_per_trigger: int = 1, compact_every: int = 10) -> None:
    """Keep (app_id, job_id) rows with start and end; an end arriving before
    its start waits in the state until the start comes.  Min and max are
    idempotent, so repeated lines need no de-duplication state."""
    events = valid_events(_lines(spark, source_dir, max_files_per_trigger), JOB_FIELDS)\
        .filter(is_event(E.JOB_START) | is_event(E.JOB_END))
    start = is_event(E.JOB_START)
    end = is_event(E.JOB_END)
    jobs = events.groupBy("app_id", ev("Job ID").alias("job_id")).agg(
        F.max(start).alias("has_start"),
        F.min(F.when(start, ev("Submission Time"))).alias("submitted"),
        F.min(F.when(end, ev("Completion Time"))).alias("completed"),
        F.min_by(F.when(end, ev("Job Result.Result")),
                 F.when(end, F.coalesce(ev("Completion Time"), F.lit(0)))).alias("result"))
    _run(spark, jobs, JOB_KEYS, target, checkpoint, compact_every)


JOB_KEYS = ["app_id", "job_id"]
STAGE_KEYS = ["app_id", "stage_id", "attempt"]


JOB_SUMMARY_SCHEMA = "app_id string, job_id bigint, duration_ms bigint, result string"
STAGE_METRICS_SCHEMA = ("app_id string, stage_id bigint, attempt bigint, n_tasks bigint, "
                        "n_failed bigint, run_ms bigint")


def job_summary_table(spark: SparkSession, target: str) -> DataFrame:
    rows = current_rows(spark, target, JOB_KEYS)
    if rows is None:
        return spark.createDataFrame([], JOB_SUMMARY_SCHEMA)
    return rows.filter("has_start").select(
        "app_id", "job_id", (F.col("completed") - F.col("submitted")).alias("duration_ms"), "result")


def _task_ends(spark: SparkSession, source_dir: str, max_files_per_trigger: int, fields: tuple[str, ...]) -> DataFrame:
    return valid_events(_lines(spark, source_dir, max_files_per_trigger), fields).filter(is_event(E.TASK_END))


def _flag(field: str) -> Column:
    return F.coalesce(ev(field), F.lit(False)).cast("long")


def run_stage_metrics(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                      max_files_per_trigger: int = 1, compact_every: int = 10) -> None:
    """Keep per-stage-attempt counts; a (file_name, line_no) seen again,
    in the same or a later batch, counts once."""
    fields = ("Stage ID", "Stage Attempt ID", "Task Info.Failed", "Task Metrics.Executor Run Time")
    tasks = _task_ends(spark, source_dir, max_files_per_trigger, fields).select(
        *LINE_KEY, "app_id", ev("Stage ID").alias("stage_id"), ev("Stage Attempt ID").alias("attempt"),
        F.lit(1).cast("long").alias("n_tasks"), _flag("Task Info.Failed").alias("n_failed"),
        F.coalesce(ev("Task Metrics.Executor Run Time"), F.lit(0)).alias("run_ms"))
    run_totals(tasks, STAGE_KEYS, target, checkpoint, compact_every)


def stage_metrics_table(spark: SparkSession, target: str) -> DataFrame:
    rows = current_totals(spark, target, STAGE_KEYS)
    return spark.createDataFrame([], STAGE_METRICS_SCHEMA) if rows is None else rows


HOST_KEYS = ["window_ms", "host"]
HOST_WINDOWS_SCHEMA = "window_ms bigint, host string, n_tasks bigint, n_failed bigint"


def run_host_windows(spark: SparkSession, source_dir: str, target: str, checkpoint: str, window_ms: int = 600_000,
                     max_files_per_trigger: int = 1, fold_every: int = 10) -> None:
    """Keep the tasks that ended on each host, and those that failed, in windows of
    ``window_ms`` by their finish time.  A line counts in its own window however late it
    comes, and once however often it comes.  Killed tasks are not failed."""
    finish, host = ev("Task Info.Finish Time"), ev("Task Info.Host")
    fields = ("Task Info.Finish Time", "Task Info.Host", "Task Info.Failed")
    tasks = (_task_ends(spark, source_dir, max_files_per_trigger, fields)
             .filter(finish.isNotNull() & host.isNotNull())
             .select(*LINE_KEY, (finish - F.pmod(finish, F.lit(window_ms))).alias("window_ms"), host.alias("host"),
                     F.lit(1).cast("long").alias("n_tasks"), _flag("Task Info.Failed").alias("n_failed")))
    run_totals(tasks, HOST_KEYS, target, checkpoint, fold_every)


def host_windows_table(spark: SparkSession, target: str) -> DataFrame:
    rows = current_totals(spark, target, HOST_KEYS)
    return spark.createDataFrame([], HOST_WINDOWS_SCHEMA) if rows is None else rows
