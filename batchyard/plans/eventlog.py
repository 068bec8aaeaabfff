"""Jobs over Spark listener event logs: the data behind the history server's
job, stage, executor and SQL pages, plus reports the server does not give.

Input table ``listener_events``: (file_name, line_no, line), one row per JSON
line of an event-log file; rows equal in (file_name, line_no) are copies.
Every job keys by ``app_id`` (taken from the file path), because job, stage
and task ids restart in each application.  Lines are parsed once with a
declared schema; only lines that are JSON objects with an ``Event`` count.

Copies of a line only matter to counts and sums; jobs that use idempotent
aggregates (min, max, max_by, any) skip the de-duplication shuffle.  Counting
jobs project the few columns they need first and de-duplicate those.  Jobs
that read the decoded lines in several branches store the narrow decoded
rows once (``stored``), so no branch decodes the logs again.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchyard import fs, session
from batchyard.functions import eventlog as E
from batchyard.operators import commits
from batchyard.operators.partitioning import materialize
from batchyard.sources.tables import read_table

TABLE = "listener_events"
LINE_KEY = ["file_name", "line_no"]

# DuckDB statements over ``listener_events`` stating the exact results of the
# job and stage tables: distinct lines, JSON objects with a string Event,
# app_id from the path.
_EVENTS_SQL = (
    "WITH l AS (SELECT DISTINCT file_name, line_no, line FROM listener_events), "
    "p AS (SELECT file_name, line_no, string_split(file_name, '/') AS parts, "
    "CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS j FROM l), "
    "e AS (SELECT file_name, line_no, "
    "CASE WHEN len(parts) >= 2 AND starts_with(parts[-2], 'eventlog_v2_') THEN substr(parts[-2], 13) "
    "ELSE regexp_replace(parts[-1], '\\.inprogress$', '') END AS app_id, j, j->>'$.Event' AS event "
    "FROM p WHERE j IS NOT NULL AND json_type(j, '$.Event') = 'VARCHAR') ")

JOB_SUMMARY_SQL = _EVENTS_SQL + (
    ", jobs AS (SELECT app_id, (j->>'$.\"Job ID\"')::BIGINT AS job_id, "
    "bool_or(event = 'SparkListenerJobStart') AS has_start, "
    "min((j->>'$.\"Submission Time\"')::BIGINT) FILTER (WHERE event = 'SparkListenerJobStart') AS s, "
    "min((j->>'$.\"Completion Time\"')::BIGINT) FILTER (WHERE event = 'SparkListenerJobEnd') AS c, "
    "arg_min(j->>'$.\"Job Result\".Result', coalesce((j->>'$.\"Completion Time\"')::BIGINT, 0)) "
    "FILTER (WHERE event = 'SparkListenerJobEnd') AS result "
    "FROM e WHERE event IN ('SparkListenerJobStart', 'SparkListenerJobEnd') GROUP BY 1, 2) "
    "SELECT app_id, job_id, c - s AS duration_ms, result FROM jobs WHERE has_start")

STAGE_METRICS_SQL = _EVENTS_SQL + (
    "SELECT app_id, (j->>'$.\"Stage ID\"')::BIGINT AS stage_id, "
    "(j->>'$.\"Stage Attempt ID\"')::BIGINT AS attempt, count(*)::BIGINT AS n_tasks, "
    "(count(*) FILTER (WHERE (j->>'$.\"Task Info\".Failed')::BOOLEAN))::BIGINT AS n_failed, "
    "coalesce(sum((j->>'$.\"Task Metrics\".\"Executor Run Time\"')::BIGINT), 0)::BIGINT AS run_ms "
    "FROM e WHERE event = 'SparkListenerTaskEnd' GROUP BY 1, 2, 3")

STAGE_RETRIES_SQL = _EVENTS_SQL + (
    ", a AS (SELECT app_id, CASE WHEN event = 'SparkListenerTaskEnd' "
    "THEN (j->>'$.\"Stage ID\"')::BIGINT ELSE (j->>'$.\"Stage Info\".\"Stage ID\"')::BIGINT END AS stage_id, "
    "CASE WHEN event = 'SparkListenerTaskEnd' THEN (j->>'$.\"Stage Attempt ID\"')::BIGINT "
    "ELSE (j->>'$.\"Stage Info\".\"Stage Attempt ID\"')::BIGINT END AS attempt, "
    "(event = 'SparkListenerStageCompleted' AND j->>'$.\"Stage Info\".\"Failure Reason\"' IS NOT NULL) "
    "AS failed FROM e WHERE event IN ('SparkListenerTaskEnd', 'SparkListenerStageSubmitted', "
    "'SparkListenerStageCompleted')), "
    "b AS (SELECT app_id, stage_id, attempt, bool_or(failed) AS failed FROM a "
    "WHERE stage_id IS NOT NULL AND attempt IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT app_id, stage_id, count(*)::BIGINT AS n_attempts, "
    "(count(*) FILTER (WHERE failed))::BIGINT AS n_failed_attempts, max(attempt) AS last_attempt "
    "FROM b GROUP BY 1, 2 HAVING count(*) >= 2")

EXECUTOR_USAGE_SQL = _EVENTS_SQL + (
    "SELECT app_id, j->>'$.\"Task Info\".\"Executor ID\"' AS executor_id, "
    "min(j->>'$.\"Task Info\".Host') AS host, count(*)::BIGINT AS n_tasks, "
    "(count(*) FILTER (WHERE (j->>'$.\"Task Info\".Failed')::BOOLEAN))::BIGINT AS n_failed, "
    "coalesce(sum((j->>'$.\"Task Metrics\".\"Executor Run Time\"')::BIGINT), 0)::BIGINT AS run_ms, "
    "coalesce(sum(coalesce((j->>'$.\"Task Metrics\".\"Input Metrics\".\"Bytes Read\"')::BIGINT, 0)), 0)"
    "::BIGINT AS bytes_read FROM e WHERE event = 'SparkListenerTaskEnd' GROUP BY 1, 2")

TASK_FAILURES_BY_HOST_SQL = _EVENTS_SQL + (
    "SELECT j->>'$.\"Task Info\".Host' AS host, j->>'$.\"Task End Reason\".Reason' AS reason, "
    "count(*)::BIGINT AS n_failed, count(DISTINCT app_id)::BIGINT AS n_apps FROM e "
    "WHERE event = 'SparkListenerTaskEnd' AND (j->>'$.\"Task Info\".Failed')::BOOLEAN GROUP BY 1, 2")

HOST_FAILURE_WINDOWS_SQL = _EVENTS_SQL + (
    ", t AS (SELECT (j->>'$.\"Task Info\".\"Finish Time\"')::BIGINT AS finish, j->>'$.\"Task Info\".Host' AS host, "
    "coalesce((j->>'$.\"Task Info\".Failed')::BOOLEAN, false) AS failed FROM e WHERE event = 'SparkListenerTaskEnd') "
    "SELECT finish - finish % 600000 AS window_ms, host, count(*)::BIGINT AS n_tasks, "
    "(count(*) FILTER (WHERE failed))::BIGINT AS n_failed FROM t "
    "WHERE finish IS NOT NULL AND host IS NOT NULL GROUP BY 1, 2")

DAILY_JOB_COUNTS_SQL = _EVENTS_SQL + (
    ", ends AS (SELECT app_id, (j->>'$.\"Job ID\"')::BIGINT AS job_id, "
    "arg_min(j->>'$.\"Job Result\".Result', (j->>'$.\"Completion Time\"')::BIGINT) AS result, "
    "min((j->>'$.\"Completion Time\"')::BIGINT) AS done FROM e "
    "WHERE event = 'SparkListenerJobEnd' AND j->>'$.\"Completion Time\"' IS NOT NULL GROUP BY 1, 2) "
    "SELECT DATE '1970-01-01' + CAST(floor((done - 7200000) / 86400000) AS INTEGER) AS run_date, app_id, "
    "(count(*) FILTER (WHERE result = 'JobSucceeded'))::BIGINT AS n_succeeded, "
    "(count(*) FILTER (WHERE result = 'JobFailed'))::BIGINT AS n_failed FROM ends GROUP BY 1, 2")


def ev(field: str) -> Column:
    """A field of the decoded event; dots separate nested names."""
    return F.col("ev." + ".".join(f"`{p}`" for p in field.split(".")))


def is_event(name: str) -> Column:
    return ev("Event") == F.lit(name)


# -- parsing ------------------------------------------------------------------

def parse(raw: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """(file_name, line_no, line, app_id, ev, valid) for every raw line; ``ev``
    holds ``Event`` and ``fields``."""
    return E.parse_lines(E.with_app_id(raw), fields)


def valid_events(raw: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    return parse(raw, fields).filter(F.col("valid"))


PARSED_FIELDS = ("Job ID", "Stage ID", "Stage Attempt ID", "Stage Info.Stage ID",
                 "Stage Info.Stage Attempt ID", "Task Info.Task ID")


PARSED_COLUMNS = ["app_id", "file_name", "line_no", "event", "job_id", "stage_id",
                  "stage_attempt", "task_id"]
CLASSIFIED_SCHEMA = ("app_id string, file_name string, line_no bigint, event string, "
                     "job_id bigint, stage_id bigint, stage_attempt bigint, task_id bigint, "
                     "bad_line string")


def classify_lines(raw: DataFrame) -> DataFrame:
    """Every distinct line once: ``valid``, the typed columns of a valid line,
    and ``bad_line``, the raw text kept only for lines that are not valid.

    Copies of a line give identical rows, so ``distinct`` (a hash aggregate
    with a partial step and no value buffers) removes them.
    """
    valid = F.col("valid")
    return parse(raw, PARSED_FIELDS).select(
        "app_id", "file_name", "line_no", "valid",
        ev("Event").alias("event"),
        ev("Job ID").alias("job_id"),
        F.coalesce(ev("Stage ID"), ev("Stage Info.Stage ID")).alias("stage_id"),
        F.coalesce(ev("Stage Attempt ID"), ev("Stage Info.Stage Attempt ID")).alias("stage_attempt"),
        ev("Task Info.Task ID").alias("task_id"),
        F.when(~valid, F.col("line")).alias("bad_line")).distinct()


def typed_rows(lines: DataFrame) -> DataFrame:
    """The typed rows of classified valid lines."""
    return lines.filter(F.col("valid")).select(*PARSED_COLUMNS)


def quarantine_rows(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) of classified invalid lines."""
    return lines.filter(~F.col("valid")).select(
        "file_name", "line_no", F.col("bad_line").alias("line"))


def write_classified(lines: DataFrame, path: str) -> None:
    """Write classified lines in one pass as two folders: ``kind=events``
    (typed rows) and ``kind=quarantine`` (invalid lines with their text)."""
    kind = F.when(F.col("valid"), F.lit("events")).otherwise(F.lit("quarantine"))
    lines.withColumn("kind", kind).drop("valid")\
        .write.mode("overwrite").partitionBy("kind").parquet(path)


def read_classified(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The typed rows (``kind='events'``) or the quarantined lines
    (``kind='quarantine'``) of a folder written by ``write_classified``."""
    folder = f"{path}/kind={kind}"
    columns = PARSED_COLUMNS if kind == "events" else ["file_name", "line_no", "bad_line"]
    if not fs.exists(spark, folder):
        return spark.createDataFrame([], CLASSIFIED_SCHEMA).select(*columns)
    rows = spark.read.schema(CLASSIFIED_SCHEMA).parquet(folder).select(*columns)
    return rows if kind == "events" else rows.withColumnRenamed("bad_line", "line")


def parsed_rows(raw: DataFrame) -> DataFrame:
    """Typed rows of the valid lines, one per (file_name, line_no)."""
    return typed_rows(classify_lines(raw))


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """(file_name, line_no, line) of lines that are not valid events."""
    return quarantine_rows(classify_lines(raw))


def task_ends(raw: DataFrame, fields: tuple[str, ...], *columns: Column) -> DataFrame:
    """De-duplicated TaskEnd lines: (file_name, line_no, app_id, stage_id,
    attempt) and ``columns``, which read ``fields``."""
    return valid_events(raw, ("Stage ID", "Stage Attempt ID", *fields))\
        .filter(is_event(E.TASK_END)).select(
        "file_name", "line_no", "app_id",
        ev("Stage ID").alias("stage_id"), ev("Stage Attempt ID").alias("attempt"),
        *columns).distinct()


def stored(df: DataFrame) -> DataFrame:
    """Store an intermediate that several branches of a job read.

    Decoding JSON is the dominant cost of these jobs; storing the narrow
    decoded rows once (Parquet in the shared checkpoint folder) means no
    branch decodes the logs again.
    """
    return materialize(df, "eventlog-narrow")


# -- job and stage tables ----------------------------------------------------

JOB_FIELDS = ("Job ID", "Submission Time", "Completion Time", "Job Result.Result")


def job_summary(raw: DataFrame) -> DataFrame:
    """(app_id, job_id, duration_ms, result) for every job with a start line.

    One aggregation on (app_id, job_id) pairs each start with its end; all its
    aggregates ignore copies, so no de-duplication is needed.
    """
    events = valid_events(raw, JOB_FIELDS).filter(is_event(E.JOB_START) | is_event(E.JOB_END))
    start = is_event(E.JOB_START)
    end = is_event(E.JOB_END)
    end_time = F.when(end, ev("Completion Time"))
    jobs = events.groupBy("app_id", ev("Job ID").alias("job_id")).agg(
        F.max(start).alias("has_start"),
        F.min(F.when(start, ev("Submission Time"))).alias("submitted"),
        F.min(end_time).alias("completed"),
        F.min_by(F.when(end, ev("Job Result.Result")),
                 F.when(end, F.coalesce(ev("Completion Time"), F.lit(0)))).alias("result"))
    return jobs.filter("has_start").select(
        "app_id", "job_id",
        (F.col("completed") - F.col("submitted")).alias("duration_ms"), "result")


def stage_metrics(raw: DataFrame) -> DataFrame:
    """Tasks, failed tasks and run time per stage attempt, over all TaskEnd lines."""
    tasks = task_ends(raw, ("Task Info.Failed", "Task Metrics.Executor Run Time"),
                      ev("Task Info.Failed").alias("failed"),
                      ev("Task Metrics.Executor Run Time").alias("run"))
    return tasks.groupBy("app_id", "stage_id", "attempt").agg(
        F.count(F.lit(1)).cast("long").alias("n_tasks"),
        F.count_if(F.coalesce(F.col("failed"), F.lit(False))).cast("long").alias("n_failed"),
        F.coalesce(F.sum("run"), F.lit(0)).cast("long").alias("run_ms"))


def stage_retries(raw: DataFrame) -> DataFrame:
    """Stages with two or more attempts, their failed attempts and last attempt.

    One pass: stage lines name the attempt inside Stage Info, task lines at
    the top level; both become (app_id, stage_id, attempt, failed) rows, which
    fold per attempt and then per stage with idempotent aggregates.
    """
    events = valid_events(raw, ("Stage ID", "Stage Attempt ID", "Stage Info.Stage ID",
                                "Stage Info.Stage Attempt ID", "Stage Info.Failure Reason"))
    task = is_event(E.TASK_END)
    stage_line = is_event(E.STAGE_SUBMITTED) | is_event(E.STAGE_COMPLETED)
    rows = events.filter(task | stage_line).select(
        "app_id",
        F.when(task, ev("Stage ID")).otherwise(ev("Stage Info.Stage ID")).alias("stage_id"),
        F.when(task, ev("Stage Attempt ID")).otherwise(ev("Stage Info.Stage Attempt ID")).alias("attempt"),
        (is_event(E.STAGE_COMPLETED) & ev("Stage Info.Failure Reason").isNotNull()).alias("failed"))
    attempts = (rows.filter(F.col("stage_id").isNotNull() & F.col("attempt").isNotNull())
                .groupBy("app_id", "stage_id", "attempt").agg(F.max("failed").alias("failed")))
    return (attempts.groupBy("app_id", "stage_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_attempts"),
        F.count_if("failed").cast("long").alias("n_failed_attempts"),
        F.max("attempt").alias("last_attempt"))
        .filter(F.col("n_attempts") >= 2))


def job_shuffle_bytes(raw: DataFrame) -> DataFrame:
    """Input and shuffle-write bytes of the stages each job lists.

    The JobStart and TaskEnd lines are decoded once into stored narrow rows.
    Task metrics are summed per stage first, so the join is between job-stage
    pairs and per-stage totals, never task rows.
    """
    fields = ("Job ID", "Stage IDs", "Stage ID", "Task Metrics.Input Metrics.Bytes Read",
              "Task Metrics.Shuffle Write Metrics.Shuffle Bytes Written")
    narrow = stored(valid_events(raw, fields)
                    .filter(is_event(E.JOB_START) | is_event(E.TASK_END))
                    .select("file_name", "line_no", "app_id", ev("Event").alias("event"),
                            ev("Job ID").alias("job_id"), ev("Stage IDs").alias("stage_ids"),
                            ev("Stage ID").alias("stage_id"),
                            ev("Task Metrics.Input Metrics.Bytes Read").alias("read"),
                            ev("Task Metrics.Shuffle Write Metrics.Shuffle Bytes Written")
                            .alias("written"))
                    .distinct())
    event = F.col("event")
    job_stages = (narrow.filter(event == E.JOB_START)
                  .select("app_id", "job_id", F.explode_outer("stage_ids").alias("stage_id"))
                  .distinct())
    per_stage = narrow.filter(event == E.TASK_END).groupBy("app_id", "stage_id").agg(
        F.sum(F.coalesce("read", F.lit(0))).alias("read"),
        F.sum(F.coalesce("written", F.lit(0))).alias("written"))
    joined = job_stages.join(per_stage, ["app_id", "stage_id"], "left")
    return joined.groupBy("app_id", "job_id").agg(
        F.count_distinct("stage_id").cast("long").alias("n_stages"),
        F.coalesce(F.sum("read"), F.lit(0)).cast("long").alias("bytes_read"),
        F.coalesce(F.sum("written"), F.lit(0)).cast("long").alias("shuffle_bytes_written"))


# -- application and executor tables ----------------------------------------

def _job_key() -> Column:
    return F.when(is_event(E.JOB_START) | is_event(E.JOB_END), ev("Job ID"))


def app_summary(raw: DataFrame) -> DataFrame:
    """Name, user, start, end, jobs, failed jobs and TaskEnd lines per application.

    The lines are decoded once into stored narrow rows with copies removed.
    Counts then fold in two levels, per (app_id, job) and per app_id, with
    numeric buffers and partial steps, so an application holding a large
    share of all lines is never gathered in one task.  Name and user come
    from the few start lines.
    """
    fields = ("Job ID", "Job Result.Result", "Timestamp", "App Name", "User")
    narrow = stored(valid_events(raw, fields).select(
        "file_name", "line_no", "app_id", ev("Event").alias("event"), _job_key().alias("job_key"),
        (ev("Job Result.Result") == "JobFailed").alias("job_failed"), ev("Timestamp").alias("ts"),
        ev("App Name").alias("app_name"), ev("User").alias("app_user")).distinct())
    event = F.col("event")
    level1 = narrow.groupBy("app_id", "job_key").agg(
        F.max(event == E.JOB_START).alias("started"),
        F.max((event == E.JOB_END) & F.col("job_failed")).alias("failed"),
        F.count_if(event == E.TASK_END).alias("n_task_ends"),
        F.min(F.when(event == E.APP_END, F.col("ts"))).alias("end_ms"))
    has_job = F.col("job_key").isNotNull()
    apps = level1.groupBy("app_id").agg(
        F.min("end_ms").alias("end_ms"),
        F.count_if(has_job & F.col("started")).cast("long").alias("n_jobs"),
        F.count_if(has_job & F.col("failed")).cast("long").alias("n_failed_jobs"),
        F.sum("n_task_ends").cast("long").alias("n_task_ends"))
    starts = (narrow.filter(event == E.APP_START)
              .groupBy("app_id").agg(F.min_by(F.struct("app_name", "app_user", "ts"),
                                              F.coalesce("ts", F.lit(0))).alias("s")))
    return apps.join(starts, "app_id", "left").select(
        "app_id", F.col("s.app_name").alias("app_name"), F.col("s.app_user").alias("app_user"),
        F.col("s.ts").alias("start_ms"), "end_ms", "n_jobs", "n_failed_jobs", "n_task_ends")


def unfinished_apps(raw: DataFrame) -> DataFrame:
    """Applications without a valid ApplicationEnd: last activity, open jobs,
    invalid lines and whether a file is still ``.inprogress``.

    Every line, valid or not, is decoded once into stored narrow rows with
    copies removed; the rest folds per (app_id, job) and then per app_id.
    """
    parsed = parse(raw, ("Job ID", "Timestamp", "Submission Time", "Completion Time",
                         "Task Info.Finish Time"))
    valid = F.col("valid")
    narrow = stored(parsed.select(
        "file_name", "line_no", "app_id", "valid",
        F.when(valid, ev("Event")).alias("event"),
        F.when(valid, _job_key()).alias("job_key"),
        F.when(valid, F.greatest(ev("Timestamp"), ev("Submission Time"), ev("Completion Time"),
                                 ev("Task Info.Finish Time"))).alias("activity")).distinct())
    event = F.col("event")
    level1 = narrow.groupBy("app_id", "job_key").agg(
        F.max(event == E.JOB_START).alias("started"),
        F.max(event == E.JOB_END).alias("ended"),
        F.max(event == E.APP_END).alias("app_ended"),
        F.max("activity").alias("last_ms"),
        F.count_if(~valid).alias("n_invalid"),
        F.max(F.col("file_name").endswith(E.IN_PROGRESS)).alias("in_progress"))
    has_job = F.col("job_key").isNotNull()
    apps = level1.groupBy("app_id").agg(
        F.max(F.coalesce("app_ended", F.lit(False))).alias("app_ended"),
        F.max("last_ms").alias("last_ms"),
        F.count_if(has_job & F.col("started") & ~F.coalesce("ended", F.lit(False)))
        .cast("long").alias("n_open_jobs"),
        F.sum("n_invalid").cast("long").alias("n_invalid_lines"),
        F.max("in_progress").alias("in_progress"))
    return apps.filter(~F.col("app_ended")).select(
        "app_id", "last_ms", "n_open_jobs", "n_invalid_lines", "in_progress")


def task_failures_by_host(raw: DataFrame) -> DataFrame:
    tasks = task_ends(raw, ("Task Info.Failed", "Task Info.Host", "Task End Reason.Reason"),
                      ev("Task Info.Failed").alias("failed"),
                      ev("Task Info.Host").alias("host"),
                      ev("Task End Reason.Reason").alias("reason"))
    return (tasks.filter(F.col("failed"))
            .groupBy("host", "reason").agg(
                F.count(F.lit(1)).cast("long").alias("n_failed"),
                F.count_distinct("app_id").cast("long").alias("n_apps")))


def executor_usage(raw: DataFrame) -> DataFrame:
    fields = ("Task Info.Executor ID", "Task Info.Host", "Task Info.Failed",
              "Task Metrics.Executor Run Time", "Task Metrics.Input Metrics.Bytes Read")
    tasks = task_ends(raw, fields, ev("Task Info.Executor ID").alias("executor_id"),
                      ev("Task Info.Host").alias("host"),
                      ev("Task Info.Failed").alias("failed"),
                      ev("Task Metrics.Executor Run Time").alias("run"),
                      ev("Task Metrics.Input Metrics.Bytes Read").alias("read"))
    # Hosts are grouping keys in the large step, so its buffers stay numeric;
    # the second step merges the few (executor, host) rows per executor.
    per_host = tasks.groupBy("app_id", "executor_id", "host").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.count_if(F.coalesce("failed", F.lit(False))).alias("n_failed"),
        F.sum("run").alias("run_ms"),
        F.sum(F.coalesce("read", F.lit(0))).alias("bytes_read"))
    return per_host.groupBy("app_id", "executor_id").agg(
        F.min("host").alias("host"),
        F.sum("n_tasks").cast("long").alias("n_tasks"),
        F.sum("n_failed").cast("long").alias("n_failed"),
        F.coalesce(F.sum("run_ms"), F.lit(0)).cast("long").alias("run_ms"),
        F.coalesce(F.sum("bytes_read"), F.lit(0)).cast("long").alias("bytes_read"))


def daily_job_counts(raw: DataFrame, day_start_hour: int = 2) -> DataFrame:
    """Ended jobs per application per day, a day running from
    ``day_start_hour`` UTC to the same hour of the next day."""
    ends = valid_events(raw, JOB_FIELDS).filter(is_event(E.JOB_END) & ev("Completion Time").isNotNull())
    jobs = ends.groupBy("app_id", ev("Job ID").alias("job_id")).agg(
        F.min_by(F.struct(ev("Completion Time").alias("done"), ev("Job Result.Result").alias("result")),
                 ev("Completion Time")).alias("end"))
    shift_ms = day_start_hour * 3_600_000
    day = F.date_from_unix_date(F.floor((F.col("end.done") - F.lit(shift_ms)) / F.lit(86_400_000)).cast("int"))
    return jobs.groupBy(day.alias("run_date"), "app_id").agg(
        F.count_if(F.col("end.result") == "JobSucceeded").cast("long").alias("n_succeeded"),
        F.count_if(F.col("end.result") == "JobFailed").cast("long").alias("n_failed"))


def sql_durations(raw: DataFrame) -> DataFrame:
    """(app_id, execution_id, description, duration_ms, plan_lines) per SQL execution."""
    event = ev("Event")
    is_start = event.endswith(E.SQL_START_SUFFIX)
    is_end = event.endswith(E.SQL_END_SUFFIX)
    lines = valid_events(raw, ("executionId", "description", "physicalPlanDescription", "time"))\
        .filter(is_start | is_end)
    plan = ev("physicalPlanDescription")
    n_lines = F.when(plan == "", F.lit(0)).otherwise(
        F.size(F.split(plan, "\r?\n", -1)) - F.when(plan.endswith("\n"), 1).otherwise(0))
    started = F.struct(ev("time").alias("time"), ev("description").alias("description"),
                       n_lines.alias("plan_lines"))
    execs = lines.groupBy("app_id", ev("executionId").alias("execution_id")).agg(
        F.max(is_start).alias("has_start"),
        F.min_by(F.when(is_start, started), F.when(is_start, F.coalesce(ev("time"), F.lit(0)))).alias("s"),
        F.min(F.when(is_end, ev("time"))).alias("end_time"))
    return execs.filter("has_start").select(
        "app_id", "execution_id", F.col("s.description").alias("description"),
        (F.col("end_time") - F.col("s.time")).alias("duration_ms"),
        F.col("s.plan_lines").cast("int").alias("plan_lines"))


def app_config(raw: DataFrame) -> DataFrame:
    """Every Spark property of every application; the line in the greatest
    file name, then the greatest line number, wins."""
    env = valid_events(raw, ("Spark Properties",)).filter(is_event(E.ENV_UPDATE)).select(
        "app_id", "file_name", "line_no",
        F.explode(ev("Spark Properties")).alias("property", "value"))
    return env.groupBy("app_id", "property").agg(
        F.max_by("value", F.struct("file_name", "line_no")).alias("value"))


# -- distributions and models -------------------------------------------------

def _successful_tasks(raw: DataFrame) -> DataFrame:
    fields = ("Task End Reason.Reason", "Task Info.Task ID", "Task Metrics.Executor Run Time",
              "Task Metrics.Input Metrics.Bytes Read")
    tasks = task_ends(raw, fields, ev("Task End Reason.Reason").alias("reason"),
                      ev("Task Info.Task ID").alias("task_id"),
                      ev("Task Metrics.Executor Run Time").alias("run_ms"),
                      ev("Task Metrics.Input Metrics.Bytes Read").alias("bytes_read"))
    return tasks.filter(F.col("reason") == "Success")


def stage_runtime_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact success count and approximate p50/p95 run time per stage
    attempt; the quantile sketches aggregate partially, so a stage with a huge
    number of tasks is merged from per-task summaries."""
    tasks = _successful_tasks(raw)
    return tasks.groupBy("app_id", "stage_id", "attempt").agg(
        F.count(F.lit(1)).cast("long").alias("n_success"),
        F.percentile_approx("run_ms", 0.5, accuracy).cast("long").alias("p50_ms"),
        F.percentile_approx("run_ms", 0.95, accuracy).cast("long").alias("p95_ms"))


def stragglers(raw: DataFrame, factor: float = 3.0, min_tasks: int = 5) -> DataFrame:
    """Successful tasks running longer than ``factor`` times their stage
    attempt's median (the ceil(n/2)-th smallest run time).

    ``percentile_disc`` keeps a value-to-count map per group and merges
    partial maps, so a stage with very many tasks is never sorted in one
    task; the per-stage medians are then joined back to the tasks (adaptive
    execution broadcasts them when small, or splits skewed partitions).
    """
    keys = ["app_id", "stage_id", "attempt"]
    tasks = stored(_successful_tasks(raw).filter(F.col("run_ms").isNotNull())
                   .select(*keys, "task_id", "run_ms"))
    medians = tasks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY run_ms)").cast("long").alias("median_ms"))
    medians = medians.filter(F.col("n") >= min_tasks).drop("n")
    return (tasks.join(medians, keys)
            .filter(F.col("run_ms") > F.lit(factor) * F.col("median_ms"))
            .select(*keys, "task_id", "run_ms", "median_ms"))


def stage_skew(raw: DataFrame, min_tasks: int = 5) -> DataFrame:
    """Per stage attempt with at least ``min_tasks`` successful tasks: the
    median (ceil(n/2)-th smallest) and longest run time and their ratio, the
    usual sign of a skewed partition.  The exact median comes from a partially
    aggregated value-count map, as in ``stragglers``."""
    tasks = _successful_tasks(raw).filter(F.col("run_ms").isNotNull())
    stats = tasks.groupBy("app_id", "stage_id", "attempt").agg(
        F.count(F.lit(1)).cast("long").alias("n_tasks"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY run_ms)").cast("long").alias("median_ms"),
        F.max("run_ms").alias("max_ms"))
    return stats.filter(F.col("n_tasks") >= min_tasks).select(
        "app_id", "stage_id", "attempt", "n_tasks", "median_ms", "max_ms",
        F.when(F.col("median_ms") > 0, F.col("max_ms") / F.col("median_ms")).alias("skew_ratio"))


def task_runtime_model(raw: DataFrame) -> DataFrame:
    """Least-squares line of run time (ms) on bytes read (MiB) over successful
    tasks, from one pass of numerically stable moment aggregates."""
    tasks = _successful_tasks(raw).select(
        (F.col("bytes_read") / F.lit(float(1 << 20))).alias("x"),
        F.col("run_ms").cast("double").alias("y")).dropna()
    m = tasks.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.covar_samp("x", "y").alias("cxy"), F.var_samp("x").alias("vx"),
        F.corr("x", "y").alias("r"))
    fit = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(fit, F.col("cxy") / F.col("vx"))
    return m.select(
        "n",
        F.when(fit, F.col("my") - F.col("cxy") / F.col("vx") * F.col("mx")).alias("intercept_ms"),
        slope.alias("ms_per_mib"),
        F.when(fit, F.col("r") * F.col("r")).alias("r2"))


_PATH_SCHEMA = T.StructType([
    T.StructField("depth", T.IntegerType(), True),
    T.StructField("path_ms", T.LongType(), True),
])


def _longest_chains(stages) -> tuple[int | None, int | None]:
    """Longest parent chain of one job's stage graph: (stage count, summed
    duration).  Parents outside the job are ignored; stages on a cycle (not
    possible in Spark) are left out."""
    nodes = {}
    for s in stages:
        sid = s["stage_id"]
        if sid is None or sid in nodes:
            continue
        nodes[sid] = (list(s["parents"]) if s["parents"] is not None else [],
                      int(s["duration_ms"] or 0))
    if not nodes:
        return None, None
    parents = {sid: [p for p in set(ps) if p in nodes and p != sid] for sid, (ps, _) in nodes.items()}
    children: dict = {sid: [] for sid in nodes}
    waiting = {sid: len(ps) for sid, ps in parents.items()}
    for sid, ps in parents.items():
        for p in ps:
            children[p].append(sid)
    ready = [sid for sid, n in waiting.items() if n == 0]
    depth: dict = {}
    path: dict = {}
    while ready:
        sid = ready.pop()
        ps = parents[sid]
        depth[sid] = 1 + max((depth[p] for p in ps), default=0)
        # a chain may stop at any ancestor, so a negative prefix is never taken
        path[sid] = nodes[sid][1] + max([0, *(path[p] for p in ps)])
        for c in children[sid]:
            waiting[c] -= 1
            if waiting[c] == 0:
                ready.append(c)
    if not depth:
        return None, None
    return max(depth.values()), max(path.values())


@F.pandas_udf(_PATH_SCHEMA)
def _critical_path_udf(stage_lists: pd.Series) -> pd.DataFrame:
    out = [_longest_chains(stages) for stages in stage_lists]
    return pd.DataFrame({"depth": pd.array([d for d, _ in out], dtype="Int32"),
                         "path_ms": pd.array([p for _, p in out], dtype="Int64")})


def stage_critical_path(raw: DataFrame) -> DataFrame:
    """Per job: the longest chain of dependent stages by count and by summed
    stage duration.

    A job's graph is the Stage Infos list of its JobStart line, so each
    group is bounded by one line.  Durations come from the StageCompleted line
    of each stage's highest attempt (0 without one).  The graph walk is a
    vectorized pandas UDF over whole graphs, as chains may be arbitrarily long.
    """
    events = stored(valid_events(raw, (
        "Job ID", "Stage Infos", "Stage Info.Stage ID", "Stage Info.Stage Attempt ID",
        "Stage Info.Submission Time", "Stage Info.Completion Time"))
        .filter(is_event(E.JOB_START) | is_event(E.STAGE_COMPLETED))
        .select("app_id", "ev"))
    graph = (events.filter(is_event(E.JOB_START))
             .select("app_id", ev("Job ID").alias("job_id"),
                     F.explode_outer(ev("Stage Infos")).alias("s"))
             .select("app_id", "job_id", F.col("s.`Stage ID`").alias("stage_id"),
                     F.col("s.`Parent IDs`").alias("parents"))
             .dropDuplicates(["app_id", "job_id", "stage_id"]))
    completed = events.filter(is_event(E.STAGE_COMPLETED)).select(
        "app_id", ev("Stage Info.Stage ID").alias("stage_id"),
        ev("Stage Info.Stage Attempt ID").alias("attempt"),
        (ev("Stage Info.Completion Time") - ev("Stage Info.Submission Time")).alias("duration_ms"))
    durations = completed.groupBy("app_id", "stage_id").agg(
        F.max_by("duration_ms", "attempt").alias("duration_ms"))
    stages = graph.join(durations, ["app_id", "stage_id"], "left")
    per_job = stages.groupBy("app_id", "job_id").agg(
        F.collect_list(F.struct("stage_id", "parents",
                                F.coalesce("duration_ms", F.lit(0)).alias("duration_ms"))).alias("stages"))
    return per_job.select("app_id", "job_id", _critical_path_udf("stages").alias("p"))\
        .select("app_id", "job_id", "p.depth", "p.path_ms")


# -- queries ------------------------------------------------------------------

def raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def eventlog_parse(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Decode every line once and write, in one pass, typed rows to
    ``<target>/kind=events`` and invalid lines to ``<target>/kind=quarantine``;
    return the typed rows read back."""
    target = target or session.scratch_path(spark, "eventlog-parsed")
    write_classified(classify_lines(raw_lines(spark, base_dir)), target)
    return read_classified(spark, target, "events")


def eventlog_job_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return job_summary(raw_lines(spark, base_dir))


def eventlog_stage_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_metrics(raw_lines(spark, base_dir))


def eventlog_app_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return app_summary(raw_lines(spark, base_dir))


def eventlog_task_failures_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    return task_failures_by_host(raw_lines(spark, base_dir))


def eventlog_stragglers(spark: SparkSession, base_dir: str, factor: float = 3.0,
                        min_tasks: int = 5) -> DataFrame:
    return stragglers(raw_lines(spark, base_dir), factor, min_tasks)


def eventlog_executor_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return executor_usage(raw_lines(spark, base_dir))


def eventlog_job_shuffle_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    return job_shuffle_bytes(raw_lines(spark, base_dir))


def eventlog_stage_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_retries(raw_lines(spark, base_dir))


def eventlog_daily_job_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_job_counts(raw_lines(spark, base_dir))


def eventlog_stage_runtime_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_runtime_quantiles(raw_lines(spark, base_dir))


def eventlog_stage_critical_path(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_critical_path(raw_lines(spark, base_dir))


def eventlog_stage_skew(spark: SparkSession, base_dir: str, min_tasks: int = 5) -> DataFrame:
    return stage_skew(raw_lines(spark, base_dir), min_tasks)


def eventlog_task_runtime_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return task_runtime_model(raw_lines(spark, base_dir))


def eventlog_unfinished_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    return unfinished_apps(raw_lines(spark, base_dir))


def eventlog_sql_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return sql_durations(raw_lines(spark, base_dir))


def eventlog_app_config(spark: SparkSession, base_dir: str) -> DataFrame:
    return app_config(raw_lines(spark, base_dir))


# -- incremental ingestion -----------------------------------------------------

def _ingested(spark: SparkSession, root: str, runs: list[int], kind: str) -> DataFrame:
    """Rows of one kind from the committed runs, in the stored columns."""
    folders = [f"{commits.version_path(root, v)}/lines/kind={kind}" for v in runs]
    folders = [f for f in folders if fs.exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], CLASSIFIED_SCHEMA)
    return spark.read.schema(CLASSIFIED_SCHEMA).parquet(*folders)


def _file_marks(raw: DataFrame) -> DataFrame:
    """(file_name, n_lines, mark) for each file; ``mark`` sums up which lines are there."""
    return raw.select(*LINE_KEY).distinct().groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.bit_xor(F.xxhash64("line_no")).alias("mark"))


def _changed_files(spark: SparkSession, marks: DataFrame, root: str, runs: list[int], bad: DataFrame) -> DataFrame:
    """Names of files whose lines are not those of the last run that read them, and of files
    with ``bad`` lines, which may be complete by now."""
    folders = [(v, f"{commits.version_path(root, v)}/files") for v in runs]
    known = [spark.read.parquet(f).withColumn("run", F.lit(v)) for v, f in folders if fs.exists(spark, f)]
    changed = marks
    if known:
        last = reduce(DataFrame.unionByName, known).groupBy("file_name").agg(
            F.max_by(F.struct("n_lines", "mark"), "run").alias("last"))
        changed = marks.join(last, "file_name", "left").filter(
            ~F.struct("n_lines", "mark").eqNullSafe(F.col("last")))
    return changed.select("file_name").union(bad.select("file_name")).distinct()


def ingest_new_lines_once(spark: SparkSession, raw: DataFrame, root: str) -> int | None:
    """One ingestion run into the table at ``root``.

    Line numbers alone tell which files are new or have other lines than before; only
    their text is read, so a run without news reads none.  Of these files, a run takes
    every line that is not among the rows of the committed runs, in whatever order lines
    arrive.  A quarantined line is taken again once its text has changed, as when a live
    log's last line was half written before.  Returns the committed run, or None
    when nothing was new.  A run stopped before its commit is invisible and is
    redone by the next run.
    """
    done = commits.committed(spark, root)
    marks = materialize(_file_marks(raw), "file-marks")
    fresh = raw
    if done:
        bad = _ingested(spark, root, done, "quarantine").select(*LINE_KEY, F.col("bad_line").alias("line"))
        changed = materialize(_changed_files(spark, marks, root, done, bad), "changed-files")
        if changed.isEmpty():
            return None
        events = _ingested(spark, root, done, "events").select(*LINE_KEY)
        fresh = (raw.join(changed, "file_name", "left_semi")
                 .join(events.join(changed, "file_name", "left_semi"), LINE_KEY, "left_anti")
                 .join(bad, [*LINE_KEY, "line"], "left_anti"))
        marks = marks.join(changed, "file_name", "left_semi")
    version = (done[-1] if done else 0) + 1
    path = commits.version_path(root, version)
    # The new lines are decoded once and written in one pass.
    write_classified(classify_lines(fresh), f"{path}/lines")
    if all(read_classified(spark, f"{path}/lines", kind).isEmpty() for kind in ("events", "quarantine")):
        fs.delete(spark, path)
        return None
    marks.write.mode("overwrite").parquet(f"{path}/files")
    commits.commit(spark, root, version, {"run": version})
    return version


def ingested_events(spark: SparkSession, root: str) -> DataFrame | None:
    """The typed rows of every committed run, read as one table."""
    runs = commits.committed(spark, root)
    return _ingested(spark, root, runs, "events").select(*PARSED_COLUMNS) if runs else None


def eventlog_incremental_ingest(spark: SparkSession, base_dir: str,
                                target: str | None = None) -> DataFrame:
    """Ingest until a run finds nothing new; return the ingested table."""
    target = target or session.scratch_path(spark, "eventlog-ingest")
    raw = raw_lines(spark, base_dir)
    while ingest_new_lines_once(spark, raw, target) is not None:
        pass
    table = ingested_events(spark, target)
    return table if table is not None else parsed_rows(raw.limit(0))
