"""Reports on application runs and cluster load from Spark listener event logs.

The input is the table that ``batchyard.plans.eventlog`` describes.  A run is one
application; a daily job's runs share their application name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchyard.functions import eventlog as E
from batchyard.plans.eventlog import ev, is_event, raw_lines, stored, task_ends, valid_events

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
DAY_STARTS_MS = 2 * HOUR_MS  # scheduled days run from 02:00 to 02:00 UTC


# -- runs of one application ------------------------------------------------------

def app_runs(raw: DataFrame) -> DataFrame:
    """(app_name, app_id, start_ms, end_ms, ended, job_failed) of each application that has a name
    and a start.  All aggregates ignore copied lines."""
    events = valid_events(raw, ("Timestamp", "App Name", "Job Result.Result")).filter(
        is_event(E.APP_START) | is_event(E.APP_END) | is_event(E.JOB_END))
    time = ev("Timestamp")
    runs = events.groupBy("app_id").agg(
        F.min(F.when(is_event(E.APP_START) & time.isNotNull(),
                     F.struct(time.alias("at"), ev("App Name").alias("name")))).alias("start"),
        F.min(F.when(is_event(E.APP_END), time)).alias("end_ms"),
        F.max(is_event(E.APP_END)).alias("ended"),
        F.max(F.coalesce(is_event(E.JOB_END) & (ev("Job Result.Result") == "JobFailed"), F.lit(False))).alias("job_failed"))
    return runs.filter(F.col("start.name").isNotNull()).select(
        F.col("start.name").alias("app_name"), "app_id", F.col("start.at").alias("start_ms"), "end_ms", "ended", "job_failed")


def slower_runs(raw: DataFrame, factor: int = 2, recent: int = 7, least: int = 3) -> DataFrame:
    """(app_name, app_id, start_ms, duration_ms, usual_ms) of runs that took more than
    ``factor`` times as long as usual.

    Usual is the median of the ``recent`` finished runs of the same name just before, the lower
    one of two middle values; a run with fewer than ``least`` runs before it is never reported.
    """
    before = Window.partitionBy("app_name").orderBy("start_ms", "app_id").rowsBetween(-recent, -1)
    durations = F.array_sort(F.collect_list("duration_ms").over(before))
    runs = (app_runs(raw).filter(F.col("end_ms").isNotNull())
            .withColumn("duration_ms", F.col("end_ms") - F.col("start_ms"))
            .withColumn("before", durations))
    usual = F.get("before", F.floor((F.size("before") - 1) / 2).cast("int"))
    return (runs.filter(F.size("before") >= least).withColumn("usual_ms", usual)
            .filter(F.col("duration_ms") > factor * F.col("usual_ms"))
            .select("app_name", "app_id", "start_ms", "duration_ms", "usual_ms"))


def missed_days(raw: DataFrame) -> DataFrame:
    """(app_name, run_date, n_runs) of days without a successful run, from the day of a
    name's first run to that of its last.

    A run belongs to the day in which it started.  It succeeded if its application ended
    and none of its jobs failed.  Days without any run follow from the gap to the name's next
    day with runs, so there is no calendar to join.
    """
    number = F.floor((F.col("start_ms") - DAY_STARTS_MS) / DAY_MS).cast("int")
    days = app_runs(raw).groupBy("app_name", number.alias("day")).agg(
        F.count(F.lit(1)).alias("n_runs"), F.max(F.col("ended") & ~F.col("job_failed")).alias("succeeded"))
    following = F.lead("day").over(Window.partitionBy("app_name").orderBy("day"))
    own = F.when(~F.col("succeeded"), F.struct("day", "n_runs"))
    between = F.when(F.col("next") > F.col("day") + 1, F.transform(
        F.sequence(F.col("day") + 1, F.col("next") - 1),
        lambda day: F.struct(day.alias("day"), F.lit(0).cast("long").alias("n_runs"))))
    missed = F.explode(F.concat(F.array_compact(F.array(own)), F.coalesce(between, F.array())))
    return (days.withColumn("next", following).select("app_name", missed.alias("missed"))
            .select("app_name", F.date_from_unix_date("missed.day").alias("run_date"), "missed.n_runs"))


# -- load of the cluster -------------------------------------------------------------

def _hour(time: str) -> Column:
    return F.col(time) - F.pmod(F.col(time), F.lit(HOUR_MS))


def hourly_load(raw: DataFrame) -> DataFrame:
    """(hour_ms, busy_ms, peak_tasks, n_apps) of each UTC hour in which tasks ran.

    A task counts as running from its launch up to, not including, its finish.  Every start
    adds one running task and every end takes one away.  The tasks that run into an hour are
    carried into it from small tables with a row per application and hour.  So only
    the changes within an hour are sorted together, after those of the same millisecond are
    added up: at most 3,600,000 rows, however many tasks there are.
    """
    launch, finish = ev("Task Info.Launch Time"), ev("Task Info.Finish Time")
    tasks = task_ends(raw, ("Task Info.Launch Time", "Task Info.Finish Time"),
                      launch.alias("launch"), finish.alias("finish")).filter("finish > launch")
    steps = F.explode(F.array(F.struct(F.col("launch").alias("at"), F.lit(1).alias("step")),
                              F.struct(F.col("finish").alias("at"), F.lit(-1).alias("step"))))
    changes = stored(tasks.select("app_id", steps.alias("s")).groupBy("app_id", F.col("s.at").alias("at")).agg(
        F.sum("s.step").alias("step"), F.count_if(F.col("s.step") > 0).alias("starts")))

    left = F.col("hour_ms") + HOUR_MS - F.col("at")  # of the hour, from the change on
    by_app = changes.withColumn("hour_ms", _hour("at")).groupBy("app_id", "hour_ms").agg(
        F.sum("step").alias("step"), F.sum("starts").alias("starts"), F.sum(F.col("step") * left).alias("busy_ms"),
        F.sum(F.when(F.col("at") == F.col("hour_ms"), F.col("step")).otherwise(0)).alias("at_once"))
    order = Window.partitionBy("app_id").orderBy("hour_ms")
    running = F.coalesce(F.sum("step").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_app = by_app.withColumns({"running": running, "next": F.lead("hour_ms").over(order)})
    still = F.col("running") + F.col("step")
    own = F.struct("hour_ms", "running", (F.col("running") * HOUR_MS + F.col("busy_ms")).alias("busy_ms"),
                   ((F.col("starts") > 0) | (F.col("running") + F.col("at_once") > 0)).alias("active"))
    unchanged = F.when((still > 0) & (F.col("next") > F.col("hour_ms") + HOUR_MS), F.transform(
        F.sequence(F.col("hour_ms") + HOUR_MS, F.col("next") - HOUR_MS, F.lit(HOUR_MS)),
        lambda hour: F.struct(hour.alias("hour_ms"), still.alias("running"), (still * HOUR_MS).alias("busy_ms"),
                              F.lit(True).alias("active"))))
    hours = (by_app.select(F.explode(F.concat(F.array(own), F.coalesce(unchanged, F.array()))).alias("h"))
             .groupBy(F.col("h.hour_ms").alias("hour_ms")).agg(
                 F.sum("h.running").alias("running"), F.sum("h.busy_ms").alias("busy_ms"),
                 F.count_if("h.active").alias("n_apps")))

    within = Window.partitionBy("hour_ms").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = (changes.select("at", "step").unionAll(hours.select("hour_ms", "running"))
             .groupBy("at").agg(F.sum("step").alias("step")).withColumn("hour_ms", _hour("at"))
             .withColumn("tasks", F.sum("step").over(within))
             .groupBy("hour_ms").agg(F.max("tasks").alias("peak_tasks")))
    return hours.filter("busy_ms > 0").join(peaks, "hour_ms").select("hour_ms", "busy_ms", "peak_tasks", "n_apps")


# -- queries ------------------------------------------------------------------------

def eventlog_slower_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return slower_runs(raw_lines(spark, base_dir))


def eventlog_missed_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return missed_days(raw_lines(spark, base_dir))


def eventlog_hourly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_load(raw_lines(spark, base_dir))
