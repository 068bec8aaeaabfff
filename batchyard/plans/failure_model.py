"""Predicting Spark job failures from what is known early in a job.

Features of a job come from its JobStart line (stage count, planned tasks, widest fan-in,
hour of submission), from the executor memory that its application asked for, from the
application's jobs that had ended by the submission, and from the tasks of the job's first
stage that ended within EARLY_MS of it.  Nothing that is known only later is a feature.

The label is whether the JobEnd says ``JobFailed``.  A job that has ended within EARLY_MS
leaves nothing to predict, and one without an end has no label: both are scored, but
neither trained on nor fit for measuring; ``running`` tells the jobs that were still running.  A
logistic regression (Spark ML, trained on the executors) is fitted on the jobs of most
applications; the jobs of applications whose id hashes into the held-out
fifth are kept for measuring, so no application is seen in both.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchyard.functions import eventlog as E
from batchyard.plans.eventlog import raw_lines, ev, is_event, valid_events
from batchyard.operators.partitioning import materialize

FEATURES = ["n_stages", "n_tasks_planned", "max_parents", "submit_hour", "executor_memory",
            "earlier_jobs", "earlier_failed_share", "first_stage_tasks", "first_stage_failed", "first_stage_failed_share"]
EARLY_MS = 3000
DEFAULT_MEMORY_MB = 1024  # what Spark gives an executor if nothing is asked for
HOLDOUT_BUCKETS = 5


def _compact_events(raw: DataFrame) -> DataFrame:
    """The JobStart, JobEnd and TaskEnd lines the features need, decoded once
    into narrow typed rows (copies collapsed)."""
    fields = ("Job ID", "Submission Time", "Job Result.Result", "Stage IDs", "Stage Infos",
              "Stage ID", "Stage Attempt ID", "Task Info.Failed", "Task Info.Finish Time",
              "Completion Time", "Spark Properties")
    wanted = is_event(E.JOB_START) | is_event(E.JOB_END) | is_event(E.TASK_END) | is_event(E.ENV_UPDATE)
    return valid_events(raw, fields).filter(wanted).select(
        "file_name", "line_no", "app_id", ev("Event").alias("event"),
        ev("Job ID").alias("job_id"), ev("Submission Time").alias("submitted"),
        ev("Job Result.Result").alias("result"), ev("Stage IDs").alias("ids"),
        ev("Stage Infos").alias("infos"), ev("Stage ID").alias("stage_id"),
        ev("Stage Attempt ID").alias("attempt"), ev("Task Info.Finish Time").alias("finished"),
        ev("Task Info.Failed").alias("failed"), ev("Completion Time").alias("completed"),
        F.try_element_at(ev("Spark Properties"), F.lit("spark.executor.memory")).alias("memory"))


def _megabytes(memory: str) -> Column:
    """An executor memory setting such as ``512m`` or ``2g``; NULL in any other form."""
    number = F.regexp_extract(memory, r"^(\d{1,9})[mMgG]?$", 1).try_cast("double")
    return F.when(F.lower(memory).endswith("g"), number * 1024).otherwise(number)


def _earlier_jobs(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """(app_id, job_id, earlier_jobs, earlier_failed_share): the application's jobs that had
    ended when a job was submitted.  One running sum over starts and ends gives both."""
    moments = ends.select("app_id", F.lit(None).cast("long").alias("job_id"), F.col("completed").alias("at"),
                          F.lit(1).alias("done"), F.col("failed").cast("int").alias("failed")).unionAll(
        starts.select("app_id", "job_id", F.col("submitted").alias("at"), F.lit(0), F.lit(0)))
    so_far = Window.partitionBy("app_id").orderBy("at")
    return (moments.withColumns({"done": F.sum("done").over(so_far), "failed": F.sum("failed").over(so_far)})
            .filter(F.col("job_id").isNotNull())
            .select("app_id", "job_id", F.col("done").cast("double").alias("earlier_jobs"),
                    (F.col("failed") / F.greatest("done", F.lit(1))).alias("earlier_failed_share")))


def job_features(raw: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """One row per (app_id, job_id) with a JobStart: the features and the
    label (1 failed, 0 succeeded, NULL without an end), and whether it was still running
    after EARLY_MS.  ``events`` may be a
    stored copy of ``_compact_events(raw)``."""
    events = events if events is not None else _compact_events(raw)
    event = F.col("event")
    starts = (events.filter(event == E.JOB_START)
              .groupBy("app_id", "job_id")
              .agg(F.min_by(F.struct("submitted", "infos", "ids"),
                            F.coalesce("submitted", F.lit(0))).alias("s")))
    infos = F.col("s.infos")
    jobs = starts.select(
        "app_id", "job_id",
        F.coalesce(F.size(infos), F.lit(0)).cast("double").alias("n_stages"),
        F.coalesce(F.aggregate(infos, F.lit(0).cast("long"),
                               lambda acc, s: acc + F.coalesce(s["Number of Tasks"], F.lit(0))),
                   F.lit(0)).cast("double").alias("n_tasks_planned"),
        F.coalesce(F.array_max(F.transform(infos, lambda s: F.size(s["Parent IDs"]))),
                   F.lit(0)).cast("double").alias("max_parents"),
        F.coalesce(F.floor((F.col("s.submitted") % 86_400_000) / 3_600_000), F.lit(0))
        .cast("double").alias("submit_hour"),
        F.array_min(F.coalesce(F.col("s.ids"), F.transform(infos, lambda s: s["Stage ID"])))
        .alias("first_stage"), F.col("s.submitted").alias("submitted"))
    tasks = (events.filter((event == E.TASK_END) & (F.col("attempt") == 0))
             .select("file_name", "line_no", "app_id", F.col("stage_id").alias("first_stage"), "finished", "failed")
             .distinct())
    early = (tasks.join(jobs.select("app_id", "job_id", "first_stage", "submitted"), ["app_id", "first_stage"])
             .filter(F.col("finished") <= F.col("submitted") + EARLY_MS)
             .groupBy("app_id", "job_id").agg(
                 F.count(F.lit(1)).cast("double").alias("first_stage_tasks"),
                 F.count_if(F.coalesce("failed", F.lit(False))).cast("double").alias("first_stage_failed")))
    ends = (events.filter(event == E.JOB_END)
            .groupBy("app_id", "job_id")
            .agg(F.max(F.col("result") == "JobFailed").alias("failed"), F.min("completed").alias("completed")))
    memory = (events.filter(event == E.ENV_UPDATE).groupBy("app_id")
              .agg(F.max(_megabytes("memory")).alias("executor_memory")))
    earlier = _earlier_jobs(jobs, ends.filter("completed is not null"))
    joined = (jobs.join(early, ["app_id", "job_id"], "left").join(ends, ["app_id", "job_id"], "left")
              .join(earlier, ["app_id", "job_id"]).join(memory, "app_id", "left")
              .withColumn("executor_memory", F.log2(F.coalesce("executor_memory", F.lit(DEFAULT_MEMORY_MB)))))
    return joined.select(
        "app_id", "job_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURES[:-1]],
        F.when(F.col("first_stage_tasks") > 0,
               F.col("first_stage_failed") / F.col("first_stage_tasks"))
        .otherwise(F.lit(0.0)).alias("first_stage_failed_share"),
        F.col("failed").cast("int").alias("label"),
        F.coalesce(F.col("completed") > F.col("submitted") + EARLY_MS, F.lit(True)).alias("running"))


def is_holdout(app_id) -> F.Column:
    return F.pmod(F.xxhash64(app_id), F.lit(HOLDOUT_BUCKETS)) == 0


def failure_predictions(raw: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """(app_id, job_id, holdout, label, p_fail, predicted, running) for every job.

    Fitting is one Spark ML job over the training jobs; the model then
    scores every job, held-out and unlabelled ones included.
    """
    # The logs are decoded once into narrow rows, stored in the shared
    # checkpoint folder; the per-job features (one row per job) are stored
    # too, so fitting and scoring never decode the logs again.
    events = materialize(_compact_events(raw), "failure-model-events")
    data = materialize(job_features(raw, events).withColumn("holdout", is_holdout("app_id")),
                       "failure-model-features")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    vectors = assembler.transform(data)
    train = vectors.filter(~F.col("holdout") & F.col("running") & F.col("label").isNotNull())
    classes = [r["label"] for r in train.select("label").distinct().collect()]
    if len(classes) < 2:
        # Nothing to learn from: no ended jobs, or every training job ended alike.
        rate = float(classes[0]) if classes else None
        return data.select("app_id", "job_id", "holdout", "label",
                           F.lit(rate).cast("double").alias("p_fail"),
                           F.lit(None if rate is None else int(rate)).cast("int").alias("predicted"), "running")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features").fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               maxIter=100, family="binomial").fit(
        scaler.transform(train).withColumn("label", F.col("label").cast("double")))
    scored = model.transform(scaler.transform(vectors))
    return scored.select(
        "app_id", "job_id", "holdout", "label",
        vector_to_array("probability")[1].alias("p_fail"),
        F.col("prediction").cast("int").alias("predicted"), "running")


def eventlog_job_failure_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return failure_predictions(raw_lines(spark, base_dir))
