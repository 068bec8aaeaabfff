"""Parsing Spark listener event-log lines.

An event log is a file of JSON objects, one per line, each naming its type in
the ``Event`` field.  Plain logs are named by the application id (with a
``.inprogress`` suffix while it runs); rolled logs live in a folder
``eventlog_v2_<app id>`` as ``events_<n>_<app id>`` files.  Job, stage and task
ids restart in every application, so the application id taken from the path is
part of every key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_B = T.BooleanType()


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


# Declared schema of the listener events the jobs read.  Only the fields a
# query touches are decoded: Catalyst prunes this schema per query.
LISTENER_SCHEMA = T.StructType([
    _f("Event", _S),
    # jobs
    _f("Job ID", _L),
    _f("Submission Time", _L),
    _f("Completion Time", _L),
    _f("Job Result", T.StructType([_f("Result", _S)])),
    _f("Stage IDs", T.ArrayType(_L)),
    _f("Stage Infos", T.ArrayType(T.StructType([
        _f("Stage ID", _L),
        _f("Stage Attempt ID", _L),
        _f("Number of Tasks", _L),
        _f("Parent IDs", T.ArrayType(_L)),
    ]))),
    # stages
    _f("Stage ID", _L),
    _f("Stage Attempt ID", _L),
    _f("Stage Info", T.StructType([
        _f("Stage ID", _L),
        _f("Stage Attempt ID", _L),
        _f("Submission Time", _L),
        _f("Completion Time", _L),
        _f("Failure Reason", _S),
    ])),
    # tasks
    _f("Task End Reason", T.StructType([_f("Reason", _S)])),
    _f("Task Info", T.StructType([
        _f("Task ID", _L),
        _f("Executor ID", _S),
        _f("Host", _S),
        _f("Launch Time", _L),
        _f("Finish Time", _L),
        _f("Failed", _B),
        _f("Killed", _B),
    ])),
    _f("Task Metrics", T.StructType([
        _f("Executor Run Time", _L),
        _f("Input Metrics", T.StructType([_f("Bytes Read", _L)])),
        _f("Shuffle Write Metrics", T.StructType([_f("Shuffle Bytes Written", _L)])),
    ])),
    # applications
    _f("App Name", _S),
    _f("App ID", _S),
    _f("User", _S),
    _f("Timestamp", _L),
    _f("Spark Properties", T.MapType(_S, _S)),
    # SQL executions
    _f("executionId", _L),
    _f("description", _S),
    _f("physicalPlanDescription", _S),
    _f("time", _L),
])

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Event type names, as Spark writes them in the Event field.
APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
ENV_UPDATE = "SparkListenerEnvironmentUpdate"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_END = "SparkListenerTaskEnd"
SQL_START_SUFFIX = "SparkListenerSQLExecutionStart"
SQL_END_SUFFIX = "SparkListenerSQLExecutionEnd"

ROLLED_PREFIX = "eventlog_v2_"
IN_PROGRESS = ".inprogress"


def app_id_from_path(file_name: Column | str) -> Column:
    """Application id of an event-log file.

    For ``.../eventlog_v2_<id>/events_<n>_<id>`` it is ``<id>``; otherwise it is
    the base name without a trailing ``.inprogress``.
    """
    path = F.col(file_name) if isinstance(file_name, str) else file_name
    parts = F.split(path, "/", -1)
    parent = F.try_element_at(parts, F.lit(-2))
    base = F.element_at(parts, -1)
    plain = F.when(base.endswith(IN_PROGRESS),
                   F.substring(base, F.lit(1), F.length(base) - F.lit(len(IN_PROGRESS))))\
        .otherwise(base)
    rolled = F.coalesce(parent.startswith(ROLLED_PREFIX), F.lit(False))
    return F.when(rolled, F.substring(parent, F.lit(len(ROLLED_PREFIX) + 1), F.length(parent)))\
        .otherwise(plain)


def prune_schema(paths: list[str] | tuple[str, ...]) -> T.StructType:
    """The part of ``LISTENER_SCHEMA`` holding ``paths`` (dotted field names) and
    ``Event``.  Jackson skips every other field without building values for it."""
    wanted = ["Event", *paths]

    def keep(schema: T.StructType, prefixes: list[list[str]]) -> T.StructType:
        fields = []
        for field in schema.fields:
            below = [rest for head, *rest in prefixes if head == field.name]
            if not below:
                continue
            if any(not rest for rest in below) or not isinstance(field.dataType, T.StructType):
                fields.append(field)
            else:
                fields.append(T.StructField(field.name, keep(field.dataType, below), True))
        return T.StructType(fields)

    return keep(LISTENER_SCHEMA, [w.split(".") for w in wanted])


def parse_lines(lines: DataFrame, fields: list[str] | tuple[str, ...] = (),
                line_col: str = "line") -> DataFrame:
    """Add ``ev`` (the decoded event, holding ``fields``) and ``valid``.

    A line is valid when it is one whole JSON object with a string ``Event``.  A line
    whose fields do not fit the declared types is still valid (the misfit fields read as
    NULL).  Not valid are a cut line, one with anything before or after the object, single
    quotes or NaN, and one whose ``Event`` is not a string.

    A decoder stops at the end of an object and does not see what follows.  The line is
    therefore decoded as the first of two elements of an array: whatever follows the object
    breaks the array or changes the number of its elements.

    The decoding sits in a generator, which filters are not pushed through,
    so each line is decoded once however many conditions later read it.
    """
    raw = F.col(line_col)
    pair = F.from_json(F.concat(F.lit("["), raw, F.lit(",{}]")), T.ArrayType(prune_schema(fields)), JSON_OPTIONS)
    parsed = lines.select("*", F.explode(F.array(pair)).alias("_pair"))
    ev = F.get("_pair", F.lit(0))
    # Spark writes Event first; for other lines the type of Event is looked up.
    text_event = raw.rlike(r'^\s*\{\s*"Event"\s*:\s*"') | (F.schema_of_variant(
        F.try_variant_get(F.try_parse_json(raw), "$.Event", "variant")) == "STRING")
    valid = F.coalesce((F.size("_pair") == 2) & ev["Event"].isNotNull() & text_event, F.lit(False))
    return parsed.withColumns({"ev": ev, "valid": valid}).drop("_pair")


def with_app_id(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    return lines.withColumn("app_id", app_id_from_path(file_col))
