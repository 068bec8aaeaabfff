import math
import os

import numpy as np
import pytest

from batchyard.plans import eventlog
from batchyard.sources.tables import read_table
from tests import eventlog_bruteforce as ref
from tests.conftest import data_root, normalize


def _dirs():
    dirs = [os.path.join(data_root(), "sf0.01")]
    odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.fixture(scope="module", params=_dirs(), ids=os.path.basename)
def case(request, spark):
    base = request.param
    return base, read_table(spark, base, eventlog.TABLE), ref.load_lines(base)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("name", [
    "job_summary", "stage_metrics", "app_summary", "task_failures_by_host", "stragglers",
    "executor_usage", "job_shuffle_bytes", "stage_retries", "daily_job_counts",
    "unfinished_apps", "sql_durations", "app_config", "stage_critical_path", "stage_skew",
])
def test_matches_brute_force(case, name):
    _, raw, lines = case
    spark_fn = getattr(eventlog, name)
    ref_fn = getattr(ref, "critical_path" if name == "stage_critical_path" else name)
    assert normalize(rows_of(spark_fn(raw))) == normalize(ref_fn(lines))


def test_parse_and_quarantine(case):
    _, raw, lines = case
    assert normalize(rows_of(eventlog.parsed_rows(raw))) == normalize(ref.parsed(lines))
    distinct = ref.distinct_lines(lines)
    invalid = sorted((f, n) for f, n, line in distinct if ref.parse(line) is None)
    got = sorted((r.file_name, r.line_no) for r in eventlog.quarantined_lines(raw).collect())
    assert got == invalid


def test_quantiles_within_rank_error(case):
    _, raw, lines = case
    groups = ref.stage_runtimes(lines)
    got = {(r.app_id, r.stage_id, r.attempt): r for r in eventlog.stage_runtime_quantiles(raw).collect()}
    assert set(got) == set(groups)
    for key, runs in groups.items():
        row = got[key]
        assert row.n_success == len(runs)
        values = sorted(v for v in runs if v is not None)
        n = len(values)
        for q, answer in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            lo = values[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = values[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= answer <= hi


def test_runtime_model_matches_least_squares(case):
    _, raw, lines = case
    xs, ys = [], []
    for _, o in ref.successful_tasks(lines):
        b = ref.g(o, "Task Metrics", "Input Metrics", "Bytes Read")
        y = ref.g(o, "Task Metrics", "Executor Run Time")
        if b is not None and y is not None:
            xs.append(b / 2 ** 20)
            ys.append(y)
    row = eventlog.task_runtime_model(raw).collect()[0]
    assert row.n == len(xs)
    slope, intercept = np.polyfit(np.array(xs), np.array(ys), 1)
    pred = intercept + slope * np.array(xs)
    r2 = 1 - ((np.array(ys) - pred) ** 2).sum() / ((np.array(ys) - np.mean(ys)) ** 2).sum()
    assert row.ms_per_mib == pytest.approx(slope, rel=1e-6)
    assert row.intercept_ms == pytest.approx(intercept, rel=1e-6, abs=1e-6)
    assert row.r2 == pytest.approx(r2, rel=1e-6)


def test_incremental_ingest_resumes_without_duplicates(spark, tmp_path, case):
    base, raw, lines = case
    root = str(tmp_path / "ingest")
    files = sorted({r[0] for r in lines})
    first = raw.filter(raw.file_name.isin(files[: len(files) // 2]))
    assert eventlog.ingest_new_lines_once(spark, first, root) == 1
    assert eventlog.ingest_new_lines_once(spark, first, root) is None
    # a run stopped before its commit leaves an uncommitted folder behind
    from batchyard.operators import commits
    raw.write.parquet(commits.version_path(root, 2) + "/events")
    while eventlog.ingest_new_lines_once(spark, raw, root) is not None:
        pass
    table = eventlog.ingested_events(spark, root)
    assert normalize(rows_of(table)) == normalize(ref.parsed(lines))


def test_critical_path_on_a_made_up_graph():
    # made-up stage graph: 1 -> 2 -> 4, 1 -> 3 -> 4, plus a parent outside the job and a
    # stage with a negative duration
    stages = [{"stage_id": 1, "parents": [], "duration_ms": 5},
              {"stage_id": 2, "parents": [1], "duration_ms": 10},
              {"stage_id": 3, "parents": [1, 99], "duration_ms": 1},
              {"stage_id": 4, "parents": [2, 3], "duration_ms": -20},
              {"stage_id": 5, "parents": [4], "duration_ms": 2}]
    assert eventlog._longest_chains(stages) == (4, 15)
    assert eventlog._longest_chains([]) == (None, None)


@pytest.mark.parametrize("query,sql", [
    (eventlog.eventlog_job_summary, eventlog.JOB_SUMMARY_SQL),
    (eventlog.eventlog_stage_metrics, eventlog.STAGE_METRICS_SQL),
    (eventlog.eventlog_executor_usage, eventlog.EXECUTOR_USAGE_SQL),
    (eventlog.eventlog_task_failures_by_host, eventlog.TASK_FAILURES_BY_HOST_SQL),
    (eventlog.eventlog_daily_job_counts, eventlog.DAILY_JOB_COUNTS_SQL),
    (eventlog.eventlog_stage_retries, eventlog.STAGE_RETRIES_SQL),
])
def test_matches_sql(spark, case, query, sql):
    from tests.conftest import assert_matches_sql
    base, _, _ = case
    assert_matches_sql(query(spark, base), base, sql)
