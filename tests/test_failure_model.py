import os

import pytest

from batchyard.plans import eventlog, failure_model
from batchyard.sources.tables import read_table
from tests import eventlog_bruteforce as ref
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_failure_model_beats_the_majority_on_held_out_apps(spark, scale):
    base = os.path.join(data_root(), scale)
    if not os.path.isdir(base):
        pytest.skip("no table folder")
    raw = read_table(spark, base, eventlog.TABLE)
    rows = failure_model.failure_predictions(raw).collect()
    jobs = {(a, j) for a, j, _, _ in ref.job_summary(ref.load_lines(base))}
    assert {(r.app_id, r.job_id) for r in rows} == jobs
    assert all(0.0 <= r.p_fail <= 1.0 for r in rows)
    held = [r for r in rows if r.holdout and r.label is not None]
    train = [r for r in rows if not r.holdout and r.label is not None]
    assert held and train
    majority = round(sum(r.label for r in train) / len(train))
    accuracy = sum(r.predicted == r.label for r in held) / len(held)
    baseline = sum(majority == r.label for r in held) / len(held)
    assert accuracy >= baseline


def test_failing_jobs_rank_first_on_held_out_apps(spark):
    """A constant model ranks them no better than chance: 0.5."""
    raw = read_table(spark, os.path.join(data_root(), "sf0.1"), "listener_history")
    rows = failure_model.failure_predictions(raw).filter("holdout and running and label is not null").collect()
    failed, fine = ([r.p_fail for r in rows if r.label == label] for label in (1, 0))
    assert len(failed) > 50 and len(fine) > 50
    ranked = sum((a > b) + (a == b) / 2 for a in failed for b in fine) / len(failed) / len(fine)
    assert ranked > 0.6


def test_only_what_was_known_counts(spark):
    # made-up jobs of one application: job 2 starts after job 1 failed, while job 3 is running
    start = '{"Event":"SparkListenerJobStart","Job ID":%d,"Submission Time":%d}'
    end = '{"Event":"SparkListenerJobEnd","Job ID":%d,"Completion Time":%d,"Job Result":{"Result":"%s"}}'
    lines = [start % (1, 0), end % (1, 2000, "JobFailed"), start % (3, 1000), end % (3, 9000, "JobSucceeded"),
             start % (2, 5000), '{"Event":"SparkListenerEnvironmentUpdate","Spark Properties":{"spark.executor.memory":"2G"}}']
    raw = spark.createDataFrame([("app-1", i, line) for i, line in enumerate(lines)],
                                "file_name string, line_no long, line string")
    got = {r.job_id: r for r in failure_model.job_features(raw).collect()}
    assert {i: (r.earlier_jobs, r.earlier_failed_share, r.running) for i, r in got.items()} == {
        1: (0, 0, False), 2: (1, 1, True), 3: (0, 0, True)}
    assert {r.executor_memory for r in got.values()} == {11.0}


def test_features_read_the_first_stage(spark):
    # made-up event-log lines for one application with two jobs
    lines = [
        '{"Event":"SparkListenerJobStart","Job ID":1,"Submission Time":3600000,"Stage IDs":[4,5],'
        '"Stage Infos":[{"Stage ID":4,"Number of Tasks":2,"Parent IDs":[]},'
        '{"Stage ID":5,"Number of Tasks":3,"Parent IDs":[4]}]}',
        '{"Event":"SparkListenerTaskEnd","Stage ID":4,"Stage Attempt ID":0,"Task Info":{"Failed":true,"Finish Time":3601000}}',
        '{"Event":"SparkListenerTaskEnd","Stage ID":4,"Stage Attempt ID":0,"Task Info":{"Failed":false,"Finish Time":3603000}}',
        # ends too late to be known early in the job
        '{"Event":"SparkListenerTaskEnd","Stage ID":4,"Stage Attempt ID":0,"Task Info":{"Failed":true,"Finish Time":3603001}}',
        '{"Event":"SparkListenerTaskEnd","Stage ID":4,"Stage Attempt ID":1,"Task Info":{"Failed":true}}',
        '{"Event":"SparkListenerJobEnd","Job ID":1,"Job Result":{"Result":"JobFailed"}}',
        '{"Event":"SparkListenerJobStart","Job ID":2,"Submission Time":0,"Stage IDs":[],"Stage Infos":[]}',
    ]
    raw = spark.createDataFrame([("app-1", i + 1, line) for i, line in enumerate(lines)],
                                "file_name string, line_no long, line string")
    got = {r.job_id: r for r in failure_model.job_features(raw).collect()}
    assert got[1].n_stages == 2 and got[1].n_tasks_planned == 5 and got[1].max_parents == 1
    assert got[1].submit_hour == 1
    assert got[1].first_stage_tasks == 2 and got[1].first_stage_failed == 1
    assert got[1].label == 1
    assert got[2].n_stages == 0 and got[2].label is None


def test_no_ended_jobs_gives_no_model(spark):
    # made-up lines: one job that never ends, one cut line
    lines = ['{"Event":"SparkListenerJobStart","Job ID":1,"Submission Time":0,"Stage IDs":[],"Stage Infos":[]}',
             '{"Event":"SparkListenerJobEnd","Job ID":']
    raw = spark.createDataFrame([("app-1", i + 1, line) for i, line in enumerate(lines)],
                                "file_name string, line_no long, line string")
    rows = failure_model.failure_predictions(raw).collect()
    assert [(r.job_id, r.label, r.p_fail) for r in rows] == [(1, None, None)]
    empty = raw.limit(0)
    assert failure_model.failure_predictions(empty).count() == 0
