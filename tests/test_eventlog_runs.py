"""Run and load reports, checked on made-up logs worked out by hand and against plain Python."""

import os
from collections import defaultdict
from datetime import date, timedelta
from statistics import median_low

import pytest

from batchyard.plans import eventlog, eventlog_runs
from batchyard.sources.tables import read_table
from tests import eventlog_bruteforce as ref
from tests.conftest import data_root

HOUR = 3_600_000


def run(app, name, start, end=None, failed=False):
    """Lines of a made-up log of one run."""
    label = "" if name is None else f',"App Name":"{name}"'
    lines = [f'{{"Event":"SparkListenerApplicationStart","Timestamp":{start}{label}}}']
    if failed:
        lines.append('{"Event":"SparkListenerJobEnd","Job ID":0,"Job Result":{"Result":"JobFailed"}}')
    if end is not None:
        lines.append(f'{{"Event":"SparkListenerApplicationEnd","Timestamp":{end}}}')
    return [(app, n, line) for n, line in enumerate(lines)]


def task(app, n, launch, finish):
    return app, n, f'{{"Event":"SparkListenerTaskEnd","Task Info":{{"Launch Time":{launch},"Finish Time":{finish}}}}}'


def table(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_slower_runs(spark):
    durations = [10, 30, 20, 41, 40, 10, 10, 10, 10, 21, 20]
    rows = [line for k, d in enumerate(durations) for line in run(f"a{k:02}", "daily", k * 100, k * 100 + d)]
    rows += run("b1", None, 0, 9) + run("b2", "daily", 50) + run("b3", "Daily", 5000, 9999) + rows[:5]
    # usual: 20 before the 4th run, 10 before the 10th and 11th
    assert rows_of(eventlog_runs.slower_runs(table(spark, rows))) == [
        ("daily", "a03", 300, 41, 20), ("daily", "a09", 900, 21, 10)]


def test_missed_days(spark):
    day = lambda n, hour=2: (n * 24 + hour) * HOUR
    rows = (run("a", "x", day(0), day(1)) + run("b", "x", day(1), day(2), failed=True) + run("c", "x", day(2, 1), day(2, 1) + 5)
            + run("d", "x", day(4)) + run("e", "x", day(7), day(8)) + run("f", "y", day(3)) + run("g", None, day(3)))
    start = date(1970, 1, 1)
    at = lambda n: start + timedelta(days=n)
    assert rows_of(eventlog_runs.missed_days(table(spark, rows * 2))) == [
        ("x", at(2), 0), ("x", at(3), 0), ("x", at(4), 1), ("x", at(5), 0), ("x", at(6), 0), ("y", at(3), 1)]


def test_hourly_load(spark):
    rows = [task("a", 1, 10, HOUR), task("a", 2, HOUR, HOUR + 5), task("a", 3, HOUR + 4, HOUR + 9),
            task("b", 1, 20, 4 * HOUR + 1), task("b", 2, 7, 7), task("b", 3, 9, 8), task("b", 1, 20, 4 * HOUR + 1),
            task("c", 1, 9 * HOUR, 10 * HOUR)]
    assert rows_of(eventlog_runs.hourly_load(table(spark, rows))) == [
        (0, 2 * HOUR - 30, 2, 2), (HOUR, HOUR + 10, 3, 2), (2 * HOUR, HOUR, 1, 1), (3 * HOUR, HOUR, 1, 1),
        (4 * HOUR, 1, 1, 1), (9 * HOUR, HOUR, 1, 1)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def logs(request, spark):
    base = os.path.join(data_root(), request.param)
    return read_table(spark, base, eventlog.TABLE), ref.events(ref.load_lines(base))


def runs_by_name(events):
    starts, ends, failed = {}, {}, set()
    for app, _, _, e in events:
        if e["Event"] == "SparkListenerApplicationStart":
            starts[app] = min(starts.get(app, (1e99,)), (e["Timestamp"], e.get("App Name")))
        if e["Event"] == "SparkListenerApplicationEnd":
            ends[app] = min(ends.get(app, 1e99), e["Timestamp"])
        if e["Event"] == "SparkListenerJobEnd" and ref.g(e, "Job Result", "Result") == "JobFailed":
            failed.add(app)
    names = defaultdict(list)
    for app, (start, name) in starts.items():
        if name is not None:
            names[name].append((start, app, ends.get(app), app in failed))
    return {name: sorted(runs) for name, runs in names.items()}


def test_reports_match_plain_python(logs):
    raw, events = logs
    slower, missed = [], []
    for name, runs in runs_by_name(events).items():
        done = [(start, app, end - start) for start, app, end, _ in runs if end is not None]
        for k, (start, app, duration) in enumerate(done):
            if k >= 3 and duration > 2 * (usual := median_low([d for _, _, d in done[max(0, k - 7):k]])):
                slower.append((name, app, start, duration, usual))
        days = defaultdict(list)
        for start, _, end, failed in runs:
            days[(start - 2 * HOUR) // (24 * HOUR)].append(end is not None and not failed)
        missed += [(name, date(1970, 1, 1) + timedelta(days=d), len(days.get(d, [])))
                   for d in range(min(days), max(days) + 1) if not any(days.get(d, []))]
    assert rows_of(eventlog_runs.slower_runs(raw)) == sorted(slower)
    assert rows_of(eventlog_runs.missed_days(raw)) == sorted(missed)


def test_load_matches_plain_python(logs):
    raw, events = logs
    busy, apps, changes = defaultdict(int), defaultdict(set), defaultdict(list)
    for app, _, _, e in events:
        launch, finish = ref.g(e, "Task Info", "Launch Time"), ref.g(e, "Task Info", "Finish Time")
        if e["Event"] != "SparkListenerTaskEnd" or launch is None or finish is None or finish <= launch:
            continue
        for hour in range(launch // HOUR * HOUR, finish, HOUR):
            low, high = max(launch, hour), min(finish, hour + HOUR)
            busy[hour] += high - low
            apps[hour].add(app)
            changes[hour] += [(low, 1), (high, -1)]
    expected = []
    for hour, steps in changes.items():
        now = peak = 0
        for _, step in sorted(steps):  # at one instant, ends come first
            now += step
            peak = max(peak, now)
        expected.append((hour, busy[hour], peak, len(apps[hour])))
    assert rows_of(eventlog_runs.hourly_load(raw)) == sorted(expected)
