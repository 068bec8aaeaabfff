"""Plain-Python versions of the event-log queries, written line by line from
their definitions, to check the Spark jobs against."""

import json
import math
from collections import defaultdict

import duckdb


def load_lines(base_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{base_dir}/listener_events.parquet')").fetchall()
    return rows


def app_id(file_name):
    parts = file_name.split("/")
    if len(parts) >= 2 and parts[-2].startswith("eventlog_v2_"):
        return parts[-2][len("eventlog_v2_"):]
    base = parts[-1]
    return base[:-len(".inprogress")] if base.endswith(".inprogress") else base


def parse(line):
    try:
        obj = json.loads(line)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("Event"), str):
        return None
    return obj


def distinct_lines(rows):
    seen = {}
    for f, n, line in rows:
        seen.setdefault((f, n), line)
    return [(f, n, line) for (f, n), line in seen.items()]


def events(rows):
    """(app_id, file_name, line_no, obj) for valid, distinct lines."""
    out = []
    for f, n, line in distinct_lines(rows):
        obj = parse(line)
        if obj is not None:
            out.append((app_id(f), f, n, obj))
    return out


def g(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def job_summary(rows):
    starts, ends = {}, {}
    for app, _, _, o in events(rows):
        key = (app, o.get("Job ID"))
        if o["Event"] == "SparkListenerJobStart":
            t = o.get("Submission Time")
            if key not in starts or (t is not None and (starts[key] is None or t < starts[key])):
                starts[key] = t
        elif o["Event"] == "SparkListenerJobEnd":
            t = o.get("Completion Time")
            cand = (t, g(o, "Job Result", "Result"))
            if key not in ends or (t is not None and (ends[key][0] is None or t < ends[key][0])):
                ends[key] = cand
    out = []
    for key, t in starts.items():
        end = ends.get(key)
        dur = end[0] - t if end and end[0] is not None and t is not None else None
        out.append((key[0], key[1], dur, end[1] if end else None))
    return out


def task_end_lines(rows):
    return [(app, f, n, o) for app, f, n, o in events(rows) if o["Event"] == "SparkListenerTaskEnd"]


def stage_metrics(rows):
    acc = defaultdict(lambda: [0, 0, 0])
    for app, _, _, o in task_end_lines(rows):
        a = acc[(app, o.get("Stage ID"), o.get("Stage Attempt ID"))]
        a[0] += 1
        a[1] += 1 if g(o, "Task Info", "Failed") is True else 0
        a[2] += g(o, "Task Metrics", "Executor Run Time") or 0
    return [(k[0], k[1], k[2], v[0], v[1], v[2]) for k, v in acc.items()]


def app_summary(rows):
    apps = {}
    for app, _, _, o in events(rows):
        a = apps.setdefault(app, {"start": None, "end": None, "jobs": set(), "failed": set(), "tasks": 0})
        e = o["Event"]
        if e == "SparkListenerApplicationStart":
            cand = (o.get("Timestamp") or 0, o.get("App Name"), o.get("User"), o.get("Timestamp"))
            if a["start"] is None or cand[0] < a["start"][0]:
                a["start"] = cand
        elif e == "SparkListenerApplicationEnd":
            t = o.get("Timestamp")
            if t is not None and (a["end"] is None or t < a["end"]):
                a["end"] = t
        elif e == "SparkListenerJobStart":
            a["jobs"].add(o.get("Job ID"))
        elif e == "SparkListenerJobEnd" and g(o, "Job Result", "Result") == "JobFailed":
            a["failed"].add(o.get("Job ID"))
        elif e == "SparkListenerTaskEnd":
            a["tasks"] += 1
    out = []
    for app, a in apps.items():
        s = a["start"] or (None, None, None, None)
        out.append((app, s[1], s[2], s[3], a["end"], len(a["jobs"]), len(a["failed"]), a["tasks"]))
    return out


def task_failures_by_host(rows):
    acc = defaultdict(lambda: [0, set()])
    for app, _, _, o in task_end_lines(rows):
        if g(o, "Task Info", "Failed") is True:
            a = acc[(g(o, "Task Info", "Host"), g(o, "Task End Reason", "Reason"))]
            a[0] += 1
            a[1].add(app)
    return [(k[0], k[1], v[0], len(v[1])) for k, v in acc.items()]


def successful_tasks(rows):
    return [(app, o) for app, _, _, o in task_end_lines(rows)
            if g(o, "Task End Reason", "Reason") == "Success"]


def stragglers(rows, factor=3, min_tasks=5):
    groups = defaultdict(list)
    for app, o in successful_tasks(rows):
        run = g(o, "Task Metrics", "Executor Run Time")
        if run is not None:
            groups[(app, o.get("Stage ID"), o.get("Stage Attempt ID"))].append((g(o, "Task Info", "Task ID"), run))
    out = []
    for key, tasks in groups.items():
        if len(tasks) < min_tasks:
            continue
        runs = sorted(r for _, r in tasks)
        median = runs[math.ceil(len(runs) / 2) - 1]
        for tid, run in tasks:
            if run > factor * median:
                out.append((key[0], key[1], key[2], tid, run, median))
    return out


def executor_usage(rows):
    acc = {}
    for app, _, _, o in task_end_lines(rows):
        key = (app, g(o, "Task Info", "Executor ID"))
        a = acc.setdefault(key, [None, 0, 0, 0, 0])
        host = g(o, "Task Info", "Host")
        if host is not None and (a[0] is None or host < a[0]):
            a[0] = host
        a[1] += 1
        a[2] += 1 if g(o, "Task Info", "Failed") is True else 0
        a[3] += g(o, "Task Metrics", "Executor Run Time") or 0
        a[4] += g(o, "Task Metrics", "Input Metrics", "Bytes Read") or 0
    return [(k[0], k[1], *v) for k, v in acc.items()]


def job_shuffle_bytes(rows):
    jobs = defaultdict(set)
    per_stage = defaultdict(lambda: [0, 0])
    for app, _, _, o in events(rows):
        if o["Event"] == "SparkListenerJobStart":
            jobs[(app, o.get("Job ID"))].update(o.get("Stage IDs") or [])
        elif o["Event"] == "SparkListenerTaskEnd":
            s = per_stage[(app, o.get("Stage ID"))]
            s[0] += g(o, "Task Metrics", "Input Metrics", "Bytes Read") or 0
            s[1] += g(o, "Task Metrics", "Shuffle Write Metrics", "Shuffle Bytes Written") or 0
    out = []
    for (app, job), stages in jobs.items():
        r = sum(per_stage[(app, s)][0] for s in stages if (app, s) in per_stage)
        w = sum(per_stage[(app, s)][1] for s in stages if (app, s) in per_stage)
        out.append((app, job, len(stages), r, w))
    return out


def stage_retries(rows):
    attempts = defaultdict(dict)
    for app, _, _, o in events(rows):
        e = o["Event"]
        if e in ("SparkListenerStageSubmitted", "SparkListenerStageCompleted"):
            sid, att = g(o, "Stage Info", "Stage ID"), g(o, "Stage Info", "Stage Attempt ID")
            failed = e == "SparkListenerStageCompleted" and g(o, "Stage Info", "Failure Reason") is not None
        elif e == "SparkListenerTaskEnd":
            sid, att, failed = o.get("Stage ID"), o.get("Stage Attempt ID"), False
        else:
            continue
        if sid is None or att is None:
            continue
        d = attempts[(app, sid)]
        d[att] = d.get(att, False) or failed
    return [(k[0], k[1], len(d), sum(d.values()), max(d)) for k, d in attempts.items() if len(d) >= 2]


def daily_job_counts(rows):
    import datetime
    ends = {}
    for app, _, _, o in events(rows):
        if o["Event"] == "SparkListenerJobEnd" and o.get("Completion Time") is not None:
            key = (app, o.get("Job ID"))
            t = o["Completion Time"]
            if key not in ends or t < ends[key][0]:
                ends[key] = (t, g(o, "Job Result", "Result"))
    acc = defaultdict(lambda: [0, 0])
    for (app, _), (t, result) in ends.items():
        day = datetime.date(1970, 1, 1) + datetime.timedelta(days=(t - 2 * 3_600_000) // 86_400_000)
        a = acc[(day, app)]
        a[0] += result == "JobSucceeded"
        a[1] += result == "JobFailed"
    return [(k[0], k[1], v[0], v[1]) for k, v in acc.items()]


def stage_runtimes(rows):
    groups = defaultdict(list)
    for app, o in successful_tasks(rows):
        groups[(app, o.get("Stage ID"), o.get("Stage Attempt ID"))].append(
            g(o, "Task Metrics", "Executor Run Time"))
    return groups


def critical_path(rows):
    graphs = {}
    done = defaultdict(dict)
    for app, _, _, o in events(rows):
        if o["Event"] == "SparkListenerJobStart":
            g_ = graphs.setdefault((app, o.get("Job ID")), {})
            for s in o.get("Stage Infos") or []:
                g_.setdefault(s.get("Stage ID"), s.get("Parent IDs") or [])
        elif o["Event"] == "SparkListenerStageCompleted":
            si = o.get("Stage Info") or {}
            done[(app, si.get("Stage ID"))][si.get("Stage Attempt ID")] = \
                (si.get("Completion Time") or 0) - (si.get("Submission Time") or 0) \
                if si.get("Completion Time") is not None and si.get("Submission Time") is not None else None
    out = []
    for (app, job), graph in graphs.items():
        def dur(s):
            d = done.get((app, s))
            if not d:
                return 0
            return d[max(d)] or 0
        memo = {}

        def best(s, stack=()):
            if s in memo:
                return memo[s]
            ps = [p for p in graph[s] if p in graph and p != s and p not in stack]
            sub = [best(p, stack + (s,)) for p in ps]
            memo[s] = (1 + max((a for a, _ in sub), default=0), dur(s) + max([0, *(b for _, b in sub)]))
            return memo[s]
        if not graph:
            out.append((app, job, None, None))
            continue
        res = [best(s) for s in graph]
        out.append((app, job, max(a for a, _ in res), max(b for _, b in res)))
    return out


def unfinished_apps(rows):
    apps = {}
    for f, n, line in distinct_lines(rows):
        app = app_id(f)
        a = apps.setdefault(app, {"end": False, "last": None, "starts": set(), "ends": set(),
                                  "invalid": 0, "progress": False})
        a["progress"] = a["progress"] or f.endswith(".inprogress")
        o = parse(line)
        if o is None:
            a["invalid"] += 1
            continue
        e = o["Event"]
        if e == "SparkListenerApplicationEnd":
            a["end"] = True
        if e == "SparkListenerJobStart":
            a["starts"].add(o.get("Job ID"))
        if e == "SparkListenerJobEnd":
            a["ends"].add(o.get("Job ID"))
        for v in (o.get("Timestamp"), o.get("Submission Time"), o.get("Completion Time"),
                  g(o, "Task Info", "Finish Time")):
            if isinstance(v, int) and (a["last"] is None or v > a["last"]):
                a["last"] = v
    return [(app, a["last"], len(a["starts"] - a["ends"]), a["invalid"], a["progress"])
            for app, a in apps.items() if not a["end"]]


def sql_durations(rows):
    starts, ends = {}, {}
    for app, _, _, o in events(rows):
        e = o["Event"]
        key = (app, o.get("executionId"))
        if e.endswith("SparkListenerSQLExecutionStart"):
            if key not in starts or (o.get("time") or 0) < (starts[key].get("time") or 0):
                starts[key] = o
        elif e.endswith("SparkListenerSQLExecutionEnd"):
            t = o.get("time")
            if t is not None and (key not in ends or t < ends[key]):
                ends[key] = t
    out = []
    for key, o in starts.items():
        plan = o.get("physicalPlanDescription")
        n = None if plan is None else len(plan.splitlines())
        end = ends.get(key)
        dur = end - o["time"] if end is not None and o.get("time") is not None else None
        out.append((key[0], key[1], o.get("description"), dur, n))
    return out


def app_config(rows):
    best = {}
    for app, f, n, o in events(rows):
        if o["Event"] == "SparkListenerEnvironmentUpdate":
            for k, v in (o.get("Spark Properties") or {}).items():
                key = (app, k)
                if key not in best or (f, n) > best[key][0]:
                    best[key] = ((f, n), v)
    return [(k[0], k[1], v[1]) for k, v in best.items()]


def parsed(rows):
    out = []
    for app, f, n, o in events(rows):
        stage = o.get("Stage ID")
        if stage is None:
            stage = g(o, "Stage Info", "Stage ID")
        att = o.get("Stage Attempt ID")
        if att is None:
            att = g(o, "Stage Info", "Stage Attempt ID")
        out.append((app, f, n, o["Event"], o.get("Job ID"), stage, att, g(o, "Task Info", "Task ID")))
    return out


def stage_skew(rows, min_tasks=5):
    out = []
    for key, runs in stage_runtimes(rows).items():
        values = sorted(v for v in runs if v is not None)
        if len(values) < min_tasks:
            continue
        median = values[math.ceil(len(values) / 2) - 1]
        out.append((*key, len(values), median, values[-1], values[-1] / median if median > 0 else None))
    return out
