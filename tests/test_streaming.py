import pytest

from pyspark.sql import functions as F

from batchyard.plans import eventlog, files, text
from batchyard.sources.tables import read_table
from batchyard.streaming import eventlog as stream_eventlog
from batchyard.streaming import files as stream_files
from batchyard.streaming import people as stream_people
from batchyard.streaming import text as stream_text
from tests.conftest import assert_matches_sql, normalize


def write_batches(df, folder, column, n):
    """Write ``df`` as ``n`` files ordered by ``column``, one after another."""
    ranged = df.repartitionByRange(n, column).withColumn("_b", F.spark_partition_id())
    ranged.write.parquet(folder + "_ranged")
    staged = df.sparkSession.read.parquet(folder + "_ranged")
    for b in range(n):
        staged.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("compact_every", [1, 10])
def test_people_stream_late_edits_never_win(spark, tmp_path, compact_every):
    # made-up people row and edits: a delete, then a late older update and an insert
    base = spark.createDataFrame([(1, "a", 1, None, None, "2024-01-01 00:00:00")],
                                 "person_id long, name string, age int, email string, city string, "
                                 "updated_at string").withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))
    schema = stream_people.EDITS_SCHEMA
    mk = lambda rows: spark.createDataFrame(rows, schema.replace("timestamp_ntz", "string"))\
        .withColumn("edited_at", F.col("edited_at").cast("timestamp_ntz"))\
        .withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    folder, target, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c")
    mk([(2, 1, "delete", None, None, None, None, "2024-01-03 00:00:00", "2024-01-03 00:00:00")])\
        .write.parquet(folder + "/1")
    stream_people.run_people_upsert(spark, base, folder, target, ckpt, compact_every=compact_every)
    mk([(1, 1, "update", "old", 9, None, None, "2024-01-02 00:00:00", "2024-01-09 00:00:00"),
        (3, 2, "insert", "new", 5, None, None, "2024-01-02 00:00:00", "2024-01-09 00:00:00")])\
        .write.parquet(folder + "/2")
    stream_people.run_people_upsert(spark, base, folder, target, ckpt, compact_every=compact_every)
    got = [tuple(r)[:3] for r in stream_people.current_people(spark, target).collect()]
    assert got == [(2, "new", 5)]


def test_word_total_stream_with_restart(spark, sf_dir, tmp_path):
    lines = read_table(spark, sf_dir, "text_lines")
    folder, target, ckpt = str(tmp_path / "lines"), str(tmp_path / "total"), str(tmp_path / "ckpt")
    lines.select(F.col("line").alias("value")).repartition(3).write.text(folder + "/a")
    stream_text.run_word_total(spark, folder, target, ckpt)
    lines.select(F.col("line").alias("value")).repartition(2).write.text(folder + "/b")
    stream_text.run_word_total(spark, folder, target, ckpt)
    stream_text.run_word_total(spark, folder, target, ckpt)
    expected = text.total_word_count(spark, sf_dir).collect()[0].n_words * 2
    assert stream_text.word_total(spark, target).collect()[0].n_words == expected


def test_eventlog_streams_match_batch(spark, sf_dir, tmp_path):
    raw = read_table(spark, sf_dir, eventlog.TABLE)
    folder = str(tmp_path / "lines")
    # files arrive in reverse order, so some job ends come before their starts
    write_batches(raw.withColumn("k", -F.col("line_no")), folder + "_k", "k", 4)
    spark.read.parquet(folder + "_k").drop("k").write.parquet(folder + "/first")
    jobs, stages = str(tmp_path / "jobs"), str(tmp_path / "stages")
    stream_eventlog.run_job_summary(spark, folder, jobs, str(tmp_path / "c1"), 2, compact_every=1)
    stream_eventlog.run_stage_metrics(spark, folder, stages, str(tmp_path / "c2"), 2, compact_every=2)
    # the same lines are delivered again in a new file; the jobs restart
    raw.limit(500).write.parquet(folder + "/again")
    stream_eventlog.run_job_summary(spark, folder, jobs, str(tmp_path / "c1"))
    stream_eventlog.run_stage_metrics(spark, folder, stages, str(tmp_path / "c2"))
    got_jobs = [tuple(r) for r in stream_eventlog.job_summary_table(spark, jobs).collect()]
    assert normalize(got_jobs) == normalize([tuple(r) for r in eventlog.job_summary(raw).collect()])
    got_stages = [tuple(r) for r in stream_eventlog.stage_metrics_table(spark, stages).collect()]
    assert normalize(got_stages) == normalize([tuple(r) for r in eventlog.stage_metrics(raw).collect()])


def test_manifest_stream_with_restart(spark, sf_dir, tmp_path):
    listing = read_table(spark, sf_dir, files.TABLE)
    folder, target, ckpt = str(tmp_path / "listing"), str(tmp_path / "m"), str(tmp_path / "c")
    write_batches(listing, folder, "modification_time", 3)
    stream_files.run_manifest(spark, folder, target, ckpt, 1)
    stream_files.run_manifest(spark, folder, target, ckpt, 1)
    got = [tuple(r) for r in stream_files.manifest_table(spark, target).collect()]
    assert normalize(got) == normalize([tuple(r) for r in files.file_manifest(spark, sf_dir).collect()])


def test_change_log_compaction_keeps_the_newest_rows(spark, tmp_path):
    from batchyard.streaming import tables
    root = str(tmp_path / "log")
    rows = lambda data: spark.createDataFrame(data, "k long, v string")
    assert tables.append_changes(spark, root, 0, rows([(1, "a"), (2, "b")]))
    assert tables.append_changes(spark, root, 1, rows([(1, "c")]))
    assert not tables.append_changes(spark, root, 1, rows([(1, "replayed")]))
    assert tables.compact_changes(spark, root, ["k"]) == 1
    assert tables.append_changes(spark, root, 2, rows([(2, "d"), (3, "e")]))
    got = sorted((r.k, r.v) for r in tables.current_rows(spark, root, ["k"]).collect())
    assert got == [(1, "c"), (2, "d"), (3, "e")]


def test_host_windows_take_late_lines_and_copies(spark, tmp_path):
    # made-up task ends; minute 9 belongs to the first ten minutes, minute 10 to the next
    def line(n, minute, host="h", failed="false"):
        info = f'"Host":"{host}","Finish Time":{minute * 60_000},"Failed":{failed}'
        return "app", n, f'{{"Event":"SparkListenerTaskEnd","Task Info":{{{info}}}}}'

    arrivals = [[line(1, 10), line(2, 25, failed="true"), line(2, 25, failed="true")],
                [line(3, 9), line(1, 10), ("app", 4, '{"Event":"SparkListenerTaskEnd"}')],
                [line(5, 1, "H", "true"), line(3, 9), line(6, 11)]]
    folder, target, ckpt = (str(tmp_path / name) for name in ("in", "out", "ckpt"))
    for k, rows in enumerate(arrivals):  # each start finds one new file
        spark.createDataFrame(rows, stream_eventlog.LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/{k}")
        stream_eventlog.run_host_windows(spark, folder, target, ckpt, fold_every=2)
    got = sorted(tuple(r) for r in stream_eventlog.host_windows_table(spark, target).collect())
    assert got == [(0, "H", 1, 1), (0, "h", 1, 0), (600_000, "h", 2, 0), (1_200_000, "h", 1, 1)]


def test_host_windows_match_sql(spark, sf_dir, tmp_path):
    raw = read_table(spark, sf_dir, eventlog.TABLE)
    folder, target = str(tmp_path / "lines"), str(tmp_path / "hosts")
    raw.repartition(3).write.parquet(folder)
    stream_eventlog.run_host_windows(spark, folder, target, str(tmp_path / "ckpt"))
    assert_matches_sql(stream_eventlog.host_windows_table(spark, target), sf_dir, eventlog.HOST_FAILURE_WINDOWS_SQL)
