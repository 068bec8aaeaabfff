import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchyard.operators import aggregates, transforms
from batchyard.sources import files, inline


def test_sum_of_a_collection(spark):
    values = inline.collection_source(spark, range(1, 1001), T.LongType())
    assert aggregates.sum_reduce(values, "value").collect()[0].total == 500500
    empty = inline.collection_source(spark, [], T.LongType())
    assert aggregates.sum_reduce(empty, "value").collect()[0].total is None
    big = inline.collection_source(spark, [2 ** 62, 2 ** 62], T.LongType())
    assert aggregates.sum_reduce(big, "value", exact_decimal=True).collect()[0].total == 2 ** 63


def test_word_count_demo_lines(spark):
    lines = inline.collection_source(spark, ["Hello world", "Apache Spark", "Word count"], T.StringType(), "line")
    assert aggregates.total_word_count(lines).collect()[0].n_words == 6


def test_renames_and_selection_with_punctuation(spark):
    df = spark.createDataFrame([("1", "2", "3")], ["a.b", "Population (GB+NI)", "c"])
    picked = transforms.select_columns(df, ["c", "a.b"])
    assert picked.columns == ["c", "a.b"]
    renamed = transforms.rename_columns(df, {"a.b": "x", "missing": "y"})
    assert renamed.columns == ["x", "Population (GB+NI)", "c"]


def test_anti_join_keeps_duplicates_and_null_keys(spark):
    left = spark.createDataFrame([("Units",), (None,), ("1901",), ("1901",)], "d string")
    right = left.filter(F.col("d") == "Units")
    assert sorted(transforms.anti_join(left, right, ["d"]).collect(), key=str) == \
        sorted(transforms.drop_equal_null_safe(left, "d", "Units").collect(), key=str)


def test_drop_nulls_drops_nan_but_not_text(spark):
    df = spark.createDataFrame([(1.0, "NaN"), (float("nan"), "x"), (2.0, ""), (None, "y")], "v double, s string")
    assert sorted(tuple(r) for r in transforms.drop_nulls(df).collect()) == [(1.0, "NaN"), (2.0, "")]


def test_filters_and_updates_on_null(spark):
    df = spark.createDataFrame([(1, None), (2, 30), (3, 31)], "id int, age int")
    assert [r.id for r in transforms.filter_greater(df, "age", 30).collect()] == [3]
    upd = transforms.update_where(df, F.col("age") > 30, "age", 99)
    assert sorted((tuple(r) for r in upd.collect()), key=str) == sorted([(1, None), (2, 30), (3, 99)], key=str)
    assert [r.id for r in transforms.keep_rows(df, F.col("age") >= 30).orderBy("id").collect()] == [2, 3]


def test_list_files_reads_no_content(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "team a").mkdir(parents=True)
    (root / "team a" / "r é.txt").write_text("abc")
    (root / "_SUCCESS").write_text("")
    os.utime(root / "team a" / "r é.txt", (1700000003, 1700000003))
    listing = files.list_files(spark, str(root))
    assert "content" not in listing._jdf.queryExecution().executedPlan().toString()
    rows = listing.collect()
    assert len(rows) == 1 and rows[0].length == 3
    assert rows[0].path.endswith("team%20a/r%20%C3%A9.txt")
    from batchyard.plans.files import manifest_rows
    assert manifest_rows(listing).collect()[0].versioned_name == "1700000003-r é.txt"


def test_event_log_folder_reader(spark, tmp_path):
    # made-up event-log files; the second ends in a deliberately cut line
    rolled = tmp_path / "logs" / "eventlog_v2_app-1"
    rolled.mkdir(parents=True)
    (rolled / "events_1_app-1").write_text('{"Event":"A"}\n{"Event":"B"}\n')
    (tmp_path / "logs" / "local-9.inprogress").write_text('{"Event":"C"}\n{"Eve')
    (tmp_path / "logs" / "my log+1 %41").write_text('a\r\n\nb\n')
    lines = files.read_event_log_lines(spark, str(tmp_path / "logs"))
    got = sorted(tuple(r) for r in lines.collect())
    assert got == [("eventlog_v2_app-1/events_1_app-1", 1, '{"Event":"A"}'),
                   ("eventlog_v2_app-1/events_1_app-1", 2, '{"Event":"B"}'),
                   ("local-9.inprogress", 1, '{"Event":"C"}'),
                   ("local-9.inprogress", 2, '{"Eve'),
                   ("my log+1 %41", 1, "a\r"), ("my log+1 %41", 2, ""), ("my log+1 %41", 3, "b")]
    from batchyard.plans import eventlog
    assert sorted(r.app_id for r in eventlog.parsed_rows(lines).collect()) == ["app-1", "app-1", "local-9"]


def test_an_empty_or_partial_commit_marker_counts_as_none(spark, tmp_path):
    from batchyard.operators import commits
    root = str(tmp_path / "table")
    commits.write_version(spark.range(3), root, 1, {"mark": 1})
    # markers as a stopped writer could leave them, made up for the test
    (tmp_path / "table/_commits/0000000002.json").write_text("")
    (tmp_path / "table/_commits/.0000000003.json.ab12").write_text('{"ma')
    assert commits.latest(spark, root) == 1
    commits.write_version(spark.range(5), root, 2, {"mark": 2})
    assert commits.payload(spark, root, 2) == {"mark": 2}
    assert commits.read_latest(spark, root).count() == 5
    with pytest.raises(FileExistsError):
        commits.commit(spark, root, 2)


def test_event_log_lines_are_numbered_across_splits(spark, tmp_path):
    from batchyard.sources import files as file_sources
    logs = tmp_path / "logs"
    logs.mkdir()
    # made-up log lines, long enough that the file is read in many splits
    lines = [f'{{"Event":"E","n":{i},"pad":"{"x" * (i % 17)}"}}' for i in range(2000)]
    (logs / "app-7.inprogress").write_text("\n".join(lines) + "\n")
    (logs / "app-8").write_text("only line")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = file_sources.read_event_log_lines(spark, str(logs))
        assert got.rdd.getNumPartitions() > 5
        rows = sorted((r.file_name, r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = sorted([("app-7.inprogress", i + 1, line) for i, line in enumerate(lines)]
                      + [("app-8", 1, "only line")])
    assert rows == expected


def test_event_log_lines_are_numbered_without_a_shuffle_of_the_lines(spark, tmp_path):
    from batchyard.sources import files as file_sources
    (tmp_path / "app-1").write_text("a\nb\n")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = file_sources.read_event_log_lines(spark, str(tmp_path))
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, lines.collect())) == [("app-1", 1, "a"), ("app-1", 2, "b")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
