"""Inputs that look almost right: lines and cells made up for these tests."""

from pyspark.sql import functions as F

from batchyard.functions.numbers import is_year, parse_plain_number
from batchyard.plans import eventlog

LINES = [
    ('{"Event":"SparkListenerLogStart"}', True),
    (' {"x":1,"Event":"A"} ', True),
    ('{"Event":"A","l":[{"a":1},{"a":2}]}', True),
    ('{"Event":"A","Job ID":"seven"}', True),
    ('{"Event":5}', False),
    ('{"Event":{"a":1}}', False),
    ('{"Event":"X"} trailing', False),
    ('{"Event":"X"}{"Event":"Y"}', False),
    ('{"Event":"X"} , {"Event":"Y"}', False),
    ("{'Event':'X'}", False),
    ('{"Event":"SparkListenerJobEnd","Job ID":1}ob ID":1}', False),
    ('{"Event":"X"} junk}', False),
    ('{"Event":"X"}}', False),
    ('{"Event":"X"}]}', False),
    ('{"Event":"X"}],[{}', False),
    ('[]', False),
    ('', False),
    ('{"Event":"X","v":NaN}', False),
    ('{"Event":"X"', False),
    ('["Event"]', False),
]


def _raw(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_only_one_whole_object_with_a_string_event_is_valid(spark):
    raw = _raw(spark, [("app-1", i, line) for i, (line, _) in enumerate(LINES)])
    got = {r.line_no for r in eventlog.parsed_rows(raw).collect()}
    assert got == {i for i, (_, valid) in enumerate(LINES) if valid}


def test_numbers_end_where_the_cell_ends(spark):
    cells = spark.createDataFrame([("1901",), ("1901\n",), ("1901 ",), ("12 ",), ("12",)], "c string")
    got = [tuple(r) for r in cells.select(is_year("c"), parse_plain_number("c")).collect()]
    assert got == [(True, 1901.0), (False, None), (False, None), (False, None), (False, 12.0)]


def test_ingestion_takes_late_and_completed_lines(spark, tmp_path):
    root, event = str(tmp_path / "table"), '{"Event":"E%d"}'
    arrivals = [
        [("a", 2, event % 2), ("a", 3, '{"Event":"E')],           # the last line is half written
        [("a", 1, event % 1), ("a", 2, event % 2), ("a", 3, event % 3)],
    ]
    for rows in arrivals:
        assert eventlog.ingest_new_lines_once(spark, _raw(spark, rows), root)
        assert eventlog.ingest_new_lines_once(spark, _raw(spark, rows), root) is None
    got = sorted((r.line_no, r.event) for r in eventlog.ingested_events(spark, root).collect())
    assert got == [(1, "E1"), (2, "E2"), (3, "E3")]


def test_a_run_without_news_reads_no_text(spark, tmp_path):
    root, event = str(tmp_path / "table"), '{"Event":"E"}'
    rows = [("a", 1, event), ("a", 1, event), ("b", 1, event)]
    assert eventlog.ingest_new_lines_once(spark, _raw(spark, rows), root)
    # reading the text would fail
    unread = F.concat("line", F.raise_error(F.lit("text was read")))
    again = _raw(spark, rows).withColumn("line", unread)
    assert eventlog.ingest_new_lines_once(spark, again, root) is None
    # another part of a known file, with as many lines as before
    assert eventlog.ingest_new_lines_once(spark, _raw(spark, [("a", 7, event)]), root)
    assert sorted((r.file_name, r.line_no) for r in eventlog.ingested_events(spark, root).collect()) == [
        ("a", 1), ("a", 7), ("b", 1)]
