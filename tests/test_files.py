import os
from datetime import datetime, timezone
from urllib.parse import unquote

import pytest

from batchyard.plans import files
from tests.conftest import assert_matches_sql, data_root, duck, normalize


def _dirs():
    dirs = [os.path.join(data_root(), "sf0.01")]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        dirs.append(os.path.join(data_root(), "odd"))
    return dirs


@pytest.fixture(params=_dirs(), ids=os.path.basename)
def base(request):
    return request.param


def listing(base):
    return duck(base, "SELECT path, modification_time, length FROM file_listing")[1]


def decoded(path):
    return unquote(path.rsplit("/", 1)[-1], encoding="utf-8", errors="strict")


def seconds(ts):
    return int(ts.replace(tzinfo=timezone.utc).timestamp() // 1)


def test_manifest_matches_python(spark, base):
    expected = [(p, f"{seconds(t)}-{decoded(p)}", n) for p, t, n in listing(base)
                if not decoded(p).startswith(("_", "."))]
    got = [tuple(r) for r in files.file_manifest(spark, base).collect()]
    assert normalize(got) == normalize(expected)


def test_latest_versions_matches_python(spark, base):
    groups = {}
    for p, t, n in listing(base):
        name = decoded(p)
        if name.startswith(("_", ".")):
            continue
        groups.setdefault(name, []).append((p, t, n))
    expected = []
    for name, copies in groups.items():
        best = sorted(copies, key=lambda c: (-c[1].timestamp(), c[0]))[0]
        expected.append((name, best[0], best[1], best[2], len(copies)))
    got = [tuple(r) for r in files.latest_file_versions(spark, base).collect()]
    assert normalize(got) == normalize(expected)


def test_folder_rollup_matches_sql(spark, base):
    assert_matches_sql(files.folder_size_rollup(spark, base), base, files.FOLDER_SIZE_ROLLUP_SQL)


def test_path_functions_on_odd_names(spark):
    from batchyard.functions.paths import base_name, epoch_seconds, folder_prefixes
    rows = [("file:/a/b/x%20y+z%C3%A9.csv", datetime(1970, 1, 1, 0, 0, 1, 999000)),
            ("file:/a/100%", datetime(1969, 12, 31, 23, 59, 59, 500000)),
            ("file:/top.txt", datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "path string, t timestamp_ntz")
    got = df.select(base_name("path").alias("n"), epoch_seconds("t").alias("s"),
                    folder_prefixes("path").alias("f")).collect()
    assert got[0].n == "x y+zé.csv" and got[0].s == 1
    assert [tuple(f) for f in got[0].f] == [("file:/a", 1), ("file:/a/b", 2)]
    assert got[1].n == "100%" and got[1].s == -1
    assert got[2].f == []


def test_batch_status_matches_sql(spark, base):
    assert_matches_sql(files.landing_batch_status(spark, base), base, files.LANDING_BATCH_STATUS_SQL)


@pytest.mark.parametrize("query,sql", [
    (files.file_manifest, files.FILE_MANIFEST_SQL),
    (files.latest_file_versions, files.LATEST_FILE_VERSIONS_SQL),
])
def test_matches_sql(spark, base, query, sql):
    assert_matches_sql(query(spark, base), base, sql)
