import os

import pytest
from batchyard.plans import indicators
from tests.conftest import assert_matches_sql, data_root


def _dirs():
    dirs = [os.path.join(data_root(), "sf0.01")]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        dirs.append(os.path.join(data_root(), "odd"))
    return dirs


@pytest.fixture(params=_dirs(), ids=os.path.basename)
def base(request):
    return request.param


@pytest.mark.parametrize("query,sql", [
    (indicators.indicator_units_rows, indicators.UNITS_ROWS_SQL),
    (indicators.row_count, indicators.ROW_COUNT_SQL),
    (indicators.column_count, indicators.COLUMN_COUNT_SQL),
    (indicators.describe_schema, indicators.DESCRIBE_SCHEMA_SQL),
    (indicators.indicator_file_profile, indicators.INDICATOR_FILE_PROFILE_SQL),
    (indicators.unemployment_yearly_change, indicators.UNEMPLOYMENT_YEARLY_CHANGE_SQL),
])
def test_matches_sql(spark, base, query, sql):
    assert_matches_sql(query(spark, base), base, sql)


def test_clean_rows_match_sql(spark, base):
    from batchyard.sources.tables import read_table
    cleaned = indicators.clean_rows(read_table(spark, base, indicators.TABLE))
    assert_matches_sql(cleaned, base, indicators.CLEAN_INDICATORS_SQL)


def test_validate_writes_data_and_quarantine(spark, base, tmp_path):
    target = str(tmp_path / "validated")
    got = indicators.validate_indicators(spark, base, target)
    assert_matches_sql(got, base, indicators.VALIDATE_INDICATORS_SQL)
    quarantine = spark.read.parquet(f"{target}/quarantine")
    from tests.conftest import duck
    _, n = duck(base, "SELECT count(*) FROM (SELECT DISTINCT file_name, row_no, description "
                      "FROM indicator_rows) WHERE NOT coalesce(regexp_full_match(trim(description), "
                      "'[0-9]{4}'), false)")
    assert quarantine.count() == n[0][0]


def test_column_count_and_schema(spark, base):
    assert indicators.column_count(spark, base).collect()[0].n_columns == 9
    rows = [tuple(r) for r in indicators.describe_schema(spark, base).orderBy("position").collect()]
    names = ["file_name", "row_no", "description", "population", "unemployment_rate",
             "gdp_growth", "cpi", "bank_rate", "notes"]
    assert rows == [(i + 1, n, "bigint" if n == "row_no" else "string", True) for i, n in enumerate(names)]


# A small indicator file with invented values: a units row, a missing rate,
# a missing year and a quoted thousands separator.
SMALL_CSV = (
    "Description,Population (GB+NI),Unemployment rate,Notes\n"
    "Units,000s,%,text\n"
    "1900,100,,no rate\n"
    "1901,110,4.5,\n"
    ",120,5.0,no year\n"
    '1903,"1,300",6.25,quoted comma'
)


CLEANED = [("1901", "110", "4.5"), ("1903", "1,300", "6.25")]


def test_clean_a_folder_whose_columns_change_places(spark, tmp_path):
    folder = tmp_path / "macro files"
    (folder / "a+b 100%").mkdir(parents=True)
    (folder / "one.csv").write_text(SMALL_CSV)
    (folder / "a+b 100%" / "zwei é.csv").write_text(  # made-up values
        'Notes,Unemployment rate,Description,"Population (GB+NI)"\n"a ""note"",\nin two lines",7,1950,9\n,%,Units,000s\n')
    got = indicators.clean_indicators_folder(spark, str(folder), str(tmp_path / "clean"))
    assert sorted(tuple(r) for r in got.collect()) == [("a+b 100%/zwei é.csv", "1950", "9", "7"),
                                                       *[("one.csv", *row) for row in CLEANED]]
    (folder / "bad.csv").write_text("Description,Notes\n1901,x\n")
    with pytest.raises(Exception, match="no column Population"):
        indicators.clean_indicators_folder(spark, str(folder), str(tmp_path / "clean"))
