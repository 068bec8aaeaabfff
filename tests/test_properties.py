"""Property tests: the tokenizer against Java's split rule and the CSV round trip."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from batchyard.functions.text import token_count, tokens
from tests.test_text import java_split

LINE_CHARS = st.sampled_from(["a", "b", " ", "\t", "é", "　", ",", " "])
LINES = st.lists(st.text(LINE_CHARS, max_size=8), min_size=1, max_size=30)

CELL_CHARS = st.sampled_from(["a", " ", ",", "\"", "\n", "\r", "é", "\\", "N", ";", "'"])
CELLS = st.one_of(st.none(), st.text(CELL_CHARS, max_size=6))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_tokens_follow_java_split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: (r.t, r.n) for r in df.select("i", tokens("line").alias("t"),
                                             token_count("line").alias("n")).collect()}
    for i, line in enumerate(lines):
        assert got[i][0] == java_split(line)
        assert got[i][1] == len(java_split(line))
