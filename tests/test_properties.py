"""Properties of the column helpers, checked on many generated values in one Spark job each."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationlake.functions import is_blank, is_decimal_number, parse_obs_date, strip_spaces

SPACES = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0        　"
text = st.text(alphabet=st.sampled_from(list(SPACES) + list("aZ09.-+eÅŞ")), max_size=8)


@settings(max_examples=5, deadline=None)
@given(st.lists(text, min_size=50, max_size=200))
def test_blank_and_strip_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", is_blank(F.col("s")).alias("b"), strip_spaces(F.col("s")).alias("t")).collect()
    for r in rows:
        assert r.b == (r.s.strip() == ""), repr(r.s)
        assert r.t == r.s.strip(), repr(r.s)


def _python_decimal(s: str) -> bool:
    t = s.strip()
    if not t or any(c not in "0123456789+-.eE" for c in t):
        return False
    try:
        float(t)
    except ValueError:
        return False
    return True


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789+-.eE ")), max_size=7),
                min_size=50, max_size=200))
def test_decimal_test_matches_python_float(spark, values):
    df = spark.createDataFrame([(v.strip(),) for v in values], "s string")
    for r in df.select("s", is_decimal_number(F.col("s")).alias("ok")).collect():
        assert r.ok == _python_decimal(r.s), repr(r.s)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)),
                min_size=50, max_size=300))
def test_date_parse_round_trips(spark, days):
    df = spark.createDataFrame([(d.strftime("%Y%m%d"), d) for d in days], "s string, d date")
    bad = df.where(parse_obs_date(F.col("s")) != F.col("d")).count()
    assert bad == 0


field = st.text(alphabet=st.sampled_from(list('ab ,"09-')), max_size=6)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(field, field, field, st.integers(-99999, 99999), field, field, field, field),
                min_size=20, max_size=100))
def test_csv_lines_round_trip(spark, records):
    from stationlake import schemas
    from stationlake.sources import parse_csv_lines

    def quote(v: str) -> str:
        return '"' + v.replace('"', '""') + '"' if v else ""

    lines = [(0, "2025.csv", 1, "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME")]
    for i, r in enumerate(records):
        text = ",".join([quote(r[0]), quote(r[1]), quote(r[2]), str(r[3]),
                         *[quote(v) for v in r[4:]]])
        lines.append((i + 1, "2025.csv", i + 2, text))
    got = parse_csv_lines(spark.createDataFrame(lines, schemas.CSV_LINES)).collect()
    want = [tuple(v if v != "" else None for v in (r[0], r[1], r[2])) + (r[3],)
            + tuple(v if v != "" else None for v in r[4:]) for r in records]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
