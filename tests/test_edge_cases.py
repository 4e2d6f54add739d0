"""Edge cases of parsing, cleaning, joining and the incremental load, on rows built here.

All station lines and observations below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlake import schemas
from stationlake.operators import analytics as an
from stationlake.operators import checks as chk
from stationlake.operators import loading, profile, quarantine
from stationlake.operators.cleaning import clean_measurements, clean_stations, daily_fact
from stationlake.operators.joins import tasks_for
from stationlake.sources import parse_csv_lines, parse_station_lines, station_line_rejects

STATION_LINES = [
    "USW00000001  40.7789  -73.9692   39.6 NY ALPHA PARK",
    "USW00000002  90.0000 -180.0000 -999.9    EDGE POINT",
    "ASN00000003 -33.8607  151.2050   39.0    BRAVO HILL",
    "GME00000004  95.0000   13.4000   51.0    BAD LATITUDE",
    "FRM00000005  48.8000    2.3000   75.0",
    "AEM00000006  25.3330   55.5170   34.0    OUT OF SCOPE",
    "CAW00000007  45.0000  -75.0000        ON NO ELEVATION",
    "SHORT",
]

CSV = [
    "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME",
    "USW00000001,20240101,TMAX,56,,,W,0700",
    "USW00000001,20240101,TMIN,-17,,,W,",
    "USW00000001,20240101,PRCP,3,T,,W,0700",
    "USW00000001,20240101,SNOW,25,,,W,",
    "USW00000001,20240229,TMAX,100,, ,W,",
    "USW00000002,20241231,SNWD,0,,,,",
    "ASN00000003,20240101,TMAX,312,,,a,",
    "USW00000001,20240102,TMAX,999,,X,W,",
    "USW00000001,20240103,TMAX,-9999,,,W,",
    "USW00000001,20240104,TMAX,,,,W,",
    "USW00000001,20240101,TAVG,20,H,,S,",
    "GME00000004,20240101,TMAX,40,,,E,",
    "MXN00000009,20240101,TMAX,250,,,m,",
    "AEM00000006,20240101,TMAX,278,,,S,",
]


def lines_df(spark, lines, file_name="2024.csv"):
    return spark.createDataFrame(
        [(i + 1, file_name, i + 1, line) for i, line in enumerate(lines)], schemas.CSV_LINES)


def station_df(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], schemas.STATION_LINES)


@pytest.fixture()
def stations(spark):
    return parse_station_lines(station_df(spark, STATION_LINES))


@pytest.fixture()
def raw(spark):
    return parse_csv_lines(lines_df(spark, CSV))


def test_station_parse_and_clean(spark, stations):
    parsed = {r.station_id: r for r in stations.collect()}
    assert len(parsed) == 6
    assert parsed["FRM00000005"].station_name == ""
    assert parsed["USW00000001"].latitude == 40.7789
    assert parsed["USW00000001"].station_name == "ALPHA PARK"
    assert profile.station_counts(stations).first().asDict() == {"station_count": 6, "country_count": 5}
    clean = {r.station_id: r for r in clean_stations(stations).collect()}
    assert sorted(clean) == ["ASN00000003", "USW00000001", "USW00000002"]
    assert clean["USW00000002"].elevation_m == -999.9
    assert clean["ASN00000003"].country_name == "Australia"
    assert clean["ASN00000003"].continent == "Oceania"


def test_station_rejects(spark, stations):
    lines = station_df(spark, STATION_LINES)
    rejects = {r.line_no: r.reason for r in station_line_rejects(lines).collect()}
    assert rejects == {7: "bad_number", 8: "short"}
    reasons = {r.station_id: r.reason for r in quarantine.station_rejects(stations).collect()}
    assert reasons == {"GME00000004": "bad_coordinates", "FRM00000005": "blank_name",
                       "AEM00000006": "country_out_of_scope"}


def test_station_names_keep_case_and_drop_unicode_space(spark):
    line = "ITQ00000048  40.9849   16.3088   91.8     Çabella 12.3 Ene\t "
    blank = "NZX00000026 -42.6420  172.4242   97.1      \t"
    df = parse_station_lines(station_df(spark, [line, blank]))
    names = [r.station_name for r in df.orderBy("station_id").collect()]
    assert names == ["Çabella 12.3 Ene", ""]
    assert clean_stations(df).count() == 1


def test_csv_parse(spark):
    lines = [
        "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME",
        '"USX00000001",20250101,TMAX,12,,,W,0700',
        "USX00000002,20250101,PRCP,5",
        "",
        "USX00000003,20250102,SNOW,,, ,X,0030",
    ]
    rows = parse_csv_lines(lines_df(spark, lines, "2025.csv")).collect()
    assert len(rows) == 3
    by_id = {r.station_id: r for r in rows}
    assert by_id["USX00000001"].obs_time == "0700"
    assert by_id["USX00000002"].s_flag is None and by_id["USX00000002"].data_value == 5
    assert by_id["USX00000003"].q_flag == " " and by_id["USX00000003"].data_value is None
    assert by_id["USX00000003"].obs_time == "0030"


def test_csv_non_integer_value_fails(spark):
    lines = ["ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME",
             "USX00000001,20250101,TMAX,abc,,,W,"]
    with pytest.raises(Exception):
        parse_csv_lines(lines_df(spark, lines, "2025.csv")).collect()


def test_observation_chain_counts(spark, raw, stations):
    measurements = loading.load_projection(raw)
    clean = clean_measurements(measurements)
    fact = daily_fact(clean, clean_stations(stations))
    assert (raw.count(), measurements.count(), clean.count(), fact.count()) == (14, 13, 9, 7)
    values = sorted(r.measurement_value for r in fact.collect())
    assert values == sorted([5.6, -1.7, 0.3, 25.0, 10.0, 0.0, 31.2])
    units = {r.element: r.unit for r in fact.collect()}
    assert units == {"TMAX": "celsius", "TMIN": "celsius", "PRCP": "mm", "SNOW": "mm", "SNWD": "mm"}


def test_quality_report_and_audit(spark, raw):
    r = profile.quality_report(raw).first()
    assert (r.year, r.total_rows, r.missing_values, r.q_flagged_rows) == (2024, 14, 1, 1)
    assert r.missing_pct == 7.14 and r.q_flagged_pct == 7.14
    top = [(e.element, e["count"]) for e in r.top_elements]
    assert top == [("TMAX", 9), ("PRCP", 1), ("SNOW", 1), ("SNWD", 1), ("TAVG", 1)]
    a = profile.source_flag_audit(raw).first()
    assert (a.total_rows, a.blank_s_flag) == (14, 1)


def test_empty_inputs_give_zero_counts(spark):
    empty = spark.createDataFrame([], schemas.RAW_OBSERVATIONS)
    assert profile.quality_report(empty).count() == 0
    a = profile.source_flag_audit(empty).first()
    assert (a.total_rows, a.blank_s_flag, a.blank_pct) == (0, 0, None)
    s = profile.station_counts(spark.createDataFrame([], schemas.RAW_STATIONS)).first()
    assert (s.station_count, s.country_count) == (0, 0)


def test_country_averages(spark, raw, stations):
    fact = daily_fact(clean_measurements(loading.load_projection(raw)), clean_stations(stations))
    got = {r.country_name: r.avg_tmax_c for r in an.tmax_by_country(fact).collect()}
    assert got == {"Australia": 31.2, "United States": 7.8}
    summary = an.daily_summary(fact)
    from_summary = {r.country_name: r.avg_tmax_c for r in an.tmax_by_country(summary).collect()}
    assert from_summary == got


def test_checks_pass_then_fail_on_repeated_station(spark, raw, stations):
    clean_st = clean_stations(stations)
    clean = clean_measurements(loading.load_projection(raw))
    fact = daily_fact(clean, clean_st)
    results = chk.check_suite({"clean_measurements": clean, "clean_stations": clean_st,
                               "daily_fact": fact})
    rows = results.collect()
    assert len(rows) == 25 and all(r.status == "pass" for r in rows)
    doubled = parse_station_lines(station_df(spark, STATION_LINES + [STATION_LINES[0]]))
    clean_st2 = clean_stations(doubled)
    fact2 = daily_fact(clean, clean_st2)
    assert fact2.count() == 12
    u = chk.unique(clean_st2, "clean_stations", "station_id").first()
    assert (u.failures, u.repeated_values) == (1, ["USW00000001"])
    results2 = chk.check_suite({"clean_measurements": clean, "clean_stations": clean_st2,
                                "daily_fact": fact2})
    with pytest.raises(chk.DataQualityError):
        chk.raise_on_failure(results2)


def test_not_null_and_accepted_values_fail(spark):
    df = spark.createDataFrame([(None,), (None,), ("mm",)], "unit string")
    nn = chk.not_null(df, "m", ["unit"]).first()
    assert nn.failures == 2
    assert chk.unique(df, "m", "unit").first().failures == 0
    assert chk.accepted_values(df, "m", {"unit": ["celsius", "mm"]}).first().failures == 0
    units = spark.createDataFrame([("mm",), ("inch",), ("inch",), (None,)], "unit string")
    av = chk.accepted_values(units, "m", {"unit": ["celsius", "mm"]}).first()
    assert (av.failures, av.unlisted_values) == (1, ["inch"])
    suite = chk.check_suite({"m": units}, [chk.Check("m", "unit", "accepted_values", ("celsius", "mm"))])
    assert suite.first().status == "warn"


def test_incremental_append_by_key_and_by_date(spark):
    target = loading.load_projection(parse_csv_lines(lines_df(spark, [
        "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME",
        "USW00000001,20240101,TMAX,56,,,W,"])))
    incoming_raw = parse_csv_lines(lines_df(spark, [
        "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME",
        "USW00000001,20240101,TMAX,60,,,W,",
        "USW00000001,20240101,TMIN,-17,,,W,",
        "ASN00000003,20240101,TMAX,312,,,a,",
        "USW00000001,20240102,TMAX,70,,,W,",
        "USW00000001,20240102,TMAX,70,,,W,",
        "USW00000001,20231231,TMAX,10,,,W,",
    ]))
    incoming = loading.incoming_for_year(incoming_raw, 2024)
    by_key = loading.new_rows_by_key(incoming, target)
    by_date = loading.new_rows_by_date(incoming, target)
    assert by_key.count() == 4
    assert by_date.count() == 2
    assert by_key.columns == list(schemas.MEASUREMENT_COLUMNS)
    after = target.unionByName(by_key)
    assert loading.new_rows_by_key(incoming, after).count() == 0
    assert loading.new_rows_by_date(incoming, target.unionByName(by_date)).count() == 0
    corrected = loading.corrected_readings(incoming, target).collect()
    assert [(r.loaded_values, r.incoming_values) for r in corrected] == [([56], [60])]


def test_invalid_date_fails_the_load(spark):
    bad = parse_csv_lines(lines_df(spark, [
        "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME",
        "USW00000001,20230229,TMAX,56,,,W,"]))
    with pytest.raises(Exception):
        loading.load_projection(bad).collect()


def test_extremes_tie_break(spark):
    rows = [
        (dt.date(2024, 1, 2), "A", "TMAX", 30.0, "Europe", "Italy"),
        (dt.date(2024, 1, 1), "B", "TMAX", 30.0, "Europe", "Italy"),
        (dt.date(2024, 1, 1), "A", "TMAX", 30.0, "Europe", "Italy"),
        (dt.date(2024, 1, 1), "C", "TMIN", -5.0, "Europe", "Italy"),
        (dt.date(2024, 1, 1), "D", "TMIN", -5.0, "Europe", "Italy"),
    ]
    fact = spark.createDataFrame(
        rows, "measurement_date date, station_id string, element string, measurement_value double, "
              "continent string, country_name string")
    got = {r.element: (r.value_c, r.measurement_date, r.station_id)
           for r in an.country_extremes(fact).collect()}
    assert got == {"TMAX": (30.0, dt.date(2024, 1, 1), "A"), "TMIN": (-5.0, dt.date(2024, 1, 1), "C")}


def test_seasons_flip_south(spark):
    df = spark.createDataFrame([(1, 10.0), (1, -10.0), (7, 10.0), (4, -1.0), (10, 0.0)],
                               "m int, lat double")
    from stationlake.functions import season_of
    got = [r.s for r in df.select(season_of(F.col("m"), F.col("lat")).alias("s")).collect()]
    assert got == ["winter", "summer", "summer", "autumn", "autumn"]


def test_tasks_follow_the_number_of_rows(spark):
    assert [tasks_for(spark.range(n), 100) for n in (0, 99, 250)] == [1, 1, 3]


def test_duplicate_keys_are_grouped_after_one_shuffle_by_key(spark):
    day = dt.date(2024, 1, 1)
    fact = spark.createDataFrame([("US1", day, "TMAX", 1.0), ("US1", day, "TMAX", 1.0), ("US1", day, "TMAX", 2.0),
                                  ("US1", day, "TMIN", 1.0)],
                                 "station_id string, measurement_date date, element string, measurement_value double")
    found = quarantine.fact_duplicate_keys(fact, spark.createDataFrame([("US1",)], "station_id string"))
    assert [tuple(r) for r in found.collect()] == [("US1", day, "TMAX", 3, 2, 1)]
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
