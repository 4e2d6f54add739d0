"""Re-issued years, folders of files, appended summaries, station snapshots and lookups by station.

All readings and files here are made up for the tests.
"""

import datetime as dt
import os

import pytest

from stationlake import schemas
from stationlake.operators.analytics import daily_summary
from stationlake.operators.cleaning import clean_measurements, clean_stations, daily_fact
from stationlake.plans import jobs
from stationlake.plans.lake import Lake, child_names
from stationlake.sources import parse_station_lines
from stationlake.streaming import landing, quality
from tests.test_lake_jobs import _sorted

HEADER = "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME"
STATION = f"{'US1':<11} {'10.0':>8} {'20.0':>9} {'5.0':>6} {'':3}{'NAME':<30}"


def raw(spark, *rows):
    return spark.createDataFrame([(s, d, e, v, None, None, "S", None) for s, d, e, v in rows], schemas.RAW_OBSERVATIONS)


def files_of(spark, folder):
    return {f"{part}/{name}" for part in child_names(spark, folder) if "=" in part for name in child_names(spark, f"{folder}/{part}")}


def test_reissued_readings_replace_all_rows_of_their_key(spark):
    lake = Lake.fresh(spark, "test-reissue")
    jobs.full_load(lake, raw(spark, ("US1", "20230101", "TMAX", 1), ("US1", "20240101", "TMAX", 2), ("US1", "20240101", "TMAX", 3),
                             ("US1", "20240102", "TMAX", 4), ("US1", "20240102", "TMAX", 4), ("US1", "20240103", None, 5)))
    before = {f for f in files_of(spark, lake.measurements_path) if "2023" in f}
    sent = raw(spark, ("US1", "20240101", "TMAX", None), ("US1", "20240103", None, 6), ("US1", "20240103", None, 6),
               ("CA9", "20240601", "PRCP", 7), ("US1", "20250101", "TMAX", 8), ("XX1", "20240101", "TMAX", 9))
    want = [("US1", dt.date(2024, 1, 1), None), ("US1", dt.date(2024, 1, 2), 4), ("US1", dt.date(2024, 1, 2), 4),
            ("US1", dt.date(2024, 1, 3), 6), ("US1", dt.date(2024, 1, 3), 6), ("CA9", dt.date(2024, 6, 1), 7)]
    for _ in range(2):
        got = jobs.apply_reissued_year(lake, sent, 2024)
        assert _sorted(got.select("station_id", "measurement_date", "data_value")) == sorted(want, key=repr)
    assert {f for f in files_of(spark, lake.measurements_path) if "2023" in f} == before
    assert lake.measurements().count() == len(want) + 1


def write_files(folder, files):
    os.makedirs(folder)
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))


def test_folder_lands_years_in_order_until_one_fails(spark, tmp_path):
    lake, folder = Lake.fresh(spark, "test-folder"), f"{tmp_path}/published"
    write_files(folder, {
        "2021_01.csv": [HEADER, "US1,20210101,TMAX,1,,,S,0700", "", "US1,20210101,TMAX,1,,,S,0700"],
        # The first line goes even if it is empty or holds data.
        "2021_02.csv": ["", "US2,20210102,TMIN,-2"], "2021_03.csv": ["US3,20210103,TMIN,3", "US4,20210103,TMIN,4"],
        "2020.csv": [HEADER], "2022.csv": [HEADER, "US1,20220101,TMAX,5", "US1,20220102,TMAX,hot"],
        "2023.csv": [HEADER, "US1,20230101,TMAX,6"], "notes.csv": ["x"], "2019.csv.part": ["x"]})
    with pytest.raises(jobs.LandingError, match="2022"):
        jobs.land_csv_folder(lake, folder)
    assert lake.landed_years() == [2020, 2021]
    rows = _sorted(lake.raw_zone().select("year", "station_id", "data_value", "obs_time"))
    assert rows == [(2021, "US1", 1, "0700"), (2021, "US1", 1, "0700"), (2021, "US2", -2, None), (2021, "US4", 4, None)]
    write_files(f"{folder}2", {"2021.csv": [HEADER, "US1,20210101,TMAX,9"], "2023.csv": [HEADER, "US1,20230101,TMAX,6"]})
    assert [r.status for r in jobs.land_csv_folder(lake, f"{folder}2")] == ["skipped", "landed"]
    assert [(r.year, r.status, r.rows) for r in jobs.land_csv_folder(lake, f"{folder}2", force=True)] == [
        (2021, "landed", 1), (2023, "landed", 1)]


def test_large_file_loses_only_its_first_line(spark, tmp_path):
    folder = f"{tmp_path}/large"
    write_files(folder, {"2021.csv": [HEADER] + [f"US{i},20210101,TMAX,{i},,,S," for i in range(3000)]})
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lake = Lake.fresh(spark, "test-large")
        assert [r.rows for r in jobs.land_csv_folder(lake, folder)] == [3000]
        assert lake.raw_year(2021).agg({"data_value": "sum"}).first()[0] == sum(range(3000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_forced_backfill_fails_without_a_file_and_keeps_the_copy(spark):
    lake = Lake.fresh(spark, "test-force")
    jobs.seed_raw_zone(lake, raw(spark, ("US1", "20200101", "TMAX", 1), ("US1", "20210101", "TMAX", 1)))
    lines = spark.createDataFrame([(1, "2021.csv", 1, HEADER)], schemas.CSV_LINES)
    stations = spark.createDataFrame([(1, STATION)], schemas.STATION_LINES)
    got = jobs.backfill(lake, stations, lines, [2021, 2020], force=True)
    assert _sorted(got) == [(2020, "failed", None), (2021, "not_run", None)]
    assert lake.raw_zone().count() == 2


def test_summary_takes_in_appended_rows_only(spark):
    lake = Lake.fresh(spark, "test-summary")
    stations = spark.createDataFrame([(1, STATION)], schemas.STATION_LINES)
    clean = clean_stations(parse_station_lines(stations))

    def fact():
        return daily_fact(clean_measurements(lake.measurements().select(*schemas.MEASUREMENT_COLUMNS)), clean)

    jobs.full_load(lake, raw(spark, ("US1", "20230101", "TMAX", 10), ("US1", "20240101", "TMAX", 20)))
    jobs.store_summary(lake, fact())
    sent = raw(spark, ("US1", "20240101", "TMIN", -5), ("US1", "20240101", "TMAX", 99), ("US1", "20240102", "TMAX", 30),
               ("US1", "20240102", "TMAX", 40), ("US7", "20240102", "TMAX", 1))
    before = files_of(spark, lake.table_path("daily_summary"))
    assert jobs.append_and_summarize(lake, sent, stations, 2024).count() == 4
    after = files_of(spark, lake.table_path("daily_summary"))
    assert before & after == {f for f in before if "2023" in f}
    got = lake.read_table("daily_summary", schemas.SUMMARY)
    assert _sorted(got) == _sorted(daily_summary(fact()).select(*got.columns))
    assert jobs.append_and_summarize(lake, sent, stations, 2024).count() == 0
    assert files_of(spark, lake.table_path("daily_summary")) == after


def test_station_versions_follow_snapshots(spark):
    lake = Lake.fresh(spark, "test-snapshots")
    days = [dt.date(2020, 1, 1), dt.date(2021, 1, 1), dt.date(2022, 1, 1), dt.date(2023, 1, 1)]
    schema = "station_id string, latitude double"
    for day, rows in zip(days, [[("a", 1.0), ("b", None)], [("a", 2.0), ("b", None)], [("a", 2.0)], [("a", 2.0), ("b", None)]]):
        for _ in range(2):
            history = jobs.take_station_snapshot(lake, spark.createDataFrame(rows, schema), day)
    want = [("a", 1.0, days[0], dt.date(2020, 12, 31)), ("a", 2.0, days[1], None),
            ("b", None, days[0], dt.date(2021, 12, 31)), ("b", None, days[3], None)]
    assert _sorted(history) == sorted(want, key=repr)
    jobs.take_station_snapshot(lake, spark.createDataFrame([], schema), days[1])
    assert _sorted(lake.read_table("station_history", history.schema)) == sorted(want, key=repr)
    with pytest.raises(ValueError, match="comes after"):
        jobs.take_station_snapshot(lake, spark.createDataFrame([], schema), dt.date(2021, 6, 1))


def test_station_lookup_matches_exactly(spark):
    lake = Lake.fresh(spark, "test-history")
    jobs.full_load(lake, raw(spark, ("US1", "20200101", "TMAX", 1), ("US1", "20200101", "TMAX", 1), ("US2", "20210101", None, None),
                             ("us1", "20200101", "TMAX", 1), ("US1 ", "20200101", "TMAX", 3)))
    lake.write_measurements_by_station()
    found = jobs.station_history(lake, ["US1", "US1", None, "US9"])
    assert [r.data_value for r in found.collect()] == [1, 1]
    assert jobs.station_history(lake, ["US1", "US2"]).count() == 3
    assert jobs.station_history(lake, []).count() == jobs.station_history(lake, [None]).count() == 0
    assert "PushedFilters: [In(station_id" in found._jdf.queryExecution().toString() or "EqualTo(station_id" in (
        found._jdf.queryExecution().toString())


def test_running_report_counts_each_line_once_over_restarts(spark):
    lake = Lake.fresh(spark, "test-running")
    source, report, checkpoint = lake.path("in"), lake.path("report"), lake.path("checkpoint")
    for k in range(3):
        lines = [(k * 10 + i, f"2024_{k}.csv", i, line) for i, line in enumerate(
            [HEADER, "US1,20240101,TMAX,,,X", "US1,20250101,TMIN,3", ""], 1)]
        spark.createDataFrame(lines, schemas.CSV_LINES).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):
            quality.start_quality_report(landing.line_stream(spark, source, 1), report, checkpoint).awaitTermination()
        got = {r.year: (r.total_rows, r.missing_values, r.q_flagged_rows) for r in quality.read_quality_report(spark, report).collect()}
        assert got == {2024: (k + 1, k + 1, k + 1), 2025: (k + 1, 0, 0)}
    # Counts are a small table, not a state with a part for every shuffle partition.
    assert child_names(spark, f"{checkpoint}/counts") == ["batch_id=0", "batch_id=1", "batch_id=2"]
    assert "state" not in child_names(spark, checkpoint)


def test_station_copy_has_a_file_per_so_many_rows(spark, monkeypatch):
    monkeypatch.setattr("stationlake.plans.lake.tasks_for", lambda rows: rows.count() // 10 + 1)
    lake = Lake.fresh(spark, "test-history-files")
    jobs.full_load(lake, raw(spark, *((f"US{i}", "20200101", "TMAX", i) for i in range(35))))
    lake.write_measurements_by_station()
    files = [n for n in child_names(spark, lake.table_path("measurements_by_station")) if n.endswith(".parquet")]
    assert len(files) == 4
    assert [r.data_value for r in jobs.station_history(lake, ["US7"]).collect()] == [7]
