"""Jobs that write: landing, backfill, full and incremental loads, rebuilds.

Every test uses a fresh deployment folder under the session's shared root.
"""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from stationlake import schemas
from stationlake.operators import loading
from stationlake.operators.cleaning import clean_measurements
from stationlake.plans import jobs
from stationlake.plans.lake import Lake, child_names
from stationlake.sources import InputTables, parse_csv_lines


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return InputTables(spark, f"{data_dir}/sf0.001")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_full_load_layout_and_order(spark, inputs):
    lake = Lake.fresh(spark, "test-full")
    out = jobs.full_load(lake, inputs.daily_obs())
    assert out.columns == list(schemas.MEASUREMENT_COLUMNS)
    assert out.count() == loading.load_projection(inputs.daily_obs()).count()
    years = [n for n in child_names(spark, lake.measurements_path) if n.startswith("measurement_year=")]
    assert years == [f"measurement_year={y}" for y in range(2020, 2025)]
    # Files are sorted by country, element, date and station.
    path = f"{lake.measurements_path}/measurement_year=2022"
    files = [n for n in child_names(spark, path) if n.endswith(".parquet")]
    one = spark.read.parquet(f"{path}/{files[0]}")
    keys = [tuple(r) for r in one.select("country_code", "element", "measurement_date", "station_id").collect()]
    assert keys == sorted(keys)


def test_year_filter_prunes_partitions(spark, inputs):
    lake = Lake.fresh(spark, "test-prune")
    jobs.full_load(lake, inputs.daily_obs())
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        loading.target_year(lake.measurements(), 2024).explain("formatted")
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(measurement_year" in plan
    assert "= 2024)]" in plan


def test_append_is_insert_only_and_idempotent(spark, inputs):
    lake = Lake.fresh(spark, "test-append")
    jobs.full_load(lake, inputs.daily_obs())
    before = lake.measurements().count()
    csv_rows = parse_csv_lines(inputs.obs_csv_lines())
    added = jobs.append_new_rows(lake, csv_rows, 2024, "key")
    n_added = added.count()
    assert n_added > 0
    assert lake.measurements().count() == before + n_added
    again = jobs.append_new_rows(lake, csv_rows, 2024, "key")
    assert again.count() == 0
    assert lake.measurements().count() == before + n_added
    by_date = jobs.append_new_rows(lake, csv_rows, 2024, "date")
    assert by_date.count() == 0


def test_yearly_appends_equal_full_load(spark, inputs):
    raw = inputs.daily_obs()
    full = Lake.fresh(spark, "test-full-once")
    jobs.full_load(full, raw)
    yearly = Lake.fresh(spark, "test-yearly")
    for year in range(2020, 2025):
        jobs.append_new_rows(yearly, raw, year, "key")
    assert _sorted(full.measurements()) == _sorted(yearly.measurements())


def test_land_skip_force_and_failure(spark, inputs):
    lake = Lake.fresh(spark, "test-land")
    lines = inputs.obs_csv_lines()
    first = jobs.land_observation_year(lake, lines, 2025)
    assert first.status == jobs.LANDED
    assert first.rows == parse_csv_lines(jobs.files_of_year(lines, 2025)).count()
    again = jobs.land_observation_year(lake, lines, 2025)
    assert (again.status, again.rows) == (jobs.SKIPPED, first.rows)
    forced = jobs.land_observation_year(lake, lines, 2025, force=True)
    assert (forced.status, forced.rows) == (jobs.LANDED, first.rows)
    assert jobs.land_observation_year(lake, lines, 2019).status == jobs.FAILED
    report = spark.read.parquet(lake.path("reports", "quality", "year=2025")).first()
    assert report.total_rows == first.rows


def test_land_keeps_old_copy_on_bad_value(spark, inputs):
    lake = Lake.fresh(spark, "test-land-bad")
    lines = inputs.obs_csv_lines()
    jobs.land_observation_year(lake, lines, 2025)
    n = lake.raw_year(2025).count()
    # A made-up line with a non-integer value.
    bad = lines.unionByName(spark.createDataFrame(
        [(10**9, "2025_02.csv", 2, "USX00000001,20250301,TMAX,12.5,,,W,")], schemas.CSV_LINES))
    assert jobs.land_observation_year(lake, bad, 2025, force=True).status == jobs.FAILED
    assert lake.raw_year(2025).count() == n


def test_backfill_resumes_after_failure(spark, inputs):
    lake = Lake.fresh(spark, "test-backfill")
    lines = inputs.obs_csv_lines()
    first = {r.year: (r.status, r.rows) for r in jobs.backfill(
        lake, inputs.station_lines(), lines, years=[2023, 2024, 2025]).collect()}
    assert first[2023] == (jobs.FAILED, None)
    assert first[2024] == (jobs.NOT_RUN, None) and first[2025] == (jobs.NOT_RUN, None)
    assert lake.stations_landed()
    jobs.seed_raw_zone(lake, inputs.daily_obs().where(F.col("date").startswith("2023")))
    second = {r.year: r.status for r in jobs.backfill(
        lake, inputs.station_lines(), lines, years=[2023, 2024, 2025]).collect()}
    assert second == {2023: jobs.SKIPPED, 2024: jobs.LANDED, 2025: jobs.LANDED}
    third = {r.year: r.status for r in jobs.backfill(
        lake, inputs.station_lines(), lines, years=[2023, 2024, 2025]).collect()}
    assert third == {2023: jobs.SKIPPED, 2024: jobs.SKIPPED, 2025: jobs.SKIPPED}


def test_refresh_and_rebuild_rerun_changes_nothing(spark, inputs):
    lake = jobs.prepare_lake(Lake.fresh(spark, "test-rebuild"), inputs.daily_obs())
    first = jobs.daily_refresh_and_rebuild(lake, inputs.obs_csv_lines(), inputs.station_lines())
    rows1 = _sorted(first.daily_summary)
    assert first.check_results.count() == 25
    second = jobs.daily_refresh_and_rebuild(lake, inputs.obs_csv_lines(), inputs.station_lines())
    assert _sorted(second.daily_summary) == rows1
    assert jobs.refresh_year(lake, inputs.obs_csv_lines(), 2025).count() == 0


def test_day_layout_holds_the_same_rows_and_prunes_days(spark, inputs):
    by_year = Lake.fresh(spark, "test-year-layout")
    by_day = Lake.fresh(spark, "test-day-layout", layout="day")
    jobs.full_load(by_year, inputs.daily_obs())
    jobs.full_load(by_day, inputs.daily_obs())
    assert _sorted(by_year.measurements()) == _sorted(by_day.measurements())
    days = [n for n in child_names(spark, by_day.measurements_path) if n.startswith("measurement_date=")]
    assert "measurement_date=2024-02-29" in days
    added = jobs.append_new_rows(by_day, parse_csv_lines(inputs.obs_csv_lines()), 2024, "key")
    again = jobs.append_new_rows(by_day, parse_csv_lines(inputs.obs_csv_lines()), 2024, "key")
    assert added.count() > 0 and again.count() == 0
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        loading.target_year(by_day.measurements(), 2024).explain("formatted")
    assert "PartitionFilters: [isnotnull(measurement_date" in out.getvalue()


def test_fact_is_dealt_before_stations_are_joined(spark, monkeypatch):
    seen = []
    monkeypatch.setattr("stationlake.plans.lake.dealt", lambda df, *keys: seen.append(df.columns) or df)
    clean = clean_measurements(loading.load_projection(spark.createDataFrame(
        [("US1", "20240101", "TMAX", 10, None, None, "W", None)] * 2, schemas.RAW_OBSERVATIONS)))
    stations = spark.createDataFrame([("US1", "US", "United States", "North America", 1.0, 2.0, 3.0, "A")],
                                     "station_id string, country_code string, country_name string, continent string, "
                                     "latitude double, longitude double, elevation_m double, station_name string")
    fact = Lake.fresh(spark, "test-fact").write_fact(clean, stations)
    assert [(r.station_name, r.measurement_value) for r in fact.collect()] == [("A", 1.0)] * 2
    assert len(seen) == 1 and "station_name" not in seen[0]


def test_raw_zone_is_dealt_by_year_and_element(spark, monkeypatch):
    hints, frame = [], type(spark.range(1))
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda df, *given: hints.append(given) or hint(df, *given))
    lake = Lake.fresh(spark, "test-raw-elements")
    lake.land_raw(spark.createDataFrame([("US1", f"202{k}0101", e, 1, None, None, "W", None) for k in range(2)
                                         for e in ("TMAX", "TMIN")], schemas.RAW_OBSERVATIONS))
    assert lake.raw_year(2020).count() == lake.raw_year(2021).count() == 2
    assert hints == [("rebalance", "year", "element")]
