"""Landings that fail, and files that hold only a header."""

import pytest

from stationlake import cli
from stationlake.plans import jobs
from stationlake.plans.lake import Lake

HEADER = "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME"
SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"


def lines(spark, *data):
    return spark.createDataFrame([(i, "2025.csv", i + 1, x) for i, x in enumerate((HEADER, *data))], SCHEMA)


def test_a_bad_value_fails_the_year_and_stops_the_refresh(spark):
    lake = Lake.fresh(spark, "landing-errors")
    bad = lines(spark, "USX01000417,20250101,TMAX,12x,,,S,")
    result = jobs.land_observation_year(lake, bad, 2025)
    assert (result.status, result.rows) == (jobs.FAILED, None) and "integer" in result.error
    with pytest.raises(jobs.LandingError, match="2025"):
        jobs.refresh_year(lake, bad, 2025)


def test_force_with_only_a_header_empties_the_year(spark):
    lake = Lake.fresh(spark, "landing-errors")
    jobs.land_observation_year(lake, lines(spark, "USX01000417,20250101,TMAX,120,,,S,"), 2025)
    result = jobs.land_observation_year(lake, lines(spark), 2025, force=True)
    assert (result.status, result.rows, lake.raw_year(2025).count()) == (jobs.LANDED, 0, 0)


def test_a_failed_backfill_exits_with_an_error(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    lines(spark, "USX01000417,20250101,TMAX,12x,,,S,").write.parquet(f"{root}/obs_csv_lines.parquet")
    spark.createDataFrame([(1, "")], "line_no bigint, line string").write.parquet(f"{root}/station_lines.parquet")
    monkeypatch.setattr("stationlake.session.build_session", lambda: spark)
    args = ["backfill", "--root", root, "--lake", f"{root}/lake", "--years", "2025"]
    assert cli.main(args) == 1
