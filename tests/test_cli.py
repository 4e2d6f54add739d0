"""The command line runs a named query and writes its result."""

from stationlake.cli import main
from stationlake.plans import jobs
from stationlake.plans.lake import Lake


def test_query_command_writes_parquet(spark, data_dir):
    out = Lake.fresh(spark, "test-cli").path("out")
    assert main(["query", "tmax_by_continent", "--root", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["continent", "n_obs", "avg_tmax_c"]
    assert main(["query", "no_such_query", "--root", f"{data_dir}/sf0.001", "--out", out]) == 1


def test_refresh_command_without_rebuild(spark, data_dir):
    lake = Lake.fresh(spark, "test-cli-refresh")
    assert main(["refresh", "--root", f"{data_dir}/sf0.001", "--lake", lake.root, "--no-rebuild"]) == 0
    assert lake.year_landed(2025)


def test_dashboard_command_answers_from_the_stored_summary(spark, data_dir):
    lake = Lake.fresh(spark, "test-cli-dashboard")
    root = f"{data_dir}/sf0.001"
    assert main(["refresh", "--root", root, "--lake", lake.root]) in (0, 2)
    out = lake.path("out")
    assert main(["dashboard", "--lake", lake.root, "--out", out, "--start-date", "2025-02-01"]) == 0
    tiles = spark.read.parquet(out)
    assert {r.measurement_year for r in tiles.where("tile = 'continent_year'").collect()} == {2025}
    assert tiles.where("tile = 'country'").count() > 0
    files = jobs.stored_dashboard(lake).inputFiles()
    assert files and all("/tables/daily_summary/" in f for f in files)


def test_land_command_lands_a_folder(spark, tmp_path):
    lake = Lake.fresh(spark, "test-cli-land")
    # A made-up file with one reading.
    (tmp_path / "2021.csv").write_text("ID,DATE,ELEMENT,DATA_VALUE\nUS1,20210101,TMAX,5\n")
    assert main(["land", "--folder", str(tmp_path), "--lake", lake.root]) == 0
    assert [r.data_value for r in lake.raw_year(2021).collect()] == [5]
