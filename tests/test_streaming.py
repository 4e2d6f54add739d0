"""The landing stream and the streaming refresh, on files written by the tests.

The CSV lines are made up for the tests. Files arrive in two waves and the
query is restarted from its checkpoint between them.
"""

from pyspark.sql import functions as F

from stationlake import schemas
from stationlake.plans import jobs
from stationlake.plans.lake import Lake, child_names
from stationlake.sources import parse_csv_lines
from stationlake.streaming import landing, refresh

HEADER = "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME"
FILES = {
    "2025.csv": [HEADER, "USX00000001,20250101,TMAX,10,,,W,", "USX00000001,20250101,TMAX,10,,,W,",
                 "", '"USX00000002",20250102,TMIN,-5,,,W,0700'],
    "2025_02.csv": [HEADER, "USX00000001,20250103,PRCP,3", "AEX00000003,20250103,TMAX,300,,,S,"],
    "2025_03.csv": [HEADER, "USX00000001,20250101,TMAX,11,,,W,", "USX00000004,20250104,SNOW,0,,,W,"],
}


def _lines(spark, names):
    rows, i = [], 0
    for name in names:
        for n, line in enumerate(FILES[name], start=1):
            i += 1
            rows.append((i, name, n, line))
    return spark.createDataFrame(rows, schemas.CSV_LINES)


def _arrive(spark, source, names):
    """Write each named file's lines as its own folder ``file_name=...``."""
    for name in names:
        _lines(spark, [name]).coalesce(1).write.mode("append").partitionBy("file_name").parquet(source)


def _key(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_landing_stream_lands_each_file_once_across_restart(spark):
    lake = Lake.fresh(spark, "test-landing-stream")
    source, sink, ckpt = lake.path("in"), lake.path("out"), lake.path("ckpt")
    for wave in (["2025.csv"], ["2025_02.csv", "2025_03.csv"]):
        _arrive(spark, source, wave)
        q = landing.start_landing(
            landing.landed_rows(landing.line_stream(spark, source, max_files_per_trigger=1)),
            sink, ckpt)
        q.awaitTermination()
    # A run with nothing new lands nothing.
    landing.start_landing(landing.landed_rows(landing.line_stream(spark, source)), sink, ckpt) \
        .awaitTermination()
    got = landing.read_landed(spark, sink)
    expected = parse_csv_lines(_lines(spark, list(FILES)), keep=("file_name",))
    assert got.count() == 7
    assert _key(got.collect()) == _key(expected.collect())


def test_streaming_refresh_appends_new_keys_once(spark):
    lake = Lake.fresh(spark, "test-refresh-stream")
    jobs.full_load(lake, spark.createDataFrame(
        [("USX00000001", "20250101", "TMAX", 10, None, None, "W", None)], schemas.RAW_OBSERVATIONS))
    source, ckpt = lake.path("in"), lake.path("ckpt")
    for wave in (["2025.csv"], ["2025_02.csv", "2025_03.csv"]):
        _arrive(spark, source, wave)
        refresh.start_refresh(lake, landing.line_stream(spark, source, max_files_per_trigger=1),
                              2025, ckpt).awaitTermination()
    appended = refresh.appended_rows(lake)
    keys = sorted((r.station_id, str(r.measurement_date), r.element) for r in appended.collect())
    assert keys == [("USX00000001", "2025-01-03", "PRCP"), ("USX00000002", "2025-01-02", "TMIN"),
                    ("USX00000004", "2025-01-04", "SNOW")]
    table = lake.measurements().where(F.col("measurement_year") == 2025)
    assert table.count() == 4
    # Replaying a committed batch changes nothing.
    rows = parse_csv_lines(_lines(spark, ["2025_03.csv"]), keep=("file_name",))
    refresh.refresh_batch(lake, rows, 0, 2025)
    assert lake.measurements().where(F.col("measurement_year") == 2025).count() == 4


REPEATS = [("2025.csv", "USX00000001,20250101,TMAX,10,,,W,"), ("2025.csv", "USX00000001,20250101,TMAX,10,,,W,"),
           ("2025.csv", "USX00000001,20250101,TMAX,12,,,W,"), ("2025.csv", "USX00000002,20250102,TMIN,-5,,,W,"),
           ("2025.csv", "USX00000009,20250101,TMAX,7,,,W,")]


def _refresh_lake(spark, name):
    lake = Lake.fresh(spark, name)
    jobs.full_load(lake, spark.createDataFrame(
        [("USX00000009", "20250101", "TMAX", 6, None, None, "W", None)], schemas.RAW_OBSERVATIONS))
    return lake


def _batch(spark, rows):
    lines = spark.createDataFrame([(i, f, i + 2, line) for i, (f, line) in enumerate(rows)], schemas.CSV_LINES)
    return parse_csv_lines(lines, keep=("file_name",))


def _values(lake):
    return sorted((r.station_id, r.data_value) for r in lake.measurements().collect())


LOADED = [("USX00000001", 10), ("USX00000001", 10), ("USX00000001", 12), ("USX00000002", -5), ("USX00000009", 6)]


def test_refresh_takes_the_same_rows_however_a_file_is_split(spark):
    for size in (5, 3, 1):
        lake = _refresh_lake(spark, f"test-split-{size}")
        for batch_id, at in enumerate(range(0, len(REPEATS), size)):
            refresh.refresh_batch(lake, _batch(spark, REPEATS[at:at + size]), batch_id, 2025)
        assert _values(lake) == LOADED
        assert refresh.appended_rows(lake).count() == 4


def test_replay_of_a_half_appended_batch_completes_it(spark):
    lake = _refresh_lake(spark, "test-replay")
    refresh.refresh_batch(lake, _batch(spark, REPEATS[:1]), 0, 2025)
    # The second batch was recorded, and one of its two repeats of a key reached the table.
    new = refresh._new_rows(lake, _batch(spark, REPEATS[1:]), 1, 2025)
    refresh._write_record(lake, new, 1)
    lake.append_measurements(_refreshed(spark, lake).where("data_value = 12"))
    refresh.refresh_batch(lake, _batch(spark, REPEATS[1:]), 1, 2025)
    assert _values(lake) == LOADED


def _refreshed(spark, lake):
    return spark.read.schema(schemas.MEASUREMENTS).parquet(refresh._record_path(lake, 1)).drop("file_key")


def test_a_batch_reads_only_the_records_of_its_files(spark):
    lake = _refresh_lake(spark, "test-records")
    for batch_id, name in enumerate(["a.csv", "b.csv", "c.csv"]):
        line = f"USX0000000{batch_id + 1},20250101,TMAX,10,,,W,"
        refresh.refresh_batch(lake, _batch(spark, [(name, line)]), batch_id, 2025)
    key = spark.createDataFrame([("b.csv",)], "file_name string").select(refresh._file_key()).first()[0]
    recorded = refresh._recorded_before(lake, 3, [key])
    assert [r.station_id for r in recorded.collect()] == ["USX00000002"]
    assert len({r.path for r in recorded.select(F.input_file_name().alias("path")).collect()}) == 1
    scan = recorded._jdf.queryExecution().executedPlan().toString()
    assert "file_key" in scan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_raw_csv_file_stream_lands_files_once(spark):
    import os

    lake = Lake.fresh(spark, "test-csv-file-stream")
    source = lake.path("csv").removeprefix("file:")
    os.makedirs(source, exist_ok=True)
    sink, ckpt = lake.path("out"), lake.path("ckpt")
    for wave in (["2025.csv"], ["2025_02.csv", "2025_03.csv"]):
        for name in wave:
            with open(f"{source}/{name}", "w") as f:
                f.write("\n".join(line for line in FILES[name] if line) + "\n")
        landing.start_landing(landing.csv_file_stream(spark, source, max_files_per_trigger=1),
                              sink, ckpt).awaitTermination()
    got = landing.read_landed(spark, sink)
    expected = parse_csv_lines(_lines(spark, list(FILES)), keep=("file_name",))
    assert _key(got.collect()) == _key(expected.collect())


def test_a_batch_of_another_year_leaves_no_record(spark):
    lake = _refresh_lake(spark, "test-other-year")
    refresh.refresh_batch(lake, _batch(spark, [("2024.csv", "USX00000001,20240101,TMAX,10,,,W,")]), 0, 2025)
    assert child_names(spark, lake.path("stream_batches")) == []
    assert refresh.appended_rows(lake).count() == 0
    refresh.refresh_batch(lake, _batch(spark, REPEATS), 1, 2025)
    assert _values(lake) == LOADED
