"""The pipeline's jobs: land, backfill, load, refresh and rebuild.

Each job composes the operators with the storage layout of ``Lake``. Jobs
that return appended rows stage those rows first, so the DataFrame they
return is fixed even though the table it was computed from has changed.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from stationlake import domain, schemas
from stationlake.operators import checks as chk
from stationlake.operators import loading, profile
from stationlake.operators.analytics import DashboardFilter, daily_summary, dashboard_tiles, merged_summary
from stationlake.operators.cleaning import clean_measurements, clean_stations, daily_fact
from stationlake.operators.history import next_history
from stationlake.operators.quarantine import rejected_observations
from stationlake.plans.lake import Lake, child_names, path_exists
from stationlake.sources.csv_lines import parse_csv_lines, read_file_lines
from stationlake.sources.station_file import parse_station_lines, station_line_rejects

LANDED, SKIPPED, FAILED, NOT_RUN = "landed", "skipped", "failed", "not_run"
BAD_VALUE = "CAST_INVALID_INPUT"
SUMMARY_ORDER = ("country_code", "element", "measurement_date")


def year_file_pattern(year: int) -> str:
    """File names of one year: ``{year}.csv`` or numbered pieces ``{year}_NN.csv``."""
    return rf"^{year:04d}(_[0-9]+)?\.csv$"


def files_of_year(csv_lines: DataFrame, year: int) -> DataFrame:
    """The lines of one year's incoming files."""
    return csv_lines.where(F.col("file_name").rlike(year_file_pattern(year)))


def has_rows(df: DataFrame) -> bool:
    return bool(df.limit(1).count())


# -- landing -----------------------------------------------------------------------

@dataclass(frozen=True)
class LandResult:
    year: int
    status: str
    rows: int | None
    error: str | None = None


class LandingError(RuntimeError):
    """Raised when a job needs a year whose files could not be landed."""


def require_landed(result: LandResult) -> LandResult:
    """Return the result, or raise ``LandingError`` if the year failed."""
    if result.status == FAILED:
        raise LandingError(f"{result.year} could not be landed: {result.error}")
    return result


def land_observation_year(lake: Lake, csv_lines: DataFrame, year: int,
                          force: bool = False) -> LandResult:
    """Land one year's CSV files as an unfiltered typed raw copy.

    Skips a year already landed unless ``force``. A year that is not skipped fails
    without a file, and on a non-integer value; a landed copy then stays and
    ``error`` says why. Any other error, such as a full
    disk, is raised. With ``force``, files without data lines leave the year
    landed and empty. Writes the year's quality report beside the data.
    """
    if lake.year_landed(year) and not force:
        return LandResult(year, SKIPPED, lake.raw_year(year).count())
    lines = files_of_year(csv_lines, year)
    if not has_rows(lines):
        return LandResult(year, FAILED, None, "no file has arrived")
    return _land_lines(lake, lines, year)


def _land_lines(lake: Lake, lines: DataFrame, year: int) -> LandResult:
    """Parse a year's lines and replace its landed copy, unless a value is bad."""
    parsed = parse_csv_lines(lines)
    try:
        if has_rows(parsed):
            lake.land_raw(parsed, year)
        else:
            lake.land_empty_year(year)
    except PySparkException as e:
        # Spark names the failed cast inside the error of the task that met it.
        if BAD_VALUE not in str(e):
            raise
        return LandResult(year, FAILED, None, "a data_value is not an integer")
    report_path = lake.path("reports", "quality", f"year={year}")
    profile.quality_report(lake.raw_year(year)).write.mode("overwrite").parquet(report_path)
    # The report already counts the landed rows; reading it avoids a rescan.
    rows = lake.spark.read.parquet(report_path).agg(F.sum("total_rows")).first()[0]
    return LandResult(year, LANDED, int(rows or 0))


def land_csv_folder(lake: Lake, folder: str, force: bool = False) -> list[LandResult]:
    """Land every year of a folder of published files, ``{year}.csv`` or ``{year}_NN.csv``, in ascending order.

    Skips landed years unless ``force``. The first year that fails raises
    ``LandingError``; nothing of it is landed, and the years before it stay.
    """
    files: dict[int, list[str]] = {}
    for name in child_names(lake.spark, folder):
        if re.match(r"[0-9]{4}(_[0-9]+)?\.csv$", name):
            files.setdefault(int(name[:4]), []).append(f"{folder.rstrip('/')}/{name}")
    results = []
    for year in sorted(files):
        if lake.year_landed(year) and not force:
            results.append(LandResult(year, SKIPPED, lake.raw_year(year).count()))
            continue
        lines = reduce(DataFrame.unionByName, (read_file_lines(lake.spark, path) for path in files[year]))
        results.append(require_landed(_land_lines(lake, lines, year)))
    return results


def land_stations(lake: Lake, station_lines: DataFrame, force: bool = False) -> DataFrame:
    """Parse and land the station snapshot unless one exists; returns it.

    Malformed lines go to the quarantine; the station counts go to a report.
    """
    if force or not lake.stations_landed():
        parse_station_lines(station_lines).write.mode("overwrite").parquet(lake.stations_path)
        station_line_rejects(station_lines).write.mode("overwrite").parquet(lake.station_rejects_path)
        profile.station_counts(lake.stations()).write.mode("overwrite").parquet(
            lake.path("reports", "station_counts"))
    return lake.stations()


def backfill(lake: Lake, station_lines: DataFrame, csv_lines: DataFrame,
             years: Sequence[int] = domain.DEFAULT_YEARS, force: bool = False) -> DataFrame:
    """Land stations, then each year in ascending order, stopping at the first failure.

    Returns one row per requested year: landed, skipped, failed or not_run,
    with the landed copy's row count. A rerun skips every year already landed.
    """
    land_stations(lake, station_lines, force)
    results: list[tuple[int, str, int | None]] = []
    stopped = False
    for year in sorted(years):
        if stopped:
            results.append((year, NOT_RUN, None))
            continue
        r = land_observation_year(lake, csv_lines, year, force)
        results.append((r.year, r.status, r.rows))
        stopped = r.status == FAILED
    return lake.spark.createDataFrame(results, "year int, status string, rows bigint")


def seed_raw_zone(lake: Lake, landed: DataFrame) -> None:
    """Register already-landed raw observations as the raw zone's years."""
    lake.land_raw(landed)


# -- loading -------------------------------------------------------------------------

def full_load(lake: Lake, raw: DataFrame, codes: Sequence[str] = domain.COUNTRY_CODES) -> DataFrame:
    """Replace the measurements table with every loaded-country row of ``raw``."""
    lake.replace_measurements(loading.load_projection(raw, codes))
    return lake.measurements().select(*schemas.MEASUREMENT_COLUMNS)


def append_new_rows(lake: Lake, raw_incoming: DataFrame, year: int, match: str = "key",
                    codes: Sequence[str] = domain.COUNTRY_CODES) -> DataFrame:
    """Append one year's incoming raw rows that are not loaded yet; insert-only.

    ``match="key"`` skips rows whose (station, date, element) is loaded;
    ``match="date"`` skips rows whose date has any loaded row, the stricter
    day-level rule. Only the year's partition of the target
    is read. Returns the appended rows.
    """
    incoming = loading.incoming_for_year(raw_incoming, year, codes)
    target = loading.within_dates_of(loading.target_year(lake.measurements(), year), incoming)
    if match == "key":
        new = loading.new_rows_by_key(incoming, target)
    elif match == "date":
        new = loading.new_rows_by_date(incoming, target)
    else:
        raise ValueError(f"match must be 'key' or 'date', not {match!r}")
    staged = lake.stage(new, f"append-{year}")
    lake.append_measurements(staged)
    return staged


def refresh_year(lake: Lake, csv_lines: DataFrame, year: int = domain.DEFAULT_REFRESH_YEAR,
                 force: bool = False) -> DataFrame:
    """Land the year's files unless landed, then append its new rows by key.

    The append runs even when landing was skipped, reading the raw zone's
    copy of the year. A failed landing raises an error before anything is
    appended. Returns the appended rows.
    """
    require_landed(land_observation_year(lake, csv_lines, year, force))
    return append_new_rows(lake, lake.raw_year(year), year, "key")


def apply_reissued_year(lake: Lake, raw_incoming: DataFrame, year: int,
                        codes: Sequence[str] = domain.COUNTRY_CODES) -> DataFrame:
    """Replace the loaded readings that a re-issued year sends again, and add its new ones.

    Every (station, date, element) among the incoming rows keeps only its
    incoming rows, so corrected, emptied and withdrawn repeats arrive. Other
    readings stay, and only the year's partition is rewritten. Returns the
    year's rows after the change.
    """
    incoming = loading.incoming_for_year(raw_incoming, year, codes)
    if has_rows(incoming):
        target = loading.target_year(lake.measurements(), year)
        lake.replace_measurement_partitions(lake.stage(loading.replaced_by_key(incoming, target), f"reissue-{year}"))
    return loading.target_year(lake.measurements(), year).select(*schemas.MEASUREMENT_COLUMNS)


# -- models ----------------------------------------------------------------------------

@dataclass(frozen=True)
class Rebuild:
    clean_measurements: DataFrame
    clean_stations: DataFrame
    daily_fact: DataFrame
    daily_summary: DataFrame
    check_results: DataFrame
    passed: bool


def rebuild_models(lake: Lake, station_lines: DataFrame) -> Rebuild:
    """Rebuild the clean views, the fact and summary tables, and record the checks.

    The fact is rewritten in full, partitioned by year and clustered like
    the measurements table; the summary is computed from the stored fact.
    """
    spark = lake.spark
    clean = clean_measurements(lake.measurements().select(*schemas.MEASUREMENT_COLUMNS))
    clean.createOrReplaceTempView("clean_measurements")
    stations = clean_stations(land_stations(lake, station_lines))
    stations.createOrReplaceTempView("clean_stations")
    fact = lake.write_fact(clean, stations)
    fact.createOrReplaceTempView("daily_fact")
    summary = store_summary(lake, fact)
    summary.createOrReplaceTempView("daily_summary")
    results = record_checks(lake, {"clean_measurements": clean, "clean_stations": stations,
                                   "daily_fact": fact})
    passed = not has_rows(chk.failed_errors(results))
    spark.createDataFrame([("rebuild", "passed" if passed else "failed")],
                          "job string, status string").write.mode("append").parquet(lake.path("runs"))
    return Rebuild(clean, stations, fact, summary, results, passed)


def record_checks(lake: Lake, models: dict[str, DataFrame]) -> DataFrame:
    """Run the declared checks and store the results as a table."""
    return lake.write_table(chk.check_suite(models), "check_results")


def quarantine_observations(lake: Lake, raw: DataFrame, station_lines: DataFrame) -> DataFrame:
    """Write every raw row that misses the fact, with its reason, beside the fact."""
    stations = clean_stations(parse_station_lines(station_lines))
    return lake.write_table(rejected_observations(raw, stations), "rejected_observations")


def daily_refresh_and_rebuild(lake: Lake, csv_lines: DataFrame, station_lines: DataFrame,
                              year: int = domain.DEFAULT_REFRESH_YEAR,
                              force: bool = False) -> Rebuild:
    """The scheduled run: refresh one year, rebuild models and summary, run the checks."""
    refresh_year(lake, csv_lines, year, force)
    return rebuild_models(lake, station_lines)


def store_summary(lake: Lake, fact: DataFrame) -> DataFrame:
    """Write the summary of all fact rows as the stored summary."""
    return lake.write_table(daily_summary(fact), "daily_summary", partitioned=True, order=SUMMARY_ORDER)


def append_and_summarize(lake: Lake, raw_incoming: DataFrame, station_lines: DataFrame, year: int) -> DataFrame:
    """Append a year's new rows, and add them to the stored summary without reading older readings.

    The appended rows are cleaned and joined with their stations as in the
    fact, summarized, and merged with the summary's partition of that year. The
    others stay untouched, and so does the whole summary if nothing reaches the
    fact. Should the run break off between both steps, ``store_summary`` brings
    the summary up to date. Returns the appended rows.
    """
    appended = append_new_rows(lake, raw_incoming, year)
    stations = clean_stations(parse_station_lines(station_lines))
    added = lake.stage(daily_summary(daily_fact(clean_measurements(appended), stations)), f"summary-{year}")
    if has_rows(added):
        stored = lake.read_table("daily_summary", schemas.SUMMARY).where(F.col("measurement_year") == year)
        lake.replace_partitions(lake.stage(merged_summary(stored, added), f"merged-{year}"), "daily_summary",
                                SUMMARY_ORDER)
    return appended


def take_station_snapshot(lake: Lake, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """Take a station snapshot of a day into the stored history, and return the history.

    Snapshots come in date order, each station once. One that was taken before
    changes nothing; an older one that was not raises an error.
    """
    schema = StructType([*snapshot.schema, StructField("valid_from", DateType()), StructField("valid_to", DateType())])
    taken = lake.path("tables", "station_snapshots")
    days = set()
    if path_exists(lake.spark, taken):
        days = {r.day for r in lake.spark.read.schema("day date").parquet(taken).collect()}
    if day not in days:
        if days and day < max(days):
            raise ValueError(f"a snapshot of {day} comes after one of {max(days)}")
        history = lake.read_table("station_history", schema) if days else lake.spark.createDataFrame([], schema)
        lake.write_table(lake.stage(next_history(history, snapshot, day), "station-history"), "station_history")
        lake.spark.createDataFrame([(day,)], "day date").write.mode("append").parquet(taken)
    return lake.read_table("station_history", schema)


def station_history(lake: Lake, station_ids: Sequence[str | None]) -> DataFrame:
    """All loaded readings of the given stations, from the copy stored for lookups by station.

    IDs match exactly; an unknown or NULL one has no readings.
    """
    wanted = sorted({s for s in station_ids if s is not None})
    return lake.measurements_by_station().where(F.col("station_id").isin(wanted) if wanted else F.lit(False))


def stored_dashboard(lake: Lake, filters: DashboardFilter | None = None) -> DataFrame:
    """Both dashboard tiles, answered from the deployment's stored summary alone."""
    return dashboard_tiles(lake.read_table("daily_summary", schemas.SUMMARY), filters)


def prepare_lake(lake: Lake, daily_obs: DataFrame) -> Lake:
    """A deployment whose raw zone and measurements table hold ``daily_obs``.

    The two writes are independent, so they run as concurrent Spark jobs and
    share the cluster's task slots.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        seeded = pool.submit(seed_raw_zone, lake, daily_obs)
        loaded = pool.submit(lambda: lake.replace_measurements(loading.load_projection(daily_obs)))
        seeded.result()
        loaded.result()
    return lake


__all__ = [
    "LandResult", "LandingError", "Rebuild", "append_and_summarize", "append_new_rows", "apply_reissued_year",
    "backfill", "daily_refresh_and_rebuild", "files_of_year", "full_load", "land_csv_folder", "land_observation_year", "land_stations", "prepare_lake",
    "quarantine_observations", "rebuild_models", "record_checks", "refresh_year", "require_landed",
    "seed_raw_zone", "station_history", "store_summary", "take_station_snapshot", "year_file_pattern",
]
