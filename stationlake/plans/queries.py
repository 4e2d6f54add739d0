"""The named queries, each a function of (spark, root).

``root`` is a folder holding the three input tables (see
``stationlake.sources.tables``). Queries that only read return a lazy
DataFrame. Queries whose job writes (landing, loads, rebuilt tables) run the
job in a fresh deployment folder under the shared root and return the
stored result read back.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake import domain, schemas
from stationlake.operators import analytics as an
from stationlake.operators import checks as chk
from stationlake.operators import anomalies, climate, inventory, loading, profile, quarantine
from stationlake.operators.cleaning import clean_measurements as _clean
from stationlake.operators.cleaning import clean_stations as _clean_stations
from stationlake.operators.cleaning import daily_fact as _fact
from stationlake.plans import jobs
from stationlake.plans.lake import Lake, parquet_bytes
from stationlake.sources import InputTables, parse_csv_lines, parse_station_lines

# Dashboard filter used by the filtered_summary report. These queries compute
# the summary from the input tables, so there are no year partitions to prune.
EUROPE_2022_TEMPERATURES = an.DashboardFilter(
    continents=["Europe"], start_date=dt.date(2022, 1, 1), end_date=dt.date(2022, 12, 31),
    elements=["TMAX", "TMIN"], prune_years=False,
)
# The backfill period of the headline ranking.
BACKFILL_PERIOD = an.DashboardFilter(start_date=dt.date(2020, 1, 1), end_date=dt.date(2024, 12, 31),
                                     prune_years=False)
INCREMENTAL_YEAR = 2024


class Models:
    """The pipeline's relations over one input root, built lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.inputs = InputTables(spark, root)

    @cached_property
    def raw(self) -> DataFrame:
        return self.inputs.daily_obs()

    @cached_property
    def measurements(self) -> DataFrame:
        return loading.load_projection(self.raw)

    @cached_property
    def clean(self) -> DataFrame:
        return _clean(self.measurements)

    @cached_property
    def stations(self) -> DataFrame:
        return parse_station_lines(self.inputs.station_lines())

    @cached_property
    def clean_stations(self) -> DataFrame:
        return _clean_stations(self.stations)

    @cached_property
    def fact(self) -> DataFrame:
        return _fact(self.clean, self.clean_stations)

    @cached_property
    def summary(self) -> DataFrame:
        return an.daily_summary(self.fact)

    @cached_property
    def csv_rows(self) -> DataFrame:
        return parse_csv_lines(self.inputs.obs_csv_lines())

    def models(self) -> dict[str, DataFrame]:
        return {"clean_measurements": self.clean, "clean_stations": self.clean_stations,
                "daily_fact": self.fact}

    def prepared_lake(self, name: str) -> Lake:
        """A fresh deployment whose raw zone and measurements hold daily_obs."""
        return jobs.prepare_lake(Lake.fresh(self.spark, name), self.raw)


# -- models and loads --------------------------------------------------------------

def full_load_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Replace the measurements table with the loaded countries' rows, read back."""
    m = Models(spark, root)
    return jobs.full_load(Lake.fresh(spark, "full-load"), m.raw)


def clean_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, converted readings, exposed as the view ``clean_measurements``."""
    df = Models(spark, root).clean
    df.createOrReplaceTempView("clean_measurements")
    return df


def clean_stations(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, labelled stations, exposed as the view ``clean_stations``."""
    df = Models(spark, root).clean_stations
    df.createOrReplaceTempView("clean_stations")
    return df


def daily_fact(spark: SparkSession, root: str) -> DataFrame:
    """The daily fact, rewritten in full as a year-partitioned table."""
    m = Models(spark, root)
    return Lake.fresh(spark, "fact").write_fact(m.clean, m.clean_stations)


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard summary, written as a year-partitioned table."""
    m = Models(spark, root)
    return Lake.fresh(spark, "summary").write_table(
        m.summary, "daily_summary", partitioned=True,
        order=("country_code", "element", "measurement_date"))


def filtered_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows for European TMAX and TMIN readings of 2022."""
    m = Models(spark, root)
    readings = _clean(loading.incoming_for_year(m.raw, 2022))
    return an.filtered_summary(an.daily_summary(_fact(readings, m.clean_stations)), EUROPE_2022_TEMPERATURES)


# -- dashboard analytics -----------------------------------------------------------

def country_tmax_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every country ranked by average TMAX over 2020-2024, from the summary."""
    m = Models(spark, root)
    return an.ranked_countries(an.tmax_by_country(m.summary, BACKFILL_PERIOD))


def tmax_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Average TMAX per country over all loaded dates, every observation weighing the same."""
    return an.tmax_by_country(Models(spark, root).fact)


def tmax_by_continent(spark: SparkSession, root: str) -> DataFrame:
    """Average TMAX per continent over observations, not over country averages."""
    return an.tmax_by_continent(Models(spark, root).fact)


def continent_yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Average TMAX per continent and year."""
    return an.continent_yearly_trend(Models(spark, root).fact)


def global_yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Average TMAX and TMIN per year across all countries."""
    return an.global_yearly_trend(Models(spark, root).fact)


def country_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the highest TMAX and lowest TMIN reading with its station and day."""
    return an.country_extremes(Models(spark, root).fact)


def continent_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per continent, the highest TMAX and lowest TMIN reading with its station and day."""
    return an.continent_extremes(Models(spark, root).fact)


def seasonal_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Average TMAX and TMIN per continent and meteorological season, flipped south of the equator."""
    return an.seasonal_temperature(Models(spark, root).fact)


def hottest_countries(spark: SparkSession, root: str) -> DataFrame:
    """The five countries with the highest average TMAX."""
    return an.hottest_countries(Models(spark, root).fact, n=5)


def coldest_countries(spark: SparkSession, root: str) -> DataFrame:
    """The five countries with the lowest average TMAX."""
    return an.coldest_countries(Models(spark, root).fact, n=5)


def hottest_readings(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest TMAX readings with station, country and day."""
    return an.hottest_readings(Models(spark, root).fact, n=10)


def coldest_readings(spark: SparkSession, root: str) -> DataFrame:
    """The ten lowest TMIN readings with station, country and day."""
    return an.coldest_readings(Models(spark, root).fact, n=10)


def monthly_country_climate(spark: SparkSession, root: str) -> DataFrame:
    """Average TMAX, TMIN and PRCP per country, year and month."""
    return an.monthly_country_climate(Models(spark, root).fact)


def country_precipitation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per country and year: PRCP rows, mean, share of wet readings and largest reading."""
    return an.country_precipitation_summary(Models(spark, root).fact)


def country_yearly_change(spark: SparkSession, root: str) -> DataFrame:
    """Average TMAX per country and year with the change from the previous year."""
    return an.country_yearly_change(Models(spark, root).fact)


def continent_trend_slope(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares warming rate of yearly average TMAX per continent."""
    return an.continent_trend_slope(an.continent_yearly_trend(Models(spark, root).fact))


def approx_stations_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and an approximate count of reporting stations per country."""
    return an.approx_stations_per_country(Models(spark, root).fact)


def tmax_quantiles_by_continent(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th TMAX percentiles per continent."""
    return an.tmax_quantiles_by_continent(Models(spark, root).fact)


def continent_monthly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average TMAX and TMIN per continent and calendar month, all years pooled."""
    return an.continent_monthly_profile(Models(spark, root).fact)


# -- checks ------------------------------------------------------------------------------

def check_suite(spark: SparkSession, root: str) -> DataFrame:
    """The 25 declared assertions, recorded as a table, with the run's status."""
    m = Models(spark, root)
    lake = Lake.fresh(spark, "checks")
    results = jobs.record_checks(lake, m.models())
    status = "failed" if jobs.has_rows(chk.failed_errors(results)) else "passed"
    spark.createDataFrame([("check_suite", status)], "job string, status string") \
        .write.mode("append").parquet(lake.path("runs"))
    return results


def _declared(kind: str) -> list[chk.Check]:
    return [c for c in chk.DECLARED_CHECKS if c.kind == kind]


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts for every declared not-null column of the three models."""
    m = Models(spark, root).models()
    out = None
    for model in m:
        cols = [c.column for c in _declared("not_null") if c.model == model]
        part = chk.not_null(m[model], model, cols)
        out = part if out is None else out.unionByName(part)
    return out


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated station IDs among the clean stations."""
    return chk.unique(Models(spark, root).clean_stations, "clean_stations", "station_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the declared lists for element, unit and continent."""
    m = Models(spark, root).models()
    out = None
    for model in m:
        cols = {c.column: c.values for c in _declared("accepted_values") if c.model == model}
        if cols:
            part = chk.accepted_values(m[model], model, cols)
            out = part if out is None else out.unionByName(part)
    return out


# -- profiles --------------------------------------------------------------------------

def source_flag_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose source flag is blank, and their share."""
    return profile.source_flag_audit(Models(spark, root).raw)


def element_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per year and element, before any filter."""
    return profile.element_frequencies(Models(spark, root).raw)


def top_elements(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent elements of each year."""
    return profile.top_elements(profile.element_frequencies(Models(spark, root).raw))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed year: rows, missing and flagged counts with percentages, top elements."""
    return profile.quality_report(Models(spark, root).raw)


def value_gaps_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded country and element: NULL, sentinel and flagged readings."""
    return profile.value_gaps_by_country(Models(spark, root).measurements)


def quality_flag_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per element and quality flag: flagged rows and their share of the element."""
    return profile.quality_flag_breakdown(Models(spark, root).raw)


def element_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Range and mean of each core element after conversion."""
    return profile.element_value_profile(Models(spark, root).clean)


def station_counts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed stations and distinct country codes in the station file."""
    return profile.station_counts(Models(spark, root).stations)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per year: raw, loaded, clean and fact rows with retention percentages."""
    m = Models(spark, root)
    return quarantine.load_reconciliation(m.raw, m.clean_stations)


def station_element_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per station and element: first and last day, readings and distinct days."""
    return inventory.station_element_inventory(Models(spark, root).clean)


def station_year_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per station and year: share of days with a clean core reading."""
    return inventory.station_year_coverage(Models(spark, root).clean)


# -- quarantine ------------------------------------------------------------------------

def rejected_observations(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that miss the fact, with reasons, written beside the fact."""
    m = Models(spark, root)
    return jobs.quarantine_observations(Lake.fresh(spark, "quarantine"), m.raw,
                                        m.inputs.station_lines())


def rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per cleaning outcome: kept or the first rule that drops them."""
    m = Models(spark, root)
    return quarantine.rejection_counts(m.raw, m.clean_stations)


def station_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Parsed stations that cleaning drops, with the first rule they fail."""
    return quarantine.station_rejects(Models(spark, root).stations)


def station_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Malformed station lines, as quarantined beside the landed snapshot."""
    m = Models(spark, root)
    lake = Lake.fresh(spark, "stations")
    jobs.land_stations(lake, m.inputs.station_lines())
    return spark.read.schema("line_no bigint, line string, reason string").parquet(
        lake.station_rejects_path)


def orphan_station_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings whose station has no clean station row."""
    m = Models(spark, root)
    return quarantine.orphan_station_counts(m.clean, m.clean_stations, m.stations)


def fact_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Station, date and element keys with more than one fact row."""
    m = Models(spark, root)
    return quarantine.fact_duplicate_keys(m.fact, m.clean_stations)


def repeated_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations listed more than once after cleaning and the extra fact rows they cause."""
    m = Models(spark, root)
    return quarantine.repeated_stations(m.clean, m.clean_stations)


# -- sources and landing ------------------------------------------------------------------

def csv_observation_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every incoming CSV line parsed into the eight typed raw columns."""
    return Models(spark, root).csv_rows


def land_station_file(spark: SparkSession, root: str) -> DataFrame:
    """Parse and land the station snapshot; the landed stations."""
    m = Models(spark, root)
    return jobs.land_stations(Lake.fresh(spark, "stations"), m.inputs.station_lines())


def land_observation_file(spark: SparkSession, root: str) -> DataFrame:
    """Land 2025's files into a raw zone already holding 2020-2024; the year's rows."""
    m = Models(spark, root)
    lake = Lake.fresh(spark, "land")
    jobs.seed_raw_zone(lake, m.raw)
    jobs.require_landed(jobs.land_observation_year(lake, m.inputs.obs_csv_lines(), domain.DEFAULT_REFRESH_YEAR))
    return lake.raw_year(domain.DEFAULT_REFRESH_YEAR)


def backfill_years(spark: SparkSession, root: str) -> DataFrame:
    """Land stations, then each default year in order; one status row per year."""
    m = Models(spark, root)
    lake = Lake.fresh(spark, "backfill")
    jobs.seed_raw_zone(lake, m.raw)
    return jobs.backfill(lake, m.inputs.station_lines(), m.inputs.obs_csv_lines())


def raw_zone_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole raw zone after landing 2025: daily_obs plus the 2025 files."""
    m = Models(spark, root)
    lake = Lake.fresh(spark, "raw-zone")
    jobs.seed_raw_zone(lake, m.raw)
    jobs.require_landed(jobs.land_observation_year(lake, m.inputs.obs_csv_lines(), domain.DEFAULT_REFRESH_YEAR))
    return lake.raw_zone().select(*schemas.RAW_OBSERVATION_COLUMNS)


def storage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per year of incoming CSV: CSV MiB, landed Parquet MiB and percent saved."""
    m = Models(spark, root)
    lines = m.inputs.obs_csv_lines()
    year = F.substring("file_name", 1, 4).try_cast("int")
    csv_sizes = lines.groupBy(year.alias("year")).agg(
        F.sum(F.octet_length("line") + 1).alias("_csv_bytes"))
    years = [r.year for r in csv_sizes.select("year").where(F.col("year").isNotNull()).collect()]
    lake = Lake.fresh(spark, "storage")
    sizes = []
    for y in sorted(years):
        jobs.require_landed(jobs.land_observation_year(lake, lines, y, force=True))
        sizes.append((y, parquet_bytes(spark, lake.raw_year_path(y))))
    parquet = spark.createDataFrame(sizes, "year int, _parquet_bytes bigint")
    mib = F.lit(1048576.0)
    out = csv_sizes.join(parquet, "year").select(
        "year", (F.col("_csv_bytes") / mib).alias("csv_mib"),
        (F.col("_parquet_bytes") / mib).alias("parquet_mib"))
    return out.select("year", "csv_mib", "parquet_mib",
                      (F.lit(100.0) - F.lit(100.0) * F.col("parquet_mib") / F.col("csv_mib"))
                      .alias("pct_saved"))


# -- incremental loads -----------------------------------------------------------------------

def _incoming(m: Models) -> DataFrame:
    return loading.incoming_for_year(m.csv_rows, INCREMENTAL_YEAR)


def append_new_rows_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Append 2024's re-issued rows whose key is not loaded; the appended rows."""
    m = Models(spark, root)
    lake = Lake.fresh(spark, "append-key")
    jobs.full_load(lake, m.raw)
    return jobs.append_new_rows(lake, m.csv_rows, INCREMENTAL_YEAR, "key")


def append_new_rows_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Append 2024's rows whose date has no loaded row at all; the appended rows."""
    m = Models(spark, root)
    lake = Lake.fresh(spark, "append-date")
    jobs.full_load(lake, m.raw)
    return jobs.append_new_rows(lake, m.csv_rows, INCREMENTAL_YEAR, "date")


def late_rows_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the 2024 rows a key-based append adds."""
    m = Models(spark, root)
    target = loading.incoming_for_year(m.raw, INCREMENTAL_YEAR)
    return loading.late_rows_by_station(loading.new_rows_by_key(_incoming(m), target))


def corrected_readings(spark: SparkSession, root: str) -> DataFrame:
    """2024 keys re-sent with values that differ from those loaded."""
    m = Models(spark, root)
    target = loading.incoming_for_year(m.raw, INCREMENTAL_YEAR)
    return loading.corrected_readings(_incoming(m), target)


def refresh_year(spark: SparkSession, root: str) -> DataFrame:
    """The daily refresh of 2025: land its files, append its new rows by key."""
    m = Models(spark, root)
    lake = m.prepared_lake("refresh")
    return jobs.refresh_year(lake, m.inputs.obs_csv_lines(), domain.DEFAULT_REFRESH_YEAR)


def daily_refresh_and_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Refresh 2025, rebuild models, fact and summary, run the checks; the summary."""
    m = Models(spark, root)
    lake = m.prepared_lake("daily-run")
    run = jobs.daily_refresh_and_rebuild(lake, m.inputs.obs_csv_lines(), m.inputs.station_lines())
    return run.daily_summary


def stored_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """After the daily run, average TMAX by country and by continent and year, from the stored summary."""
    m = Models(spark, root)
    lake = m.prepared_lake("dashboard")
    jobs.daily_refresh_and_rebuild(lake, m.inputs.obs_csv_lines(), m.inputs.station_lines())
    return jobs.stored_dashboard(lake)


def refreshed_summary(m: Models, year: int = domain.DEFAULT_REFRESH_YEAR) -> DataFrame:
    """The summary the daily run rebuilds, derived without writing anything.

    The refreshed measurements are the loaded ones plus the year's incoming
    rows whose key is not loaded, exactly what the refresh appends.
    """
    lines = jobs.files_of_year(m.inputs.obs_csv_lines(), year)
    incoming = loading.incoming_for_year(parse_csv_lines(lines), year)
    appended = loading.new_rows_by_key(incoming, loading.incoming_for_year(m.raw, year))
    refreshed = m.measurements.unionByName(appended)
    return an.daily_summary(_fact(_clean(refreshed), m.clean_stations))


def year_to_date_comparison(spark: SparkSession, root: str) -> DataFrame:
    """January-June TMAX of 2025 against 2024, per country, after the daily refresh."""
    return an.year_to_date_comparison(refreshed_summary(Models(spark, root)), 2025, 2024, 6)


# -- climate indicators ------------------------------------------------------------------

def daily_temperature_range(spark: SparkSession, root: str) -> DataFrame:
    """Mean diurnal temperature range per country and month."""
    return climate.daily_temperature_range(Models(spark, root).fact)


def heat_days_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Station-days at or above 35 degrees C per country and year."""
    return climate.heat_days_by_country(Models(spark, root).fact, 35.0)


def rolling_country_tmax(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day trailing average TMAX per country, from the summary."""
    return climate.rolling_country_tmax(Models(spark, root).summary, 7)


def station_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded station, the last day with data and how far it lags the newest day."""
    return climate.station_freshness(Models(spark, root).measurements)


def snow_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per country and July-June snow season: snow-cover and snowfall days, largest depth and fall."""
    return climate.snow_season_summary(Models(spark, root).fact)


def station_day_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per station and day with a column per core element, written as a table."""
    days = climate.station_day_table(Models(spark, root).fact)
    return Lake.fresh(spark, "station-days").write_table(days, "station_days")


def heat_waves(spark: SparkSession, root: str) -> DataFrame:
    """Runs of three or more days at least 5 degrees C above the station's normal for the month."""
    return climate.heat_waves(climate.station_day_table(Models(spark, root).fact))


# -- departures from normal --------------------------------------------------------------

def _tmax_days(m: Models) -> DataFrame:
    """The station days with a TMAX reading, stored, since the analyses below read them several times.

    Readings are dealt out by station before they get its details, and stay there for the days.
    """
    readings = m.clean.where("element = 'TMAX'").repartition("station_id")
    days = climate.station_day_table(_fact(readings, m.clean_stations))
    return Lake.fresh(m.spark, "station-days").stage(days, "station-days")


def station_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than three standard deviations from the station's own mean of the month."""
    return anomalies.station_anomalies(Models(spark, root).clean)


def gridded_temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Global temperature anomaly per month, averaged by grid cell and weighted by area."""
    m = Models(spark, root)
    return anomalies.gridded_temperature_anomaly(climate.station_day_table(m.fact), m.clean_stations)


def gap_filled_tmax(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken daily TMAX per station, missing days estimated from its normal and its neighbours."""
    m = Models(spark, root)
    return anomalies.gap_filled_tmax(_tmax_days(m), m.clean_stations)


def station_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the month in which its temperature jumps most against its neighbours."""
    m = Models(spark, root)
    return anomalies.station_breaks(_tmax_days(m), m.clean_stations)


# -- corrections and stored lookups ---------------------------------------------------------

def apply_reissued_year(spark: SparkSession, root: str) -> DataFrame:
    """Replace and add 2024's readings by its re-issued files; the year's loaded rows."""
    m = Models(spark, root)
    lake = Lake.fresh(spark, "reissue")
    jobs.full_load(lake, m.raw)
    return jobs.apply_reissued_year(lake, m.csv_rows, INCREMENTAL_YEAR)


def summary_after_append(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary, brought up to date by the new rows of 2024 and 2025 alone."""
    m = Models(spark, root)
    lake = Lake.fresh(spark, "summary-append")
    jobs.full_load(lake, m.raw)
    jobs.store_summary(lake, m.fact)
    for year in (INCREMENTAL_YEAR, domain.DEFAULT_REFRESH_YEAR):
        jobs.append_and_summarize(lake, m.csv_rows, m.inputs.station_lines(), year)
    return lake.read_table("daily_summary", schemas.SUMMARY)


def station_history(spark: SparkSession, root: str) -> DataFrame:
    """All loaded readings of the busiest automatic station, from a copy stored by station."""
    lake = Lake.fresh(spark, "history")
    jobs.full_load(lake, Models(spark, root).raw)
    lake.write_measurements_by_station()
    return jobs.station_history(lake, ["USZ00000001"])
