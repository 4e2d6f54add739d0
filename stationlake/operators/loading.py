"""Loading raw observations into the measurements table, in full or incrementally.

The measurements table holds the raw readings of the loaded countries, with
the country code split off and the date parsed, and nothing cleaned. The
incremental load is insert-only: it appends rows whose key is not loaded yet
and never updates or deletes, so a correction re-sent for a loaded key is
ignored (``corrected_readings`` lists those).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake import domain
from stationlake.functions import parse_obs_date

MEASUREMENT_KEY = ("station_id", "measurement_date", "element")


def country_code_of(station_id) -> F.Column:
    """Country code: the first two characters of the station ID."""
    return F.substring(station_id, 1, 2)


def in_loaded_countries(raw: DataFrame, codes: Sequence[str] = domain.COUNTRY_CODES) -> DataFrame:
    """Rows whose station ID starts with a loaded code (case-sensitive)."""
    return raw.where(country_code_of(F.col("station_id")).isin(list(codes)))


def load_projection(raw: DataFrame, codes: Sequence[str] = domain.COUNTRY_CODES,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Raw observations of the loaded countries in the measurements layout.

    Keeps every row of a loaded country (flagged, sentinel, NULL, non-core
    and repeated rows included). ``measurement_date`` is parsed from the
    ``yyyyMMdd`` text; an impossible day fails the whole load under ANSI mode.
    The columns named in ``keep`` follow unchanged.
    """
    return in_loaded_countries(raw, codes).select(
        country_code_of(F.col("station_id")).alias("country_code"),
        "station_id",
        parse_obs_date("date").alias("measurement_date"),
        "element", "data_value", "m_flag", "q_flag", "s_flag", "obs_time", *keep,
    )


def in_year(raw: DataFrame, year: int) -> DataFrame:
    """Raw rows whose date text lies from {year}0101 to {year}1231.

    The range is on the raw text, so it is pushed into the Parquet scan.
    """
    return raw.where(F.col("date").between(f"{year:04d}0101", f"{year:04d}1231"))


def incoming_for_year(
    raw: DataFrame, year: int, codes: Sequence[str] = domain.COUNTRY_CODES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Incoming raw rows of one calendar year, projected for loading."""
    return load_projection(in_year(raw, year), codes, keep)


def target_year(target: DataFrame, year: int) -> DataFrame:
    """The target's rows of one year, by partition and by date."""
    rows = target
    if "measurement_year" in target.columns:
        rows = rows.where(F.col("measurement_year") == year)
    return rows.where(
        F.col("measurement_date").between(F.make_date(F.lit(year), F.lit(1), F.lit(1)),
                                          F.make_date(F.lit(year), F.lit(12), F.lit(31)))
    )


def within_dates_of(target_rows: DataFrame, incoming: DataFrame) -> DataFrame:
    """The target rows whose date lies within the incoming rows' date range.

    Two scalars (the least and greatest incoming date) are read with one
    small aggregation; the range then prunes day partitions or skips row
    groups, so a refresh of a few late days does not read the whole year.
    Rows outside the range cannot match an incoming key or date.
    """
    lo, hi = incoming.agg(F.min("measurement_date"), F.max("measurement_date")).first()
    if lo is None:
        return target_rows.where(F.lit(False))
    return target_rows.where(F.col("measurement_date").between(F.lit(lo), F.lit(hi)))


def new_rows_by_key(incoming: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Incoming rows whose (station_id, measurement_date, element) is not in the target.

    Equality is exact and NULL never matches. Repeats within ``incoming`` are
    all kept. ``target_rows`` should be limited to the incoming rows' year so
    only one partition is read.
    """
    # A key sent many times is reduced to one row before the shuffle.
    keys = target_rows.select(*MEASUREMENT_KEY).distinct()
    return incoming.join(keys, list(MEASUREMENT_KEY), "left_anti").select(*incoming.columns)


def new_rows_by_date(incoming: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Incoming rows whose date has no target row with a non-NULL station and element.

    This is the day-level rule: one loaded row blocks its whole day, so late
    stations and late elements of a loaded day are not appended. The loaded dates of one year number at
    most 366, so they are broadcast.
    """
    dates = (
        target_rows.where(F.col("station_id").isNotNull() & F.col("element").isNotNull())
        .select("measurement_date").distinct()
    )
    return incoming.join(F.broadcast(dates), "measurement_date", "left_anti").select(*incoming.columns)


def replaced_by_key(incoming: DataFrame, target_rows: DataFrame) -> DataFrame:
    """The target rows with those of every incoming key replaced by the incoming ones.

    A key is (station_id, measurement_date, element), NULL being equal to NULL.
    Repeats stay on both sides.
    """
    # A key sent many times is reduced to one row before the shuffle.
    keys = incoming.select(*(F.col(c).alias(f"_{c}") for c in MEASUREMENT_KEY)).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MEASUREMENT_KEY]
    kept = target_rows.join(keys, same, "left_anti")
    return kept.select(*incoming.columns).unionByName(incoming)


def corrected_readings(incoming: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Keys loaded and re-sent whose sets of non-NULL values differ.

    Both sides are pre-aggregated to one row per key before the join, so a
    key sent many times costs one row in the shuffle.
    """
    def value_sets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*MEASUREMENT_KEY).agg(
            F.sort_array(F.collect_set("data_value")).alias(name)
        )

    loaded = value_sets(target_rows, "loaded_values")
    sent = value_sets(incoming, "incoming_values")
    return (
        loaded.join(sent, list(MEASUREMENT_KEY), "inner")
        .where(F.col("loaded_values") != F.col("incoming_values"))
        .select(*MEASUREMENT_KEY, "loaded_values", "incoming_values")
    )


def late_rows_by_station(appended: DataFrame) -> DataFrame:
    """Per station, how many rows an append added, over which days and elements."""
    return appended.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("new_rows"),
        F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"),
        F.sort_array(F.collect_set("element")).alias("new_elements"),
    ).select("station_id", country_code_of(F.col("station_id")).alias("country_code"),
             "new_rows", "first_date", "last_date", "new_elements")
