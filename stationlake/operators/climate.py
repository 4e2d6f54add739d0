"""Climate indicators built on station-days: daily range, heat days, rolling means, freshness.

A station-day is one station on one date. Readings are first reduced to one
row per station-day (the day's highest TMAX and lowest TMIN), which collapses
repeated sends of an automatic station map-side before any shuffle by
country.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions import average_of_tenths, tenths
from stationlake.operators.loading import country_code_of


def station_days(fact: DataFrame) -> DataFrame:
    """One row per (country, station, date): the day's highest TMAX and lowest TMIN."""
    e, v = F.col("element"), F.col("measurement_value")
    return (
        fact.where(e.isin("TMAX", "TMIN"))
        .groupBy("country_name", "station_id", "measurement_date", "measurement_year",
                 "measurement_month")
        .agg(F.max(F.when(e == "TMAX", v)).alias("tmax_c"),
             F.min(F.when(e == "TMIN", v)).alias("tmin_c"))
    )


def daily_temperature_range(fact: DataFrame) -> DataFrame:
    """Per country, year and month: mean of TMAX - TMIN over station-days with both."""
    days = station_days(fact).where(F.col("tmax_c").isNotNull() & F.col("tmin_c").isNotNull())
    agg = days.groupBy("country_name", "measurement_year", "measurement_month").agg(
        F.count(F.lit(1)).alias("n_station_days"),
        F.sum(tenths(F.col("tmax_c")) - tenths(F.col("tmin_c"))).alias("_range_tenths"),
    )
    return agg.select(
        "country_name", "measurement_year", "measurement_month", "n_station_days",
        average_of_tenths(F.col("_range_tenths"), F.col("n_station_days")).alias("avg_range_c"),
    )


def heat_days_by_country(fact: DataFrame, threshold_c: float = 35.0) -> DataFrame:
    """Per country and year: station-days whose highest TMAX reaches ``threshold_c``."""
    days = station_days(fact).where(F.col("tmax_c").isNotNull())
    agg = days.groupBy("country_name", "measurement_year").agg(
        F.count(F.lit(1)).alias("n_station_days"),
        F.count_if(F.col("tmax_c") >= threshold_c).alias("heat_days"),
    )
    return agg.select(
        "country_name", "measurement_year", "n_station_days", "heat_days",
        (F.col("heat_days").cast("double") / F.col("n_station_days").cast("double")).alias("heat_share"),
    )


def rolling_country_tmax(summary: DataFrame, days: int = 7) -> DataFrame:
    """Per country and day with TMAX rows: the average TMAX over the trailing ``days`` days.

    The window ranges over calendar days (missing days simply contribute
    nothing) and runs on one row per country and day, a relation bounded by
    countries x days.
    """
    n = F.col("n_obs") if "sum_tenths" in summary.columns else F.lit(1).cast("long")
    t = F.col("sum_tenths") if "sum_tenths" in summary.columns else tenths(F.col("measurement_value"))
    daily = summary.where(F.col("element") == "TMAX").groupBy("country_name", "measurement_date").agg(
        F.sum(n).alias("_n"), F.sum(t).alias("_t"))
    day_no = F.datediff(F.col("measurement_date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("country_name").orderBy(day_no).rangeBetween(-(days - 1), 0)
    rolled = daily.select("country_name", "measurement_date",
                          F.sum("_n").over(w).alias("n_obs_window"),
                          F.sum("_t").over(w).alias("_t_window"))
    return rolled.select("country_name", "measurement_date", "n_obs_window",
                         average_of_tenths(F.col("_t_window"), F.col("n_obs_window"))
                         .alias("avg_tmax_window_c"))


def station_freshness(measurements: DataFrame) -> DataFrame:
    """Per loaded station: first and last day with any reading, and days behind the newest day.

    The newest day of the whole table is one value, read with one small
    aggregation and used as a literal.
    """
    newest = measurements.agg(F.max("measurement_date")).first()[0]
    per_station = measurements.groupBy("station_id").agg(
        F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    behind = F.datediff(F.lit(newest), F.col("last_date")) if newest else F.lit(None).cast("int")
    return per_station.select("station_id", country_code_of(F.col("station_id")).alias("country_code"), "first_date", "last_date", "n_rows",
                              behind.alias("days_behind"))


def snow_season_summary(fact: DataFrame) -> DataFrame:
    """Per country and snow season (July to June, named by its starting year).

    Readings are first reduced to one row per station-day with the day's
    largest SNOW and SNWD. Then per country and season: station-days with a
    snow reading, days with snow on the ground (SNWD above 0), days with
    snowfall (SNOW above 0), and the largest depth and daily snowfall.
    """
    e, v = F.col("element"), F.col("measurement_value")
    season = F.when(F.col("measurement_month") >= 7, F.col("measurement_year")) \
        .otherwise(F.col("measurement_year") - 1)
    days = (
        fact.where(e.isin("SNOW", "SNWD"))
        .groupBy("country_name", "station_id", "measurement_date",
                 season.alias("season_start_year"))
        .agg(F.max(F.when(e == "SNOW", v)).alias("snow_mm"),
             F.max(F.when(e == "SNWD", v)).alias("depth_mm"))
    )
    return days.groupBy("country_name", "season_start_year").agg(
        F.count(F.lit(1)).alias("n_station_days"),
        F.count_if(F.col("depth_mm") > 0).alias("snow_cover_days"),
        F.count_if(F.col("snow_mm") > 0).alias("snowfall_days"),
        F.max("depth_mm").alias("max_depth_mm"),
        F.max("snow_mm").alias("max_daily_snowfall_mm"),
    )


def station_day_table(fact: DataFrame) -> DataFrame:
    """One row per station and day of the fact, with one column per core element.

    A day's running values are reduced to its greatest reading, TMIN to its
    least. A column is NULL when the day has no reading of its element.
    """
    e, v = F.col("element"), F.col("measurement_value")
    return fact.groupBy("station_id", "measurement_date", "country_name", "continent").agg(
        F.max(F.when(e == "TMAX", v)).alias("tmax_c"),
        F.min(F.when(e == "TMIN", v)).alias("tmin_c"),
        F.max(F.when(e == "PRCP", v)).alias("prcp_mm"),
        F.max(F.when(e == "SNOW", v)).alias("snow_mm"),
        F.max(F.when(e == "SNWD", v)).alias("snwd_mm"),
    )


def heat_waves(days: DataFrame, excess: float = 5.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days far above the station's normal.

    Takes ``station_day_table`` rows. The normal is the station's mean
    ``tmax_c`` of the calendar month over all years; a day is hot when it lies
    ``excess`` degrees or more above it, compared in whole tenths times the
    number of days, so without rounding. A day without ``tmax_c`` ends a run.
    """
    month = Window.partitionBy("station_id", F.month("measurement_date"))
    t = tenths(F.col("tmax_c"))
    compared = days.where(F.col("tmax_c").isNotNull()).select(
        "station_id", "measurement_date", "country_name", "tmax_c",
        F.count(F.lit(1)).over(month).alias("_n"),
        (t * F.count(F.lit(1)).over(month) - F.sum(t).over(month)).alias("_above"))
    hot = compared.where(F.col("_above") >= F.lit(10.0 * excess) * F.col("_n"))
    # Consecutive days keep the same distance to their rank.
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("measurement_date"))
    runs = hot.withColumn("_run", F.unix_date("measurement_date") - rank)
    return runs.groupBy("station_id", "country_name", "_run").agg(
        F.min("measurement_date").alias("start_date"), F.max("measurement_date").alias("end_date"),
        F.count(F.lit(1)).alias("n_days"), F.max("tmax_c").alias("peak_c"),
        F.avg(F.col("_above") / (10.0 * F.col("_n"))).alias("mean_excess_c"),
    ).where(F.col("n_days") >= min_days).select(
        "station_id", "start_date", "end_date", "country_name", "n_days", "peak_c", "mean_excess_c")
