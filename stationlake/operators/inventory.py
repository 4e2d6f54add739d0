"""What each station reports, and how completely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_element_inventory(clean: DataFrame) -> DataFrame:
    """Per station and element: first and last day, readings and distinct days.

    Distinct days are counted after a pre-aggregation to one row per
    (station, element, day), so a station that re-sends a reading many
    times per day adds one row per day to the final shuffle.
    """
    per_day = clean.groupBy("station_id", "element", "measurement_date").agg(
        F.count(F.lit(1)).alias("_n"))
    agg = per_day.groupBy("station_id", "element").agg(
        F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"),
        F.sum("_n").alias("n_obs"),
        F.count(F.lit(1)).alias("n_days"),
    )
    return agg.select(
        "station_id", "element", F.substring("station_id", 1, 2).alias("country_code"),
        "first_date", "last_date", "n_obs", "n_days",
    )


def station_year_coverage(clean: DataFrame) -> DataFrame:
    """Per station and year: share of the year's days with a clean core reading."""
    days = clean.select("station_id", "measurement_year", "measurement_date").distinct()
    agg = days.groupBy("station_id", "measurement_year").agg(F.count(F.lit(1)).alias("n_days"))
    year = F.col("measurement_year")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days_in_year = F.when(leap, F.lit(366)).otherwise(F.lit(365))
    return agg.select(
        "station_id", "measurement_year", "n_days", days_in_year.alias("days_in_year"),
        (F.col("n_days").cast("double") / days_in_year.cast("double")).alias("coverage"),
    )
