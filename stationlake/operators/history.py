"""Station details over time, as versions with the days on which they were valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.joins import checked_broadcast


def _same_row(left: DataFrame, right: DataFrame, columns: list[str]) -> list[F.Column]:
    return [left[c].eqNullSafe(right[c]) for c in columns]


def next_history(history: DataFrame, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """The station history after one more snapshot, taken on ``day``.

    A version is open while every snapshot holds the same row. One that the
    snapshot lacks ends on the day before; a row without an open version starts
    one. ``snapshot`` holds each station once.
    """
    columns = snapshot.columns
    current = history.where("valid_to is null")
    same = _same_row(current, snapshot, columns)
    ended = current.join(snapshot, same, "left_anti").withColumn("valid_to", F.lit(day - dt.timedelta(days=1)))
    started = snapshot.join(current, same, "left_anti").select(
        *columns, F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    return (history.where("valid_to is not null").unionByName(current.join(snapshot, same, "left_semi"))
            .unionByName(ended).unionByName(started))


def readings_as_of(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Clean readings with the station details that were valid on their day; others drop."""
    versions = checked_broadcast(history.select(
        F.col("station_id").alias("_id"), "station_name", "latitude", "longitude", "elevation_m", "valid_from", "valid_to"))
    day = F.col("measurement_date")
    valid = ((F.col("station_id") == F.col("_id")) & (day >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (day <= F.col("valid_to"))))
    return clean.join(versions, valid).select(
        "station_id", "measurement_date", "element", "measurement_value", "station_name", "latitude", "longitude",
        "elevation_m", "valid_from", "valid_to")
