"""The three models users query: clean measurements, clean stations, daily fact.

Cleaning is a filter and a projection, so it runs inside one whole-stage
codegen span per scan. The fact joins the cleaned readings with the station
dimension; the dimension is broadcast after a size check, which keeps the
join free of a shuffle on the large side and immune to a hot station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake import domain, schemas
from stationlake.functions import (
    continent_of,
    converted_value,
    country_name_of,
    is_blank,
    unit_of,
)
from stationlake.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, dimension_join


def passes_quality(q_flag: Column) -> Column:
    """A reading passed quality control when its flag is NULL or blank."""
    return is_blank(q_flag)


def has_value(data_value: Column, sentinel: int = domain.SENTINEL) -> Column:
    """The value is present: neither NULL nor the missing-value sentinel."""
    return data_value.isNotNull() & (data_value != sentinel)


def clean_measurements(
    measurements: DataFrame,
    elements: Sequence[str] = domain.CORE_ELEMENTS,
    sentinel: int = domain.SENTINEL,
) -> DataFrame:
    """Drop flagged, non-core and missing readings; convert units; add year and month."""
    kept = measurements.where(
        passes_quality(F.col("q_flag"))
        & F.col("element").isin(list(elements))
        & has_value(F.col("data_value"), sentinel)
    )
    element = F.col("element")
    return kept.select(
        "country_code", "station_id", "measurement_date", "element",
        converted_value(element, F.col("data_value")).alias("measurement_value"),
        unit_of(element).alias("unit"),
        F.year("measurement_date").cast("long").alias("measurement_year"),
        F.month("measurement_date").cast("long").alias("measurement_month"),
    )


def valid_coordinates(latitude: Column, longitude: Column) -> Column:
    lat_lo, lat_hi = domain.LATITUDE_BOUNDS
    lon_lo, lon_hi = domain.LONGITUDE_BOUNDS
    return latitude.between(lat_lo, lat_hi) & longitude.between(lon_lo, lon_hi)


def clean_stations(stations: DataFrame, codes: Sequence[str] = domain.COUNTRY_CODES,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Stations with valid coordinates, a non-blank name and a loaded country.

    Adds country name and continent. Elevation is left as it is (-999.9
    stays) and stations listed twice stay twice. The columns named in ``keep``
    follow unchanged.
    """
    kept = stations.where(
        valid_coordinates(F.col("latitude"), F.col("longitude"))
        & ~is_blank(F.col("station_name"))
        & F.col("country_code").isin(list(codes))
    )
    code = F.col("country_code")
    return kept.select(
        "station_id", "country_code",
        country_name_of(code).alias("country_name"),
        continent_of(code).alias("continent"),
        "latitude", "longitude", "elevation_m", "station_name", *keep,
    )


def daily_fact(
    clean: DataFrame, stations: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Inner join of clean measurements with clean stations on station_id.

    The measurement's country code is kept; name, continent, coordinates,
    elevation and station name come from the station. A station listed k
    times gives each of its readings k rows.
    """
    dim = stations.select(
        "station_id", "country_name", "continent", "station_name",
        "latitude", "longitude", "elevation_m",
    )
    joined = dimension_join(clean, dim, "station_id", "inner", max_broadcast_rows)
    return joined.select(*schemas.FACT_COLUMNS)
