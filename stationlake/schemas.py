"""Explicit schemas for every stored relation, in their declared column order."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_OBSERVATION_COLUMNS = (
    "station_id", "date", "element", "data_value",
    "m_flag", "q_flag", "s_flag", "obs_time",
)

RAW_OBSERVATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("data_value", T.LongType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
])

# The raw zone as stored: the eight raw columns and the landed year.
RAW_ZONE = T.StructType(RAW_OBSERVATIONS.fields + [T.StructField("year", T.IntegerType())])

# The eight CSV fields read as text before the strict integer cast.
RAW_OBSERVATIONS_TEXT = T.StructType(
    [T.StructField(name, T.StringType()) for name in RAW_OBSERVATION_COLUMNS]
)

RAW_STATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("station_name", T.StringType()),
])

MEASUREMENTS = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("measurement_date", T.DateType()),
    T.StructField("element", T.StringType()),
    T.StructField("data_value", T.LongType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
])
MEASUREMENT_COLUMNS = tuple(f.name for f in MEASUREMENTS.fields)

# Stored layout of the measurements table: the partition column is appended.
MEASUREMENTS_STORED = T.StructType(
    MEASUREMENTS.fields + [T.StructField("measurement_year", T.IntegerType())]
)

CLEAN_MEASUREMENT_COLUMNS = (
    "country_code", "station_id", "measurement_date", "element",
    "measurement_value", "unit", "measurement_year", "measurement_month",
)

CLEAN_STATION_COLUMNS = (
    "station_id", "country_code", "country_name", "continent",
    "latitude", "longitude", "elevation_m", "station_name",
)

FACT_COLUMNS = (
    "measurement_date", "measurement_year", "measurement_month",
    "country_code", "country_name", "continent", "station_id", "station_name",
    "latitude", "longitude", "elevation_m", "element", "measurement_value", "unit",
)

FACT = T.StructType([
    T.StructField("measurement_date", T.DateType()),
    T.StructField("measurement_year", T.LongType()),
    T.StructField("measurement_month", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("element", T.StringType()),
    T.StructField("measurement_value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])

SUMMARY_KEY = (
    "measurement_date", "measurement_year", "country_code", "country_name",
    "continent", "element", "unit",
)
SUMMARY = T.StructType([
    T.StructField("measurement_date", T.DateType()),
    T.StructField("measurement_year", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("n_obs", T.LongType()),
    T.StructField("sum_tenths", T.LongType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
])

# Input tables as delivered: the station file and incoming CSV files as lines.
STATION_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CSV_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
