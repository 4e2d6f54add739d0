"""Fixed-width station file parser.

Layout, 1-based character positions: ID 1-11, latitude 13-20, longitude
22-30, elevation 32-37, state 39-40, name 42-71, GSN flag 73-75, HCN/CRN flag
77-79, WMO ID 81-85. Only ID, coordinates, elevation and name are used.

A line shorter than 11 characters, or whose latitude, longitude or elevation
is not a decimal number, is malformed: the parser drops it silently and
``station_line_rejects`` keeps it with the reason. Parsing is a projection
over ``spark.read.text`` rows, so it needs no Python and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions import is_decimal_number, strip_spaces

MIN_LINE_LENGTH = 11

# (start, length) of each field, 1-based.
ID_FIELD = (1, 11)
LATITUDE_FIELD = (13, 8)
LONGITUDE_FIELD = (22, 9)
ELEVATION_FIELD = (32, 6)
NAME_FIELD = (42, 30)


def _field(line: Column, field: tuple[int, int]) -> Column:
    return strip_spaces(F.substring(line, field[0], field[1]))


def _numbers_ok(line: Column) -> Column:
    return (
        is_decimal_number(_field(line, LATITUDE_FIELD))
        & is_decimal_number(_field(line, LONGITUDE_FIELD))
        & is_decimal_number(_field(line, ELEVATION_FIELD))
    )


def _is_short(line: Column) -> Column:
    return F.length(line) < MIN_LINE_LENGTH


def parse_station_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed stations from station-file lines (column ``line``).

    Returns station_id, country_code, latitude, longitude, elevation_m and
    station_name; one row per well-formed line, duplicates kept. The columns
    named in ``keep`` follow unchanged.
    """
    line = F.col("line")
    kept = lines.where(~_is_short(line) & _numbers_ok(line))
    station_id = _field(line, ID_FIELD)
    return kept.select(
        station_id.alias("station_id"),
        F.substring(station_id, 1, 2).alias("country_code"),
        _field(line, LATITUDE_FIELD).cast("double").alias("latitude"),
        _field(line, LONGITUDE_FIELD).cast("double").alias("longitude"),
        _field(line, ELEVATION_FIELD).cast("double").alias("elevation_m"),
        _field(line, NAME_FIELD).alias("station_name"), *keep,
    )


def station_line_rejects(lines: DataFrame) -> DataFrame:
    """Station-file lines the parser drops, with reason 'short' or 'bad_number'."""
    line = F.col("line")
    reason = (
        F.when(line.isNull() | _is_short(line), F.lit("short"))
        .when(~_numbers_ok(line), F.lit("bad_number"))
    )
    return (
        lines.select("line_no", "line", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def read_station_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a station text file as (line_no, line) rows.

    ``line_no`` increases with the position in the file but is not
    contiguous, which is all the parser and the quarantine need.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"),
    )
