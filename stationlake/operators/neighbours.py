"""Stations near each other, and means over them.

Distances are great-circle distances on a sphere. Stations are matched by their
places in the space around the globe's centre, so the date line and the poles
need no special care and no station is compared with all others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.operators.joins import dimension_join

EARTH_RADIUS_KM = 6371.0
# Stations that are compared or summed at once.
TILE = 128
_CUBE = ("_x", "_y", "_z")


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two points in degrees (haversine formula)."""
    half = [F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0)) for a, b in ((lat_a, lat_b), (lon_a, lon_b))]
    h = half[0] + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half[1]
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def station_pairs(stations: DataFrame, max_km: float) -> DataFrame:
    """``station_id, neighbour`` for every two stations at most ``max_km`` apart, in both directions.

    Of stations listed more than once the smallest distance counts.
    """
    # Points within max_km lie in the same cube or in adjacent ones.
    side = 2 * EARTH_RADIUS_KM * math.sin(min(max_km / (2 * EARTH_RADIUS_KM), math.pi / 2)) * 1.001 + 0.001
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cubes = [F.floor(a * EARTH_RADIUS_KM / side).alias(n) for a, n in zip(axes, _CUBE)]
    placed = stations.select("station_id", "latitude", "longitude", *cubes).distinct()
    around = placed.select(F.col("station_id").alias("neighbour"), F.col("latitude").alias("_lat"),
                           F.col("longitude").alias("_lon"), *_CUBE)
    for axis in _CUBE:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    near = distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")) <= max_km
    return (placed.join(around, list(_CUBE)).where((F.col("station_id") != F.col("neighbour")) & near)
            .select("station_id", "neighbour").distinct())


def _tiles(points: np.ndarray, stations: np.ndarray) -> list[np.ndarray]:
    """The stations in groups of at most ``TILE`` that lie close together."""
    if len(stations) <= TILE:
        return [stations] if len(stations) else []
    at = points[stations]
    ordered = stations[np.argsort(at[:, np.ptp(at, axis=0).argmax()], kind="stable")]
    half = len(ordered) // 2
    return _tiles(points, ordered[:half]) + _tiles(points, ordered[half:])


def _places_of(stations: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the stations in a row, and where each station's places start there."""
    counts = np.diff(first)[stations]
    starts = np.cumsum(counts) - counts
    return np.repeat(first[stations] - starts, counts) + np.arange(counts.sum()), starts


def _are_near(points: np.ndarray, first: np.ndarray, a: np.ndarray, b: np.ndarray, reach: float) -> np.ndarray:
    """Whether any place of each station of ``a`` lies within ``reach`` of any place of each of ``b``."""
    (rows, row_starts), (columns, column_starts) = _places_of(a, first), _places_of(b, first)
    near = sum((points[rows, k, None] - points[columns, k]) ** 2 for k in range(3)) <= reach ** 2
    if len(rows) > len(a):
        near = np.logical_or.reduceat(near, row_starts, axis=0)
    return np.logical_or.reduceat(near, column_starts, axis=1) if len(columns) > len(b) else near


def sums_nearby(points: np.ndarray, first: np.ndarray, values: np.ndarray, reach: float) -> np.ndarray:
    """Per station, the sum of the ``values`` rows of all other stations within ``reach``.

    Station ``i`` lies at ``points[first[i]:first[i + 1]]``. Tiles that lie within
    reach as a whole add their total, so only those at the edge are compared
    station by station.
    """
    single = np.diff(first) == 1
    main = points[first[:-1]]
    tiles = _tiles(main, np.flatnonzero(single)) + _tiles(main, np.flatnonzero(~single))
    spots = [points[_places_of(tile, first)[0]] for tile in tiles]
    centres = np.stack([s.mean(axis=0) for s in spots])
    radii = np.array([np.linalg.norm(s - c, axis=1).max() for s, c in zip(spots, centres)])
    totals = np.stack([values[tile].sum(axis=0) for tile in tiles])
    sums = np.empty_like(values)
    for i, tile in enumerate(tiles):
        away, around = np.linalg.norm(centres - centres[i], axis=1), radii + radii[i]
        # The margin of a metre leaves close calls to the comparison of stations.
        whole = away + around < reach - 0.001
        whole[i] = False
        sums[tile] = totals[whole].sum(axis=0)
        edge = np.flatnonzero(~whole & (away - around < reach + 0.001))
        for at in range(0, len(edge), TILE):
            others = np.concatenate([tiles[j] for j in edge[at:at + TILE]])
            near = _are_near(points, first, tile, others, reach) & (tile[:, None] != others)
            sums[tile] += near.astype("float64") @ values[others]
    return sums


def _means_of_span(period: str, reach: float, span: pa.Table) -> pa.Table:
    """The neighbours' means of the wanted readings among those of one span of time."""
    places, readings = (span.column(c).combine_chunks() for c in ("places", "readings"))
    lat, lon = (np.radians(places.flatten().field(c).to_numpy()) for c in ("latitude", "longitude"))
    points = EARTH_RADIUS_KM * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    first = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())])
    station = np.repeat(np.arange(len(span)), readings.value_lengths().to_numpy())
    day, value, wanted = (readings.flatten().field(c) for c in ("day", "value", "wanted"))
    days, column = np.unique(day.to_numpy(), return_inverse=True)
    known = value.is_valid().to_numpy(zero_copy_only=False)
    table = np.zeros((len(span), 2, len(days)))
    table[station[known], 0, column[known]] = value.drop_null().to_numpy()
    table[station[known], 1, column[known]] = 1
    total, n = sums_nearby(points, first, table.reshape(len(span), -1), reach).reshape(table.shape).transpose(1, 0, 2)
    asked = wanted.to_numpy(zero_copy_only=False) & (n[station, column] > 0)
    row, k = station[asked], column[asked]
    return pa.table({
        "station_id": span.column("station_id").take(pa.array(row)), period: pa.array(days[k]).cast(pa.date32()),
        "n_neighbours": n[row, k].astype("int64"), "neighbour_mean": total[row, k] / n[row, k]})


def neighbour_means(values: DataFrame, wanted: DataFrame, stations: DataFrame, max_km: float,
                    period: str, span: str) -> DataFrame:
    """Mean ``value`` of the stations at most ``max_km`` away, for each wanted station and period.

    ``values`` holds ``station_id``, ``period`` (a date) and ``value``, one row
    each; ``wanted`` holds ``station_id`` and ``period``. Returns the wanted rows
    that have neighbours with a value, with ``n_neighbours`` and
    ``neighbour_mean``. All periods of a ``span``, "month" or "year", are computed
    together, so pairs of stations are never listed as rows.
    """
    def readings(rows: DataFrame, value: Column, asked: bool) -> DataFrame:
        return rows.select("station_id", F.trunc(period, span).alias("span"), F.struct(
            F.unix_date(period).alias("day"), value.alias("value"), F.lit(asked).alias("wanted")).alias("reading"))

    series = readings(values, F.col("value"), False).unionByName(
        readings(wanted, F.lit(None).cast("double"), True)).groupBy("station_id", "span").agg(
        F.collect_list("reading").alias("readings"))
    places = stations.groupBy("station_id").agg(F.collect_set(F.struct("latitude", "longitude")).alias("places"))
    reach = math.inf if max_km >= math.pi * EARTH_RADIUS_KM else 2 * EARTH_RADIUS_KM * math.sin(max_km / (2 * EARTH_RADIUS_KM))

    def means(readings_of_span: pa.Table) -> pa.Table:
        return _means_of_span(period, reach, readings_of_span)

    return dimension_join(series, places, "station_id").groupBy("span").applyInArrow(
        means, f"station_id string, {period} date, n_neighbours long, neighbour_mean double")
