"""Station anomalies, neighbours, gap filling, grid cells and breaks on small made-up series."""

import datetime as dt
import math

import numpy as np
import pytest

from stationlake.operators import anomalies, neighbours
from stationlake.operators.neighbours import station_pairs

STATIONS = "station_id string, latitude double, longitude double"
DAYS = "station_id string, measurement_date date, tmax_c double, tmin_c double"


def test_reading_on_the_limit_is_no_anomaly(spark):
    # Of three equal readings and a fourth, the fourth lies exactly 1.5 standard deviations away.
    rows = [("US1", "US", dt.date(2020 + i, 1, 1), "TMAX", 2.0 if i == 3 else 0.3, "celsius") for i in range(4)]
    rows += [("US2", "US", dt.date(2020, 1, 1), "TMAX", 5.0, "celsius")] + [rows[0][:1] + ("US", dt.date(2020, 2, 1), "TMAX", 1.0, "celsius")] * 2
    clean = spark.createDataFrame(rows, "station_id string, country_code string, measurement_date date, element string, "
                                        "measurement_value double, unit string")
    assert anomalies.station_anomalies(clean, 1.5).count() == 0
    [found] = anomalies.station_anomalies(clean, 1.499).collect()
    assert (found.measurement_value, found.n_obs) == (2.0, 4)
    assert found.deviation_sd == pytest.approx(1.5)


def plain_distance(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ([math.radians(v) for v in p] for p in (a, b))
    return 6371 * math.acos(max(-1, min(1, math.sin(lat_a) * math.sin(lat_b)
                                        + math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_a - lon_b))))


@pytest.mark.parametrize("km", [500, 5000, 30000])
def test_neighbours_across_the_date_line_and_the_poles(spark, km):
    places = [(lat, lon) for lat in (-90, -88.5, -41, 0, 3.3, 60, 89, 90) for lon in (-180, -178.2, -60, 0, 2.5, 120, 179, 180)]
    rows = [(f"S{i}", float(lat), float(lon)) for i, (lat, lon) in enumerate(places)]
    got = {tuple(r) for r in station_pairs(spark.createDataFrame(rows, STATIONS), km).collect()}
    assert got == {(f"S{i}", f"S{j}") for i, a in enumerate(places) for j, b in enumerate(places)
                   if i != j and plain_distance(a, b) <= km}


def test_gaps_take_normal_and_neighbours(spark):
    day = dt.date(2024, 1, 1)

    def at(k):
        return day + dt.timedelta(days=k)

    days = [("A", at(0), 10.0, None), ("A", at(3), 20.0, None), ("B", at(0), 0.0, None), ("B", at(1), 4.0, None),
            ("C", at(1), 9.0, None), ("C", at(2), 7.0, 1.0), ("A", at(1), None, 3.0)]
    stations = [("A", 0.0, 179.9), ("A", 50.0, 0.0), ("B", 0.0, -179.9), ("C", 0.0, 90.0)]
    got = anomalies.gap_filled_tmax(spark.createDataFrame(days, DAYS), spark.createDataFrame(stations, STATIONS))
    filled = {(r.station_id, r.measurement_date): (r.tmax_c, r.n_neighbours) for r in got.collect() if r.estimated}
    # B is 2 degrees above its normal on the second day; C is too far away.
    assert filled == {("A", at(1)): (17.0, 1), ("A", at(2)): (15.0, 0)}
    assert got.count() == 8


def test_cells_at_the_edges_of_the_grid(spark):
    # Three stations: two share the top cell, the third is listed in two cells.
    stations = [("A", 90.0, 180.0), ("B", 85.0, -180.0), ("C", 0.0, 0.0), ("C", 4.9, 4.9), ("C", 5.0, 0.0), ("D", 0.0, 0.0)]
    days = [(s, dt.date(y, 1, 1), base + (shift if y == 2024 else 0), None) for y in range(2020, 2025)
            for s, base, shift in (("A", 1.0, 5.0), ("B", -9.0, 10.0), ("C", 30.0, -5.0))]
    days.append(("D", dt.date(2024, 1, 1), 50.0, None))
    got = anomalies.gridded_temperature_anomaly(spark.createDataFrame(days, DAYS), spark.createDataFrame(stations, STATIONS))
    found = {r.measurement_year: r for r in got.collect()}
    weights = [math.cos(math.radians(lat)) for lat in (87.5, 2.5, 7.5)]
    want = (6.0 * weights[0] - 4.0 * (weights[1] + weights[2])) / sum(weights)
    assert (found[2024].n_stations, found[2024].n_cells) == (3, 3)
    assert found[2024].anomaly_c == pytest.approx(want)


def test_planted_shift_is_found_in_its_month(spark):
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(60)]
    noise = [0.1 * ((m * 7919) % 11 - 5) for m in range(60)]
    days = [(s, day, round(10 + noise[(m * k) % 60] + (2.0 if s == "A" and m >= 30 else 0), 1), None)
            for k, s in enumerate("ABCDE", 1) for m, day in enumerate(months)]
    stations = [(s, 10.0 + k, 20.0) for k, s in enumerate("ABCDE")]
    got = {r.station_id: r for r in anomalies.station_breaks(
        spark.createDataFrame(days, DAYS), spark.createDataFrame(stations, STATIONS)).collect()}
    assert got["A"].is_break and got["A"].break_month == months[30]
    assert got["A"].shift_c > 1
    alone = anomalies.station_breaks(spark.createDataFrame(days[:60], DAYS), spark.createDataFrame(stations, STATIONS))
    assert alone.count() == 0


def test_sums_over_many_stations_equal_those_of_all_pairs():
    # Made-up places; every tenth station is listed at two of them.
    random = np.random.default_rng(5)
    counts = np.where(np.arange(1500) % 10 == 0, 2, 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    points = random.normal(size=(first[-1], 3))
    points *= neighbours.EARTH_RADIUS_KM / np.linalg.norm(points, axis=1, keepdims=True)
    values = random.integers(0, 9, size=(1500, 4)).astype("float64")
    owner = np.repeat(np.arange(1500), counts)
    for reach in (0.0, 700.0, 9000.0, math.inf):
        near = np.zeros((1500, 1500), dtype=bool)
        a, b = np.nonzero(np.linalg.norm(points[:, None] - points, axis=2) <= reach)
        near[owner[a], owner[b]] = True
        np.fill_diagonal(near, False)
        assert np.array_equal(neighbours.sums_nearby(points, first, values, reach), near @ values)


def test_neighbour_means_list_no_pairs_of_stations(spark):
    days = spark.createDataFrame([(f"S{i}", dt.date(2024, 1, 1), float(i)) for i in range(300)],
                                 "station_id string, day date, value double")
    stations = spark.createDataFrame([(f"S{i}", 10.0, 20.0) for i in range(300)], STATIONS)
    means = neighbours.neighbour_means(days, days, stations, 100.0, "day", "month")
    got = {r.station_id: (r.n_neighbours, r.neighbour_mean) for r in means.collect()}
    assert got == {f"S{i}": (299, pytest.approx((44850 - i) / 299)) for i in range(300)}
    plan = means._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Generate" not in plan


def test_gaps_of_a_dense_network_take_all_neighbours(spark):
    first, gap, last = (dt.date(2024, 1, k) for k in (1, 2, 3))
    # The first station misses a day, on which the 200 others are 3 degrees above their normal.
    days = [("S0", first, 5.0, None), ("S0", last, 5.0, None)]
    days += [(f"S{i}", day, t, None) for i in range(1, 201) for day, t in ((first, 1.0), (gap, 5.5), (last, 1.0))]
    stations = [(f"S{i}", 10 + i / 100, 20.0) for i in range(201)]
    filled = anomalies.gap_filled_tmax(spark.createDataFrame(days, DAYS), spark.createDataFrame(stations, STATIONS))
    [row] = filled.where("estimated").collect()
    assert (row.station_id, row.measurement_date, row.n_neighbours) == ("S0", gap, 200)
    assert row.tmax_c == pytest.approx(8.0)
