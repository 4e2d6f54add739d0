"""Aggregates that work in one pass: their answers on small inputs, and the shape of their plans."""

import datetime as dt

from stationlake.operators import analytics, climate, profile

TREND = "continent string, measurement_year long, avg_tmax_c double"
FACT = ("station_id string, country_name string, continent string, element string, "
        "measurement_date date, measurement_year int, measurement_value double")


def _fact(spark, rows):
    return spark.createDataFrame(
        [(s, c, "Europe", e, dt.date.fromisoformat(d), int(d[:4]), v) for s, c, e, d, v in rows], FACT)


def test_slope_with_a_gap_year_and_with_a_single_year(spark):
    trend = spark.createDataFrame(
        [("Europe", 2020, 10.0), ("Europe", 2021, 11.0), ("Europe", 2023, 13.0), ("Asia", 2020, 9.0)], TREND)
    got = {r.continent: r for r in analytics.continent_trend_slope(trend).collect()}
    assert abs(got["Europe"].slope_c_per_year - 1.0) < 1e-12
    assert (got["Europe"].n_years, got["Europe"].first_year, got["Europe"].last_year) == (3, 2020, 2023)
    assert got["Asia"].slope_c_per_year is None


def test_yearly_change_does_not_bridge_a_gap(spark):
    fact = _fact(spark, [("A", "Norway", "TMAX", "2020-01-01", 1.0), ("A", "Norway", "TMAX", "2021-01-01", 3.0),
                         ("A", "Norway", "TMAX", "2023-01-01", 4.0)])
    got = sorted((r.measurement_year, r.prev_avg_tmax_c, r.change_c)
                 for r in analytics.country_yearly_change(fact).collect())
    assert got == [(2020, None, None), (2021, 1.0, 2.0), (2023, None, None)]


def test_extremes_take_the_earliest_day_and_then_the_lowest_station(spark):
    fact = _fact(spark, [
        ("B", "Norway", "TMAX", "1950-07-02", 30.1), ("A", "Norway", "TMAX", "1950-07-02", 30.1),
        ("A", "Norway", "TMAX", "1950-07-03", 30.1), ("A", "Norway", "TMAX", "2020-07-01", -3.0),
        ("C", "Norway", "TMIN", "2021-01-05", -0.1), ("A", "Norway", "TMIN", "2021-01-06", 0.0),
        ("A", "Sweden", "TMAX", "2021-01-06", 0.0)])
    extremes = analytics.country_extremes(fact)
    got = sorted((r.region, r.element, str(r.value_c), str(r.measurement_date), r.station_id)
                 for r in extremes.collect())
    assert got == [("Norway", "TMAX", "30.1", "1950-07-02", "A"), ("Norway", "TMIN", "-0.1", "2021-01-05", "C"),
                   ("Sweden", "TMAX", "0.0", "2021-01-06", "A")]


def test_readings_are_not_sorted(spark):
    fact = _fact(spark, [("A", "Norway", "TMAX", "2020-01-01", 1.0)])
    measurements = fact.selectExpr("station_id", "measurement_date")
    for result in (profile.element_value_profile(fact), climate.station_freshness(measurements)):
        assert "SortAggregate" not in result._jdf.queryExecution().executedPlan().toString()


def test_heat_waves_cross_months_and_end_at_a_missing_day(spark):
    days = [("A", dt.date(2020, 1, d), 0.0) for d in range(1, 30)]
    days += [("A", dt.date(2020, 1, 30), 20.0), ("A", dt.date(2020, 1, 31), 20.0), ("A", dt.date(2020, 2, 1), 30.0)]
    days += [("A", dt.date(2020, 2, d), 0.0) for d in range(2, 20)]
    # Two hot days, a day without a reading and one more hot day are no heat wave.
    days += [("A", dt.date(2020, 3, d), 0.0) for d in range(5, 25)]
    days += [("A", dt.date(2020, 3, 1), 15.0), ("A", dt.date(2020, 3, 2), 15.0), ("A", dt.date(2020, 3, 3), None),
             ("A", dt.date(2020, 3, 4), 15.0)]
    table = spark.createDataFrame([(*d, "Norway") for d in days],
                                  "station_id string, measurement_date date, tmax_c double, country_name string")
    [wave] = climate.heat_waves(table).collect()
    assert (wave.start_date, wave.end_date, wave.n_days, wave.peak_c) == (
        dt.date(2020, 1, 30), dt.date(2020, 2, 1), 3, 30.0)
    expected = (2 * (20 - 40 / 31) + 30 - 30 / 19) / 3
    assert abs(wave.mean_excess_c - expected) < 1e-9


def test_an_excess_equal_to_the_limit_is_hot(spark):
    days = [("A", dt.date(2020, 5, d), t) for d, t in enumerate([10.0, 10.0, 10.0, 0.0, 0.0, 0.0], start=1)]
    table = spark.createDataFrame([(*d, "Norway") for d in days],
                                  "station_id string, measurement_date date, tmax_c double, country_name string")
    assert [r.n_days for r in climate.heat_waves(table).collect()] == [3]
