"""Departures from what is normal for a station: outliers, filled gaps, trends and breaks.

All work from each station's own mean of the calendar month, so that stations
of different climates can be compared and averaged.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions import average_of_tenths, tenths
from stationlake.operators.joins import dimension_join
from stationlake.operators.neighbours import neighbour_means

NORMAL_YEARS = (2020, 2024)
CELL_DEGREES = 5


def station_anomalies(clean: DataFrame, n_sd: float = 3) -> DataFrame:
    """Readings more than ``n_sd`` sample standard deviations from their station's monthly mean.

    A group is one station, element and calendar month over all years, the
    judged reading included. Both sides of the comparison are whole numbers, so
    a reading exactly on the limit is never reported. Groups are summed before
    they are joined, so one station with most of the readings is spread.
    """
    group = ["station_id", "element", "_month"]
    readings = clean.withColumn("_month", F.month("measurement_date")).withColumn("_t", tenths(F.col("measurement_value")))
    wide = F.col("_t").cast("decimal(19,0)")
    groups = readings.groupBy(*group).agg(
        F.count("*").alias("n_obs"), F.sum("_t").alias("_sum"), F.sum(wide * wide).alias("_squares"))

    def whole(c: Column) -> Column:
        return c.cast("decimal(38,0)")

    n, total = whole(F.col("n_obs")), whole(F.col("_sum"))
    # n * (n - 1) * variance, and n times the distance from the mean.
    spread = whole(n * F.col("_squares")) - whole(total * total)
    distance = whole(n * F.col("_t")) - total
    top, bottom = Decimal(str(n_sd)).as_integer_ratio()
    beyond = (whole(whole(distance * distance) * (n - 1)) * F.lit(bottom * bottom)
              > whole(whole(spread) * n) * F.lit(top * top))
    mean = average_of_tenths(F.col("_sum"), F.col("n_obs"))
    sd = F.sqrt(spread.cast("double") / (F.col("n_obs") * (F.col("n_obs") - 1.0))) / 10.0
    return readings.join(groups, group).where(beyond).select(
        "station_id", "country_code", "measurement_date", "element", "measurement_value", "unit", "n_obs",
        mean.alias("mean_value"), sd.alias("sd_value"), ((F.col("measurement_value") - mean) / sd).alias("deviation_sd"))


def monthly_means(days: DataFrame) -> DataFrame:
    """Mean of each station's days in one month of one year, for TMAX and TMIN.

    Takes ``station_day_table`` rows; returns ``station_id, measurement_year,
    measurement_month, element, monthly_mean``.
    """
    readings = days.select(
        "station_id", F.year("measurement_date").cast("long").alias("measurement_year"),
        F.month("measurement_date").cast("long").alias("measurement_month"),
        F.inline(F.array(*(F.struct(F.lit(element).alias("element"), tenths(F.col(column)).alias("_t"))
                           for element, column in (("TMAX", "tmax_c"), ("TMIN", "tmin_c"))))))
    means = readings.where(F.col("_t").isNotNull()).groupBy(
        "station_id", "measurement_year", "measurement_month", "element")
    return means.agg(average_of_tenths(F.sum("_t"), F.count("_t")).alias("monthly_mean"))


def gridded_temperature_anomaly(days: DataFrame, stations: DataFrame,
                                normal_years: tuple[int, int] = NORMAL_YEARS) -> DataFrame:
    """Global temperature anomaly per month: stations averaged by grid cell, cells weighted by their area.

    A station's normal averages its monthly means of ``normal_years``; calendar
    months without all of these years are left out. Cells span five degrees from
    latitude -90 and longitude -180, lower edges included; latitude 90 belongs to
    the top cells and longitude 180 counts as -180. A station listed in several
    cells counts once in each, and once in ``n_stations``.
    """
    first, last = normal_years
    same = Window.partitionBy("station_id", "element", "measurement_month")
    normal = F.when(F.col("measurement_year").between(first, last), F.col("monthly_mean"))
    anomalies = monthly_means(days).select(
        "*", F.count(normal).over(same).alias("_years"), F.avg(normal).over(same).alias("_normal")
    ).where(F.col("_years") == last - first + 1).withColumn("_anomaly", F.col("monthly_mean") - F.col("_normal"))

    rows = 180 // CELL_DEGREES
    row = F.least(F.floor((F.col("latitude") + 90) / CELL_DEGREES), F.lit(rows - 1))
    column = F.floor((F.col("longitude") + 180) / CELL_DEGREES) % (2 * rows)
    cells = stations.select("station_id", row.alias("_row"), column.alias("_column")).distinct()
    first_cell = F.row_number().over(Window.partitionBy("station_id").orderBy("_row", "_column")) == 1
    cells = cells.withColumn("_counted", first_cell.cast("long"))
    month = ["measurement_year", "measurement_month", "element"]
    by_cell = dimension_join(anomalies, cells, "station_id").groupBy(*month, "_row", "_column").agg(
        F.avg("_anomaly").alias("_anomaly"), F.sum("_counted").alias("_stations"))
    weight = F.cos(F.radians(F.col("_row") * CELL_DEGREES - 90 + CELL_DEGREES / 2))
    return by_cell.groupBy(*month).agg(
        F.sum("_stations").alias("n_stations"), F.count("*").alias("n_cells"),
        (F.sum(F.col("_anomaly") * weight) / F.sum(weight)).alias("anomaly_c"))


def gap_filled_tmax(days: DataFrame, stations: DataFrame, max_km: float = 500.0) -> DataFrame:
    """An unbroken daily series of ``tmax_c`` per station, from its first to its last day with a reading.

    Takes ``station_day_table`` rows, which are read several times. A missing
    day gets the station's mean of the calendar month plus the mean departure of
    its neighbours that day, which are the stations at most ``max_km`` away that
    have a reading. Without neighbours it gets the monthly mean, and NULL where
    the station has none. Estimates never feed other estimates.
    """
    readings = days.where(F.col("tmax_c").isNotNull()).select("station_id", "measurement_date", "tmax_c")
    month = F.month("measurement_date").alias("_month")
    normals = readings.groupBy("station_id", month).agg(
        average_of_tenths(F.sum(tenths(F.col("tmax_c"))), F.count("*")).alias("_normal"))
    same = Window.partitionBy("station_id", F.month("measurement_date"))
    normal = average_of_tenths(F.sum(tenths(F.col("tmax_c"))).over(same), F.count("*").over(same))
    departures = readings.select("station_id", "measurement_date", (F.col("tmax_c") - normal).alias("value"))
    following = F.lead("measurement_date").over(Window.partitionBy("station_id").orderBy("measurement_date"))
    gaps = readings.select("station_id", "measurement_date", following.alias("_next")).where(
        F.datediff("_next", "measurement_date") > 1).select(
        "station_id", F.explode(F.sequence(F.date_add("measurement_date", 1), F.date_sub("_next", 1)))
        .alias("measurement_date"))
    around = neighbour_means(departures, gaps, stations, max_km, "measurement_date", "month")
    estimates = gaps.select("*", month).join(normals, ["station_id", "_month"], "left").join(
        around, ["station_id", "measurement_date"], "left").select(
        "station_id", "measurement_date",
        (F.col("_normal") + F.coalesce("neighbour_mean", F.lit(0.0))).alias("tmax_c"), F.lit(True).alias("estimated"),
        F.coalesce("n_neighbours", F.lit(0)).cast("long").alias("n_neighbours"))
    return readings.select("*", F.lit(False).alias("estimated"), F.lit(0).cast("long").alias("n_neighbours")).unionByName(
        estimates)


def station_breaks(days: DataFrame, stations: DataFrame, max_km: float = 1200.0, min_months: int = 12,
                   break_score: float = 10.0) -> DataFrame:
    """Where each station's monthly TMAX jumps most against its neighbours, and whether that is a break.

    Takes ``station_day_table`` rows. Each month's departure from the station's
    calendar-month mean, less the mean departure of stations at most ``max_km``
    away, is standardized; a split before and after which at least
    ``min_months`` months lie scores the squared means of both sides, weighted
    by their months. Months without neighbours don't count, and stations whose
    difference never changes have no row.
    """
    same = Window.partitionBy("station_id", "measurement_month")
    months = monthly_means(days).where("element = 'TMAX'").select(
        "station_id", F.make_date("measurement_year", "measurement_month", F.lit(1)).alias("month"),
        (F.col("monthly_mean") - F.avg("monthly_mean").over(same)).alias("value"))
    around = neighbour_means(months, months, stations, max_km, "month", "year")
    series = months.join(around, ["station_id", "month"]).select(
        "station_id", "month", (F.col("value") - F.col("neighbour_mean")).alias("d"))
    station = Window.partitionBy("station_id")
    until = station.orderBy("month")
    split = series.select(
        "*", F.count("*").over(station).alias("n_months"), F.avg("d").over(station).alias("_mean"),
        F.stddev_samp("d").over(station).alias("_sd"), F.sum("d").over(station).alias("_all"),
        (F.row_number().over(until) - 1).alias("_k"), (F.sum("d").over(until) - F.col("d")).alias("_sum"))
    # A constant difference leaves only rounding errors.
    split = split.where((F.col("_sd") > 1e-9) & (F.col("_k") >= min_months)
                        & (F.col("n_months") - F.col("_k") >= min_months))
    before, after = F.col("_sum") / F.col("_k"), (F.col("_all") - F.col("_sum")) / (F.col("n_months") - F.col("_k"))

    def weighted(side: Column, months: Column) -> Column:
        return months * F.pow((side - F.col("_mean")) / F.col("_sd"), F.lit(2.0))

    score = weighted(before, F.col("_k")) + weighted(after, F.col("n_months") - F.col("_k"))
    best = F.max(F.struct(score.alias("score"), (-F.unix_date("month")).alias("_earliest"), "month",
                          (after - before).alias("shift_c")))
    return split.groupBy("station_id", "n_months").agg(best.alias("b")).select(
        "station_id", "n_months", F.col("b.month").alias("break_month"), "b.shift_c", "b.score",
        (F.col("b.score") >= break_score).alias("is_break"))
