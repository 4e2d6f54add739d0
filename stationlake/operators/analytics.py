"""Dashboard analytics over the daily fact or its pre-aggregated summary.

Averages weigh every observation equally and are exact: they are computed
from integer sums of tenths (see ``stationlake.functions.values``). Most
functions accept either the fact (one row per observation) or the summary
(one row per day, country and element carrying ``n_obs`` and
``sum_tenths``): both give identical results, and the summary is orders of
magnitude smaller, which is why the dashboard reads it.

Every aggregation here is algebraic (count, sum, min, max, or a sketch), so
Spark combines partial results before the shuffle and a hot station or
country never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake import schemas
from stationlake.functions import average_of_tenths, season_of, tenths


@dataclass(frozen=True)
class DashboardFilter:
    """Optional dashboard restrictions; an absent field restricts nothing.

    Names compare exactly. Dates are inclusive. With ``prune_years`` a date
    range also restricts ``measurement_year``, so a stored table partitioned
    by year reads only the years in range. Turn it off for relations
    computed on the fly, where the extra predicate would only repeat work.
    """

    countries: Sequence[str] | None = None
    continents: Sequence[str] | None = None
    start_date: dt.date | str | None = None
    end_date: dt.date | str | None = None
    elements: Sequence[str] | None = None
    prune_years: bool = True

    def apply(self, df: DataFrame) -> DataFrame:
        cond: Column | None = None

        def add(c: Column) -> None:
            nonlocal cond
            cond = c if cond is None else cond & c

        if self.countries is not None:
            add(F.col("country_name").isin(list(self.countries)))
        if self.continents is not None:
            add(F.col("continent").isin(list(self.continents)))
        if self.elements is not None:
            add(F.col("element").isin(list(self.elements)))
        if self.start_date is not None:
            start = _as_date(self.start_date)
            add(F.col("measurement_date") >= F.lit(start))
            if self.prune_years:
                add(F.col("measurement_year") >= F.lit(start.year))
        if self.end_date is not None:
            end = _as_date(self.end_date)
            add(F.col("measurement_date") <= F.lit(end))
            if self.prune_years:
                add(F.col("measurement_year") <= F.lit(end.year))
        return df if cond is None else df.where(cond)


NO_FILTER = DashboardFilter()


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _restrict(df: DataFrame, filters: DashboardFilter | None, elements: Sequence[str] | None) -> DataFrame:
    df = (filters or NO_FILTER).apply(df)
    if elements is not None:
        df = df.where(F.col("element").isin(list(elements)))
    return df


def _is_summary(df: DataFrame) -> bool:
    return "sum_tenths" in df.columns


def _n(df: DataFrame) -> Column:
    return F.col("n_obs") if _is_summary(df) else F.lit(1).cast("long")


def _tenths(df: DataFrame) -> Column:
    return F.col("sum_tenths") if _is_summary(df) else tenths(F.col("measurement_value"))


def _average_by(df: DataFrame, keys: Sequence[str], avg_name: str) -> DataFrame:
    """n_obs and the exact average of tenths per key, for a fact or a summary."""
    agg = df.groupBy(*keys).agg(
        F.sum(_n(df)).alias("n_obs"), F.sum(_tenths(df)).alias("_sum_tenths"),
    )
    return agg.select(
        *keys, "n_obs", average_of_tenths(F.col("_sum_tenths"), F.col("n_obs")).alias(avg_name),
    )


# -- summary -----------------------------------------------------------------

def daily_summary(fact: DataFrame) -> DataFrame:
    """Pre-aggregate the fact by day, country and element.

    sum_tenths is the exact integer sum of values in tenths, so averages
    over any grouping of summary rows equal those over the fact.
    """
    value = F.col("measurement_value")
    return fact.groupBy(*schemas.SUMMARY_KEY).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.sum(tenths(value)).alias("sum_tenths"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def merged_summary(stored: DataFrame, added: DataFrame) -> DataFrame:
    """The summary of two sets of fact rows, from the summary of each."""
    return stored.unionByName(added).groupBy(*schemas.SUMMARY_KEY).agg(
        F.sum("n_obs").alias("n_obs"), F.sum("sum_tenths").alias("sum_tenths"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))


def filtered_summary(summary: DataFrame, filters: DashboardFilter | None = None) -> DataFrame:
    """Summary rows that satisfy every given dashboard filter."""
    return (filters or NO_FILTER).apply(summary)


# -- averages ------------------------------------------------------------------

def tmax_by_country(df: DataFrame, filters: DashboardFilter | None = None) -> DataFrame:
    """Average TMAX per (country_name, continent)."""
    rows = _restrict(df, filters, ["TMAX"])
    return _average_by(rows, ["country_name", "continent"], "avg_tmax_c")


def tmax_by_continent(df: DataFrame, filters: DashboardFilter | None = None) -> DataFrame:
    """Average TMAX per continent, over observations, never over country averages."""
    rows = _restrict(df, filters, ["TMAX"])
    return _average_by(rows, ["continent"], "avg_tmax_c")


def continent_yearly_trend(df: DataFrame, filters: DashboardFilter | None = None) -> DataFrame:
    """Average TMAX per continent and year."""
    rows = _restrict(df, filters, ["TMAX"])
    return _average_by(rows, ["continent", "measurement_year"], "avg_tmax_c")


def global_yearly_trend(df: DataFrame, filters: DashboardFilter | None = None) -> DataFrame:
    """Average TMAX and TMIN per year across all countries."""
    rows = _restrict(df, filters, ["TMAX", "TMIN"])
    return _average_by(rows, ["measurement_year", "element"], "avg_c")


def continent_monthly_profile(df: DataFrame, filters: DashboardFilter | None = None) -> DataFrame:
    """Average TMAX and TMIN per continent and calendar month, all years pooled."""
    rows = _restrict(df, filters, ["TMAX", "TMIN"])
    if "measurement_month" not in rows.columns:
        rows = rows.withColumn("measurement_month", F.month("measurement_date").cast("long"))
    return _average_by(rows, ["continent", "measurement_month", "element"], "avg_c")


def monthly_country_climate(df: DataFrame, filters: DashboardFilter | None = None) -> DataFrame:
    """Average TMAX, TMIN and PRCP per country, year and month."""
    rows = _restrict(df, filters, ["TMAX", "TMIN", "PRCP"])
    if "measurement_month" not in rows.columns:
        rows = rows.withColumn("measurement_month", F.month("measurement_date").cast("long"))
    out = _average_by(
        rows, ["country_name", "measurement_year", "measurement_month", "element", "unit"],
        "avg_value",
    )
    return out.select(
        "country_name", "measurement_year", "measurement_month", "element", "unit",
        "n_obs", "avg_value",
    )


def country_yearly_change(df: DataFrame, filters: DashboardFilter | None = None) -> DataFrame:
    """Average TMAX per country and year with its change from the previous year.

    A year whose previous calendar year has no rows gets NULL; gaps are not
    bridged. The window sees the aggregated rows only.
    """
    yearly = _average_by(
        _restrict(df, filters, ["TMAX"]), ["country_name", "measurement_year"], "avg_tmax_c",
    )
    by_year = Window.partitionBy("country_name").orderBy("measurement_year")
    adjacent = F.lag("measurement_year").over(by_year) == F.col("measurement_year") - 1
    previous = F.when(adjacent, F.lag("avg_tmax_c").over(by_year))
    return yearly.withColumn("prev_avg_tmax_c", previous).select(
        "country_name", "measurement_year", "n_obs", "avg_tmax_c", "prev_avg_tmax_c",
        (F.col("avg_tmax_c") - F.col("prev_avg_tmax_c")).alias("change_c"),
    )


def continent_trend_slope(trend: DataFrame) -> DataFrame:
    """Least-squares slope of yearly average TMAX against year, per continent.

    Takes ``continent_yearly_trend`` rows; each year weighs the same. NULL
    when a continent has fewer than two years.
    """
    return trend.groupBy("continent").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("measurement_year").alias("first_year"),
        F.max("measurement_year").alias("last_year"),
        F.regr_slope("avg_tmax_c", F.col("measurement_year").cast("double")).alias("slope_c_per_year"),
    )


def year_to_date_comparison(
    summary: DataFrame, year: int = 2025, base_year: int | None = None, last_month: int = 6,
) -> DataFrame:
    """Average TMAX for January to ``last_month`` of ``year`` against ``base_year``.

    One row per country with TMAX rows in either year; a year without rows
    has n_obs 0 and a NULL average.
    """
    base = year - 1 if base_year is None else base_year
    rows = summary.where(
        (F.col("element") == "TMAX")
        & F.col("measurement_year").isin(base, year)
        & (F.month("measurement_date") <= last_month)
    )
    n, t = _n(rows), _tenths(rows)
    yr = F.col("measurement_year")
    agg = rows.groupBy("country_name").agg(
        F.sum(F.when(yr == base, n).otherwise(0)).alias("n_base"),
        F.sum(F.when(yr == base, t).otherwise(0)).alias("t_base"),
        F.sum(F.when(yr == year, n).otherwise(0)).alias("n_year"),
        F.sum(F.when(yr == year, t).otherwise(0)).alias("t_year"),
    )
    avg_base = F.try_divide(F.col("t_base").cast("double"), F.lit(10.0) * F.col("n_base").cast("double"))
    avg_year = F.try_divide(F.col("t_year").cast("double"), F.lit(10.0) * F.col("n_year").cast("double"))
    return agg.select(
        "country_name",
        F.col("n_base").alias(f"n_obs_{base}"), avg_base.alias(f"avg_tmax_{base}"),
        F.col("n_year").alias(f"n_obs_{year}"), avg_year.alias(f"avg_tmax_{year}"),
        (avg_year - avg_base).alias("change_c"),
    )


# -- rankings ------------------------------------------------------------------

def ranked_countries(by_country: DataFrame, n: int | None = None, hottest: bool = True) -> DataFrame:
    """Rank ``tmax_by_country`` rows by average, ties by country name.

    The input holds one row per country (a few hundred at most), so the
    global window sorts a bounded relation.
    """
    order = F.desc("avg_tmax_c") if hottest else F.asc("avg_tmax_c")
    w = Window.orderBy(order, F.asc("country_name"))
    ranked = by_country.select(
        F.row_number().over(w).alias("rank"),
        "country_name", "continent", "n_obs", "avg_tmax_c",
    )
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def hottest_countries(df: DataFrame, n: int = 5, filters: DashboardFilter | None = None) -> DataFrame:
    return ranked_countries(tmax_by_country(df, filters), n, hottest=True)


def coldest_countries(df: DataFrame, n: int = 5, filters: DashboardFilter | None = None) -> DataFrame:
    return ranked_countries(tmax_by_country(df, filters), n, hottest=False)


def _top_readings(fact: DataFrame, element: str, highest: bool, n: int,
                  filters: DashboardFilter | None) -> DataFrame:
    rows = _restrict(fact, filters, [element])
    value = F.desc("measurement_value") if highest else F.asc("measurement_value")
    order = [value, F.asc("measurement_date"), F.asc("station_id"), F.asc("station_name")]
    top = rows.select(
        "station_id", "station_name", "country_name", "measurement_date",
        F.col("measurement_value"),
    ).orderBy(*order).limit(n)
    # At most n rows reach the window.
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).alias("rank"),
        "station_id", "station_name", "country_name", "measurement_date",
        F.col("measurement_value").alias("value_c"),
    )


def hottest_readings(fact: DataFrame, n: int = 10, filters: DashboardFilter | None = None) -> DataFrame:
    """The n highest TMAX readings with station, country and day."""
    return _top_readings(fact, "TMAX", True, n, filters)


def coldest_readings(fact: DataFrame, n: int = 10, filters: DashboardFilter | None = None) -> DataFrame:
    """The n lowest TMIN readings with station, country and day."""
    return _top_readings(fact, "TMIN", False, n, filters)


def dashboard_tiles(summary: DataFrame, filters: DashboardFilter | None = None) -> DataFrame:
    """Both dashboard tiles: average TMAX by country, and by continent and year."""
    def tile(rows: DataFrame, name: str) -> DataFrame:
        missing = {c: F.lit(None).cast(t) for c, t in (("country_name", "string"), ("measurement_year", "bigint"))
                   if c not in rows.columns}
        return rows.withColumns(missing).select(
            F.lit(name).alias("tile"), "country_name", "continent",
            F.col("measurement_year").cast("bigint").alias("measurement_year"), "n_obs", "avg_tmax_c")

    by_year = _average_by(_restrict(summary, filters, ["TMAX"]), ["continent", "measurement_year"], "avg_tmax_c")
    return tile(tmax_by_country(summary, filters), "country").union(tile(by_year, "continent_year"))


# -- extremes, seasons, spread ---------------------------------------------------

# More days than lie between the first and the last possible date.
_DAYS = 1 << 23


def regional_extremes(fact: DataFrame, region: str, filters: DashboardFilter | None = None) -> DataFrame:
    """Per region, the highest TMAX and the lowest TMIN reading with station and day.

    ``region`` is ``country_name`` or ``continent``. Ties go to the earliest
    date, then the lowest station ID. Readings are first reduced to one number
    per station, which holds the value above the day and so needs no sort;
    stations are compared after that.
    """
    rows = _restrict(fact, filters, ["TMAX", "TMIN"])
    sign = F.when(F.col("element") == "TMAX", -1).otherwise(1)
    packed = sign * tenths(F.col("measurement_value")) * _DAYS + F.unix_date("measurement_date") + _DAYS // 2
    per_station = rows.groupBy(F.col(region).alias("region"), "element", "station_id").agg(
        F.min(packed).alias("packed"))
    best = per_station.groupBy("region", "element").agg(
        F.min(F.struct("packed", "station_id")).alias("best"))
    day = F.pmod(F.col("best.packed"), F.lit(_DAYS))
    value = sign * ((F.col("best.packed") - day) / F.lit(_DAYS)) / 10
    # Adding 0.0 turns the -0.0 a negated zero reading would give back into 0.0.
    return best.select(
        "region", "element", (value + F.lit(0.0)).alias("value_c"),
        F.date_from_unix_date((day - _DAYS // 2).cast("int")).alias("measurement_date"),
        F.col("best.station_id").alias("station_id"),
    )


def country_extremes(fact: DataFrame, filters: DashboardFilter | None = None) -> DataFrame:
    return regional_extremes(fact, "country_name", filters)


def continent_extremes(fact: DataFrame, filters: DashboardFilter | None = None) -> DataFrame:
    return regional_extremes(fact, "continent", filters)


def seasonal_temperature(fact: DataFrame, filters: DashboardFilter | None = None) -> DataFrame:
    """Average TMAX and TMIN per continent and meteorological season.

    Seasons come from the month, swapped for stations south of the equator.
    """
    rows = _restrict(fact, filters, ["TMAX", "TMIN"]).withColumn(
        "season", season_of(F.col("measurement_month"), F.col("latitude")))
    return _average_by(rows, ["continent", "season", "element"], "avg_c")


def tmax_quantiles_by_continent(
    fact: DataFrame, filters: DashboardFilter | None = None, accuracy: int = 10_000,
) -> DataFrame:
    """Approximate 10th, 50th and 90th TMAX percentiles per continent.

    Uses Spark's mergeable quantile sketch: each result is a value that
    occurs, with rank error at most n / accuracy.
    """
    rows = _restrict(fact, filters, ["TMAX"])
    q = F.percentile_approx("measurement_value", [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy("continent").agg(F.count(F.lit(1)).alias("n_obs"), q.alias("q"))
    return agg.select(
        "continent", "n_obs",
        F.col("q")[0].alias("p10_c"), F.col("q")[1].alias("p50_c"), F.col("q")[2].alias("p90_c"),
    )


def approx_stations_per_country(
    fact: DataFrame, filters: DashboardFilter | None = None, rsd: float = 0.01,
) -> DataFrame:
    """Fact rows and an approximate distinct station count per country.

    HyperLogLog++ keeps a fixed-size sketch per country, so the count needs
    no shuffle of station IDs; with ``rsd`` 0.01 it stays well within 5%.
    """
    rows = (filters or NO_FILTER).apply(fact)
    return rows.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.approx_count_distinct("station_id", rsd).alias("approx_stations"),
    )


def country_precipitation_summary(fact: DataFrame, filters: DashboardFilter | None = None) -> DataFrame:
    """Per country and year: PRCP rows, average, share of wet readings, maximum."""
    rows = _restrict(fact, filters, ["PRCP"])
    value = F.col("measurement_value")
    agg = rows.groupBy("country_name", "measurement_year").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.sum(tenths(value)).alias("_sum_tenths"),
        F.count_if(value > 0).alias("_wet"),
        F.max(value).alias("max_prcp_mm"),
    )
    return agg.select(
        "country_name", "measurement_year", "n_obs",
        average_of_tenths(F.col("_sum_tenths"), F.col("n_obs")).alias("avg_prcp_mm"),
        (F.col("_wet").cast("double") / F.col("n_obs").cast("double")).alias("wet_share"),
        "max_prcp_mm",
    )
