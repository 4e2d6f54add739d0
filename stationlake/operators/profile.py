"""Profiles of raw and loaded data: counts, gaps, flags and element frequencies.

Each profile is one aggregation pass with partial aggregation; rankings and
roll-ups then run over the aggregated rows (years x elements), which are
bounded no matter how large the input is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions import average_of_tenths, is_blank, tenths, unit_of, year_of_date_text

TOP_ELEMENTS = 5


def _year() -> F.Column:
    return year_of_date_text(F.col("date")).alias("year")


def _pct(part: F.Column, total: F.Column) -> F.Column:
    return F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0)


def element_frequencies(raw: DataFrame) -> DataFrame:
    """Raw rows per (year, element), before any filter; NULL elements excluded."""
    return (
        raw.where(F.col("element").isNotNull())
        .groupBy(_year(), "element").agg(F.count(F.lit(1)).alias("n_rows"))
    )


def top_elements(frequencies: DataFrame, n: int = TOP_ELEMENTS) -> DataFrame:
    """The n most frequent elements of each year, ties by element name."""
    w = Window.partitionBy("year").orderBy(F.desc("n_rows"), F.asc("element"))
    return (
        frequencies.select("year", F.row_number().over(w).alias("rank"), "element", "n_rows")
        .where(F.col("rank") <= n)
    )


def quality_report(raw: DataFrame, n_top: int = TOP_ELEMENTS) -> DataFrame:
    """Per year: rows, missing and flagged counts with percentages, top elements.

    Missing means a NULL value (the -9999 sentinel is not missing); flagged
    means a non-blank quality flag. Percentages are rounded to 2 decimals,
    halves to even. Empty input gives no rows.
    """
    return report_of_counts(element_counts(raw), n_top)


def element_counts(raw: DataFrame) -> DataFrame:
    """Rows, missing and flagged values per year and element: all that the quality report needs."""
    return raw.groupBy(_year(), "element").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("data_value").isNull()).alias("missing"),
        F.count_if(~is_blank(F.col("q_flag"))).alias("flagged"),
    )


def merged_counts(counts: DataFrame) -> DataFrame:
    """One row per year and element of several ``element_counts``."""
    return counts.groupBy("year", "element").agg(*(F.sum(c).alias(c) for c in ("rows", "missing", "flagged")))


def report_of_counts(per_element: DataFrame, n_top: int = TOP_ELEMENTS) -> DataFrame:
    """The quality report from its ``element_counts``."""
    # Rank elements within each year first, so at most n_top entries per
    # year are ever collected, however many distinct element values occur.
    rank = F.row_number().over(
        Window.partitionBy("year", F.col("element").isNull())
        .orderBy(F.desc("rows"), F.asc("element")))
    ranked = per_element.withColumn("_rank", rank)
    entry = F.when(
        F.col("element").isNotNull() & (F.col("_rank") <= n_top),
        F.struct((-F.col("rows")).alias("neg"), F.col("element").alias("element")),
    )
    per_year = ranked.groupBy("year").agg(
        F.sum("rows").alias("total_rows"),
        F.sum("missing").alias("missing_values"),
        F.sum("flagged").alias("q_flagged_rows"),
        F.array_sort(F.collect_list(entry)).alias("_top"),
    )
    return per_year.select(
        "year", "total_rows", "missing_values",
        F.bround(_pct(F.col("missing_values"), F.col("total_rows")), 2).alias("missing_pct"),
        "q_flagged_rows",
        F.bround(_pct(F.col("q_flagged_rows"), F.col("total_rows")), 2).alias("q_flagged_pct"),
        F.transform("_top", lambda e: F.struct(
            e["element"].alias("element"), (-e["neg"]).alias("count"))).alias("top_elements"),
    )


def source_flag_audit(raw: DataFrame) -> DataFrame:
    """One row: total rows, rows with a blank source flag, and their percentage."""
    agg = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_blank(F.col("s_flag"))).alias("blank_s_flag"),
    )
    return agg.select(
        "total_rows", "blank_s_flag",
        _pct(F.col("blank_s_flag"), F.col("total_rows")).alias("blank_pct"),
    )


def station_counts(stations: DataFrame) -> DataFrame:
    """One row: parsed stations and distinct country codes (case-sensitive)."""
    return stations.agg(
        F.count(F.lit(1)).alias("station_count"),
        F.count_distinct("country_code").alias("country_count"),
    )


def value_gaps_by_country(measurements: DataFrame) -> DataFrame:
    """Per loaded country and element: rows, NULL values, sentinels, flagged rows."""
    v = F.col("data_value")
    return measurements.groupBy("country_code", "element").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("null_values"),
        F.count_if(v == -9999).alias("sentinel_values"),
        F.count_if(~is_blank(F.col("q_flag"))).alias("flagged"),
    )


def quality_flag_breakdown(raw: DataFrame) -> DataFrame:
    """Per (element, q_flag) among flagged rows: count and share of the element's rows."""
    flag = F.when(~is_blank(F.col("q_flag")), F.col("q_flag"))
    per_flag = raw.groupBy("element", flag.alias("q_flag")).agg(F.count(F.lit(1)).alias("n_rows"))
    # Rows here are elements x flags, a bounded relation.
    total = F.sum("n_rows").over(Window.partitionBy("element"))
    return (
        per_flag.select("element", "q_flag", "n_rows", total.alias("_element_rows"))
        .where(F.col("q_flag").isNotNull())
        .select("element", "q_flag", "n_rows",
                (F.col("n_rows").cast("double") / F.col("_element_rows").cast("double")).alias("share"))
    )


def element_value_profile(clean: DataFrame) -> DataFrame:
    """Per core element after conversion: unit, rows, minimum, maximum, mean."""
    value = F.col("measurement_value")
    agg = clean.groupBy("element").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum(tenths(value)).alias("_sum_tenths"),
    )
    return agg.select(
        "element", unit_of(F.col("element")).alias("unit"), "n_obs", "min_value", "max_value",
        average_of_tenths(F.col("_sum_tenths"), F.col("n_obs")).alias("avg_value"),
    )
