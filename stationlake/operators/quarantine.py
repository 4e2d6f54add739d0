"""Quarantine and reconciliation: what cleaning drops, and why.

The observation-level reports classify every raw row in one pass. The only
join is with a per-station count of clean station rows, a relation bounded
by the station file and broadcast after a size check, so the raw side is
never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake import domain
from stationlake.functions import is_blank, year_of_date_text
from stationlake.operators.cleaning import valid_coordinates
from stationlake.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, checked_broadcast, tasks_for
from stationlake.schemas import RAW_OBSERVATION_COLUMNS

REASONS = (
    "country_out_of_scope", "quality_flagged", "non_core_element",
    "missing_value", "sentinel", "no_clean_station",
)
KEPT = "kept"


def station_multiplicity(clean_st: DataFrame) -> DataFrame:
    """station_id and the number of clean station rows it has."""
    return clean_st.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_station_rows"))


def _with_outcome(raw: DataFrame, clean_st: DataFrame, codes: Sequence[str],
                  max_broadcast_rows: int) -> DataFrame:
    mult = checked_broadcast(station_multiplicity(clean_st), max_broadcast_rows)
    joined = raw.join(mult, "station_id", "left")
    k = F.coalesce(F.col("n_station_rows"), F.lit(0))
    v = F.col("data_value")
    outcome = (
        F.when(~F.substring("station_id", 1, 2).isin(list(codes)), F.lit(REASONS[0]))
        .when(~is_blank(F.col("q_flag")), F.lit(REASONS[1]))
        .when(~F.col("element").isin(list(domain.CORE_ELEMENTS)), F.lit(REASONS[2]))
        .when(v.isNull(), F.lit(REASONS[3]))
        .when(v == domain.SENTINEL, F.lit(REASONS[4]))
        .when(k == 0, F.lit(REASONS[5]))
        .otherwise(F.lit(KEPT))
    )
    return joined.select(*RAW_OBSERVATION_COLUMNS, outcome.alias("outcome"),
                         k.alias("n_station_rows"))


def rejected_observations(raw: DataFrame, clean_st: DataFrame,
                          codes: Sequence[str] = domain.COUNTRY_CODES,
                          max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Every raw row that yields no fact row, with the first rule it fails."""
    out = _with_outcome(raw, clean_st, codes, max_broadcast_rows)
    return out.where(F.col("outcome") != KEPT).select(
        *RAW_OBSERVATION_COLUMNS, F.col("outcome").alias("reason"))


def rejection_counts(raw: DataFrame, clean_st: DataFrame,
                     codes: Sequence[str] = domain.COUNTRY_CODES,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Raw rows per outcome (six reasons and 'kept'), with shares summing to 1."""
    spark = raw.sparkSession
    counts = _with_outcome(raw, clean_st, codes, max_broadcast_rows).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n_rows"))
    outcomes = spark.createDataFrame([(o,) for o in (*REASONS, KEPT)], "outcome string")
    # Seven outcome rows: joining with the constant list gives zeros their row.
    full = outcomes.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce(F.col("n_rows"), F.lit(0).cast("long")).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return full.select(
        "outcome", "n_rows",
        F.try_divide(F.col("n_rows").cast("double"), total.cast("double")).alias("share"))


def load_reconciliation(raw: DataFrame, clean_st: DataFrame,
                        codes: Sequence[str] = domain.COUNTRY_CODES,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Per year: raw, loaded, clean and fact rows, and their share of raw rows.

    Fact rows include the fan-out of stations listed more than once: a clean
    reading counts once per clean station row.
    """
    out = _with_outcome(raw, clean_st, codes, max_broadcast_rows)
    o = F.col("outcome")
    clean = o.isin(KEPT, REASONS[5])
    agg = out.groupBy(year_of_date_text(F.col("date")).alias("year")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(o != REASONS[0]).alias("loaded_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.sum(F.when(o == KEPT, F.col("n_station_rows")).otherwise(F.lit(0))).cast("long")
        .alias("fact_rows"),
    )

    def pct(c: str) -> F.Column:
        return (F.col(c).cast("double") / F.col("raw_rows").cast("double") * F.lit(100.0))

    return agg.select("year", "raw_rows", "loaded_rows", "clean_rows", "fact_rows",
                      pct("loaded_rows").alias("loaded_pct"), pct("clean_rows").alias("clean_pct"),
                      pct("fact_rows").alias("fact_pct"))


def station_rejects(stations: DataFrame, codes: Sequence[str] = domain.COUNTRY_CODES) -> DataFrame:
    """Parsed stations that cleaning drops, with the first rule they fail."""
    reason = (
        F.when(~valid_coordinates(F.col("latitude"), F.col("longitude")), F.lit("bad_coordinates"))
        .when(is_blank(F.col("station_name")), F.lit("blank_name"))
        .when(~F.col("country_code").isin(list(codes)), F.lit("country_out_of_scope"))
    )
    # NULL or NaN coordinates fail the range test: treat them as bad.
    reason = F.coalesce(reason, F.when(
        F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("bad_coordinates")))
    return stations.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())


def orphan_station_counts(clean: DataFrame, clean_st: DataFrame, parsed: DataFrame) -> DataFrame:
    """Clean readings per station that has no clean station row.

    ``parsed`` tells whether the station file had a well-formed line for it.
    Readings are counted per station first, so only one row per station
    meets the (small) station relations.
    """
    per_station = clean.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rows"))
    orphans = per_station.join(clean_st.select("station_id").distinct(), "station_id", "left_anti")
    parsed_ids = parsed.select("station_id").distinct().withColumn("parsed", F.lit(True))
    return orphans.join(parsed_ids, "station_id", "left").select(
        "station_id", F.substring("station_id", 1, 2).alias("country_code"), "n_rows",
        F.coalesce(F.col("parsed"), F.lit(False)).alias("parsed"))


def fact_duplicate_keys(fact: DataFrame, clean_st: DataFrame) -> DataFrame:
    """(station, date, element) keys with more than one fact row.

    Rows are dealt by key before they are grouped: nearly all keys occur once,
    so that grouping them where they are read would only fill memory.
    """
    key = ["station_id", "measurement_date", "element"]
    rows = fact.select(*key, "measurement_value")
    per_value = rows.repartition(tasks_for(rows), *key).groupBy(*key, "measurement_value").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_value.groupBy(*key).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_values"))
    dups = per_key.where(F.col("n_rows") > 1)
    return dups.join(station_multiplicity(clean_st), "station_id", "left").select(
        *key, "n_rows", "n_values",
        F.coalesce(F.col("n_station_rows"), F.lit(0).cast("long")).alias("n_station_rows"))


def repeated_stations(clean: DataFrame, clean_st: DataFrame,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Stations with more than one clean row and the extra fact rows they cause.

    A station listed k times turns each of its n clean readings into k fact
    rows, so its fact rows are n * k and the extra rows n * (k - 1); this
    avoids materializing the join.
    """
    repeated = station_multiplicity(clean_st).where(F.col("n_station_rows") > 1)
    ids = checked_broadcast(repeated.select("station_id"), max_broadcast_rows)
    readings = clean.join(ids, "station_id", "left_semi").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_n_clean"))
    n_clean = F.coalesce(F.col("_n_clean"), F.lit(0).cast("long"))
    return repeated.join(readings, "station_id", "left").select(
        "station_id", "n_station_rows",
        (n_clean * F.col("n_station_rows")).alias("n_fact_rows"),
        (n_clean * (F.col("n_station_rows") - 1)).alias("extra_fact_rows"))
