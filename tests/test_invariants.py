"""Invariants that hold on any input: summary equals fact, outcomes partition the raw rows."""

from pyspark.sql import functions as F

from stationlake.functions import is_blank
from stationlake.operators import analytics as an
from stationlake.operators import quarantine
from stationlake.plans import queries


def _as_dict(df, key):
    return {tuple(r[k] for k in key): tuple(r) for r in df.collect()}


def test_summary_averages_equal_fact_averages(spark, data_dir):
    m = queries.Models(spark, f"{data_dir}/odd")
    for f, key in [(an.tmax_by_country, ["country_name"]),
                   (an.continent_yearly_trend, ["continent", "measurement_year"]),
                   (an.global_yearly_trend, ["measurement_year", "element"]),
                   (an.continent_monthly_profile, ["continent", "measurement_month", "element"]),
                   (an.monthly_country_climate, ["country_name", "measurement_year",
                                                 "measurement_month", "element"])]:
        assert _as_dict(f(m.fact), key) == _as_dict(f(m.summary), key), f.__name__


def test_flagged_plus_passing_is_all_rows(spark, data_dir):
    raw = queries.Models(spark, f"{data_dir}/odd").raw
    r = raw.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_blank(F.col("q_flag"))).alias("ok"),
                F.count_if(~is_blank(F.col("q_flag"))).alias("bad")).first()
    assert r.ok + r.bad == r.n


def test_rejected_plus_kept_is_all_rows(spark, data_dir):
    m = queries.Models(spark, f"{data_dir}/odd")
    rejected = quarantine.rejected_observations(m.raw, m.clean_stations).count()
    counts = {r.outcome: r.n_rows for r in quarantine.rejection_counts(m.raw, m.clean_stations).collect()}
    assert len(counts) == 7
    assert rejected + counts["kept"] == m.raw.count()
    fact_rows = m.fact.count()
    recon = quarantine.load_reconciliation(m.raw, m.clean_stations)
    assert recon.agg(F.sum("fact_rows")).first()[0] == fact_rows
    assert recon.agg(F.sum("clean_rows")).first()[0] == m.clean.count()
