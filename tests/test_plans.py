"""Physical plans: broadcast joins, pushed filters, pruned columns, no Python UDFs."""

import contextlib
import io

from stationlake.plans import queries


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


_plan = _formatted


def test_fact_broadcasts_the_checked_station_side(spark, data_dir):
    m = queries.Models(spark, f"{data_dir}/sf0.01")
    plan = _formatted(m.fact)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scan_pushes_filters_and_prunes_columns(spark, data_dir):
    df = queries.tmax_by_country(spark, f"{data_dir}/sf0.01")
    plan = _formatted(df)
    assert "PushedFilters: [IsNotNull(element), In(element, [PRCP,SNOW,SNWD,TMAX,TMIN])" in plan
    assert "EqualTo(element,TMAX)" in plan
    assert "ReadSchema: struct<station_id:string,element:string,data_value:bigint,q_flag:string>" in plan


def test_no_python_udfs_in_any_read_query(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ["country_tmax_ranking", "check_suite", "quality_report", "rejected_observations",
                 "corrected_readings", "tmax_quantiles_by_continent", "csv_observation_scan",
                 "station_line_rejects", "seasonal_temperature", "fact_duplicate_keys"]:
        plan = _plan(getattr(queries, name)(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_profiles_aggregate_partially_before_the_shuffle(spark, data_dir):
    plan = _formatted(queries.quality_report(spark, f"{data_dir}/sf0.01"))
    assert "partial_count" in plan


def test_top_readings_use_take_ordered(spark, data_dir):
    plan = _formatted(queries.hottest_readings(spark, f"{data_dir}/sf0.01"))
    assert "TakeOrderedAndProject" in plan


def test_days_for_gap_filling_are_dealt_once_and_hold_only_their_element(spark, data_dir, monkeypatch):
    staged = []
    monkeypatch.setattr(queries.Lake, "stage", lambda self, df, name: staged.append(df) or df)
    days = queries._tmax_days(queries.Models(spark, f"{data_dir}/sf0.01"))
    assert days.where("tmax_c is null").count() == 0
    plan = _formatted(staged[0])
    shuffles = [line for line in plan.splitlines() if "Arguments: hashpartitioning(" in line]
    assert len(shuffles) == 1 and "country_name" not in shuffles[0]
