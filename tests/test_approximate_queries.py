"""Queries without an exact statement, checked against brute-force answers."""

import bisect

import pytest

from stationlake.plans import queries, sql
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_are_values_within_rank_tolerance(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {r.continent: r for r in queries.tmax_quantiles_by_continent(spark, root).collect()}
    _, rows = duckdb_rows(root, sql.over_models(
        "SELECT continent, list_sort(list(measurement_value)) FROM daily_fact "
        "WHERE element = 'TMAX' GROUP BY continent"))
    assert set(got) == {r[0] for r in rows}
    for continent, values in rows:
        r = got[continent]
        n = len(values)
        assert r.n_obs == n
        assert r.p10_c <= r.p50_c <= r.p90_c
        for q, v in ((0.1, r.p10_c), (0.5, r.p50_c), (0.9, r.p90_c)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, "the quantile is a value that occurs"
            # Some rank of this value lies within 1% of n of the target rank.
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_storage_report_sizes(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.year: r for r in queries.storage_report(spark, root).collect()}
    _, rows = duckdb_rows(root, "SELECT CAST(substr(file_name, 1, 4) AS INTEGER), "
                                "SUM(strlen(line) + 1) FROM obs_csv_lines GROUP BY 1")
    assert set(got) == {r[0] for r in rows}
    for year, csv_bytes in rows:
        r = got[year]
        assert r.csv_mib == pytest.approx(csv_bytes / 1048576)
        assert r.parquet_mib > 0
        assert r.pct_saved == pytest.approx(100 - 100 * r.parquet_mib / r.csv_mib)
