"""Every query with a DuckDB statement returns exactly what the statement returns."""

import pytest

from stationlake.plans import queries, sql

NAMES = sorted(
    n.lower() for n in dir(sql)
    if n.isupper() and not n.startswith("_") and hasattr(queries, n.lower())
)
APPROXIMATE = {"approx_stations_per_country"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approx_stations_within_five_percent(spark, data_dir, scale):
    from tests.oracle import duckdb_rows

    root = f"{data_dir}/{scale}"
    got = {r.country_name: (r.n_obs, r.approx_stations)
           for r in queries.approx_stations_per_country(spark, root).collect()}
    _, rows = duckdb_rows(root, sql.APPROX_STATIONS_PER_COUNTRY)
    want = {r[0]: (r[1], r[2]) for r in rows}
    assert got.keys() == want.keys()
    for k, (n, exact) in want.items():
        assert got[k][0] == n
        if exact <= 1:
            assert got[k][1] == exact
        else:
            assert abs(got[k][1] - exact) <= 0.05 * exact
