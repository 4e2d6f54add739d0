"""Command line for scheduled runs: ``spark-submit -m stationlake`` or ``python -m stationlake``.

Commands:

- ``query NAME --root R --out PATH``: run a named query over the input root
  ``R`` and write its result as Parquet to ``PATH``.
- ``backfill --root R --lake L [--years 2020 2021 ...] [--force]``: land
  stations, then each year; prints one status line per year. Exits with
  status 1 when a year fails.
- ``land --folder F --lake L [--force]``: land a folder of yearly CSV files;
  prints one status line per year. A bad year ends the run with an error.
- ``refresh --root R --lake L [--year Y] [--force] [--no-rebuild]``: the daily
  run: land the year, append new rows by key, rebuild fact, summary and checks.
  Exits with status 2 when an error-severity check fails.
- ``dashboard --lake L --out PATH [--countries ...] [--continents ...]
  [--start-date D] [--end-date D]``: answer the dashboard tiles from the
  summary that the last refresh stored.
"""

from __future__ import annotations

import argparse
import sys

from stationlake import domain


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stationlake")
    sub = p.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a named query and write its result")
    q.add_argument("name")
    q.add_argument("--root", required=True)
    q.add_argument("--out", required=True)
    b = sub.add_parser("backfill", help="land stations and years")
    b.add_argument("--root", required=True)
    b.add_argument("--lake", required=True)
    b.add_argument("--years", type=int, nargs="+", default=list(domain.DEFAULT_YEARS))
    b.add_argument("--force", action="store_true")
    f = sub.add_parser("land", help="land a folder of yearly CSV files")
    f.add_argument("--folder", required=True)
    f.add_argument("--lake", required=True)
    f.add_argument("--force", action="store_true")
    r = sub.add_parser("refresh", help="daily refresh and rebuild")
    r.add_argument("--root", required=True)
    r.add_argument("--lake", required=True)
    r.add_argument("--year", type=int, default=domain.DEFAULT_REFRESH_YEAR)
    r.add_argument("--force", action="store_true")
    r.add_argument("--no-rebuild", action="store_true")
    d = sub.add_parser("dashboard", help="answer the dashboard tiles from the stored summary")
    d.add_argument("--lake", required=True)
    d.add_argument("--out", required=True)
    d.add_argument("--countries", nargs="+")
    d.add_argument("--continents", nargs="+")
    d.add_argument("--start-date")
    d.add_argument("--end-date")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from stationlake.operators.analytics import DashboardFilter
    from stationlake.plans import jobs, queries
    from stationlake.plans.lake import Lake
    from stationlake.session import build_session
    from stationlake.sources import InputTables

    spark = build_session()
    if args.command == "query":
        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_") or not callable(fn):
            print(f"unknown query {args.name!r}", file=sys.stderr)
            return 1
        fn(spark, args.root).write.mode("overwrite").parquet(args.out)
        return 0
    lake = Lake(spark, args.lake)
    if args.command == "dashboard":
        chosen = DashboardFilter(args.countries, args.continents, args.start_date, args.end_date)
        jobs.stored_dashboard(lake, chosen).write.mode("overwrite").parquet(args.out)
        return 0
    if args.command == "land":
        for r in jobs.land_csv_folder(lake, args.folder, args.force):
            print(f"{r.year} {r.status} {r.rows}")
        return 0
    inputs = InputTables(spark, args.root)
    if args.command == "backfill":
        results = jobs.backfill(lake, inputs.station_lines(), inputs.obs_csv_lines(),
                                args.years, args.force).collect()
        for r in results:
            print(f"{r.year} {r.status} {r.rows}")
        return 1 if any(r.status == jobs.FAILED for r in results) else 0
    appended = jobs.refresh_year(lake, inputs.obs_csv_lines(), args.year, args.force)
    print(f"appended {appended.count()} rows for {args.year}")
    if args.no_rebuild:
        return 0
    run = jobs.rebuild_models(lake, inputs.station_lines())
    print("checks passed" if run.passed else "an error check failed")
    return 0 if run.passed else 2


if __name__ == "__main__":
    sys.exit(main())
