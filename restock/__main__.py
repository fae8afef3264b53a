"""Command line: run a query, the daily job, a backfill or feed landing.

    python -m restock query replenishment --base /data/restock --out /tmp/repl --format parquet
    python -m restock run-day --base /data/restock --date 2026-04-05 --out /lake/output [--warn] [--resume]
    python -m restock backfill --base /data/restock --as-of 2026-04-06 --days 7 --out /lake/output
    python -m restock land --base /data/restock --lake /lake
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="restock", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    sub = p.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one query and write or show its rows")
    q.add_argument("name")
    q.add_argument("--base", required=True)
    q.add_argument("--out", default=None)
    q.add_argument("--format", default="parquet")
    d = sub.add_parser("run-day", help="the daily job for one business date")
    d.add_argument("--base", required=True)
    d.add_argument("--date", required=True, type=dt.date.fromisoformat)
    d.add_argument("--out", required=True)
    d.add_argument("--lake", default=None, help="read the day's input from this landed lake")
    d.add_argument("--warn", action="store_true", help="carry on when the quality gate fails")
    d.add_argument("--skip-validation", action="store_true")
    d.add_argument("--resume", action="store_true")
    b = sub.add_parser("backfill", help="recompute the N days before a date")
    b.add_argument("--base", required=True)
    b.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    b.add_argument("--days", type=int, default=7)
    b.add_argument("--out", required=True)
    b.add_argument("--lake", default=None, help="read the input from this landed lake")
    land = sub.add_parser("land", help="land the raw order and stock feed files")
    land.add_argument("--base", required=True)
    land.add_argument("--lake", required=True)
    return p


def queries() -> dict:
    from restock.plans import catalog
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if fn.__module__ == catalog.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]}


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from restock.plans import jobs
    from restock.sinks import lake
    from restock.session import build_session
    from restock.sources.tables import Tables

    spark = build_session(args.master)
    if args.command == "query":
        df = queries()[args.name](spark, args.base)
        if args.out:
            df.write.mode("overwrite").format(args.format).save(args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "run-day":
        try:
            result = jobs.run_day(spark, Tables(spark, args.base), args.date, args.out,
                                  on_error="warn" if args.warn else "fail", skip_validation=args.skip_validation,
                                  resume=args.resume, lake_dir=args.lake)
        except jobs.QualityGateError as error:
            print(error, file=sys.stderr)
            return 2
        print(f"{args.date}: {result.replenishment.count()} reorder lines; outputs in {args.out}")
    elif args.command == "backfill":
        jobs.backfill(spark, Tables(spark, args.base), args.as_of, args.days, args.out, lake_dir=args.lake).orderBy(
            "business_date").show(args.days, truncate=False)
    elif args.command == "land":
        t = Tables(spark, args.base)
        lake.land_order_feeds(t.pos_feed_files, args.lake)
        lake.land_stock_feeds(t.stock_feed_files, args.lake)
        for name in ("orders", "stock"):
            held = lake.quarantined_files(spark, args.lake, name).count()
            print(f"{name}: {lake.landed_rows(spark, args.lake, name).count()} rows in the lake, {held} files in quarantine")
    return 0


if __name__ == "__main__":
    sys.exit(main())
