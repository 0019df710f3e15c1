"""Command line for the lake's jobs, for spark-submit or ``python -m marketlens``.

    spark-submit marketlens/cli.py daily    --landed /lake/landed --lake /lake/tables [--day 2024-03-30]
    spark-submit marketlens/cli.py backfill --landed /lake/landed --lake /lake/tables --days 2024-03-10 2024-03-15
    spark-submit marketlens/cli.py stream   --pages /landing/pages --envelopes /landing/envelopes \\
                                            --landed /lake/landed --lake /lake/stream [--day 2024-03-30]

The daily run defaults to today's date in UTC, resolved once for the whole run.
Days without input are printed and exit with status 2, so a scheduler can alert.
"""

from __future__ import annotations

import argparse
import sys

from marketlens.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.split("\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    daily = jobs.add_parser("daily", help="one day's full run")
    daily.add_argument("--landed", required=True, help="folder of the landed tables")
    daily.add_argument("--lake", required=True, help="root folder of the lake layers")
    daily.add_argument("--day", help="run day (yyyy-mm-dd); default: today in UTC")
    daily.add_argument("--with-locations", action="store_true", help="also rebuild gold locations")
    backfill = jobs.add_parser("backfill", help="rebuild bronze and silver for chosen days")
    backfill.add_argument("--landed", help="store these days' raw documents from here first")
    backfill.add_argument("--lake", required=True)
    backfill.add_argument("--days", nargs="+", required=True)
    stream = jobs.add_parser("stream", help="process every listing object landed so far")
    stream.add_argument("--pages", required=True, help="folder of landed page files")
    stream.add_argument("--envelopes", required=True, help="folder of landed envelope files")
    stream.add_argument("--landed", required=True, help="folder holding category_snapshots")
    stream.add_argument("--lake", required=True)
    stream.add_argument("--checkpoint", help="progress checkpoint (default: LAKE/_checkpoint)")
    stream.add_argument("--day", help="run day whose gold category window is kept current")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.job == "daily":
        from marketlens.plans.jobs import run_daily_refresh
        report = run_daily_refresh(spark, args.landed, args.lake, args.day, args.with_locations)
    elif args.job == "backfill":
        from marketlens.plans.jobs import run_backfill
        report = run_backfill(spark, args.lake, args.days, landed_root=args.landed)
    else:
        from marketlens.sources.landed import read_landed
        from marketlens.streaming.refresh import run_incremental_refresh
        run_incremental_refresh(spark, args.pages, args.envelopes,
                                read_landed(spark, args.landed, "category_snapshots"), args.lake,
                                args.checkpoint or f"{args.lake.rstrip('/')}/_checkpoint",
                                run_day=args.day)
        return 0
    for day in report.rebuilt_days:
        print(f"rebuilt {day}")
    for day in report.empty_days:
        print(f"no input for {day}")
    return 2 if report.empty_days else 0


if __name__ == "__main__":
    sys.exit(main())
