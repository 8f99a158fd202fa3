"""Command line for the scheduled jobs.

    python -m rinkstats refresh  --tables DIR --work DIR --publish DIR [--full]
    python -m rinkstats backfill --tables DIR --out DIR [--batches N]
    python -m rinkstats careers  --tables DIR --out DIR [--policy most_games]

``refresh`` is the weekly job: optional full backfill, refresh of the latest
season, career rollup and CSV publication. ``backfill`` writes the history of
the backfill leagues as a resumable, season-partitioned table. ``careers``
writes the career table as Parquet.
"""

from __future__ import annotations

import argparse

from rinkstats.operators.career import career_table
from rinkstats.plans.backfill import write_backfill
from rinkstats.plans.publish import refresh_and_publish
from rinkstats.session import build_session
from rinkstats.sources import tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rinkstats")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="weekly refresh, rollup and publication")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--work", required=True, help="new folder for the refreshed history")
    refresh.add_argument("--publish", required=True, help="folder of the published career CSV")
    refresh.add_argument("--full", action="store_true", help="add the full backfill first")
    backfill = sub.add_parser("backfill", help="resumable history load of backfill leagues")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--out", required=True)
    backfill.add_argument("--batches", type=int, default=8)
    careers = sub.add_parser("careers", help="career table as Parquet")
    careers.add_argument("--tables", required=True)
    careers.add_argument("--out", required=True)
    careers.add_argument("--policy", default="alphabetical", choices=["alphabetical", "most_games"])
    args = parser.parse_args(argv)

    spark = build_session()
    t = args.tables
    if args.command == "refresh":
        published = refresh_and_publish(
            tables.history(spark, t), tables.seasons(spark, t), tables.leagues(spark, t),
            tables.divisions(spark, t), tables.pages(spark, t), args.work, args.publish, args.full)
        print(f"published {published.count()} careers to {args.publish}")
    elif args.command == "backfill":
        written = write_backfill(tables.leagues(spark, t), tables.seasons(spark, t),
                                 tables.divisions(spark, t), tables.pages(spark, t), args.out,
                                 batches=args.batches)
        print(f"backfill holds {written.count()} lines at {args.out}")
    else:
        career_table(tables.history(spark, t), tables.seasons(spark, t), args.policy) \
            .write.parquet(args.out)
        print(f"careers written to {args.out}")


if __name__ == "__main__":
    main()
