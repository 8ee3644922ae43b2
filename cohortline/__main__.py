"""Command line: ``python -m cohortline <command> --tables DIR [--run-date YYYY-MM-DD]``.

Commands:
  daily-run     extract, deliver and merge both label states for the run date
  store-scores  load the score table into the cohort-partitioned store (and its update index)
  store-votes   load the vote table by month, with everyone's latest votes as the run date begins
  extract       write the day's wide extract and print its row count

Run it with ``spark-submit -m``-style launchers or plain ``python``; cluster
settings (master, shuffle partitions, ``spark.checkpoint.dir``) come from the
launcher.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt

from cohortline.config import RunConfig
from cohortline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortline")
    parser.add_argument("command", choices=["daily-run", "store-scores", "store-votes", "extract"])
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    parser.add_argument("--run-date", default=None, help="run date; the cohort is the day before")
    parser.add_argument("--application", default=None)
    parser.add_argument("--score-store", default=None, help="folder of the cohort-partitioned score store")
    parser.add_argument("--vote-store", default=None, help="folder of the votes by month and their starting point")
    args = parser.parse_args(argv)

    cfg = RunConfig()
    if args.run_date:
        cfg = dataclasses.replace(cfg, run_date=dt.date.fromisoformat(args.run_date))
    if args.application:
        cfg = dataclasses.replace(cfg, application=args.application)
    if args.score_store:
        cfg = dataclasses.replace(cfg, score_store=args.score_store)
    if args.vote_store:
        cfg = dataclasses.replace(cfg, vote_store=args.vote_store)
    spark = build_session()

    if args.command == "daily-run":
        from cohortline.plans.daily import run_day

        out = run_day(spark, args.tables, cfg)
        print(f"delivery: {out.delivery['folder']}")
        print(f"demographic labels: {out.demographics.count()}, interest labels: {out.interests.count()}")
    elif args.command == "store-scores":
        from cohortline.plans.monitoring import store_scores
        from cohortline.sources.tables import Tables

        if not args.score_store:
            parser.error("store-scores needs --score-store")
        store_scores(Tables(spark, args.tables).scores, args.score_store)
    elif args.command == "store-votes":
        from cohortline.plans.monitoring import store_votes
        from cohortline.session import use_utc
        from cohortline.sources.tables import Tables

        if not args.vote_store:
            parser.error("store-votes needs --vote-store")
        use_utc(spark)
        start = dt.datetime.combine(cfg.run_date, dt.time(), dt.timezone.utc)
        store_votes(Tables(spark, args.tables).votes, args.vote_store, int(start.timestamp() * 1000))
    else:
        from cohortline.plans.extract import stored_extract

        print(f"extract rows: {stored_extract(spark, args.tables, cfg).count()}")


if __name__ == "__main__":
    main()
