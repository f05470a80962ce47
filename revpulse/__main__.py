"""Run one query by name over a folder of tables.

    python -m revpulse rating_trend /data/reviews_db --show 20
    python -m revpulse weekly_review_run /data/reviews_db --out /exports/rating_trend

The query's result is shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from revpulse.session import build_session

MODULES = ["ingest", "reports", "analytics", "runs", "streams", "similarity", "learn"]

# Query names whose function is named differently in the plans.
ALIASES = {"issue_spike_check": "issue_spikes"}


def find_query(name: str):
    target = ALIASES.get(name, name)
    for mod in MODULES:
        module = importlib.import_module(f"revpulse.plans.{mod}")
        fn = getattr(module, target, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="revpulse", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    spark = build_session(args.master)
    df = find_query(args.query)(spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
