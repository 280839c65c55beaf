"""Run one job from the command line.

    python -m vitrine --list
    python -m vitrine kpi_transaction_value_qoq /data/raw
    python -m vitrine kpi_customer_lifetime_value /data/raw --out /data/out/clv

With ``--out`` the result is written as Parquet (replacing what is there);
otherwise the first rows are shown. Submit it with ``spark-submit`` to run on a
cluster: the session comes from the submitting environment.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from vitrine.plans import queries


def jobs() -> dict:
    """Query jobs by name: every public function of ``vitrine.plans.queries`` taking (spark, folder)."""
    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vitrine", description="Run a marketplace analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the raw tables as <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")
    spark = SparkSession.builder.appName(f"vitrine {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
