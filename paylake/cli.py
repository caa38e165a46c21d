"""Run one named job over a lake folder and write its result.

    spark-submit --py-files paylake.zip paylake/cli.py daily_payment_totals /data/lake /data/out/totals
    python -m paylake.cli --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def jobs() -> dict:
    """Every ``(spark, root) -> DataFrame`` job of ``paylake.queries`` by name."""
    from paylake import queries

    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ == queries.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a paylake job and write its result.")
    parser.add_argument("job", nargs="?", help="job name, for example daily_payment_totals")
    parser.add_argument("root", nargs="?", help="lake folder with the raw feeds, landing area and ledgers")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.root or not args.output:
        parser.error("root and output are required")
    spark = SparkSession.builder.appName(f"paylake-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root)
    result.write.mode(args.mode).format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
