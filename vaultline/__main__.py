"""Run one query from the command line.

    python -m vaultline daily_transactions /data/raw --show 20
    python -m vaultline daily_batch_run /data/raw
    python -m vaultline fraud_by_day /data/raw --out /data/reports/fraud_by_day

Queries are the functions of ``vaultline.plans.queries`` and
``vaultline.plans.batch``; ``--list`` prints their names.  With ``--out`` the
result is written as Parquet to a new folder; otherwise rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vaultline.plans import batch, queries


def available() -> dict:
    out = {}
    for module in (queries, batch):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if fn.__module__ == module.__name__ and not name.startswith("_") and required == ["spark", "source_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vaultline", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list query names")
    args = parser.parse_args(argv)
    found = available()
    if args.list or not args.query:
        print("\n".join(sorted(found)))
        return 0
    if args.query not in found or not args.source_dir:
        parser.error(f"unknown query {args.query!r} or missing source folder")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"vaultline {args.query}").getOrCreate()
    df = found[args.query](spark, args.source_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
