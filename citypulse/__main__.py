"""Run one job from the command line.

    python -m citypulse list
    python -m citypulse district_stats /data/telemetry
    python -m citypulse zscore_anomalies /data/telemetry --out /data/results/zscore --format csv
    python -m citypulse hourly_volume /data/telemetry --as-of now --set lookback=6
    python -m citypulse refine_new_files /data/raw --set processed_path=/data/processed --set table=telemetry.readings

``root`` holds the tables as ``<name>.parquet``. Without ``--out`` the first
rows are printed; with it the whole result is written (Parquet by default).
``--set`` gives parameters of the job or its operator; a lookback is in hours.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from citypulse.plans import operations, refinery, reports, standing


def jobs() -> dict:
    found = {}
    for module in (reports, operations, refinery, standing):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def option(text: str) -> tuple[str, object]:
    """A parameter from ``name=value``; numbers are recognised, a lookback is in hours."""
    name, given, value = text.partition("=")
    if not given:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    if name == "lookback":
        return name, timedelta(hours=float(value))
    for kind in (int, float):
        try:
            return name, kind(value)
        except ValueError:
            continue
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m citypulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the whole result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--as-of", help="reporting time of a report in UTC, or 'now'")
    parser.add_argument("--set", type=option, action="append", default=[], metavar="NAME=VALUE", help="a parameter")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job or missing root; try 'list' ({len(available)} jobs)")
    spark = SparkSession.builder.appName(f"citypulse-{args.job}").getOrCreate()
    options = dict(args.set)
    if args.as_of:
        options["as_of"] = datetime.now(timezone.utc) if args.as_of == "now" else args.as_of
    result = available[args.job](spark, args.root, **options)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
