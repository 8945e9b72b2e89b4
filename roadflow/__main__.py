"""Run a job from the command line.

    python -m roadflow list
    python -m roadflow <job> <tables_dir> [name=value ...] [--out PATH] [--format parquet|csv|json] [--show N]

A job takes the folder holding the Parquet tables (``<name>.parquet``) and its own
settings, such as ``as_of="2025-03-26 12:00:00"`` or ``as_of=now``; its result is written
to ``--out``, which must not exist yet, or, without it, the first ``--show`` rows are
printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from roadflow.plans import capture, events, frames, models, reports, storage, streams


def jobs() -> dict:
    found = {}
    for module in (reports, frames, capture, events, storage, streams, models):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadflow", description="Run a roadflow job over a folder of tables.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("settings", nargs="*", help="settings of the job as name=value")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = SparkSession.builder.appName(f"roadflow-{args.job}").getOrCreate()
    settings = dict(s.split("=", 1) for s in args.settings)
    if settings.get("as_of") == "now":
        settings["as_of"] = None
    result = available[args.job](spark, args.tables_dir, **settings)
    if args.out:
        result.write.format(args.format).option("header", True).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
