"""Run one job from the command line.

    python -m margelle JOB TABLES_DIR [--master local[8]] [--show 20] [--out PATH]
        [--start '2025-06-01 00:00'] [--end '2025-06-30 23:59'] [--rep NAME] [--state STATE]

JOB is the name of a batch job of `margelle.plans` (for example
price_import_rows, sales_report_from_lines, export_file_summary); `--list`
prints them. The result is shown, or written as Parquet to PATH.

Pricing jobs that write an import file take the promotion period (by default
today, 00:00 to 23:59). Sales reports take reps and states, each option as often
as needed; without them they cover all reps and the live order states.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from pyspark.sql import DataFrame

from margelle.plans import analytics_jobs, campaign_jobs, history_jobs, learning_jobs, pricing_jobs, sales_jobs
from margelle.session import build_session

MODULES = [pricing_jobs, sales_jobs, history_jobs, analytics_jobs, campaign_jobs, learning_jobs]


def jobs() -> dict:
    """Every public function of the job modules taking (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_table = sig.return_annotation in ("DataFrame", DataFrame)
            required = [p.name for p in sig.parameters.values() if p.default is p.empty]
            if required == ["spark", "tables_dir"] and returns_table:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="margelle", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--start", type=datetime.fromisoformat)
    parser.add_argument("--end", type=datetime.fromisoformat)
    parser.add_argument("--rep", dest="reps", action="append")
    parser.add_argument("--state", dest="states", action="append")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; use --list")
    job = available[args.job]
    choices = {name: getattr(args, name) for name in ("start", "end", "reps", "states")}
    choices = {name: value for name, value in choices.items() if value is not None}
    if unknown := [name for name in choices if name not in inspect.signature(job).parameters]:
        parser.error(f"{args.job} takes no {' or '.join(unknown)}")
    spark = build_session(args.master)
    result = job(spark, args.tables_dir, **choices)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
