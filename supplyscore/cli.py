"""Run a job by name: ``python -m supplyscore run <job> <store_dir> [--out DIR]``.

Jobs are the functions of ``supplyscore.plans`` and ``supplyscore.streaming``
that take ``(spark, store_dir, ...)``. The result is written as Parquet (or
CSV) to ``--out``, or its first rows are shown. Works under spark-submit.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

from supplyscore.session import configure

JOB_MODULES = (
    "supplyscore.plans.scoring",
    "supplyscore.plans.portfolio",
    "supplyscore.plans.analytics",
    "supplyscore.plans.views",
    "supplyscore.plans.quality",
    "supplyscore.plans.ingest",
    "supplyscore.plans.evidence",
    "supplyscore.plans.cleanup",
    "supplyscore.plans.repair",
    "supplyscore.plans.dossiers",
    "supplyscore.plans.migrate",
    "supplyscore.plans.reports",
    "supplyscore.plans.history",
    "supplyscore.plans.export",
    "supplyscore.plans.refresh",
    "supplyscore.plans.merge",
    "supplyscore.streaming.scores",
    "supplyscore.streaming.evidence",
    "supplyscore.streaming.feed",
)


def jobs() -> dict[str, object]:
    """Every public job function, by name."""
    found = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module_name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "store_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="supplyscore")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("store_dir")
    run.add_argument("--files", nargs="+", help="delivered files, for load_csv_files")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show without --out")
    run.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    takes_files = "paths" in inspect.signature(available[args.job]).parameters
    if takes_files != bool(args.files):
        parser.error(f"{args.job} {'needs' if takes_files else 'takes no'} --files")
    builder = configure(SparkSession.builder.appName(f"supplyscore-{args.job}"))
    builder = builder.config("spark.ui.enabled", "true" if args.ui else "false")
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.store_dir, *([args.files] if takes_files else []))
    if args.out:
        if args.format == "csv":
            from supplyscore.plans.export import write_csv

            write_csv(result, args.out)
        else:
            result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
