"""Run a report from the command line and store its rows as Parquet.

    spark-submit pitchspark/__main__.py list
    spark-submit pitchspark/__main__.py run pitch_metrics --tables /data/pitching --out /out/metrics

or ``python -m pitchspark ...`` with a local Spark.  Every report job of
``plans.batch``, ``plans.storage`` and ``plans.publish`` that takes
``(spark, tables_dir)`` can be run by name.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pitchspark.plans import batch, publish, storage
from pitchspark.session import build_session


def report_jobs() -> dict:
    """Report name -> job, for every public ``(spark, tables_dir)`` function of the plans."""
    jobs = {}
    for module in (batch, storage, publish):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters
            required = [p for p, v in params.items() if v.default is inspect.Parameter.empty]
            returns = fn.__annotations__.get("return") in ("DataFrame", "'DataFrame'")
            if required == ["spark", "tables_dir"] and returns:
                jobs[name.removesuffix("_job").removesuffix("_step")] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="pitchspark", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and write its rows")
    run.add_argument("report")
    run.add_argument("--tables", required=True, help="folder with one <table>.parquet per table")
    run.add_argument("--out", required=True, help="output folder (must not exist)")
    args = parser.parse_args(argv)

    jobs = report_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.report not in jobs:
        parser.error(f"unknown report {args.report!r}; see 'list'")
    spark = build_session(f"pitchspark-{args.report}")
    jobs[args.report](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
