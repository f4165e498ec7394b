"""Run one job from the command line and write its result as Parquet.

    python -m tablelens JOB DATA_DIR OUTPUT [--master local[8]] [--shuffle-partitions N]
    python -m tablelens --list

JOB is a job name such as ``vaccination_coverage`` or ``clean_housing``;
DATA_DIR holds the input tables as ``<name>.parquet``; OUTPUT must not exist.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from tablelens.plans import appraisal, housing, imports, movies, outbreak, panel, student_progress, university
from tablelens.streaming import grades as grade_stream
from tablelens.streaming import vaccinations as vaccination_stream

_MODULES = (panel, outbreak, housing, appraisal, imports, movies, university, student_progress, grade_stream, vaccination_stream)


def available_jobs() -> dict[str, object]:
    """Public functions of the job modules that take (spark, data_dir)."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if params[:2] == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablelens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from tablelens.session import build_session

    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    jobs[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    print(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
