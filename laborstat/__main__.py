"""Run one job from the command line and store its result.

    python -m laborstat --list
    python -m laborstat employment_totals /data/ces /results/employment_totals
    spark-submit laborstat/__main__.py wage_change /data/ces /results/wage_change

The source folder holds one Parquet file or folder per table; the result is
written as Parquet to the output folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from laborstat.plans import (
    adjustment,
    breadth,
    coherence,
    coverage,
    fields,
    history,
    industries,
    loading,
    outline,
    publishing,
    quality,
    ratios,
    reconcile,
    reshape,
    review,
    summaries,
    upkeep,
)
from laborstat.session import build_session
from laborstat.streaming import alerts
from laborstat.streaming import jobs as streams

_MODULES = (coverage, reshape, summaries, ratios, reconcile, fields, quality, loading, industries,
            review, upkeep, history, adjustment, breadth, publishing, outline, coherence,
            streams, alerts)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>`` job of the plan and streaming modules, by name."""
    return {name[len("run_"):]: getattr(module, name)
            for module in _MODULES for name in sorted(dir(module)) if name.startswith("run_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="laborstat", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder of delivered tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.source_dir and args.output):
        parser.error("job, source_dir and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(app_name=f"laborstat-{args.job}")
    jobs[args.job](spark, args.source_dir).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
