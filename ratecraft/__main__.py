"""Run one job from the command line.

    python -m ratecraft JOB FOLDER [--output PATH] [--show N]

FOLDER holds the input tables as Parquet (``loans_a``, ``loans_b``,
``model_nodes``, ``score_requests``).  With ``--output`` the result is
written there as Parquet (replacing an older result); otherwise the first N
rows are printed.  ``python -m ratecraft --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function of (spark, folder), from the jobs modules."""
    from ratecraft.plans import jobs, model_jobs, stream_jobs
    found = {}
    for module in (jobs, model_jobs, stream_jobs):
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ratecraft", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    spark = SparkSession.builder.appName(f"ratecraft-{args.job}").getOrCreate()
    result = found[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
