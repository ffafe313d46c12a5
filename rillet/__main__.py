"""Run a ready-made job: ``python -m rillet JOB DATA_DIR OUTPUT [--master URL]``.

The job reads the landed tables under DATA_DIR and its result is written to
OUTPUT as parquet.  ``python -m rillet --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from rillet.plans import sensors, streams, upkeep, words
from rillet.session import build_session


def available_jobs() -> dict:
    jobs = {}
    for module in (sensors, words, streams, upkeep):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rillet", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master URL (default: from spark-submit)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in jobs or not args.data_dir or not args.output:
        parser.error("give a job name from --list, a data folder and an output path")
    spark = build_session(args.master, f"rillet-{args.job}")
    jobs[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
