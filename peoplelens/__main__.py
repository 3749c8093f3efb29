"""Run one job from the command line.

    python -m peoplelens <job> <extract-folder> [--master local[*]] [--checkpoint-dir DIR] [--show N]

``<job>`` is any function of ``(spark, folder)`` in the job modules, for
example ``turnover_by_department``, ``integrate_and_validate``,
``train_and_score_attrition`` or ``nightly_refresh``.  ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect

from peoplelens.plans import attrition, ingest, jobs, nightly, pipeline
from peoplelens.session import build_session
from peoplelens.streaming import cases, employees

MODULES = [jobs, pipeline, attrition, ingest, nightly, cases, employees]


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            returns = fn.__annotations__.get("return")
            if params[:2] == ["spark", "folder"] and returns in ("DataFrame", "pyspark.sql.DataFrame"):
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="peoplelens", description="Run a workforce analytics job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(master=args.master, **conf)
    registry[args.job](spark, args.folder).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
