"""Run one job from the command line and write its result as Parquet.

    python -m starwright daily_store_snapshot <source folder> <output folder>

Some jobs keep a warehouse in a folder of its own instead, from night to night:

    python -m starwright create_warehouse <source folder> <warehouse folder>
    python -m starwright load_night <source folder> <warehouse folder> [--changes] [--late-days 60]
    python -m starwright drop_history <source folder> <warehouse folder> [--years 5]

The session takes its settings (master, ``spark.checkpoint.dir``, memory)
from ``spark-submit`` or the environment, plus the recommended settings of
:mod:`starwright.session`.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from . import jobs
from .session import build_session


def _asks_only_for_source(job: Callable) -> bool:
    needed = [p.name for p in inspect.signature(job).parameters.values() if p.default is p.empty]
    return needed == ["spark", "source_dir"]


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_")
                  and _asks_only_for_source(fn))


#: Jobs on a lasting warehouse, and the options each takes.
WAREHOUSE_JOBS = {"create_warehouse": (), "load_night": ("changes", "late_days"), "drop_history": ("years",)}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starwright", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=[*job_names(), *WAREHOUSE_JOBS])
    parser.add_argument("source_dir", help="folder holding <table>.parquet for every source table")
    parser.add_argument("output", help="folder to write the result to (must not exist), "
                                       "or that of the warehouse")
    parser.add_argument("--changes", action="store_true", help="load_night: open versions of changed members first")
    parser.add_argument("--late-days", type=int, help="load_night: how far back late lines are looked for")
    parser.add_argument("--years", type=int, default=5, help="drop_history: years of facts to keep")
    args = parser.parse_args(argv)
    spark = build_session()
    job = getattr(jobs, args.job)
    if args.job in WAREHOUSE_JOBS:
        job(spark, args.source_dir, args.output, **{name: getattr(args, name) for name in WAREHOUSE_JOBS[args.job]})
    else:
        job(spark, args.source_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
