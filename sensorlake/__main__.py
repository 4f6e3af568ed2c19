"""Run one named job over a table folder and write or show its result.

    python -m sensorlake daily_resource_activity /data/city --output /data/out/daily
    spark-submit --py-files sensorlake.zip sensorlake/__main__.py JOB DATA_DIR --output PATH

The job is looked up by name in the ``sensorlake.plans`` modules. Without
``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import build_session

PLAN_MODULES = ("readings", "summaries", "catalog", "timeline", "weather", "quality", "reports", "sqlreports", "streams")


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name`` in one of the plans modules."""
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"sensorlake.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", None) == module.__name__:
            return job
    raise SystemExit(f"No job named {name!r} in sensorlake.plans.")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sensorlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. daily_resource_activity")
    parser.add_argument("data_dir", help="folder holding one Parquet table per name")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = build_session(f"sensorlake-{args.job}")
    result = find_job(args.job)(spark, args.data_dir)
    if args.output:
        result.write.format(args.format).mode(args.mode).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
