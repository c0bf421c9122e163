"""Run one keyflow job from the command line.

    python -m keyflow clicks_per_region /data/tables --show 20
    spark-submit --master yarn keyflow/__main__.py clicks_per_region /data/tables

The job name is the name of a job function in ``keyflow.plans`` or ``keyflow.streaming.jobs``;
its tables are written below ``spark.checkpoint.dir`` and its result is shown.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = ["keyflow.plans.clicks", "keyflow.plans.changelog", "keyflow.plans.enrich", "keyflow.plans.counts",
           "keyflow.plans.records", "keyflow.plans.incremental", "keyflow.streaming.jobs"]


def find_job(name: str):
    """The job function called ``name`` (a function of spark and a folder of tables)."""
    for module_name in MODULES:
        fn = getattr(importlib.import_module(module_name), name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module_name:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keyflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. clicks_per_region")
    parser.add_argument("tables", help="folder holding user_clicks, user_regions and topic_records")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from keyflow.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"keyflow-{args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = find_job(args.job)(spark, args.tables)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
