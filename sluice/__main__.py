"""Run one job and write its result as Parquet.

    python -m sluice plans.ticks:tick_anomalies /data/tables /data/out/anomalies

The job is named as ``<module under sluice>:<function>``; the function takes
``(spark, tables_folder)``. The session comes from the usual Spark settings
(spark-submit, spark-defaults.conf); the output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sluice", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function, e.g. plans.ticks:tick_anomalies")
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="new folder for the result")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"sluice.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"sluice {args.job}").getOrCreate()
    job(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
