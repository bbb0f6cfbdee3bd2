"""Run one job from the command line.

    python -m lakeworks glucose.mrt_glucose_overview --base /data/landed --show 20
    python -m lakeworks pipelines.refresh_activity_marts --base /data/landed --out /data/out/overview

The job is `<module>.<function>` under `lakeworks.jobs`; every public job takes (spark, base).
Without `--out` the result is shown; with it, the result is written as Parquet. The session is
taken from `spark-submit` (or built locally); stateful jobs need `spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from lakeworks.session import use_utc


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeworks", description="Run one lakeworks job.")
    parser.add_argument("job", help="<module>.<function> under lakeworks.jobs, e.g. glucose.mrt_glucose_overview")
    parser.add_argument("--base", required=True, help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name or function_name.startswith("_"):
        parser.error("job must be <module>.<function>")
    job = getattr(importlib.import_module(f"lakeworks.jobs.{module_name}"), function_name)

    spark = SparkSession.builder.appName(f"lakeworks {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    use_utc(spark)
    result = job(spark, args.base)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
