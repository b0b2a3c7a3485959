"""Run one job from the command line.

    python -m balancete JOB DATA_DIR [--out PATH] [--show N]

JOB is the name of a job function in ``balancete.plans`` (for example
``consolidate_expense_lines`` or ``top_states_mean_per_operator``). The
result is written as Parquet to ``--out`` or, without it, its first rows are
printed. The Spark session comes from the environment (``spark-submit`` or a
local default).
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

PLAN_MODULES = ("consolidation", "reports", "quality", "lookup", "periods", "groups", "files", "accounts", "responses")


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"balancete.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="balancete", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"balancete-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
