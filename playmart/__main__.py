"""Run one job from the command line.

    python -m playmart JOB DATA_DIR [--out PATH] [--show N]

JOB is any job in ``playmart.jobs`` or ``playmart.operator_jobs``;
DATA_DIR holds the input tables.  With ``--out`` the result is written as
Parquet, otherwise its first rows are printed.
"""
from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from playmart import jobs, operator_jobs
from playmart.session import RECOMMENDED_CONF


def _job(name: str):
    for module in (jobs, operator_jobs):
        fn = getattr(module, name, None) or getattr(module, f"{name}_job", None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m playmart")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args()
    builder = SparkSession.builder.appName(f"playmart-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = _job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
