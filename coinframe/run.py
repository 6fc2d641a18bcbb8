"""Run one job from the command line.

    python -m coinframe.run plans.layers.build_mart_volatility /data/market --output /lake/mart
    python -m coinframe.run plans.checks.daily_quality_checks /data/market --param as_of="2026-07-01 12:00:00" --show 10

The job is named by its module path under ``coinframe`` and function name;
``--param key=value`` passes keyword parameters (numbers are converted;
dates and timestamps are given in ISO form). The result is written as a new
version under ``--output`` (Parquet) and/or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib

from coinframe.session import build_session
from coinframe.sources import sinks


def parse_value(text: str):
    """A parameter value: an int or a float when it reads as one, else the text itself."""
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def resolve(job: str):
    """The job function named ``module.function`` under ``coinframe``."""
    module_name, _, function_name = job.rpartition(".")
    module = importlib.import_module(f"coinframe.{module_name}")
    return getattr(module, function_name)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job, write and/or show its result."""
    parser = argparse.ArgumentParser(description="Run a coinframe job over a folder of tables.")
    parser.add_argument("job", help="module.function under coinframe, e.g. plans.layers.build_mart_volatility")
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--param", action="append", default=[], help="keyword parameter as key=value")
    parser.add_argument("--output", help="table folder to write the result to, as a new version")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)

    params = {key: parse_value(value) for key, value in (p.split("=", 1) for p in args.param)}
    spark = build_session(app_name=f"coinframe {args.job}", master=args.master)
    result = resolve(args.job)(spark, args.data_dir, **params)
    if args.output:
        path = sinks.write_version(result, args.output)
        print(path)
        result = spark.read.parquet(path)  # show what was written instead of computing it again
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
