"""Command line: run the batch, or one named job, on a folder of accident tables.

    python -m crashlens batch DATA_DIR OUT_DIR [--format csv --suffix -2023] [--rule any_severe]
    python -m crashlens job NAME DATA_DIR [--out PATH] [--show N]
    python -m crashlens list

`batch` writes the six exports under OUT_DIR and prints the model metrics.
`job` runs one job of `crashlens.plans` and either shows its first rows or
writes the whole result as `;`-separated CSV to `--out`. The Spark session
comes from the environment (`spark-submit` settings or a local default).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from crashlens.plans import batch, dashboard, modeling, quality, reports, streams, tables
from crashlens.sources.readers import load_raw_tables
from crashlens.sources.writers import write_csv

JOB_MODULES = (tables, reports, quality, dashboard, modeling, batch, streams)


def jobs() -> dict:
    """Every job of the plans modules: public functions taking (spark, data_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("batch", help="run the whole batch and write its exports")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--suffix", default="", help="file name suffix, such as -2023")
    run.add_argument("--rule", choices=("max_code", "any_severe"), default="max_code",
                     help="severity label: largest code at most 3, or anyone killed or hospitalised")
    one = sub.add_parser("job", help="run one named job")
    one.add_argument("name")
    one.add_argument("data_dir")
    one.add_argument("--out", help="write the result as CSV here instead of showing it")
    one.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = SparkSession.builder.appName("crashlens").getOrCreate()
    if args.command == "batch":
        tables_ = load_raw_tables(spark, args.data_dir, fmt=args.format, suffix=args.suffix)
        result = batch.run_batch(tables_, args.out_dir, rule=args.rule)
        result.metrics.show(truncate=False)
        return 0
    registry = jobs()
    if args.name not in registry:
        print(f"unknown job {args.name!r}; see `python -m crashlens list`", file=sys.stderr)
        return 2
    df = registry[args.name](spark, args.data_dir)
    if args.out:
        write_csv(df, args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
