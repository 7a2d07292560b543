"""Command line: run one job over a folder of source tables.

    python -m starloom list
    python -m starloom run JOB SOURCE_ROOT [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (replacing PATH).
"""

from __future__ import annotations

import argparse

from starloom.catalog import jobs


def main(argv: list[str] | None = None) -> None:
    """Run the command line."""
    parser = argparse.ArgumentParser(prog="starloom")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_root")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            print(name)
        return
    from starloom.session import RECOMMENDED_CONF
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"starloom-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = table[args.job](spark, args.source_root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
