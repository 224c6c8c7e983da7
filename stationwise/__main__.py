"""Command line: ``python -m stationwise list`` or ``python -m stationwise run NAME --tables DIR``.

``run`` starts a Spark session (``--master``, default ``local[*]``), runs the
named job on the tables in ``--tables`` and, with ``--output``, writes its
result there: report jobs as headerless ``;``-separated text, others as Parquet.
Jobs that keep tables between runs keep them under ``--output``. Without it the
first rows are printed. ``--set years=1990,2014`` passes a parameter to the job;
``--checkpoints`` names the shared folder that some jobs need on a cluster.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from stationwise import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def parameter(text: str) -> tuple[str, object]:
    """``name=value`` with the value as Python writes it; anything else is text."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="stationwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--output", help="folder to write the result to; must not exist")
    run.add_argument("--set", action="append", default=[], type=parameter, metavar="NAME=VALUE", help="a parameter of the job")
    run.add_argument("--checkpoints", help="folder that every executor can reach, for intermediate tables")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.command == "list":
        for name, fn in sorted(known.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.name not in known:
        parser.error(f"unknown job {args.name!r}; see 'list'")
    from pyspark.sql import SparkSession
    builder = (SparkSession.builder.master(args.master).appName(f"stationwise-{args.name}")
               .config("spark.sql.adaptive.enabled", "true"))
    if args.checkpoints:
        builder = builder.config("spark.checkpoint.dir", args.checkpoints)
    spark = builder.getOrCreate()
    fn, options = known[args.name], dict(args.set)
    folder = next((p for p in ("output", "output_root", "table_dir") if p in inspect.signature(fn).parameters), None)
    if args.output and folder:
        options[folder] = args.output
    df = fn(spark, args.tables, **options)
    if args.output and not folder:
        df.write.mode("errorifexists").parquet(args.output)
    elif folder != "output" or not args.output:
        df.show(args.rows, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
