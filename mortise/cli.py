"""Command-line interface to list or run jobs, join two Parquet tables or query tables with SQL."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from mortise import jobs
from mortise.operators.joins import join
from mortise.session import build_session
from mortise.sinks.folders import Folder
from mortise.sinks.preview import PREVIEW_ROWS
from mortise.sources.scripts import run_sql, store_sql

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs() -> Jobs:
    """Return the jobs from all modules in ``mortise.jobs``, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        registry |= get_module_jobs(
            importlib.import_module(f"{jobs.__name__}.{module_info.name}")
        )
    return registry


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the module's public functions with signature ``(spark, data_dir) -> DataFrame``."""
    return {
        name: member for name, member in vars(module).items() if _is_job(name, member)
    }


def format_job_list(registry: Jobs) -> str:
    """Format one line per job, with its name and docstring summary."""
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in registry.items()
    }
    return "\n".join(f"{name:28}{summary}" for name, summary in summaries.items())


def build_output_parser() -> argparse.ArgumentParser:
    """Build the parent parser shared by all commands that produce a DataFrame."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument(
        "--save", help="write the result to this new folder instead of printing it"
    )
    parser.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="how many rows to print"
    )
    return parser


def show_or_save(df: DataFrame, options: argparse.Namespace) -> None:
    """Print ``df`` or write it as Parquet, according to the :func:`build_output_parser` options."""
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(format_job_list(discover_jobs()))
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("mortise").setLevel(logging.INFO)
    spark = build_session(f"mortise {options.command}", options.master)
    show_or_save(options.run(spark, options), options)


def _is_job(name: str, candidate: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(candidate):
        return False
    signature = inspect.signature(candidate)
    required = [
        param.name
        for param in signature.parameters.values()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    if options.output is None:
        return job(spark, options.data)
    if "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} keeps no tables; use --save to store its result"
        )
    return job(spark, options.data, options.output)


def _run_join(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    on = None
    if options.on:
        key_pairs = (key.partition("=") for key in options.on)
        on = {left_key: right_key or left_key for left_key, _, right_key in key_pairs}
    left = spark.read.parquet(options.left)
    right = spark.read.parquet(options.right)
    return join(left, right, on, options.how, null_safe=options.null_safe)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    script = (
        options.text
        if options.file is None
        else options.file.read_text(encoding="utf-8")
    )
    tables = {name: spark.read.parquet(path) for name, path in options.table}
    if options.output:
        return store_sql(Folder(spark, options.output), script, tables)
    return run_sql(spark, script, tables)


def _build_parser() -> argparse.ArgumentParser:
    common = build_output_parser()
    parser = argparse.ArgumentParser(prog="mortise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser("run", parents=[common], help="run a job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder with one NAME.parquet per table"
    )
    run_parser.add_argument(
        "--output", help="folder for the job's tables; use it again to resume"
    )
    run_parser.set_defaults(run=_run_job)

    join_parser = subparsers.add_parser(
        "join", parents=[common], help="join two Parquet tables"
    )
    join_parser.add_argument("left")
    join_parser.add_argument("right")
    join_parser.add_argument(
        "--on", nargs="+", metavar="KEY", help="NAME or LEFT_NAME=RIGHT_NAME"
    )
    join_parser.add_argument("--how", default="inner", help="any of Spark's join types")
    join_parser.add_argument(
        "--null-safe", action="store_true", help="let null keys match"
    )
    join_parser.set_defaults(run=_run_join)

    sql_parser = subparsers.add_parser(
        "sql", parents=[common], help="run SQL statements over named tables"
    )
    script_group = sql_parser.add_mutually_exclusive_group(required=True)
    script_group.add_argument("--text", help="the statements, separated by semicolons")
    script_group.add_argument("--file", type=Path, help="a file that holds them")
    sql_parser.add_argument(
        "--table", nargs=2, action="append", default=[], metavar=("NAME", "PATH")
    )
    sql_parser.add_argument(
        "--output", help="keep the last result as the stored table in this folder"
    )
    sql_parser.set_defaults(run=_run_sql)
    return parser
