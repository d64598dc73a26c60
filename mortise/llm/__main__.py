"""The command line for the corpus jobs: run one on a folder of tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from mortise.cli import (
    format_job_list,
    get_module_jobs,
    build_output_parser,
    show_or_save,
)
from mortise.llm import jobs
from mortise.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = get_module_jobs(jobs)
    parser = argparse.ArgumentParser(
        prog="python -m mortise.llm",
        description=__doc__,
        epilog=format_job_list(jobs_by_name),
        parents=[build_output_parser()],
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="folder with one NAME.parquet per table"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"mortise {args.job}", args.master)
    show_or_save(jobs_by_name[args.job](spark, args.data), args)


if __name__ == "__main__":
    main()
