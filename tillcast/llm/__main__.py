"""Command-line interface: ``python -m tillcast.llm JOB --source FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from tillcast.llm import jobs
from tillcast.session import build_session

JOBS = (
    jobs.html_extraction,
    jobs.line_dedup,
    jobs.exact_groups,
    jobs.simhash_groups,
    jobs.lm_scores,
    jobs.toxicity_scores,
    jobs.file_licenses,
    jobs.bpe_round_trip,
    jobs.packing_layout,
    jobs.training_sequences,
    jobs.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillcast.llm", description="Prepare a text corpus for training, on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--source", required=True, help="folder that holds the Parquet tables"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
        command.add_argument(
            "--master", help="Spark master, if not run through spark-submit"
        )
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
