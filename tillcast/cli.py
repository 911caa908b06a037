"""Command-line interface: ``python -m tillcast JOB --source FOLDER --output FOLDER``."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillcast import plans, streaming
from tillcast.models.boosting import TreeSettings
from tillcast.models.validation import load_settings
from tillcast.session import build_session
from tillcast.sources.inputs import find_inputs
from tillcast.sources.schemas import InputError
from tillcast.sources.tables import Table

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public functions with signature ``(spark, source, ...)`` in the job packages, keyed by name."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _get_job_options(job: Job) -> dict[str, object]:
    """Return the job-specific parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.name not in ("spark", "source", "output")
    }


def _named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not path:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {text!r}")
    return name, path


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast",
        description="Retail demand forecasts and sales reports on Spark.",
    )
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    help_text = (
        "Print the Parquet folders that hold a table's current rows, oldest first."
    )
    folders_parser = subparsers.add_parser(
        "folders", help=help_text, description=help_text
    )
    folders_parser.add_argument(
        "table", help="path of a table that a job has published"
    )
    folders_parser.add_argument(
        "--master", help="Spark master, if not run through spark-submit"
    )
    for name, job in sorted(discover_jobs().items()):
        help_text = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name,
            help=help_text.splitlines()[0].replace("%", "%%"),
            description=help_text,
        )
        command.set_defaults(job=job)
        command.add_argument("--source", help="folder that holds the inputs")
        command.add_argument(
            "--input",
            action="append",
            default=[],
            type=_named_path,
            metavar="NAME=PATH",
            help="path of one input",
        )
        command.add_argument("--output", required=True, help="folder for the results")
        command.add_argument(
            "--master", help="Spark master, if not run through spark-submit"
        )
        for option, default in _get_job_options(job).items():
            flag = f"--{option.replace('_', '-')}"
            if isinstance(default, TreeSettings):
                command.add_argument(
                    flag,
                    default="{}",
                    help=f"path of saved settings, or JSON changes to {default}",
                )
            elif isinstance(default, tuple):
                command.add_argument(
                    flag,
                    nargs="+",
                    type=type(default[0]) if default else int,
                    default=default,
                )
            else:
                command.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it has no ``output`` parameter, publish its result as a table named after the job."""
    options = {}
    for option, default in _get_job_options(args.job).items():
        value = getattr(args, option)
        if isinstance(default, TreeSettings):
            value = (
                replace(default, **json.loads(value))
                if value.startswith("{")
                else load_settings(spark, value)
            )
        options[option] = value
    source = {
        **(find_inputs(spark, args.source) if args.source else {}),
        **dict(args.input),
    }
    if "output" in inspect.signature(args.job).parameters:
        return args.job(spark, source, args.output, **options)
    return (
        Table(spark, f"{args.output}/{args.name}")
        .replace(args.job(spark, source, **options))
        .read()
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    try:
        if args.name == "folders":
            print(*Table(spark, args.table).folders, sep="\n")
        else:
            run(spark, args).show()
    except InputError as error:
        parser.exit(2, f"tillcast: {error}\n")
