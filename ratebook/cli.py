"""Command-line interface: `python -m ratebook <job> DATA_DIR [options]`. Options are derived from job signatures."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date
from decimal import Decimal, InvalidOperation
from typing import Any

from ratebook.jobs import Job, discover_jobs
from ratebook.session import session_builder


def iso_date(text: str) -> date:
    """Parse a yyyy-mm-dd date."""
    return date.fromisoformat(text)


def iso_date_or_empty(text: str) -> date | None:
    """Parse a yyyy-mm-dd date, or return None for an empty string."""
    return iso_date(text) if text else None


def decimal(text: str) -> Decimal:
    """Parse a Decimal, raising ValueError on invalid input."""
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


# argparse settings for each supported parameter type. Parameters of other types can only be passed from Python.
_OPTION_TYPES = {
    bool: {"action": argparse.BooleanOptionalAction},
    float: {"type": float},
    int: {"type": int},
    int | None: {"type": int},
    Decimal: {"type": decimal},
    date: {"type": iso_date},
    date | None: {"type": iso_date_or_empty},
    str: {"type": str},
    str | None: {"type": str},
    Collection[str]: {"type": str, "nargs": "*"},
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job. Defaults to the billing jobs."""
    parser = argparse.ArgumentParser(prog="ratebook", description="Run a job.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or discover_jobs()).items():
        docstring = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            job,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "data_dir",
        help="folder of the input tables, or the output folder of earlier jobs",
    )
    if "out_dir" in inspect.signature(job).parameters:
        parser.add_argument("out_dir", help="folder that the job writes its tables to")
    parser.add_argument(
        "--save-to",
        help="write the whole result to this new Parquet folder instead of a preview",
    )
    _add_options(parser, job)


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one option per job parameter, expanding dataclass parameters into one option per field."""
    for parameter in inspect.signature(target).parameters.values():
        if is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
        elif parameter.annotation in _OPTION_TYPES and parameter.name != "out_dir":
            flag = f"--{parameter.name.replace('_', '-')}"
            option_kwargs = _OPTION_TYPES[parameter.annotation]
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )


def build_job_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    """Build the keyword arguments for a job, or for one of its dataclass parameters, from parsed arguments."""
    kwargs = {}
    for name, parameter in inspect.signature(target).parameters.items():
        if is_dataclass(parameter.annotation):
            kwargs[name] = parameter.annotation(
                **build_job_kwargs(parameter.annotation, args)
            )
        elif name in args:
            kwargs[name] = getattr(args, name)
    return kwargs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser(jobs).parse_args(argv)
    job_kwargs = build_job_kwargs(args.job, args)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ratebook").setLevel(logging.INFO)
    result_df = args.job(
        session_builder(f"ratebook {args.job.__name__}").getOrCreate(), **job_kwargs
    )
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show(truncate=False)
