"""CLI entry point: ``python -m stockflow JOB ...``. Options mirror each job's parameters."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from stockflow.plans.backtests import extension
from stockflow.plans.backtests import queries as backtests
from stockflow.plans.demand import queries as demand
from stockflow.plans.estimates import queries as estimates
from stockflow.plans.loading import (
    cleaning,
    exports,
    full_load,
    merges,
    monthly_load,
    refresh,
)
from stockflow.plans.models import queries as models
from stockflow.plans.policy import queries as policy
from stockflow.plans.quality import queries as quality
from stockflow.plans.reports import queries as reports
from stockflow.session import build_session
from stockflow.streaming import jobs as streams

JOB_MODULES = (
    *(full_load, cleaning, monthly_load, merges, refresh, exports),
    *(
        reports,
        quality,
        demand,
        policy,
        backtests,
        extension,
        estimates,
        models,
        streams,
    ),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``spark`` first, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job) and job.__module__ == module.__name__
        if not name.startswith("_")
        and next(iter(inspect.signature(job).parameters)) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "stockflow", description="Inventory analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        for parameter in _job_parameters(job):
            if is_dataclass(parameter.annotation):
                for field in fields(parameter.annotation):
                    _add_argument(subparser, field.name, field.type, field.default)
            else:
                _add_argument(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="default: 20"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show or save its result; return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = discover_jobs()[options["job"]]
    try:
        job_kwargs = {
            parameter.name: _argument_value(parameter, options)
            for parameter in _job_parameters(job)
        }
        spark = build_session()
        result_df = job(spark, **job_kwargs)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"stockflow: {error}", file=sys.stderr)
        return 1
    if options["save"]:
        result_df.write.parquet(options["save"])
    else:
        result_df.show(options["show"], truncate=40)
    return 0


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    nargs = "+" if get_origin(arg_type) is Sequence else None
    if nargs or isinstance(arg_type, UnionType):
        arg_type = next(
            member for member in get_args(arg_type) if member is not NoneType
        )
    converter = date.fromisoformat if arg_type is date else arg_type
    if default is inspect.Parameter.empty:
        parser.add_argument(name, type=converter, nargs=nargs)
    else:
        help_text = None if default in (None, ()) else f"default: {default}"
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag, type=converter, nargs=nargs, default=default, help=help_text
        )


def _argument_value(parameter: inspect.Parameter, options: dict) -> object:
    arg_type = parameter.annotation
    if is_dataclass(arg_type):
        return arg_type(
            **{field.name: options[field.name] for field in fields(arg_type)}
        )
    return options[parameter.name]
