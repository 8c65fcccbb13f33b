"""The command line: ``python -m barloom JOB --data-dir DIR [options]``.

A job's options are the keyword parameters of its function, so the two cannot drift apart.
"""

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from barloom.plans import (
    day_history,
    disclosures,
    executions,
    harvest,
    landing,
    listings,
    markets,
    models,
    technicals,
    ticks,
    warrants,
)
from barloom.session import build_session
from barloom.sources.retention import list_superseded_paths
from barloom.streaming import live_bars, monitors, order_notices, tick_feed

DEFAULT_JOB = "warrant_screen_report"
LIST_SUPERSEDED = "list_superseded"

_WAREHOUSE_MODULES = (harvest, listings, landing, day_history)
_ANALYSIS_MODULES = (
    technicals,
    markets,
    ticks,
    warrants,
    executions,
    disclosures,
    models,
)
_STREAMING_MODULES = (tick_feed, live_bars, monitors, order_notices)
JOB_MODULES = (*_WAREHOUSE_MODULES, *_ANALYSIS_MODULES, *_STREAMING_MODULES)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """The public functions that make a DataFrame from nothing but a session and ``data_dir``."""

    def required(function: Callable) -> list[str]:
        return [
            name
            for name, item in inspect.signature(function).parameters.items()
            if item.default is item.empty
        ]

    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and required(function) == ["spark", "data_dir"]
        if inspect.signature(function).return_annotation is DataFrame
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    hint = parameter.annotation
    shown = {"default": parameter.default, "help": "default: %(default)s"}
    if hint is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **shown)
    else:
        many = typing.get_origin(hint) is Sequence
        parser.add_argument(
            flag,
            type=(typing.get_args(hint) or [hint])[0],
            nargs="*" if many else None,
            **shown,
        )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barloom", description="Run a job.")
    choices = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, function in discover_jobs(modules).items():
        about = inspect.getdoc(function)
        job = choices.add_parser(name, help=about.splitlines()[0], description=about)
        job.add_argument(
            "--data-dir", required=True, help="the folder of landed tables"
        )
        job.add_argument(
            "--result-dir",
            help="a new folder for the result as Parquet; else its first rows are shown",
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            _add_option(job, parameter)
    listing = choices.add_parser(
        LIST_SUPERSEDED, help="Print the folders of a warehouse that may be removed."
    )
    listing.add_argument("--output-dir", required=True, help="the warehouse")
    return parser


def main(
    arguments: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    arguments = list(sys.argv[1:] if arguments is None else arguments)
    if (
        arguments
        and arguments[0].startswith("--")
        and arguments[0] != "--help"
        and DEFAULT_JOB in discover_jobs(modules)
    ):
        arguments.insert(0, DEFAULT_JOB)
    options = vars(build_parser(modules).parse_args(arguments))
    if options["job"] == LIST_SUPERSEDED:
        for path in list_superseded_paths(build_session(), options["output_dir"]):
            print(path)
        return
    job = discover_jobs(modules)[options.pop("job")]
    result_dir = options.pop("result_dir")
    result = job(build_session(), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(50, truncate=False)
