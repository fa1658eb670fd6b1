"""Command-line interface: ``python -m footfall COMMAND ...``, with one subcommand per job.

A job's required parameters are positional arguments and its keyword parameters are options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import signal
from collections.abc import Callable, Mapping, Sequence
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from footfall import models, plans, streaming
from footfall.commands import COMMANDS
from footfall.session import build_session

PREVIEW_ROWS = 20


def all_commands() -> dict[str, Callable]:
    """Import all job modules and return the registered commands, keyed by name."""
    for package in (plans, streaming, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(COMMANDS.items()))


def table_commands() -> dict[str, Callable]:
    """Return the commands that read their input tables from a ``data_dir``."""
    return {
        name: job
        for name, job in all_commands().items()
        if "data_dir" in inspect.signature(job).parameters
    }


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``, defaulting to all registered commands."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Run one job on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in (jobs or all_commands()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.replace("%", "%%"), description=description
        )
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Callable] | None = None,
) -> None:
    """Run one command and either write its result to Parquet or preview the first rows."""
    jobs = jobs or all_commands()
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = jobs[arguments.pop("command")]
    master = arguments.pop("master")
    output = arguments.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    if spark is None:
        spark = build_session(master)
        # PySpark's SIGINT handler makes a reentrant JVM call, which floods the output with errors on Ctrl-C.
        signal.signal(signal.SIGINT, signal.SIG_DFL)
    result = job(spark, **arguments)
    if result is None:
        return
    if output:
        result.write.parquet(output)
    else:
        result.show(PREVIEW_ROWS, truncate=80)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: Any
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    option_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=type_hint)
    elif type_hint is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(type_hint) is Literal:
        parser.add_argument(flag, choices=get_args(type_hint), **option_kwargs)
    else:
        value_type, *_ = get_args(type_hint) or (type_hint,)
        parser.add_argument(flag, type=value_type, **option_kwargs)
