"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from varloom import analysis, learning, plans, quality, streaming
from varloom.errors import InputError
from varloom.operators.elements import EdgePolicy
from varloom.session import build_session
from varloom.sinks.layout import Naming
from varloom.streaming.arrivals import Arrivals

Jobs = dict[str, Callable[..., DataFrame]]

# argparse options by type annotation. Any other type is parsed as a single string.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "Arrivals": {"type": Arrivals},
    "EdgePolicy": {"choices": get_args(EdgePolicy)},
    "Naming": {"choices": get_args(Naming)},
    "Iterable[str]": {"nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
}


def all_jobs() -> Jobs:
    """Return the jobs from all job packages."""
    return discover_jobs(
        import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, quality, analysis, learning, streaming)
        for module_info in iter_modules(package.__path__)
    )


def discover_jobs(modules: Iterable[ModuleType]) -> Jobs:
    """Return the public functions in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    parser = _build_parser(jobs or all_jobs())
    arguments = vars(parser.parse_args(argv))
    job, master, result_path = (
        arguments.pop(name) for name in ("job", "master", "result")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("varloom").setLevel(logging.INFO)
    try:
        result_df = job(build_session(master), **arguments)
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="varloom",
        description="Run a job. @FILE reads arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result", help="write the returned rows to this new Parquet folder"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
    return parser


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kwargs = _ARGPARSE_OPTIONS_BY_TYPE.get(
        parameter.annotation.removesuffix(" | None"), {}
    )
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is not parameter.empty:
        subparser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **kwargs
        )
    elif parameter.kind is parameter.KEYWORD_ONLY:
        subparser.add_argument(option, required=True, **kwargs)
    else:
        subparser.add_argument(parameter.name, **kwargs)
