"""Run any job in ``wardlens.plans`` from the command line, exposing its parameters as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans import (
    bayes,
    deliveries,
    explanations,
    features,
    graph,
    labels,
    models,
    neighbours,
    profiles,
    risk,
    scoring,
    studies,
    training,
)
from wardlens.session import build_session

Job = Callable[..., DataFrame]

JOB_MODULES = (
    deliveries,
    training,
    scoring,
    studies,
    profiles,
    features,
    labels,
    risk,
    graph,
    neighbours,
    bayes,
    models,
    explanations,
)


def lag_list(text: str) -> list[int]:
    return [int(lag) for lag in text.split(",")]


# argparse kwargs by type annotation. Parameters of other types can only be set from Python.
OPTION_TYPES = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Sequence[str]": {"nargs": "+"},
    "Families": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Sequence[Sequence[int]]": {"nargs": "+", "type": lag_list},
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the modules' public functions whose first parameters are ``spark, input_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardlens", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation in OPTION_TYPES:
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir", help="new folder for the returned rows, as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=argparse.SUPPRESS,
        help=(
            None
            if required or parameter.default is None
            else f"default: {parameter.default}"
        ),
        **OPTION_TYPES[parameter.annotation],
    )
