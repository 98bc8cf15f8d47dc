"""The command line: ``python -m rowtide <job> --option value``, also under spark-submit.

Every job and query is a plain function, and its options are that function's parameters.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

import rowtide
from rowtide import plans, streaming
from rowtide.session import build_session
from rowtide.sources.parquet import write_parquet
from rowtide.streaming.runner import Pace

Job = Callable[..., Any]


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


# How the text of an option becomes a value, by the type of its parameter.
PARSERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: _instant,
    timedelta: _minutes,
}


def discover_job_modules() -> list[ModuleType]:
    return [
        importlib.import_module(found.name)
        for package in (plans, streaming)
        for found in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        if not found.name.endswith("_sql")
    ]


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any] | None:
    """How argparse reads a parameter of this type; None if only a program can supply it."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Sequence and get_args(annotation)[0] in PARSERS:
        return {"nargs": "+", "type": PARSERS[get_args(annotation)[0]]}
    return {"type": PARSERS[annotation]} if annotation in PARSERS else None


def discover_jobs(modules: Sequence[ModuleType] = ()) -> dict[str, Job]:
    """The public functions that take a session and otherwise need only options, by name."""

    def runnable(function: Job) -> bool:
        first, *rest = inspect.signature(function).parameters.values() or [None]
        required = (p for p in rest if p.default is p.empty)
        return (
            first
            and first.name == "spark"
            and all(_get_argparse_kwargs(p.annotation) for p in required)
        )

    return {
        name: function
        for module in modules or discover_job_modules()
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__doc__
        and runnable(function)
    }


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowtide", description=rowtide.__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        about = inspect.getdoc(job)
        summary = " ".join(about.split("\n\n")[0].split())
        command = commands.add_parser(name, help=summary, description=about)
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.annotation is Pace:
                command.add_argument(
                    "--every", type=_minutes, help="keep running, at these minutes"
                )
                command.add_argument("--files-per-batch", type=int)
            elif option := _get_argparse_kwargs(parameter.annotation):
                required = parameter.default is parameter.empty
                flag = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    flag, required=required, default=parameter.default, **option
                )
        if job.__annotations__["return"] is DataFrame:
            command.add_argument(
                "--save-to", help="a new folder for the result, instead of a preview"
            )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Run one job of the ``modules``, which by default are all plans and streaming jobs."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to", None)
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    result = job(build_session(f"rowtide {job.__name__}"), **options)
    if save_to:
        print(f"{write_parquet(result, save_to)['rows']} rows written to {save_to}")
    elif isinstance(result, DataFrame):
        result.show()
