"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from tillworks.functions.expressions import Scalar
from tillworks.operators.rules import QualityGateError
from tillworks.plans import (
    adhoc,
    agents,
    analysis,
    answers,
    archive,
    daily_batch,
    dashboards,
    incremental,
    ingestion,
    investigation,
    learning,
    market_batch,
    models,
    operations,
    outlet,
    presets,
    quality,
    reporting,
)
from tillworks.session import get_session
from tillworks.sources.warehouse import MissingTableError
from tillworks.streaming import landed, orders

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingestion,
    archive,
    incremental,
    models,
    daily_batch,
    market_batch,
    outlet,
    quality,
    dashboards,
    reporting,
    operations,
    agents,
    analysis,
    learning,
    adhoc,
    answers,
    investigation,
    presets,
    landed,
    orders,
)

# add_argument() kwargs by parameter type. Other types, such as rules, are Python API only.
_OPTION_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    int: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    Collection[str]: {"nargs": "+"},
    Mapping[str, Scalar]: {"type": json.loads, "metavar": "JSON"},
}

_EXPORT_FORMATS = ("parquet", "orc", "json", "csv")

# Export CSV in the format that ingestion expects.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def discover_jobs() -> dict[str, Job]:
    """Find public functions that take `spark` first and return a DataFrame, keyed by name."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(func).parameters), None) == "spark"
        and inspect.signature(func).return_annotation is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Run a warehouse job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        result_group = subparser.add_argument_group("result")
        result_group.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        result_group.add_argument(
            "--export", metavar="FOLDER", help="write all rows to a new folder"
        )
        result_group.add_argument(
            "--format", default="parquet", choices=_EXPORT_FORMATS
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. Return exit code 1 if a quality gate or agent fails, or an input is missing."""
    options = vars(build_parser().parse_args(argv))
    name, num_rows, export_path, file_format = map(
        options.pop, ("job", "show", "export", "format")
    )
    try:
        result_df = discover_jobs()[name](get_session(), **options)
    except (
        QualityGateError,
        agents.AgentError,
        MissingTableError,
        FileNotFoundError,
    ) as error:
        print(f"{name} failed: {error}", file=sys.stderr)
        return 1
    if export_path:
        result_df.write.save(
            export_path, file_format, **(_CSV_OPTIONS if file_format == "csv" else {})
        )
    else:
        result_df.show(num_rows, truncate=False)
    return 0


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    kwargs = (
        {"choices": get_args(param_type)}
        if get_origin(param_type) is Literal
        else _OPTION_KWARGS_BY_TYPE.get(param_type)
    )
    if kwargs is not None:
        required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=required,
            default=argparse.SUPPRESS,
            help=(
                None
                if required or parameter.default is None
                else f"default: {parameter.default}"
            ),
            **kwargs,
        )
