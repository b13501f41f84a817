"""Run a warehouse job by name. A job's keyword parameters are its command-line options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from types import NoneType, UnionType
from typing import Any, Literal

from martspark.catalog import DOMAINS, Job, get_all_jobs, get_domain_jobs
from martspark.plans.shop.loader import SourceCalendar
from martspark.runtime import releasing_copies, session_setting
from martspark.session import build_session
from martspark.sources.files import infer_file_format, write_files
from martspark.sources.inputs import SINGLE_LINE_SETTING

_FOLDER_OPTIONS = {
    "data_dir": ("--data", "the folder of raw inputs"),
    "warehouse_dir": ("--warehouse", "where tables are kept between runs"),
}

# Maps each parameter type to its command-line metavar and parser.
_OPTION_PARSERS: dict[Any, tuple[str, Callable[[str], Any]]] = {
    str: ("TEXT", str),
    int: ("N", int),
    float: ("X", float),
    date: ("YYYY-MM-DD", date.fromisoformat),
    datetime: ("YYYY-MM-DDTHH:MM", datetime.fromisoformat),
    timedelta: ("HOURS", lambda text: timedelta(hours=float(text))),
    SourceCalendar: (
        "FIRST,LAST,BUSINESS",
        lambda text: SourceCalendar(*map(date.fromisoformat, text.split(","))),
    ),
    Sequence[str]: ("A,B", lambda text: text.split(",")),
    Mapping[str, str]: (
        "NAME=VALUE,...",
        lambda text: dict(pair.split("=", 1) for pair in text.split(",")),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    if name == "list":
        print(describe_jobs())
        return
    master, output, show_rows = (
        options.pop(option) for option in ("master", "output", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("martspark").setLevel(
        logging.INFO if options.pop("verbose") else logging.WARNING
    )
    spark = build_session(master)
    single_line = (
        "true"
        if options.pop("single_line_csv")
        else spark.conf.get(SINGLE_LINE_SETTING, "false")
    )
    with session_setting(spark, SINGLE_LINE_SETTING, single_line), releasing_copies(
        spark
    ):
        result_df = get_all_jobs()[name](spark, **options)
        if output:
            write_files(result_df, output, infer_file_format(output))
        elif show_rows:
            result_df.show(show_rows, truncate=40)


def describe_jobs() -> str:
    """Return a Markdown list of all jobs, grouped by domain, with the first line of each docstring."""
    lines = ["# Jobs"]
    for domain in DOMAINS:
        lines += ["", f"## {domain.capitalize()}", ""]
        lines += [
            f"- `{name}`: {_summary(job)}"
            for name, job in get_domain_jobs(domain).items()
        ]
    return "\n".join(lines)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martspark", description=__doc__)
    subparsers = parser.add_subparsers(
        dest="command", required=True, metavar="list | JOB"
    )
    subparsers.add_parser("list", help="list the jobs")
    for name, job in get_all_jobs().items():
        subparser = subparsers.add_parser(name, description=inspect.getdoc(job))
        parameters = inspect.signature(job).parameters
        type_hints = typing.get_type_hints(job)
        for dest, (option, help_text) in _FOLDER_OPTIONS.items():
            if dest in parameters:
                subparser.add_argument(
                    option,
                    dest=dest,
                    required=_is_required(parameters[dest]),
                    help=help_text,
                )
        subparser.add_argument(
            "--master", help="such as local[8]; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--output",
            help="a new folder ending in .parquet, .csv or .jsonl for the result",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print without --output",
        )
        subparser.add_argument(
            "--single-line-csv",
            action="store_true",
            help="no value of a CSV input spans lines",
        )
        subparser.add_argument(
            "--verbose", action="store_true", help="print the run log as it is written"
        )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, annotation: Any
) -> None:
    """Add a command-line option for a parameter. Skip types that cannot be parsed from text, such as tables."""
    param_types = (
        typing.get_args(annotation)
        if isinstance(annotation, UnionType)
        else (annotation,)
    )
    if param_types[0] is bool:
        option_kwargs = {"action": "store_true"}
    elif typing.get_origin(param_types[0]) is Literal:
        option_kwargs = {"choices": typing.get_args(param_types[0])}
    elif param_types[0] in _OPTION_PARSERS:
        metavar, parse = _OPTION_PARSERS[param_types[0]]

        def value(text: str) -> Any:
            return None if text == "none" and NoneType in param_types else parse(text)

        option_kwargs = {"metavar": metavar, "type": value}
    else:
        return
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=_is_required(parameter),
        default=argparse.SUPPRESS,
        help=None if _is_required(parameter) else f"default: {parameter.default}",
        **option_kwargs,
    )


def _is_required(parameter: inspect.Parameter) -> bool:
    return parameter.default is parameter.empty


def _summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "`")
