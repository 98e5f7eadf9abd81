"""Command-line interface: ``python -m syncframe <plan> <data directory> [options]``.

Each plan is a subcommand. Its required parameters become positional arguments, and those with
defaults become options. The fields of a `Feed` are exposed in the same way.
"""

from __future__ import annotations

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from types import NoneType

from syncframe.plans.catalog import discover_plans
from syncframe.plans.streams import Feed
from syncframe.session import build_session
from syncframe.sources.database import Database


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan and show its result or write it as Parquet."""
    options = vars(build_parser().parse_args(argv))
    plan = options.pop("plan")
    result_dir = options.pop("result_dir")
    if "feed" in inspect.signature(plan).parameters:
        options["feed"] = Feed(*map(options.pop, inspect.signature(Feed).parameters))
    result_df = plan(build_session(f"syncframe {plan.__name__}"), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per plan, using the plan's docstring as help text."""
    parser = argparse.ArgumentParser(
        "syncframe", description="Keep web shops and a CRM in step."
    )
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for name, plan in discover_plans().items():
        doc = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(plan=plan)
        _add_parameters(subparser, plan)
        subparser.add_argument(
            "--result-dir", help="write the result here instead of showing it"
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, target: Callable) -> None:
    type_hints = typing.get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if type_hints[name] is Feed:
            _add_parameters(parser, Feed)
        elif name != "spark":
            _add_argument_for_parameter(parser, parameter, type_hints[name])


def _add_argument_for_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: type
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name, type=_get_argument_converter(type_hint))
    elif type_hint is bool:
        parser.add_argument(flag, action="store_true")
    else:
        nargs = "+" if typing.get_origin(type_hint) is Sequence else None
        parser.add_argument(
            flag,
            type=_get_argument_converter(type_hint),
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )


def _get_argument_converter(type_hint: type) -> Callable[[str], object]:
    """Return the argparse converter for a type hint. Optional types parse ``none`` as None."""
    if type_args := typing.get_args(type_hint):
        convert = _get_argument_converter(type_args[0])

        def optional(value: str) -> object:
            return None if value == "none" else convert(value)

        return optional if NoneType in type_args else convert
    return {datetime: datetime.fromisoformat, Database: _database_from_file}.get(
        type_hint, type_hint
    )


def _database_from_file(path: str) -> Database:
    """Load `url` and `options` from a JSON file to keep credentials off the command line."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))
