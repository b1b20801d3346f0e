"""Command-line interface: ``python -m ridelens <job> <source> [options]``.

Each job's options are generated from its signature, and its help text from its docstring.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import types
import typing
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from ridelens.catalog import JOBS, Job
from ridelens.config import Rules, Scope
from ridelens.session import build_session
from ridelens.sources.extracts import write_extracts
from ridelens.sources.mapping import SourceMapping
from ridelens.sources.schemas import SCHEMAS, SourceError
from ridelens.sources.tables import TableSource, Tables, open_tables
from ridelens.streaming.feeds import StreamConfig

_FORMATS = ("parquet", "csv", "json", "orc")
# Config dataclasses whose fields are exposed as individual CLI options.
_CONFIG_TYPES = (Scope, StreamConfig)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, then export or show its result."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    job, source = JOBS[args["job"]], args["source"]
    try:
        options = _get_job_options(job, args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ridelens").setLevel(logging.INFO)
    spark = build_session()
    try:
        if "mapping" in args:
            source = Tables(spark, source, SourceMapping.load(spark, args["mapping"]))
        tables = open_tables(spark, source)
        tables.check(name for name in SCHEMAS if name in tables)
        result_df = job(spark, source, **options)
    except SourceError as error:
        raise SystemExit(f"ridelens: {error}") from error
    if not args["export"]:
        result_df.show(truncate=40)
    elif args["format"] == "csv":
        write_extracts(result_df, args["export"])
    else:
        result_df.write.format(args["format"]).save(args["export"])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridelens", description="Transit analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("source", help="the folder to read")
        subparser.add_argument(
            "--export", default=None, help="write the result to this new folder"
        )
        subparser.add_argument("--format", default="parquet", choices=_FORMATS)
        if typing.get_type_hints(job)["source"] == TableSource:
            subparser.add_argument(
                "--mapping", help="a JSON file with the source's own names"
            )
        for option, (type_, default) in _get_job_parameters(job).items():
            _add_option(subparser, option, type_, default)
    return parser


def _get_job_parameters(job: Job) -> dict[str, tuple[object, object]]:
    """Return the type and default of each parameter after ``spark`` and ``source``."""
    type_hints = typing.get_type_hints(job)
    _, _, *params = inspect.signature(job).parameters.values()
    return {param.name: (type_hints[param.name], param.default) for param in params}


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_: object, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    if isinstance(type_, types.UnionType):
        type_ = typing.get_args(type_)[0]
    required = default is inspect.Parameter.empty
    kwargs = {"required": True} if required else {"help": f"default: {default}"}
    if type_ in _CONFIG_TYPES:
        for field, field_type in typing.get_type_hints(type_).items():
            _add_option(parser, field, field_type, getattr(default, field))
    elif type_ is Rules:
        parser.add_argument(
            flag, type=_load_rules, help="a JSON file of rules to override"
        )
    elif type_ is bool:
        parser.add_argument(flag, action="store_true")
    elif type_ is date:
        parser.add_argument(
            flag, type=_parse_date, metavar="YYYY-MM-DD|today", **kwargs
        )
    elif typing.get_origin(type_) is typing.Literal:
        parser.add_argument(flag, choices=typing.get_args(type_), **kwargs)
    elif typing.get_origin(type_) is Sequence:
        parser.add_argument(flag, nargs="+", **kwargs)
    else:
        parser.add_argument(flag, type=type_, **kwargs)
    if type_ is Scope:
        parser.add_argument(
            "--all-routes", dest="routes", action="store_const", const=None
        )


def _get_job_options(job: Job, args: dict) -> dict:
    options = {}
    for name, (type_, default) in _get_job_parameters(job).items():
        if type_ in _CONFIG_TYPES:
            overrides = {field: args[field] for field in vars(default) if field in args}
            options[name] = dataclasses.replace(default, **overrides)
        elif name in args:
            options[name] = args[name]
    return options


def _parse_date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _load_rules(path: str) -> Rules:
    try:
        return Rules(**json.loads(Path(path).read_text("utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
