"""Command-line interface: `python -m feedscope JOB DATA_DIR [options]`. Keyword-only job parameters become options."""

from __future__ import annotations

import argparse
import inspect
import json
import types
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path
from typing import Any, Union, get_args, get_origin, get_type_hints

from feedscope.jobs import JOBS, Job
from feedscope.plans.etl.database import load_between_databases
from feedscope.session import create_session
from feedscope.sources.jdbc import Database

_FORMAT_HELP = """\
Dates and times are ISO 8601 and UTC unless they name a zone; 'now' and 'today' are allowed.
Durations are in seconds. Lists, pairs and mappings are JSON, such as --arms '[0, 3]'."""
# Options that set a scheduled job's execution time.
_TIMESTAMP_OPTIONS = ("run_time", "poll_time")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show its result or write it to a new folder."""
    options = vars(_build_parser().parse_args(argv))
    job, master, output_path, output_format, n_rows = (
        options.pop(name) for name in ("job", "master", "output", "format", "show")
    )
    result_df = job(create_session(master), **options)
    if output_path is None:
        result_df.show(n_rows, truncate=False)
    else:
        result_df.write.format(output_format).option("header", True).save(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedscope", description="Product analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)

    def add_command(job: Job) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            epilog=_FORMAT_HELP,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        subparser.add_argument(
            "--output", help="new folder for the result, which is otherwise shown"
        )
        subparser.add_argument(
            "--format",
            default="parquet",
            help="file format of the output (default: parquet)",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to show (default: 20)",
        )
        _add_job_options(subparser, job)
        return subparser

    for job in JOBS.values():
        add_command(job).add_argument("data_dir", help="folder of the input tables")
    database_parser = add_command(load_between_databases)
    for name in ("source", "target"):
        database_parser.add_argument(
            name, type=_database, help="JSON file with a JDBC url and its properties"
        )
    return parser


def _database(path: str) -> Database:
    """Load connection details from a JSON file, which keeps passwords out of the process list."""
    try:
        return Database(**json.loads(Path(path).read_text(encoding="utf-8")))
    except OSError as error:
        raise argparse.ArgumentTypeError(
            f"cannot read {path!r}: {error.strerror}"
        ) from error


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = get_type_hints(job)
    group = parser.add_argument_group("job options")
    for name, default in (job.__kwdefaults__ or {}).items():
        display_default, parser_default = (
            ("now", "now")
            if name in _TIMESTAMP_OPTIONS
            else (default, argparse.SUPPRESS)
        )
        help_text = (
            ""
            if display_default is None or "\n" in str(display_default)
            else f"default: {display_default}"
        )
        add_option = partial(
            group.add_argument,
            f"--{name.replace('_', '-')}",
            default=parser_default,
            help=help_text,
        )
        if type_hints[name] is bool:
            add_option(action=argparse.BooleanOptionalAction)
        else:
            add_option(type=partial(_parse, type_hints[name]))


def _parse(kind: Any, text: str) -> Any:
    try:
        return _convert_to_type(kind, text)
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {text!r}: {error}") from error


def _convert_to_type(kind: Any, value: Any) -> Any:
    """Convert a string or decoded JSON value to the annotated type."""
    origin = get_origin(kind)
    type_args = get_args(kind)
    if origin in (Union, types.UnionType):
        return _convert_to_type(type_args[0], value)
    if kind is datetime:
        return datetime.now(UTC) if value == "now" else datetime.fromisoformat(value)
    if kind is date:
        return (
            datetime.now(UTC).date() if value == "today" else date.fromisoformat(value)
        )
    if kind is timedelta:
        return timedelta(seconds=float(value))
    if kind in (str, int, float):
        return kind(value)

    items = json.loads(value) if isinstance(value, str) else value
    if origin is Mapping:
        return dict(items)
    if origin is Sequence:
        return [_convert_to_type(type_args[0], item) for item in items]
    field_types = type_args if origin is tuple else get_type_hints(kind).values()
    converted = [
        _convert_to_type(field_type, item)
        for field_type, item in zip(field_types, items, strict=True)
    ]
    return tuple(converted) if origin is tuple else kind(*converted)
