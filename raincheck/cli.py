"""Command-line interface for running jobs from a scheduler. Failed runs exit with code 1."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from raincheck import commands
from raincheck.functions.dates import as_utc
from raincheck.operators.checks import ChecksFailed
from raincheck.operators.constraints import ConstraintViolation
from raincheck.session import build_session
from raincheck.sources.feeds import Feeds
from raincheck.sources.warehouse import Warehouse


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


# argparse settings for each command parameter. Parameters without a default are required.
_OPTIONS = {
    "day": {
        "type": date.fromisoformat,
        "help": "the UTC day to process (default: yesterday)",
    },
    "only_day": {
        "type": date.fromisoformat,
        "help": "take only this UTC day (default: all)",
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "the day that the reports look back from (default: today)",
    },
    "first_day": {"type": date.fromisoformat, "help": "the first day of the range"},
    "last_day": {"type": date.fromisoformat, "help": "the last day of the range"},
    "since": {"type": _moment, "help": "take the batches imported from this time on"},
    "source": {"help": "the file or folder to read"},
    "weather_source": {"help": "the folder in which weather payloads arrive"},
    "output": {"help": "the folder to write to"},
    "service_url": {
        "help": "the weather service; executors read its key from $WEATHER_API_KEY"
    },
    "recorded_calls": {
        "help": "a Parquet log of calls to play back instead of asking the service"
    },
    "max_in_flight": {"type": int, "help": "the most requests that are open at once"},
    "units": {
        "help": "the units to ask the service for; the warehouse's own tables expect metric"
    },
    "language": {
        "help": "the language in which the service describes a city's weather"
    },
    "keep_days": {"type": int, "help": "how many days of staged observations to keep"},
    "days": {"type": int, "help": "how many days to cover"},
    "batch_ids": {"nargs": "+", "help": "the import batches"},
    "strict": {
        "action": "store_true",
        "help": "fail on any broken rule instead of quarantining",
    },
    "reload": {
        "action": "store_true",
        "help": "also load the days that an earlier backfill published",
    },
    "whole_table": {
        "action": "store_true",
        "help": "replace the whole table, not just the loaded days",
    },
    "one_per_file": {
        "action": "store_true",
        "help": "each file is one document rather than lake records",
    },
    "table": {
        "help": "the database table; its JDBC address is read from $DATABASE_URL"
    },
    "cleaned_table": {"help": "the database table of cleaned lines"},
    "checks": {"help": "a JSON file with a list of checks"},
    "interval": {
        "help": "keep running, with a batch every e.g. '5 minutes' (default: catch up and end)"
    },
    "name": {"help": "a ready-made query, such as analytics.frequent_baskets"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="raincheck", description="Retail sales and weather jobs."
    )
    subcommands = parser.add_subparsers(required=True, metavar="job")
    for command in commands.COMMANDS:
        summary = inspect.getdoc(command).splitlines()[0]
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    parser.add_argument(
        "--warehouse", required=True, help="the root folder of the warehouse"
    )
    parser.add_argument(
        "--input",
        help="a folder of input tables (default: the warehouse's own staging)",
    )
    parser.add_argument(
        "--now",
        type=_moment,
        help="the run's clock, in ISO 8601 (default: the current time)",
    )
    parameters = dict(list(inspect.signature(command).parameters.items())[1:])
    if parameters.pop("service", None):
        parameters |= inspect.signature(commands.ServiceOptions).parameters
    for name, parameter in parameters.items():
        required_or_default = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        parser.add_argument(
            "--" + name.replace("_", "-"), **_OPTIONS[name], **required_or_default
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print its metrics as a single JSON line, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("raincheck").setLevel(logging.INFO)

    command = options.pop("command")
    input_dir = options.pop("input")
    warehouse = Warehouse(
        build_session(f"raincheck {command.__name__}"), options.pop("warehouse")
    )
    feeds = (
        Feeds.from_folder(warehouse.spark, input_dir)
        if input_dir
        else warehouse.feeds()
    )
    context = commands.Context(
        warehouse, feeds, options.pop("now") or datetime.now(UTC).replace(microsecond=0)
    )
    if "service_url" in options:
        options["service"] = commands.ServiceOptions(
            *map(options.pop, commands.ServiceOptions._fields)
        )
    try:
        metrics = command(context, **options)
    except (ChecksFailed, ConstraintViolation, commands.RunFailed) as exc:
        print(exc, file=sys.stderr)
        return 1
    print(
        json.dumps(
            {"status": "success"} | (metrics or {}), default=str, ensure_ascii=False
        )
    )
    return 0
