"""Command-line interface: ``python -m cofollow <command> --help``. Exits with 0 on success and 1 on failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from cofollow.commands import COMMANDS
from cofollow.queries.catalog import QUERIES
from cofollow.scaling.scratch import scratch_space
from cofollow.session import build_session
from cofollow.sources.graph import GraphStore
from cofollow.sources.list_stores import open_list_store
from cofollow.storage.quarantine import Quarantine

log = logging.getLogger(__name__)


def _parse_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError(
            "give a zone offset, as in 2024-01-31T00:00+00:00"
        )
    return timestamp


# argparse settings for each command parameter. An option is required unless the command defines a default.
_OPTIONS: dict[str, dict[str, Any]] = {
    "activity": {"help": "root of the daily activity folders"},
    "archive": {"help": "folder of the nine archived tables"},
    "at": {
        "type": _parse_datetime,
        "help": "the instant from which expiry counts (default: now)",
    },
    "checkpoint": {"help": "folder in which the stream saves its progress"},
    "day": {
        "type": date.fromisoformat,
        "help": "the day to process (default: yesterday)",
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the days to load (default: all)",
    },
    "files": {"type": int, "help": "number of list files (default: one per task)"},
    "first_day": {
        "type": date.fromisoformat,
        "help": "first day to merge (default, if optional: the next one due)",
    },
    "follows": {"help": "Parquet table of src, dst"},
    "graph": {"help": "folder of the live graph"},
    "interval": {
        "help": "time between batches, such as '1 minute' (default: stop once caught up)"
    },
    "last_day": {"type": date.fromisoformat, "help": "last day of the range"},
    "levels": {"help": "root of the daily level dumps"},
    "lists": {"help": "folder of list files"},
    "messages": {"help": "Parquet table of the topic's messages"},
    "min_level": {"type": int, "help": "lowest level of a seed or candidate"},
    "min_overlap": {"type": int, "help": "shared fans that a pair must exceed"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "only_shards": {
        "type": int,
        "nargs": "+",
        "help": "the shards to make (default: all)",
    },
    "output": {"help": "folder for the result"},
    "quarantine": {"help": "folder for malformed input"},
    "ratings": {"help": "root of the daily broadcast reports"},
    "redis": {"help": "URL of a Redis server that gets every change to the store"},
    "run_date": {
        "type": date.fromisoformat,
        "help": "date of the run (default: today)",
    },
    "served": {"help": "the folder that the publishing jobs were given as --store"},
    "shards": {"type": int, "help": "number of shards"},
    "shards_per_pass": {"type": int, "help": "shards made together"},
    "skip_missing": {
        "action": "store_true",
        "help": "go on if a day folder is missing",
    },
    "snapshots": {"help": "folder of graph snapshots"},
    "source": {
        "nargs": "+",
        "metavar": "KEY=VALUE",
        "help": "Kafka options, or format=parquet path=FOLDER",
    },
    "state": {"help": "folder for the job's tables"},
    "store": {"help": "folder of the table of served lists"},
    "table": {"help": "folder of a stored table"},
    "tz": {"help": "zone of the service's days and date-times"},
    "users": {"help": "Parquet table of uid, last_active_ms, user_level, flag"},
    "work_files": {"help": "folder of seed shards"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS`` and one option per parameter."""
    parser = argparse.ArgumentParser(
        prog="cofollow", description="Who-to-follow jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    arguments = vars(build_parser().parse_args(argv))
    name = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cofollow").setLevel(logging.INFO)
    spark = build_session(f"cofollow {name}")
    try:
        with scratch_space(spark):
            COMMANDS[name](spark, **_resolve_store_arguments(spark, **arguments))
    except Exception:
        log.exception("%s failed", name)
        return 1
    log.info("%s succeeded", name)
    return 0


def _resolve_store_arguments(
    spark: SparkSession, redis: str | None = None, **arguments: Any
) -> dict[str, Any]:
    """Return the arguments with the ``graph``, ``quarantine`` and ``store`` paths replaced by store objects."""
    factories = {
        "graph": GraphStore,
        "quarantine": Quarantine,
        "store": partial(open_list_store, redis_url=redis),
    }
    return {
        key: factories[key](spark, value) if key in factories else value
        for key, value in arguments.items()
    }


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        is_required = parameter.default is inspect.Parameter.empty
        required_or_default = (
            {"required": True} if is_required else {"default": parameter.default}
        )
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            **_OPTIONS[parameter.name],
            **required_or_default,
        )
        if parameter.name == "store":
            parser.add_argument("--redis", **_OPTIONS["redis"])
