"""The settings of every command. Those that a deployment sets may come from the environment."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from candlelake.cli import commands
from candlelake.hours import HourRange, as_utc
from candlelake.jobs.conversion import LOOKAHEAD_HOURS
from candlelake.jobs.hourly import MAX_CONCURRENT_RUNS
from candlelake.jobs.layers import LAYERS
from candlelake.jobs.reprocessing import REQUEST_LOOKAHEAD_HOURS
from candlelake.operators.messages import (
    FLUSH_SECONDS,
    IDLE_TIMEOUT_SECONDS,
    SOURCE_SYSTEM,
)
from candlelake.operators.raw_reports import RANGE_SETTINGS
from candlelake.plans.catalog import all_queries
from candlelake.sources.feed import FEED_FORMATS
from candlelake.sources.table import SYMBOL_BUCKETS


def parse(argv: Sequence[str] | None = None) -> Namespace:
    """The checked settings, with ``command`` to call and the range as ``hours``."""
    parser = build_parser()
    settings = parser.parse_args(argv)
    bounds = [getattr(settings, name, None) for name in RANGE_SETTINGS]
    try:
        settings.hours = HourRange.parse(*bounds) if any(bounds) else None
    except ValueError as error:
        parser.error(str(error))
    return settings


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="candlelake", description="A lakehouse for market candles."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        text = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=text.splitlines()[0], description=text
        )
        subparser.set_defaults(command=command)
        for add_group in groups:
            add_group(subparser)
        return subparser

    _add_ingestion_commands(add)
    _add_layer_commands(add)
    _add_maintenance_commands(add)
    _add_report_commands(add)
    return parser


def _add_ingestion_commands(add: Callable[..., ArgumentParser]) -> None:
    collect = add(commands.collect, _lake, _feed, _pace, _silence)
    collect.add_argument(
        "--source-system", default=SOURCE_SYSTEM, help="name put in envelopes"
    )

    add(commands.convert, _lake, _range, _symbols, _lookahead)
    add(commands.hourly, _lake, _as_of, _symbols, _lookahead)

    catch_up = add(commands.catch_up, _lake, _range, _symbols, _lookahead)
    catch_up.add_argument(
        "--max-runs", type=_int_at_least(1), help="stop after so many hours"
    )
    catch_up.add_argument(
        "--at-once",
        type=_int_at_least(1),
        default=MAX_CONCURRENT_RUNS,
        help="hours to run side by side",
    )

    reprocess = add(commands.reprocess, _lake, _output)
    reprocess.add_argument(
        "--requests", required=True, type=_text, help="Parquet of requests"
    )
    _lookahead(reprocess, REQUEST_LOOKAHEAD_HOURS)

    follow = add(commands.follow, _lake, _pace)
    follow.add_argument(
        "--max-files", type=_int_at_least(1), help="most raw files in one batch"
    )

    monitor = add(commands.monitor, _lake, _feed, _pace, _silence)
    monitor.add_argument("view", choices=("throughput", "sessions", "quotes"))


def _add_layer_commands(add: Callable[..., ArgumentParser]) -> None:
    refine = add(commands.refine, _lake, _optional_range)
    refine.add_argument(
        "--run-id", required=True, type=_text, help="give it again to resume"
    )
    refine.add_argument(
        "--through", choices=LAYERS, default=LAYERS[-1], help="the last layer"
    )

    add(commands.backfill, _lake, _fetched)
    add(commands.screen, _lake, _fetched, _optional_range)

    load = add(commands.load_archive, _lake, _archive)
    load.add_argument(
        "--buckets",
        type=_int_at_least(1),
        default=SYMBOL_BUCKETS,
        help="of symbols, for a new archive",
    )

    revise = add(commands.revise, _lake, _archive)
    revise.add_argument(
        "--revisions", required=True, type=_text, help="all revisions so far"
    )

    track = add(commands.track, _lake, _pace)
    track.add_argument("view", choices=commands.TRACKERS)

    alert = add(commands.track_breakaways, _lake, _pace)
    alert.add_argument(
        "--lead-symbol", required=True, type=_text, help="the symbol to compare to"
    )


def _add_maintenance_commands(add: Callable[..., ArgumentParser]) -> None:
    add(commands.compact, _lake, _optional_range)
    add(commands.repair, _lake, _since, _output)

    expire = add(commands.expire, _lake, _since)
    expire.add_argument(
        "--cutoff", required=True, type=_moment, help="later candles stay whole"
    )


def _add_report_commands(add: Callable[..., ArgumentParser]) -> None:
    add(commands.scan, _lake, _range, _symbols, _output)
    add(commands.coverage, _lake, _range, _output)

    report = add(commands.report, _lake, _optional_range, _output)
    report.add_argument(
        "name", choices=[*commands.RAW_REPORTS, *commands.BRONZE_REPORTS]
    )

    status = add(commands.status, _lake, _as_of, _silence, _output)
    views = (
        "runs",
        "rejects",
        "collector",
        "throughput",
        "sessions",
        "quotes",
        "overdue",
    )
    status.add_argument("view", choices=views)

    query = add(commands.query, _optional_range, _symbols, _as_of, _output)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see list-queries"
    )
    query.add_argument(
        "--data", required=True, type=_text, help="folder of <table>.parquet inputs"
    )
    query.add_argument(
        "--cutoff", type=_moment, help="where old candles end and recent ones begin"
    )
    query.add_argument("--lead-symbol", help="the symbol that others are compared to")
    query.add_argument("--main-asset", help="the asset that others are valued in")
    query.add_argument("--currency", help="the reporting currency")

    add(commands.list_queries)


def _add_env_option(
    parser: ArgumentParser, flag: str, variable: str, purpose: str, **details: Any
) -> None:
    """Add an option that falls back on an environment variable. An empty variable is not set."""
    if value := os.environ.get(variable):
        details.update(default=value, required=False)
    details.setdefault("type", _text)
    parser.add_argument(
        flag, metavar=variable, help=f"{purpose}; or set ${variable}", **details
    )


def _lake(parser: ArgumentParser) -> None:
    _add_env_option(parser, "--lake", "LAKE_URI", "root of the lake", required=True)
    _add_env_option(parser, "--raw", "RAW_URI", "a raw zone outside the lake")
    _add_env_option(parser, "--bronze", "BRONZE_URI", "a bronze table outside the lake")


def _range(parser: ArgumentParser, required: bool = True) -> None:
    _add_env_option(
        parser, "--start-date", "START_DATE", "UTC day, yyyy-MM-dd", required=required
    )
    _add_env_option(
        parser, "--start-hour", "START_HOUR", "first hour, 0 to 23", required=required
    )
    _add_env_option(
        parser, "--end-date", "END_DATE", "UTC day, yyyy-MM-dd", required=required
    )
    _add_env_option(
        parser, "--end-hour", "END_HOUR", "first hour left out", required=required
    )


def _optional_range(parser: ArgumentParser) -> None:
    _range(parser, required=False)


def _feed(parser: ArgumentParser) -> None:
    _add_env_option(
        parser,
        "--source",
        "FEED_SOURCE",
        "folder or Kafka topic of messages",
        required=True,
    )
    parser.add_argument("--format", choices=FEED_FORMATS, default=FEED_FORMATS[0])
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        type=_key_and_value,
        metavar="KEY=VALUE",
        help="an option of Spark's stream reader; may be repeated",
    )


def _pace(parser: ArgumentParser) -> None:
    seconds = {"type": _int_at_least(1), "default": FLUSH_SECONDS}
    _add_env_option(
        parser, "--flush-seconds", "FLUSH_INTERVAL_SECONDS", "time per batch", **seconds
    )
    parser.add_argument(
        "--once", action="store_true", help="work off what has arrived, then stop"
    )


def _silence(parser: ArgumentParser) -> None:
    seconds = {"type": _int_at_least(1), "default": IDLE_TIMEOUT_SECONDS}
    _add_env_option(
        parser,
        "--silence-seconds",
        "MESSAGE_TIMEOUT_SECONDS",
        "longest pause",
        **seconds,
    )


def _symbols(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--symbol",
        dest="symbols",
        action="append",
        default=[],
        help="only this one; may repeat",
    )


def _lookahead(parser: ArgumentParser, default: int = LOOKAHEAD_HOURS) -> None:
    purpose = "raw hours to read after the range, for lines that were flushed late"
    parser.add_argument(
        "--lookahead-hours", type=_int_at_least(0), default=default, help=purpose
    )


def _as_of(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=_moment, help="ISO-8601 time to take as the present"
    )


def _since(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--since", type=date.fromisoformat, help="first UTC day to look at"
    )


def _fetched(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--fetched", required=True, type=_text, help="Parquet of fetched candles"
    )


def _archive(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--archive", required=True, type=_text, help="Parquet of minute history"
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder to store the whole result in, as Parquet"
    )
    parser.add_argument(
        "--show", type=_int_at_least(1), default=20, help="rows to print otherwise"
    )


def _text(value: str) -> str:
    if not value:
        raise ArgumentTypeError("must not be empty")
    return value


def _moment(value: str) -> datetime:
    return as_utc(datetime.fromisoformat(value))


def _int_at_least(least: int) -> Callable[[str], int]:
    def whole_number(value: str) -> int:
        if int(value) < least:
            raise ArgumentTypeError(f"must be at least {least}")
        return int(value)

    return whole_number


def _key_and_value(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("must be KEY=VALUE")
    return key, value
