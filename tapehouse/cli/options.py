"""Shared CLI option definitions and value parsers."""

import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import get_args

from tapehouse.feeds import ALLOWED_LATENESS, TOPICS, WINDOW_DURATION
from tapehouse.functions.times import TimeUnit
from tapehouse.jobs.layers import WatermarkPolicy
from tapehouse.jobs.maintenance import TARGET_FILE_BYTES
from tapehouse.jobs.monitors import MONITORS
from tapehouse.operators.freshness import FreshnessLimits
from tapehouse.plans import discover_queries
from tapehouse.sources.topics import StartingOffsets


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


OPTIONS = {
    "monitor": dict(choices=list(MONITORS)),
    "query": dict(
        choices=sorted(discover_queries()),
        metavar="QUERY",
        help="see the job 'queries'",
    ),
    "--root": dict(required=True, help="storage root of the lakehouse"),
    "--format": dict(
        default="parquet", help="format of its tables: any that the session knows"
    ),
    "--every": dict(type=seconds, help="keep running, and poll at this many seconds"),
    "--responses": dict(
        required=True, help="Parquet file or folder of landed responses"
    ),
    "--lexicon": dict(
        help="Parquet lexicon to score with (default: the general analyser)"
    ),
    "--messages": dict(
        help="folder that holds the topics (default: topics/ under the root)"
    ),
    "--kafka": dict(help="Kafka bootstrap servers, in place of a folder"),
    "--kafka-options": dict(
        nargs="+", default=[], metavar="NAME=VALUE", help="for the connector"
    ),
    "--topics": dict(
        nargs="+", default=TOPICS, help="topics to handle (default: all three)"
    ),
    "--starting": dict(
        choices=get_args(StartingOffsets), default="earliest", help="for a first start"
    ),
    "--window": dict(
        type=seconds, default=WINDOW_DURATION, help="window size in seconds"
    ),
    "--lateness": dict(
        type=seconds, default=ALLOWED_LATENESS, help="lateness limit in seconds"
    ),
    "--time-unit": dict(
        choices=get_args(TimeUnit), default="s", help="unit of payload timestamps"
    ),
    "--close-by": dict(
        choices=get_args(WatermarkPolicy),
        default="slower",
        help="feed to close windows",
    ),
    "--database": dict(default="tapehouse", help="catalog database"),
    "--now": dict(
        type=datetime.fromisoformat, help="the clock (default: the current time)"
    ),
    "--warn-after": dict(
        type=seconds, default=FreshnessLimits.warn, help="age in seconds"
    ),
    "--error-after": dict(
        type=seconds, default=FreshnessLimits.error, help="age in seconds"
    ),
    "--cutoff": dict(
        type=datetime.fromisoformat, required=True, help="an ISO-8601 time"
    ),
    "--file-bytes": dict(type=int, default=TARGET_FILE_BYTES, help="target file size"),
    "--outlets": dict(nargs="+", required=True, help="exact names of the outlets"),
    "--to-root": dict(required=True, help="storage root of the new lakehouse"),
    "--to-format": dict(required=True, help="format of its tables"),
    "--data": dict(
        help="folder of Parquet tables to read (default: the lakehouse itself)"
    ),
    "--set": dict(
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="further parameters: spans in seconds, times in ISO-8601, lists with commas",
    ),
}

# Parsers for ``--set`` values, keyed by parameter type annotation.
_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    timedelta: seconds,
    datetime: datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
    WatermarkPolicy: str,
}


def get_setting_parsers(func: Callable) -> dict[str, Callable[[str], object]]:
    """Return a parser for each optional parameter of ``func`` that ``--set`` can override."""
    return {
        name: _TYPE_PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(func).parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in _TYPE_PARSERS
    }


def parse_settings(func: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into keyword arguments for ``func``."""
    parsers, kwargs = get_setting_parsers(func), {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in parsers:
            raise SystemExit(
                f"{func.__name__} has no parameter {name!r}, only {list(parsers)}"
            )
        kwargs[name] = parsers[name](raw_value)
    return kwargs
