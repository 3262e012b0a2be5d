"""Run market data lakehouse jobs, with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tapehouse.cli.commands import COMMANDS, describe_queries
from tapehouse.cli.options import OPTIONS
from tapehouse.session import build_session
from tapehouse.sources.lakehouse import Lakehouse


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapehouse", description=__doc__)
    subcommands = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in ["--root", "--format", *options]:
            subparser.add_argument(option, **OPTIONS[option])
    subcommands.add_parser("queries", help=describe_queries.__doc__)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return its exit code."""
    args = build_parser().parse_args(argv)
    if args.name == "queries":
        print(describe_queries())
        return 0
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("tapehouse").setLevel(logging.INFO)
        spark = build_session(f"tapehouse {args.name}")
    return args.command(Lakehouse(spark, args.root, args.format), args) or 0
