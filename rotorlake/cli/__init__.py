"""Command-line interface with one subcommand per job. Workspaces persist between runs."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from rotorlake.cli import analysis, loading, models, upkeep
from rotorlake.cli.commands import Job
from rotorlake.session import build_session

COMMANDS = (*loading.COMMANDS, *upkeep.COMMANDS, *analysis.COMMANDS, *models.COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with the global options and one subparser per command."""
    parser = argparse.ArgumentParser(
        "rotorlake", description="Wind-turbine telemetry on Spark."
    )
    parser.add_argument("--data", help="the folder of the source tables")
    parser.add_argument(
        "--root", help="the workspace's folder, which all executors can reach"
    )
    parser.add_argument(
        "--database", default="turbines", help="the workspace's database"
    )
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="the level of Spark's own log"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        doc = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            command.name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(run=command.run)
        for option in command.options:
            subparser.add_argument(option.name, **option.settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then write or print its result."""
    options = build_parser().parse_args(argv)
    spark = build_session()
    spark.sparkContext.setLogLevel(options.log_level)
    result = options.run(Job(spark, options))
    if not isinstance(result, DataFrame):
        print(result)
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
