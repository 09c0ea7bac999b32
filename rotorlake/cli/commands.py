"""Command and option definitions, and the job context passed to each command."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rotorlake.sources.tables import read_table, stream_table
from rotorlake.workspace import Workspace


@dataclass(frozen=True)
class Job:
    """Execution context for a command. `--data` and `--root` are required only when accessed."""

    spark: SparkSession
    options: argparse.Namespace

    def _required(self, option: str) -> str:
        if value := getattr(self.options, option):
            return value
        raise SystemExit(f"this command needs --{option}")

    @property
    def data_dir(self) -> str:
        """The directory containing the source tables."""
        return self._required("data")

    @cached_property
    def workspace(self) -> Workspace:
        """The workspace, with tables from previous runs registered in the catalog."""
        workspace = Workspace.open(
            self.spark, self.options.database, self._required("root")
        )
        workspace.attach()
        return workspace

    def table(self, name: str) -> DataFrame:
        """Read a source table."""
        return read_table(self.spark, self.data_dir, name)

    def loaded(self, table: str, fallback: str) -> DataFrame:
        """Read a workspace table, falling back to a source table if it is not loaded yet."""
        return (
            self.workspace.read(table)
            if self.workspace.has(table)
            else self.table(fallback)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a source table as a file stream."""
        return stream_table(self.spark, self.data_dir, name, files_per_batch)


class Option:
    """A command argument's name and `argparse` settings."""

    def __init__(self, name: str, **settings: object) -> None:
        self.name, self.settings = name, settings


@dataclass(frozen=True)
class Command:
    """A subcommand. `run` supplies its name and help text and returns a DataFrame or a message."""

    run: Callable[[Job], object]
    options: Sequence[Option] = ()

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.run.__name__.replace("_", "-")


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp argument, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def named_path(text: str) -> tuple[str, str]:
    """Parse an argument of the form NAME=PATH."""
    name, _, path = text.partition("=")
    if not name or not path:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {text!r}")
    return name, path
