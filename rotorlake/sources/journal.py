"""A commit log of completed work, and atomic directory overwrites built on it."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rotorlake.sources import files


@dataclass(frozen=True)
class Journal:
    """A directory of small, immutable JSON records with sequence numbers starting at 0."""

    spark: SparkSession
    folder: str

    def _path(self, seq_no: int) -> str:
        return f"{self.folder}/{seq_no:012d}.json"

    def _lacks(self, seq_no: int) -> bool:
        return not files.exists(self.spark, self._path(seq_no))

    def count(self) -> int:
        """Return the record count, which is also the next sequence number.

        Numbers are contiguous, so a binary search finds the last without listing the directory.
        """
        upper_bound = 1
        while not self._lacks(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=self._lacks
        )

    def read(self, seq_no: int) -> dict:
        """Read the record with the given sequence number."""
        return json.loads(files.read_text(self.spark, self._path(seq_no)))

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        count = self.count()
        return self.read(count - 1) if count else None

    def write(self, seq_no: int, record: dict) -> None:
        """Write a record. Raise `FileExistsError` if another writer already committed `seq_no`."""
        files.create_text_atomically(self.spark, self._path(seq_no), json.dumps(record))

    def append(self, record: dict) -> None:
        """Write a record with the next sequence number."""
        self.write(self.count(), record)


@dataclass(frozen=True)
class OutputFolder:
    """An output directory that is overwritten atomically.

    Each write goes to a new version directory, which becomes current once the write completes.
    Unlike Spark's overwrite mode, which deletes first, this keeps the previous version readable
    during the write and after a failure, even by the job that is replacing it.
    """

    spark: SparkSession
    root: str

    @property
    def _editions(self) -> Journal:
        return Journal(self.spark, f"{self.root}/_editions")

    def overwrite(self, write_fn: Callable[[str], object]) -> str:
        """Call `write_fn` with a new path, commit it as the current version and return the path."""
        version_id = uuid.uuid4().hex
        write_fn(f"{self.root}/{version_id}")
        self._editions.append({"edition": version_id})
        return f"{self.root}/{version_id}"

    def clear(self) -> None:
        """Unset the current version without deleting its files."""
        if self.current():
            self._editions.append({})

    def current(self) -> str | None:
        """Return the path of the current version, or None if there is none."""
        latest = self._editions.latest()
        return f"{self.root}/{latest['edition']}" if latest else None
