"""Output folders with atomic commits, so that jobs can be interrupted at any point and safely rerun.

A commit writes its tables to ``<root>/<table>/commit=<name>`` and then adds a record to the commit log in
``<root>/_commits``. Readers use the log, so they never see a partial commit, and nothing
is overwritten. Only one job may write to a folder at a time.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from locusmill.runtime.files import StoredPath, published
from locusmill.runtime.sizing import create_literal_df

# Width of the zero-padded sequence number that prefixes commit names and commit log file names.
_COMMIT_NAME_DIGITS = 8


@dataclass(frozen=True)
class Commit:
    root: str
    name: str
    replaces_all: bool
    notes: dict[str, Any]

    def path(self, table: str) -> str:
        return f"{self.root}/{table}/commit={self.name}"


class CommittedFolder:
    """A folder of tables, each the union of its commits from the latest snapshot (``replaces_all``) onward."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._records = StoredPath(spark, f"{root}/_commits")
        self._written: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return the commits that make up the current state, oldest first."""
        active_commits = []
        for log_file in reversed(self._records.sizes()):
            active_commits.append(
                Commit(
                    self.root, **json.loads(self._records.child(log_file).read_text())
                )
            )
            if active_commits[-1].replaces_all:
                break
        return active_commits[::-1]

    def version(self) -> str:
        """Return a version string that changes with every commit."""
        return " ".join(commit.name for commit in self.commits())

    @contextmanager
    def commit(self, replaces_all: bool = False, **notes: Any) -> Iterator[Commit]:
        """Yield a commit to write tables into. It takes effect only if the block succeeds."""
        seq_no = f"{max((int(log_file[:_COMMIT_NAME_DIGITS]) + 1 for log_file in self._records.sizes()), default=0):0{_COMMIT_NAME_DIGITS}d}"
        record = {
            "name": f"{seq_no}-{uuid.uuid4().hex[:8]}",
            "replaces_all": replaces_all,
            "notes": notes,
        }
        yield Commit(self.root, **record)
        with published(
            self.spark, f"{self._records.location}/{seq_no}.json"
        ) as staging:
            staging.write_text(json.dumps(record))
        self._written.append(Commit(self.root, **record))

    def discard_superseded(self, *tables: str) -> None:
        """Delete the commits written by this instance that precede its two most recent snapshots."""
        snapshot_indices = [
            index for index, commit in enumerate(self._written) if commit.replaces_all
        ]
        for _ in range(snapshot_indices[-2] if len(snapshot_indices) > 1 else 0):
            self._discard_oldest(tables)

    def discard_own(self, *tables: str) -> None:
        """Delete the commits written by this instance. Commits from earlier runs are retained."""
        while self._written:
            self._discard_oldest(tables)

    def _discard_oldest(self, tables: Sequence[str]) -> None:
        commit = self._written.pop(0)
        self._records.child(f"{commit.name[:_COMMIT_NAME_DIGITS]}.json").discard()
        for table in tables:
            StoredPath(self.spark, commit.path(table)).discard()

    def read(
        self, table: str, schema: str, file_format: str = "parquet", **options: Any
    ) -> DataFrame:
        """Read the committed rows of ``table``, with a ``commit`` column that sorts from oldest to newest."""
        schema = f"{schema}, commit string"
        paths = [commit.path(table) for commit in self.commits()]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.load(
            paths, file_format, schema, basePath=f"{self.root}/{table}", **options
        )


def list_committed_parts(spark: SparkSession, folder: str) -> list[str]:
    """Return the active commit paths if ``folder`` is a :class:`CommittedFolder` table, otherwise ``[folder]``."""
    root, table = posixpath.split(folder.rstrip("/"))
    return [
        commit.path(table) for commit in CommittedFolder(spark, root or ".").commits()
    ] or [folder]


class ResumableOutput(CommittedFolder):
    """Resumable output of a job split into named work units, such as chunks, chromosomes or traits."""

    def __init__(self, spark: SparkSession, root: str, settings: dict[str, Any]):
        super().__init__(spark, root)
        self._settings = json.loads(json.dumps(settings))

    def pending[T](self, units: Sequence[T]) -> list[T]:
        """The units that no earlier run has finished. A run under other settings is refused."""
        completed = set()
        for commit in self.commits():
            if commit.notes["settings"] != self._settings:
                raise ValueError(
                    f"{self.root} was begun with other settings: {commit.notes['settings']}"
                )
            completed.update(commit.notes["units"])
        return [unit for unit in units if unit not in completed]

    def complete[T](
        self,
        units: Sequence[T],
        func: Callable[[Sequence[T], Commit], Any],
        per_commit: int | None = None,
    ) -> list[T]:
        """Run ``func`` on the pending units in batches of ``per_commit``, and return the units processed.

        A unit counts as complete once its commit is recorded, whether or not it produced rows.
        """
        pending = self.pending(units)
        for batch in batched(pending, per_commit or max(1, len(pending))):
            with self.commit(units=batch, settings=self._settings) as commit:
                func(batch, commit)
        return pending
