"""A Parquet table with atomic appends and overwrites, each committed with writer metadata.

Data is stored in ``copy=<0 or 1>/load=<number>``. Each load is staged where readers ignore it:
after the active copy's last load for an append, or in the inactive copy for an overwrite. A small
file in ``_commits`` then publishes it. Data files are never renamed, so object stores work too.

An interrupted load is overwritten by the next, and storage never exceeds two copies of the table.
An in-progress read stays valid until the second overwrite after it started.
Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.sources.storage import (
    list_names,
    overwrite_table,
    read_metadata,
    read_table,
    write_note,
)

_LOAD_COLUMN = "load"


@dataclass(frozen=True)
class CommitLog:
    """A log of numbered JSON entries in ``folder``, each written atomically."""

    spark: SparkSession
    folder: str

    def last(self) -> dict | None:
        """Return the highest-numbered entry, or None if the log is empty."""
        names = [
            name
            for name in list_names(self.spark, self.folder)
            if name.endswith(".json")
        ]
        return (
            read_metadata(self.spark, f"{self.folder}/{names[-1]}") if names else None
        )

    def add(self, number: int, note: dict) -> None:
        """Write a log entry. ``number`` must be greater than all previous entry numbers."""
        write_note(self.spark, f"{self.folder}/{number:010d}.json", note)


@dataclass(frozen=True)
class Commit:
    """A table version: all loads in ``copy`` through ``load``, with writer metadata in ``note``."""

    load: int
    copy: int
    schema: dict
    note: dict


@dataclass(frozen=True)
class CommittedTable:
    """A table at ``path`` backed by a commit log. The column name ``load`` is reserved.

    Each file is sorted by ``sort_by`` so that filters on those columns can skip Parquet pages.
    """

    spark: SparkSession
    path: str
    sort_by: Sequence[str] = ()

    def last_commit(self) -> Commit | None:
        """Return the latest commit, or None if no load has been committed."""
        entry = self._log.last()
        return Commit(**entry) if entry else None

    def require_commit(self) -> Commit:
        """Return the latest commit, or raise FileNotFoundError if there is none."""
        if commit := self.last_commit():
            return commit
        raise FileNotFoundError(f"no load of {self.path} has been completed")

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of ``commit``, defaulting to the latest."""
        commit = commit or self.require_commit()
        schema = StructType.fromJson(commit.schema).add(_LOAD_COLUMN, "integer")
        rows = read_table(self.spark, self._folder(commit.copy), schema)
        return rows.where(col(_LOAD_COLUMN) <= commit.load).drop(_LOAD_COLUMN)

    def replace(self, rows: DataFrame, note: dict) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        if _LOAD_COLUMN in map(str.lower, rows.columns):
            raise ValueError(
                f"the rows of {self.path} cannot have a column named {_LOAD_COLUMN}"
            )
        previous = self.last_commit()
        load, copy = (previous.load + 1, 1 - previous.copy) if previous else (0, 0)
        load_rows = rows.withColumn(_LOAD_COLUMN, lit(load)).sortWithinPartitions(
            _LOAD_COLUMN, *self.sort_by
        )
        overwrite_table(load_rows, self._folder(copy), [_LOAD_COLUMN])
        self._log.add(
            load, asdict(Commit(load, copy, rows.schema.toNullable().jsonValue(), note))
        )

    def append(self, rows: DataFrame, note: dict) -> None:
        """Append ``rows`` without rewriting existing files. The schema must match the table's."""
        previous = self.require_commit()
        table_schema = StructType.fromJson(previous.schema).simpleString()
        if rows.schema.simpleString() != table_schema:
            raise ValueError(
                f"{self.path} holds {table_schema}, not {rows.schema.simpleString()}"
            )
        commit = Commit(previous.load + 1, previous.copy, previous.schema, note)
        rows = rows.sortWithinPartitions(*self.sort_by) if self.sort_by else rows
        overwrite_table(
            rows, f"{self._folder(commit.copy)}/{_LOAD_COLUMN}={commit.load}"
        )
        self._log.add(commit.load, asdict(commit))

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_commits")

    def _folder(self, copy: int) -> str:
        return f"{self.path}/copy={copy}"
