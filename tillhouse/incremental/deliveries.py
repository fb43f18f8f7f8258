"""Tracking of processed feed files, so that a job does not scan them again."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.feeds import Feeds
from tillhouse.operators.frames import union_feeds
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.storage import literal_path


@dataclass
class IncrementalFeeds(Feeds):
    """The same views as ``Feeds``, restricted to the given ``files`` of each table."""

    files: dict[str, list[str]] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        paths = self.files.get(name)
        return (
            self.spark.read.parquet(*paths) if paths else super().table(name).limit(0)
        )


class DeliveryTracker:
    """Finds feed files that no completed run has recorded in the ledger at ``path``.

    ``new`` exposes their rows. ``run`` is the current run number, which is reused when a failed
    run is retried. Landed files must be immutable; a change in file size raises ``ValueError``.
    """

    def __init__(self, feeds: Feeds, tables: Sequence[str], path: str) -> None:
        self._ledger = KeyedTable(feeds.spark, path, "path")
        self._landed = listing = union_feeds(
            *(_list_table_files(feeds, table) for table in tables)
        )
        self.run = 0
        if self._ledger.exists():
            ledger_entries = self._ledger.read()
            self.run = ledger_entries.agg(F.max("run")).first()[0] + 1
            processed_files = ledger_entries.select(
                "path", col("length").alias("taken")
            )
            listing = listing.join(processed_files, "path", "left").where(
                "NOT (length <=> taken)"
            )

        # Safe to collect: one row per new file, which the driver would hold for any scan anyway.
        self._files = listing.collect()
        self.new = IncrementalFeeds(feeds.spark, feeds.data_dir, feeds.as_of)
        for file in self._files:
            if file.asDict().get("taken") is not None:
                raise ValueError(f"{file.path} has changed since it was loaded")
            self.new.files.setdefault(file.table, []).append(literal_path(file.path))

    def has(self, *tables: str) -> bool:
        """Return whether any of the given tables has new files."""
        return any(table in self.new.files for table in tables)

    def so_far(self, table: str) -> Feeds:
        """Return feeds over a table's processed and new files as of the start of this run."""
        files = self._landed.where(col("table") == table).select("path").collect()
        return replace(
            self.new, files={table: [literal_path(file.path) for file in files]}
        )

    def record(self) -> None:
        """Mark the new files as processed. Call this last, after all outputs are written."""
        if self._files:
            rows = [
                {"path": f.path, "length": f.length, "run": self.run}
                for f in self._files
            ]
            self._ledger.patch(
                self._ledger.spark.createDataFrame(pa.Table.from_pylist(rows))
            )

    def load_once(
        self, stage: Callable[[], object], publish: Callable[[int], None]
    ) -> None:
        """Stage the new rows, record their files in the ledger, then publish this run's rows.

        The ledger write is the commit point. If a run fails after committing but before
        publishing, the next run publishes its rows.
        """
        publish(self.run - 1)
        if self.new.files:
            stage()
            self.record()
            publish(self.run)


def _list_table_files(feeds: Feeds, table: str) -> DataFrame:
    listing = feeds.spark.read.format("binaryFile").load(feeds.path(table))
    return listing.select(lit(table).alias("table"), "path", "length")
