"""A plain Parquet table partitioned by arrival month, with crash-safe partition rewrites.

Overwriting a partition from its own files would lose data if the job failed midway, so rewrites
are journaled:

1. The new rows are written to a hidden staging folder and validated against the existing rows.
2. A marker records the validation. From then on, ``read`` serves those months from staging.
3. Spark overwrites the partitions with copies of the staged files, leaving no old files in them.
4. A second marker switches readers back to the table, and the staging folder is deleted.

Wherever a run fails, ``read`` returns every row exactly once, and the next writer first retries
step 3 if needed. Only one writer may run at a time. A query that listed a partition's files before
step 3 fails rather than missing rows. Other tools should not read while a rewrite is pending.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    substring_index,
    to_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.functions.dates import format_month
from tillhouse.functions.names import column_named
from tillhouse.session import clone_session
from tillhouse.sources import storage

MONTH = "received_month"
UNKNOWN_MONTH = "sin_fecha"
# Maximum rows staged per rewrite, unless a single month is larger. About 0.5 TB of line items.
MAX_REWRITE_BATCH_ROWS = 10_000_000_000

_CHECKED, _COPIED = "checked", "copied"
# Make each task read one whole file, so that a copy preserves the file layout.
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    "spark.sql.files.maxRecordsPerFile": "0",
}


class RewriteError(RuntimeError):
    """Raised when a rewrite fails validation. The table is left unchanged."""


@dataclass(frozen=True)
class MonthlyTable:
    """The table at ``path``, partitioned by ``MONTH``, which is derived from ``received_at``."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether ``create`` has completed."""
        return storage.path_exists(self.spark, f"{self.path}/_schema.json")

    def create(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` and save its schema, as an empty table has no files."""
        stored_df = storage.overwrite_table(_with_month(rows), self.path, [MONTH])
        storage.write_note(
            self.spark, f"{self.path}/_schema.json", stored_df.schema.jsonValue()
        )

    def read(self, **metadata_fields: str) -> DataFrame:
        """Read all rows with their ``MONTH``, plus ``_metadata`` fields under the given aliases."""
        metadata_columns = {
            name: col(f"_metadata.{field}") for name, field in metadata_fields.items()
        }
        stored_df = self._scan(self.path).withColumns(metadata_columns)
        if not self.is_rewriting():
            return stored_df
        unaffected_df = stored_df.where(
            ~col(MONTH).isin(self._months_in(self._staging))
        )
        return unaffected_df.unionByName(
            self._scan(self._staging).withColumns(metadata_columns)
        )

    def files(self) -> DataFrame:
        """List the ``MONTH``, ``name`` and ``length`` of each data file without opening it."""
        listing = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        month = regexp_extract("path", f"{MONTH}=([^/]*)/[^/]*$", 1).alias(MONTH)
        return listing.select(
            month, substring_index("path", "/", -1).alias("name"), "length"
        )

    def staged_rows(self) -> DataFrame:
        """Read the rows of unpublished loads and of any staged rewrite."""
        schema = StructType([field for field in self._schema() if field.name != MONTH])
        loads_path = f"{self.path}/_loads"
        folders = [
            f"{loads_path}/{load_id}"
            for load_id in storage.list_names(self.spark, loads_path)
        ]
        folders += (
            [self._staging] if storage.path_exists(self.spark, self._staging) else []
        )
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return _with_month(reader.parquet(*map(storage.literal_path, folders)))

    def placed_rows(self) -> DataFrame:
        """Read the table's partitions directly. Unlike ``read``, this ignores a pending rewrite."""
        return self._scan(self.path)

    def stage_load(
        self,
        rows: DataFrame,
        load_id: int,
        by_day: bool = False,
        sort_by: Sequence[Column] = (),
    ) -> DataFrame:
        """Write new rows to staging, optionally in separate files per day, and return them.

        A retry overwrites the staged rows. The first load also creates the table.
        """
        if not self.exists():
            self.create(rows.limit(0))
        day_columns = {"received_on": to_date("received_at")} if by_day else {}
        rows = _with_month(rows).withColumns(day_columns)
        load_path = f"{self.path}/_loads/{load_id}"
        if by_day:
            # Without rebalancing, an out-of-order backlog would produce one file per task per day.
            rows = rows.hint("rebalance", *day_columns)
        rows = rows.sortWithinPartitions(MONTH, *day_columns, *sort_by)
        with storage.shuffle_cleanup(self.spark):
            return storage.overwrite_table(rows, load_path, [MONTH, *day_columns]).drop(
                *day_columns
            )

    def reveal_load(self, load_id: int) -> None:
        """Publish a staged load by moving its files into their partitions.

        A retry moves any remaining files.
        """
        self.recover()
        load_path = f"{self.path}/_loads/{load_id}"
        for partition in (f"{MONTH}={month}" for month in self._months_in(load_path)):
            pattern = f"{storage.literal_path(load_path)}/{partition}/{{*.parquet,*/*.parquet}}"
            storage.move_files(self.spark, pattern, f"{self.path}/{partition}")

    def is_rewriting(self) -> bool:
        """Return whether a rewrite is pending: staged and validated, but not yet copied."""
        return any(marker.endswith(_CHECKED) for marker in self._journal()[-1:])

    def rewrites(self) -> int:
        """Return the number of committed rewrites, which is also the next rewrite's ID."""
        return sum(marker.endswith(_CHECKED) for marker in self._journal())

    def rewrite(
        self,
        months: Sequence[str],
        rows: DataFrame,
        changing: Sequence[str] = (),
        sort_by: Sequence[Column] = (),
        max_file_rows: int = 0,
    ) -> None:
        """Overwrite ``months`` with ``rows``, which may differ only in the ``changing`` columns.

        Each partition of ``rows`` becomes one sorted run of files per month. Call ``recover``
        before deriving the rows from ``read``.
        """
        if self.is_rewriting():
            raise RewriteError(
                f"an earlier rewrite of {self.path} must be recovered first"
            )
        writer = rows.sortWithinPartitions(MONTH, *sort_by).write.partitionBy(MONTH)
        writer = writer.option("maxRecordsPerFile", max_file_rows)
        with storage.staged_table(writer, self.spark, self._staging):
            self._compare(months, changing)
            self._note(self.rewrites(), _CHECKED)
            self.recover()

    def recover(self) -> None:
        """Complete a pending rewrite. Its staged files remain until the next rewrite."""
        if self.is_rewriting():
            copy_session = clone_session(self.spark, _ONE_FILE_PER_TASK)
            staged_df = storage.read_table(copy_session, self._staging, self._schema())
            storage.overwrite_partitions(staged_df, self.path, [MONTH])
            self._note(self.rewrites() - 1, _COPIED)

    def abandoned_writes(self) -> list[str]:
        """List the orphaned staging folders that Spark leaves when it is killed during a copy."""
        names = storage.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith(".spark-staging-")
        ]

    def _compare(self, months: Sequence[str], changing: Sequence[str]) -> None:
        """Raise ``RewriteError`` unless each month's row count and checksum are unchanged."""
        hash_columns = [
            column_named(name) for name in self._schema().names if name not in changing
        ]
        digest = xxhash64(
            *hash_columns, *(column.isNull() for column in hash_columns)
        ).cast("decimal(20,0)")
        existing_df, staged_df = (
            rows.select(MONTH, lit(sign).alias("sign"), (digest * sign).alias("digest"))
            for sign, rows in (
                (-1, self._scan(self.path).where(col(MONTH).isin(list(months)))),
                (1, self._scan(self._staging)),
            )
        )
        has_mismatch = (F.sum("sign") != 0) | (F.sum("digest") != 0)
        results = (
            existing_df.union(staged_df).groupBy(MONTH).agg(has_mismatch).collect()
        )
        if mismatched_months := sorted(
            month for month, is_mismatched in results if is_mismatched
        ):
            raise RewriteError(
                f"rewriting {self.path} would lose, add or change rows of {mismatched_months}"
            )

    @property
    def _staging(self) -> str:
        return f"{self.path}/_rewrites/staged"

    def _journal(self) -> list[str]:
        return storage.list_names(self.spark, f"{self.path}/_rewrites/journal")

    def _note(self, rewrite_id: int, step: str) -> None:
        storage.create_marker(
            self.spark, f"{self.path}/_rewrites/journal/{rewrite_id:010d}-{step}"
        )

    def _months_in(self, folder: str) -> list[str]:
        name_parts = (
            name.partition("=") for name in storage.list_names(self.spark, folder)
        )
        return [month for column, _, month in name_parts if column == MONTH]

    def _schema(self) -> StructType:
        return StructType.fromJson(
            storage.read_metadata(self.spark, f"{self.path}/_schema.json")
        )

    def _scan(self, folder: str) -> DataFrame:
        return storage.read_table(self.spark, folder, self._schema())


def batch_months(row_counts: Mapping[str, int], max_rows: int) -> list[list[str]]:
    """Group months, in order, into batches of at most ``max_rows`` rows.

    A month above the limit gets its own batch. Rewriting in batches limits both the staging space
    needed and the work lost in a crash.
    """
    batches, remaining_capacity = [], 0
    for month, row_count in sorted(row_counts.items()):
        if not batches or row_count > remaining_capacity:
            batches.append([])
            remaining_capacity = max_rows
        batches[-1].append(month)
        remaining_capacity -= row_count
    return batches


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        MONTH, coalesce(format_month("received_at"), lit(UNKNOWN_MONTH))
    )
