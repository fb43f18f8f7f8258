"""A per-file min/max key index for data skipping on monthly tables.

Parquet keeps min/max statistics only for stored columns, but a key may be derived, such as the
cleaned invoice number of a raw line item. An entry applies only while the exact file it describes
exists, so a stale or missing index only costs an extra scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, isnull, lit, substring_index

from tillhouse.operators.frames import create_local_df
from tillhouse.sources.monthly_table import MONTH, MonthlyTable
from tillhouse.sources.storage import overwrite_partitions, path_exists, read_table

_FILE_KEY_COLUMNS = [MONTH, "name", "length"]
_INDEX_SCHEMA = (
    f"name string, length long, rows long, low string, high string, {MONTH} string"
)


@dataclass(frozen=True)
class FileRangeIndex:
    """A min/max index of ``table`` on a string ``key``. The key expression must never change."""

    table: MonthlyTable
    key: Column

    def refresh(self) -> DataFrame:
        """Update the index and return one row per file.

        Returns ``MONTH``, ``name``, ``length``, ``rows`` and the ``low`` and ``high`` keys. Only
        months with new files are scanned, and only the key is read.
        """
        files = self.table.files()
        stale_months = (
            files.join(self._entries(), _FILE_KEY_COLUMNS, "left_anti")
            .select(MONTH)
            .distinct()
        )
        # Safe to collect: at most one row per month.
        if months := [month for (month,) in stale_months.collect()]:
            df = self.table.read(_name="file_name", _length="file_size")
            by_file = df.where(col(MONTH).isin(months)).groupBy(
                MONTH, "_name", "_length"
            )
            ranges = by_file.agg(count("*"), F.min(self.key), F.max(self.key))
            entries = ranges.toDF(*_FILE_KEY_COLUMNS, "rows", "low", "high")
            overwrite_partitions(entries.repartition(MONTH), self._path, [MONTH])
        return files.join(self._entries(), _FILE_KEY_COLUMNS)

    def rows_with(self, keys: Sequence[str]) -> DataFrame:
        """Look up rows for a few keys, skipping indexed files whose range contains none of them."""
        df = self.table.read(_path="file_path").where(self.key.isin(list(keys)))
        if not self.table.is_rewriting():
            lookup_keys = lit(list(keys)).cast("array<string>")
            bounds = (col("low"), col("high"))
            might_contain = isnull("rows") | exists(
                lookup_keys, lambda key: key.between(*bounds)
            )
            files = (
                self.table.files()
                .join(self._entries(), _FILE_KEY_COLUMNS, "left")
                .where(might_contain)
            )
            relative_paths = [
                f"{MONTH}={file[MONTH]}/{file.name}" for file in files.collect()
            ]
            df = df.where(substring_index("_path", "/", -2).isin(relative_paths))
        return df.drop("_path")

    @property
    def _path(self) -> str:
        return f"{self.table.path}/_index/file_ranges"

    def _entries(self) -> DataFrame:
        spark = self.table.spark
        if not path_exists(spark, self._path):
            return create_local_df(spark, [], _INDEX_SCHEMA)
        return read_table(spark, self._path, _INDEX_SCHEMA)
