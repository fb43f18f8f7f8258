"""Row counts collected at write time, so audits do not need to rescan a layer's tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if, isnull

from tillhouse.schema import INVOICE
from tillhouse.sources.storage import overwrite_table


class TableCounts(NamedTuple):
    """A table's total row count and its number of rows with a null invoice."""

    row_count: int = 0
    null_invoices: int = 0


class CountingWriter:
    """An ``overwrite_table`` wrapper that records ``counts`` per table, keyed by directory name."""

    def __init__(self) -> None:
        self.counts: dict[str, TableCounts] = {}

    def __call__(self, table: DataFrame, path: str) -> DataFrame:
        observation = Observation()
        null_count = count_if(isnull(INVOICE)).alias("null_invoices")
        written_df = overwrite_table(
            table.observe(observation, count("*").alias("row_count"), null_count), path
        )
        self.counts[path.rpartition("/")[2]] = TableCounts(**observation.get)
        return written_df
