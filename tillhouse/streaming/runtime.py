"""Shared sources, sinks and triggers for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, substring_index
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.schema import FEED_SCHEMAS, INVOICE
from tillhouse.sources.storage import is_file, overwrite_table, read_table

# The partition column of a table that is written batch by batch.
BATCH = "batch"

# State store defaults for new queries, applied only where the session has no value set.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default Spark ignores files that are a week older than the newest one.
_MAX_FILE_AGE = "36500d"
_QUERY_START_LOCK = Lock()
# Cap the files per micro-batch to limit reprocessing if a query fails partway through a backlog.
MAX_FILES_PER_TRIGGER = 1000
# Maximum number of invoice ranges in the predicate used to filter a batch's history.
_MAX_RANGES = 64

BatchWriter = Callable[[DataFrame, int], None]


def create_file_stream_reader(
    spark: SparkSession, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataStreamReader:
    """Create a reader that accepts files of any age, up to ``max_files`` per micro-batch."""
    return spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=max_files
    )


def read_feed(
    spark: SparkSession, path: str, table: str, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream a feed table's Parquet files with the table's declared schema."""
    # The file source requires a directory or glob, so convert a single file's path to a glob.
    source_path = f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path
    return (
        create_file_stream_reader(spark, max_files)
        .schema(FEED_SCHEMAS[table])
        .parquet(source_path)
    )


def build_invoice_range_filter(batch_df: DataFrame) -> Column:
    """Build a range predicate covering a batch's invoices, so Parquet can skip most others.

    Invoice numbers are sequential within a series, so a batch spans a narrow range per series.
    If there are too many series, adjacent ranges are merged.
    """
    by_series = batch_df.dropna(subset=[INVOICE]).groupBy(
        substring_index(INVOICE, "-", 1)
    )
    bounds = by_series.agg(F.min(INVOICE).alias("low"), F.max(INVOICE).alias("high"))
    bounds = bounds.repartitionByRange(_MAX_RANGES, "low").groupBy(spark_partition_id())
    ranges = bounds.agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    ).collect()
    return reduce(
        or_, (col(INVOICE).between(row.low, row.high) for row in ranges), lit(False)
    )


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily, since a query copies the session config at start."""
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class Streams:
    """Runs streaming queries whose tables and checkpoints are stored under ``root``.

    With a trigger ``interval`` such as ``"1 minute"``, queries run until stopped. Without one,
    they process the available data and terminate; the next run resumes from the checkpoint.
    """

    spark: SparkSession
    root: str
    interval: str | None = None

    def path(self, table: str) -> str:
        """Return a table's storage path."""
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame:
        """Read a table's current contents as a batch DataFrame."""
        return read_table(self.spark, self.path(table)).drop(BATCH)

    def append(self, df: DataFrame, table: str) -> StreamingQuery:
        """Append to a Parquet table. The sink's metadata log provides exactly-once semantics."""
        sink = df.writeStream.format("parquet").option("path", self.path(table))
        return self._start(sink, table)

    def follow(self, table: str, schema: StructType | str) -> DataFrame:
        """Stream a table written by ``append``. Its metadata log excludes uncommitted files."""
        return (
            create_file_stream_reader(self.spark)
            .schema(schema)
            .parquet(self.path(table))
        )

    def run_chain(self, stages: Iterable[Sequence[StreamingQuery]]) -> None:
        """Run and await stages of queries, where each stage reads the previous stage's tables.

        ``stages`` starts each stage lazily on iteration. With an interval, all stages run
        concurrently. Without one, each stage starts only after the previous one has finished.
        """
        started_queries: list[StreamingQuery] = []
        try:
            for stage in stages:
                started_queries.extend(stage)
                if not self.interval:
                    await_queries(*stage)
            await_queries(*started_queries)
        finally:
            for query in started_queries:
                query.stop()

    def on_batches(
        self, df: DataFrame, table: str, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Pass each micro-batch to ``write_batch``, which must be idempotent."""
        return self._start(df.writeStream.foreachBatch(write_batch), table)

    def on_updates(
        self, aggregated_df: DataFrame, table: str, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Pass each micro-batch's updated groups to ``write_batch``, which must be idempotent."""
        return self._start(
            aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch),
            table,
        )

    def store_batch(self, batch_df: DataFrame, table: str, batch_id: int) -> DataFrame:
        """Write a batch to its own partition, so that a replay overwrites it."""
        return overwrite_table(batch_df, f"{self.path(table)}/{BATCH}={batch_id}")

    def batches_before(
        self, stored_batch: DataFrame, table: str, batch_id: int
    ) -> DataFrame:
        """Read batches before ``batch_id``, with the schema of ``stored_batch`` plus ``BATCH``."""
        batches = read_table(
            stored_batch.sparkSession, self.path(table), stored_batch.schema
        )
        return batches.where(col(BATCH) < batch_id)

    def _start(self, writer: DataStreamWriter, table: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.root}/_checkpoints/{table}"
        )
        with _QUERY_START_LOCK, _use_state_store_conf(self.spark):
            return writer.trigger(**trigger).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
