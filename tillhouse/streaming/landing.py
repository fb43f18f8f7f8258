"""Stream file contents from landing folders, splitting large files into smaller chunks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import union_feeds
from tillhouse.sources.folders import (
    MAX_WHOLE_FILE_BYTES,
    split_large_files,
    configure_recursive_reader,
    read_texts,
)
from tillhouse.sources.landing import FileFeed
from tillhouse.sources.storage import (
    create_marker,
    literal_path,
    overwrite_table,
    path_exists,
    rename_file,
)
from tillhouse.streaming.runtime import (
    MAX_FILES_PER_TRIGGER,
    Streams,
    create_file_stream_reader,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_CHUNK_SCHEMA = "file_path string, file_text string"


@dataclass(frozen=True)
class LandingFolder:
    """A streaming source for one feed's landing folder."""

    streams: Streams
    path: str
    feed: FileFeed
    max_files: int = MAX_FILES_PER_TRIGGER
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES

    @property
    def _pieces(self) -> str:
        return self.streams.path(f"{self.feed.name}_file_pieces")

    def start_splitting(self) -> StreamingQuery:
        """Start a query that splits each new large file into chunks in parallel.

        Each batch writes its chunks to a hidden staging folder and then renames it, so ``texts``
        never reads a partial batch and a replay skips completed batches.
        """
        spark = self.streams.spark
        reader = configure_recursive_reader(
            create_file_stream_reader(spark, self.max_files), self.feed
        )
        files = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(self.path)
        large_files = files.where(col("length") > self.max_whole_bytes).select("path")

        def write_chunks(batch_df: DataFrame, batch_id: int) -> None:
            paths = [literal_path(row.path) for row in batch_df.collect()]
            if paths and not path_exists(spark, f"{self._pieces}/{batch_id}"):
                staging_path = f"{self._pieces}/_{batch_id}"
                overwrite_table(
                    split_large_files(spark, paths, self.feed), staging_path
                )
                rename_file(spark, staging_path, str(batch_id))

        return self.streams.on_batches(
            large_files, f"{self.feed.name}_file_pieces", write_chunks
        )

    def texts(self) -> DataFrame:
        """Stream whole small files and chunks of large files, each with its source file path."""
        spark = self.streams.spark
        if not path_exists(spark, self._pieces):
            create_marker(spark, f"{self._pieces}/_created")
        small_files = read_texts(
            create_file_stream_reader(spark, self.max_files),
            self.path,
            self.feed,
            self.max_whole_bytes,
        )
        chunk_reader = create_file_stream_reader(spark, self.max_files).option(
            "recursiveFileLookup", True
        )
        return union_feeds(
            small_files, chunk_reader.schema(_CHUNK_SCHEMA).parquet(self._pieces)
        )
