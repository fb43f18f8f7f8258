"""Detect duplicate landed files by hash, without comparing or shuffling their contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, struct

from tillhouse.sources.landing import FileFeed, parse_file_texts


def compute_file_digests(texts: DataFrame, feed: FileFeed) -> DataFrame:
    """Return each file's path, arrival time, SHA-256 ``digest``, status and record count."""
    parsed = parse_file_texts(texts.withColumn("digest", sha2("file_text", 256)), feed)
    return parsed.whole.select(
        "file_path", "received_at", "digest", "status", "record_count"
    )


def find_original_files(
    files: DataFrame, keys: Sequence[str] = ("digest",)
) -> DataFrame:
    """Return the earliest received file's path per key as ``original``, breaking ties by path."""
    earliest_path = F.min(struct("received_at", "file_path"))["file_path"]
    return files.groupBy(*keys).agg(earliest_path.alias("original"))
