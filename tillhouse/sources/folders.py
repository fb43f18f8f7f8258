"""Read landed files from folders. Small files are read whole; large ones are split across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import TypeVar

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    get,
    greatest,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.file_text import (
    has_content,
    split_fields,
    split_lines,
    strip_byte_order_mark,
)
from tillhouse.functions.text import decode_uri
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.json_parts import DELIMITER, POSITION_COLUMNS, split_documents
from tillhouse.sources.landing import (
    FILE_URI,
    OK,
    FileFeed,
    LandedFiles,
    parse_json_members,
    parse_file_texts,
    with_header,
    with_status,
)
from tillhouse.sources.storage import materialize

# Files above this size are split across tasks instead of being read as a single value.
MAX_WHOLE_FILE_BYTES = 32 * 2**20

_LINES_PER_CHUNK = 10_000

Reader = TypeVar("Reader", DataFrameReader, DataStreamReader)


def read_texts(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    feed: FileFeed,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read a feed's files under ``path`` as archive table rows, using a batch or stream reader."""
    files = configure_recursive_reader(reader, feed).text(path, wholetext=True)
    if max_bytes is not None:
        files = files.where(col("_metadata.file_size") <= max_bytes)
    return files.select(
        _uri_to_file_path("_metadata.file_path"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        col("value").alias("file_text"),
    )


def open_folder(
    spark: SparkSession,
    path: str | Sequence[str],
    feed: FileFeed,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> LandedFiles:
    """Read and parse a feed's files from one or more folders, file paths or glob patterns.

    Small files need a single pass and no shuffle. Large files yield the same rows and statuses, but
    are split by byte range: CSV at line boundaries and JSON arrays at object boundaries.
    """
    paths = [path] if isinstance(path, str) else list(path)
    small_files = parse_file_texts(
        read_texts(spark.read, paths, feed, max_whole_bytes), feed
    )
    reader = configure_recursive_reader(spark.read, feed)
    fragments = _read_large_file_fragments(
        reader, paths, max_whole_bytes, is_json=not feed.separator
    )
    if fragments is None:
        return small_files
    if feed.separator:
        files, data_lines = _parse_large_csv_files(fragments, feed)
        fields = split_fields(col("line"), feed.separator)
        records = data_lines.select(FILE_URI, "position", fields.alias("cells"))
    else:
        files, records = _parse_large_json_files(split_documents(fragments), feed)
    return replace(
        small_files,
        large=files.select("*", _uri_to_file_path(FILE_URI)),
        large_records=records,
    )


def split_large_files(
    spark: SparkSession, paths: list[str], feed: FileFeed
) -> DataFrame:
    """Split large files into (``file_path``, ``file_text``) chunks that parse to the same rows.

    A rejected file is replaced by one short placeholder that fails validation for the same reason.
    """
    fragments = _read_large_file_fragments(
        spark.read, paths, 0, is_json=not feed.separator
    )
    if feed.separator:
        files, data_lines = _parse_large_csv_files(fragments, feed)
        chunk_key = "position.block", floor(col("position.row") / _LINES_PER_CHUNK)
        chunks = data_lines.groupBy(FILE_URI, *chunk_key).agg(
            collect_list("line").alias("lines")
        )
        text = concat_ws("\r\n", "header", "lines", lit(""))
        placeholder = concat_ws("\r\n", "header", lit(""))
    else:
        chunks = materialize(split_documents(fragments))
        files, _ = _parse_large_json_files(chunks, feed)
        text = col("file_text")
        keys_json = to_json(map_from_arrays("raw_names", "raw_names"))
        placeholder = when(col("is_empty"), "").otherwise(coalesce(keys_json, lit("[")))
    is_ok = col("status") == OK
    accepted = join_lookup(chunks, files.where(is_ok), FILE_URI).select(FILE_URI, text)
    texts = accepted.union(files.where(~is_ok).select(FILE_URI, placeholder))
    return texts.toDF(FILE_URI, "file_text").select(
        _uri_to_file_path(FILE_URI), "file_text"
    )


def read_json_texts(
    spark: SparkSession, paths: list[str], max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read each JSON document once into a single text column, splitting large ones into parts."""
    small_files = spark.read.text(paths, wholetext=True)
    small_files = small_files.where(col("_metadata.file_size") <= max_whole_bytes)
    texts = small_files.select(strip_byte_order_mark(col("value")))
    fragments = _read_large_file_fragments(
        spark.read, paths, max_whole_bytes, is_json=True
    )
    return (
        texts
        if fragments is None
        else texts.union(split_documents(fragments).select("file_text"))
    )


def _read_large_file_fragments(
    reader: DataFrameReader, paths: list[str], max_whole_bytes: int, is_json: bool
) -> DataFrame | None:
    """Return JSON fragments or LF-delimited lines with their file and position, or None if empty."""
    fragments = reader.text(paths, lineSep=DELIMITER if is_json else "\n")
    fragments = fragments.where(col("_metadata.file_size") > max_whole_bytes)
    if fragments.isEmpty():
        return None
    return fragments.select(
        col("_metadata.file_path").alias(FILE_URI),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
        "_metadata.file_size",
        "value",
    )


def configure_recursive_reader(reader: Reader, feed: FileFeed) -> Reader:
    """Configure ``reader`` to recursively find files matching the feed's glob pattern."""
    return reader.options(recursiveFileLookup=True, pathGlobFilter=feed.pattern)


def _uri_to_file_path(uri_col: str) -> Column:
    return decode_uri(uri_col).alias("file_path")


def _parse_large_csv_files(
    lines: DataFrame, feed: FileFeed
) -> tuple[DataFrame, DataFrame]:
    """Return file metadata and data lines for large CSV files, using the same rules as small ones.

    The lines are materialized first to keep their positions stable and read each file only once.
    """
    line = get(split_lines(concat("value", lit("\n"))), 0)
    lines = lines.select(
        FILE_URI, struct(*POSITION_COLUMNS).alias("position"), line.alias("line")
    )
    lines = materialize(lines)
    position = when(has_content(col("line")), col("position"))
    files = lines.groupBy(FILE_URI).agg(
        min_by("line", position).alias("header"),
        F.min(position).alias("header_position"),
        greatest(count(position) - 1, lit(0)).alias("record_count"),
    )
    files = materialize(with_header(files, col("header"), feed))
    lines = join_lookup(lines, files.select(FILE_URI, "header_position"), FILE_URI)
    return files, lines.where(position > col("header_position"))


def _parse_large_json_files(
    texts: DataFrame, feed: FileFeed
) -> tuple[DataFrame, DataFrame]:
    """Return metadata and records for large JSON files. A file is valid if all its parts are."""
    parsed = parse_file_texts(texts, feed).whole
    is_valid = (col("record_count") > 0) | (
        col("is_whole") & col("entries").isNotNull()
    )
    parts = materialize(
        parsed.withColumn("is_valid", coalesce(is_valid, lit(False))).select(
            FILE_URI,
            "part",
            "is_empty",
            "is_valid",
            "raw_names",
            "record_count",
            "entries",
        )
    )
    keys = parts.select("*", posexplode_outer("raw_names").alias("place", "key"))
    is_first_in_part = coalesce("place", lit(0)) == 0
    files = keys.groupBy(FILE_URI).agg(
        bool_and("is_empty").alias("is_empty"),
        when(bool_and("is_valid"), collect_set("key")).alias("raw_names"),
        F.sum(when(is_first_in_part, col("record_count"))).alias("record_count"),
    )
    entries = parts.select(
        FILE_URI, "part", posexplode("entries").alias("place", "entry")
    )
    position = struct("part", "place").alias("position")
    records = parse_json_members(entries.select(FILE_URI, position, "entry"))
    return materialize(with_status(files, feed)), records
