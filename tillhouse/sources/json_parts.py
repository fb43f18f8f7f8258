"""Split a large JSON array into smaller arrays in parallel, without relying on line breaks.

Spark's text reader splits the file into byte ranges and returns fragments delimited by opening
braces. A task cannot know its starting nesting depth or whether it starts inside a string, so it
computes per-segment statistics for both string states. Prefix sums over those statistics give each
segment's actual parser state. The file is then split where a segment ends in a top-level comma.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    left,
    length,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.ordered import OrderedGroups
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.landing import FILE_URI
from tillhouse.sources.storage import materialize

# Fragment delimiter, and the columns that identify a fragment's position in its file.
DELIMITER = "{"
POSITION_COLUMNS = ("block", "row")

# Nesting depth change per bracket. Braces count double, so only the outer array has depth 1.
_DEPTH_DELTAS = {"[": 1, "]": -1, "{": 2, "}": -2}
_BYTE_ORDER_MARK_BYTES = 3
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_SORT_COLUMNS = (*POSITION_COLUMNS, "start")
_SEGMENT_COLUMN_TYPES = {
    FILE_URI: "string",
    **dict.fromkeys(("file_size", *_SORT_COLUMNS), "long"),
    **dict.fromkeys(("bytes", "quotes", "from_outside", "from_inside"), "long"),
    "ends_in_comma": "boolean",
    "value": "binary",
}


def split_documents(fragments: DataFrame) -> DataFrame:
    """Split each document's elements into JSON arrays in ``file_text``, numbered by ``part``.

    A document is valid if and only if every part is valid and, unless ``is_whole``, non-empty. A
    document with unbalanced quotes or brackets may have no split point, so its text is never
    collected. It is replaced by a single opening bracket, which is also invalid JSON.
    """
    segments = materialize(_build_segments(fragments))
    part_numbers = materialize(_assign_part_numbers(segments.drop("value")))
    collected = collect_list(when(col("adds_up"), struct(*_SORT_COLUMNS, "value")))
    part_text = array_join(sort_array(collected)["value"].cast("array<string>"), "")
    parts = (
        segments.join(part_numbers, [FILE_URI, *_SORT_COLUMNS])
        .repartition(get_shuffle_partitions(fragments.sparkSession), FILE_URI, "part")
        .groupBy(FILE_URI, "part", "last_part", "adds_up")
        .agg(part_text.alias("text"))
    )
    # Drop each part's last character: the split comma, or the brace added after the last fragment.
    part = col("part")
    last_part = col("last_part")
    elements = left("text", length("text") - 1)
    json_array = concat_ws(
        "", when(part > 0, "["), elements, when(part < last_part, "]")
    )
    return parts.select(
        FILE_URI,
        part,
        (last_part == 0).alias("is_whole"),
        when(col("adds_up"), json_array).otherwise("[").alias("file_text"),
    )


def _build_segments(fragments: DataFrame) -> DataFrame:
    """Concatenate each batch of fragments and split after the shallowest comma per starting state.

    Each segment has a ``quotes`` count and depth deltas for starting outside and inside a string.
    """
    depth_lookup = np.array(
        [_DEPTH_DELTAS.get(chr(byte), 0) for byte in range(256)], np.int8
    )
    is_token = bytes(chr(byte) in (*_DEPTH_DELTAS, '"', ",") for byte in range(256))

    def split_text(text: bytes):
        masked = text.replace(b"\\\\", b"__").replace(b'\\"', b"__")
        offsets = np.flatnonzero(np.frombuffer(masked.translate(is_token), bool))
        tokens = np.frombuffer(masked, np.uint8)[offsets]
        quotes = np.cumsum(tokens == ord('"'))
        outside_string = np.stack([quotes % 2 == 0, quotes % 2 == 1])
        depths = np.cumsum(depth_lookup[tokens] * outside_string, axis=1)
        splits = np.where(outside_string & (tokens == ord(",")), depths, np.inf).argmin(
            axis=1
        )
        start, prev_quotes, prev_depths = 0, 0, 0
        for end in np.union1d(splits, len(tokens) - 1):
            value = text[start : offsets[end] + 1]
            deltas = depths[:, end] - prev_depths
            stats = (
                len(value),
                quotes[end] - prev_quotes,
                *np.roll(deltas, prev_quotes % 2),
            )
            yield start, *stats, value.endswith(b","), value
            start = offsets[end] + 1
            prev_quotes = quotes[end]
            prev_depths = depths[:, end]

    def segment_batches(batches):
        for batch in batches:
            for key, group in batch.groupby([FILE_URI, "file_size", "block"]):
                text, row = (
                    DELIMITER.encode().join([*group["value"], b""]),
                    group["row"].iloc[0],
                )
                yield pd.DataFrame(
                    [(*key, row, *segment) for segment in split_text(text)],
                    columns=[*_SEGMENT_COLUMN_TYPES],
                )

    binary_fragments = fragments.withColumn("value", col("value").cast("binary"))
    return binary_fragments.mapInPandas(
        segment_batches, ", ".join(map(" ".join, _SEGMENT_COLUMN_TYPES.items()))
    )


def _assign_part_numbers(segment_stats: DataFrame) -> DataFrame:
    """Assign each segment's ``part`` and flag balanced files (``adds_up``) using only statistics."""
    in_string = col("quotes_so_far") % 2 == 1
    starts_in_string = (col("quotes_so_far") - col("quotes")) % 2 == 1
    depth_delta = when(starts_in_string, col("from_inside")).otherwise(
        col("from_outside")
    )
    ends_part = (~in_string & (col("depth") == 1) & col("ends_in_comma")).cast("int")
    running_totals = (
        OrderedGroups.of(segment_stats, [FILE_URI], _SORT_COLUMNS)
        .running_total(col("bytes"), "offset", total_as="all_bytes")
        .running_total(col("quotes"), "quotes_so_far", total_as="all_quotes")
        .running_total(depth_delta, "depth", total_as="last_depth")
        .running_total(ends_part, "cuts", total_as="last_part")
        .rows
    )
    # A brace was added after the last fragment. Only the size reveals a real (invalid) one there.
    size_diff = col("file_size") - col("all_bytes")
    ends_in_brace = size_diff.isin(0, _BYTE_ORDER_MARK_BYTES) & ~col(FILE_URI).rlike(
        _COMPRESSED_FILE_PATTERN
    )
    is_balanced = (col("last_depth") == _DEPTH_DELTAS[DELIMITER]) & (
        col("all_quotes") % 2 == 0
    )
    new_cols = {
        "part": col("cuts") - ends_part,
        "adds_up": is_balanced & ~ends_in_brace,
    }
    return running_totals.withColumns(new_cols).select(
        FILE_URI, *_SORT_COLUMNS, "last_part", *new_cols
    )
