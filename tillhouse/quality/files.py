"""Quality checks on landed files before ingestion into bronze."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    arrays_zip,
    bool_and,
    col,
    count,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    map_entries,
    map_keys,
    posexplode,
    reverse,
    size,
    substr,
    when,
)

from tillhouse.functions.file_text import (
    has_content,
    json_scalar,
    json_type,
    split_fields,
    tagged_json_objects,
    split_lines,
    strip_byte_order_mark,
)
from tillhouse.operators.frames import evaluate_once, union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.schema import DETAIL_FIELDS, INVOICE
from tillhouse.sources.copies import compute_file_digests, find_original_files
from tillhouse.sources.landing import OK, FileFeed, LandedFiles
from tillhouse.sources.storage import materialize


def header_names(*landed_feeds: LandedFiles) -> DataFrame:
    """List each raw header or JSON key, its normalized column name, and whether it is expected."""

    def extract_headers(landed: LandedFiles) -> DataFrame:
        name_pairs = array_distinct(arrays_zip("raw_names", "names"))
        return (
            landed.files.select(inline(name_pairs).alias("raw_name", "column_name"))
            .withColumn("feed", lit(landed.feed.name))
            .withColumn("expected", col("column_name").isin(*landed.feed.fields))
        )

    return (
        union_feeds(*map(extract_headers, landed_feeds))
        .groupBy("feed", "raw_name", "column_name")
        .agg(count("*").alias("files"), bool_and("expected").alias("expected"))
    )


def find_ragged_lines(raw_files: DataFrame, feed: FileFeed) -> DataFrame:
    """Find CSV lines whose field count differs from the header's; loads pad or truncate them."""
    files = evaluate_once(
        raw_files, lines=split_lines(strip_byte_order_mark(col("file_text")))
    )
    header = get(F.filter("lines", has_content), 0)
    header_fields = size(split_fields(col("header"), feed.separator))
    lines = (
        evaluate_once(files, header=header)
        .select("file_path", header_fields.alias("header_fields"), "lines")
        .select(
            "file_path",
            "header_fields",
            posexplode("lines").alias("index", "line_text"),
        )
    )
    line_fields = size(split_fields(col("line_text"), feed.separator))
    is_ragged = has_content(col("line_text")) & (line_fields != col("header_fields"))
    return lines.where(is_ragged).select(
        lit(feed.name).alias("feed"),
        "file_path",
        (col("index") + 1).cast("long").alias("line_no"),
        "header_fields",
        line_fields.alias("line_fields"),
        "line_text",
    )


def profile_json_schema(raw_files: DataFrame) -> DataFrame:
    """Return counts and value ranges for each key and JSON type in the valid documents."""
    document = strip_byte_order_mark(col("file_text"))
    objects = raw_files.select(
        "file_path", explode(tagged_json_objects(document)).alias("object")
    )
    members = objects.select(
        "file_path",
        reverse(map_keys("object")).alias("keys"),
        posexplode(reverse(map_entries("object"))).alias("index", "member"),
    )
    is_last_occurrence = array_position("keys", col("member.key")) == col("index") + 1
    value = col("member.value")
    grouped = (
        members.where(is_last_occurrence)
        .select(
            "file_path",
            substr("member.key", lit(2)).alias("json_key"),
            json_type(value).alias("json_type"),
            json_scalar(value).alias("text"),
        )
        .groupBy("json_key", "json_type")
    )
    return grouped.agg(
        count("*").alias("objects"),
        count_distinct("file_path").alias("files"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
    )


def recover_drifted_details(details: LandedFiles) -> DataFrame:
    """Recover lines from files rejected for schema drift by matching columns by name.

    A file must have the invoice column and no duplicate column names.
    """
    is_recoverable = (col("status") == "header_mismatch") & array_contains(
        "names", INVOICE
    )
    return details.records(DETAIL_FIELDS, accept=is_recoverable)


def find_duplicate_files(feed_files: Iterable[tuple[FileFeed, DataFrame]]) -> DataFrame:
    """Find duplicates of earlier files in each feed and count the rows a refresh reloads."""
    digests = (
        compute_file_digests(df, feed).withColumn("feed", lit(feed.name))
        for feed, df in feed_files
    )
    files = materialize(union_feeds(*digests))
    join_keys = ["feed", "digest"]
    repeated_rows = when(col("status") == OK, col("record_count")).otherwise(0)
    return (
        join_lookup(files, find_original_files(files, join_keys), join_keys)
        .where(col("file_path") != col("original"))
        .select("feed", "file_path", "original", repeated_rows.alias("repeated_rows"))
    )
