"""Parse landed CSV and JSON files individually, so one bad header does not affect other files.

This module parses an archive table with one row per file (``file_path``, ``received_at``,
``file_text``). ``tillhouse.sources.folders`` builds the same ``LandedFiles`` from a folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    col,
    concat,
    flatten,
    get,
    lit,
    map_keys,
    map_values,
    posexplode,
    reverse,
    size,
    transform,
)

from tillhouse.functions.file_text import (
    has_content,
    json_objects,
    json_string,
    split_fields,
    tagged_json_objects,
    split_lines,
    strip_byte_order_mark,
)
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.names import camel_name_column, spaced_name_column
from tillhouse.operators.frames import evaluate_once, union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.schema import DETAIL_FIELDS, PURCHASE_FIELDS
from tillhouse.sources.storage import Materializer

OK = "ok"
FILE_URI = "file_uri"

_FILE_COLUMNS = ("file_path", "raw_names", "names", "status", "record_count")
# SQL templates that look up a record's value by slot: a CSV field index or a raw JSON key.
# CSV cannot distinguish an empty field from a missing one.
_CSV_VALUE_SQL = "nullif(get(cells, {}), '')"
_JSON_VALUE_SQL = "get(cells, int(array_position(keys, {})) - 1)"
_EXTRA_FIELDS_SQL = "if(size(others) > 0, map_from_arrays(others, transform(other_slots, slot -> {})), null)"


@dataclass(frozen=True)
class FileFeed:
    """The file format of one source feed. A feed without a ``separator`` is JSON."""

    name: str
    fields: tuple[str, ...]
    separator: str | None = None
    renames: Mapping[str, str] = field(default_factory=dict)
    exact_header: bool = False

    @property
    def pattern(self) -> str:
        """The glob pattern for this feed's files in a landing folder."""
        return "*.csv" if self.separator else "*.json"

    def column_name(self, raw_name: Column) -> Column:
        """Normalize a CSV header field or JSON key to its target column name."""
        name = (
            spaced_name_column(raw_name)
            if self.separator
            else camel_name_column(raw_name)
        )
        rename_rules = [(new, name == old) for old, new in self.renames.items()]
        return (
            first_matching_label(rename_rules, default=name) if rename_rules else name
        )


# CSV and JSON name normalization each mangle the acronym in the sale ID differently.
STORE_FILES = FileFeed("store", PURCHASE_FIELDS, ";", {"ventaid": "venta_id"})
ONLINE_FILES = FileFeed("online", PURCHASE_FIELDS, None, {"venta_i_d": "venta_id"})
DETAIL_FILES = FileFeed("detail", DETAIL_FIELDS, "|", exact_header=True)
FILE_FEEDS = (STORE_FILES, ONLINE_FILES, DETAIL_FILES)


@dataclass(frozen=True)
class LandedFiles:
    """The files of one feed, and their records.

    ``whole`` has one row per file, with its data lines or JSON objects in ``entries``. Files too
    large for a single row are listed in ``large``, and their records are in ``large_records``,
    keyed by ``FILE_URI`` and ``position``.
    """

    feed: FileFeed
    whole: DataFrame
    large: DataFrame | None = None
    large_records: DataFrame | None = None

    @property
    def files(self) -> DataFrame:
        """One row per file, with its raw and normalized column names, status and record count."""
        files = self.whole.select(*_FILE_COLUMNS)
        return (
            files
            if self.large is None
            else files.unionByName(self.large.select(*_FILE_COLUMNS))
        )

    def parsed_once(self, store: Materializer) -> LandedFiles:
        """Materialize parsed JSON files for reuse across multiple passes.

        CSV files are returned unchanged, since validating them parses only the header.
        """
        if self.feed.separator:
            return self
        return replace(self, whole=store(self.whole.select(*_FILE_COLUMNS, "entries")))

    def records(
        self,
        columns: Sequence[str],
        accept: Column | None = None,
        others_as: str | None = None,
        number_as: str | None = None,
    ) -> DataFrame:
        """Return each record's ``columns`` as strings, matched by name, plus its ``file_path``.

        ``accept`` is a filter on ``files``; by default only files with status ``OK`` are included.
        ``others_as`` names a map column for all extra fields, and ``number_as`` names a column for
        the 1-based record number within each file.
        """
        file_filter = col("status") == OK if accept is None else accept
        layout = self._layout(columns)
        entries = (
            self.whole.where(file_filter)
            .withColumns(layout)
            .select("file_path", *layout, posexplode("entries").alias("place", "entry"))
        )
        if self.feed.separator:
            cells = split_fields(col("entry"), self.feed.separator)
            records = entries.withColumn("cells", cells).drop("entry")
        else:
            records = parse_json_members(entries)
        if self.large is not None:
            large_files = self.large.where(file_filter).withColumns(layout)
            layouts = large_files.select(FILE_URI, "file_path", *layout)
            large_records = self.large_records
            if number_as:
                large_records = (
                    OrderedGroups.of(large_records, [FILE_URI], ["position"])
                    .numbered("place")
                    .rows
                )
                large_records = large_records.withColumn("place", col("place") - 1)
            joined = join_lookup(large_records.drop("position"), layouts, FILE_URI)
            records = union_feeds(records, joined.drop(FILE_URI))

        value_sql = _CSV_VALUE_SQL if self.feed.separator else _JSON_VALUE_SQL
        exprs = {
            name: value_sql.format(f"slots[{index}]")
            for index, name in enumerate(columns)
        }
        if others_as:
            exprs[others_as] = _EXTRA_FIELDS_SQL.format(value_sql.format("slot"))
        if number_as:
            exprs[number_as] = "bigint(place) + 1"
        return records.selectExpr(*exprs.values(), "file_path").toDF(
            *exprs, "file_path"
        )

    def _layout(self, columns: Sequence[str]) -> dict[str, Column]:
        """Resolve, per file, the slots of ``columns`` and the names and slots of extra fields."""

        def get_slot(name: Column) -> Column:
            index = array_position("names", name).cast("int") - 1
            return index if self.feed.separator else get("raw_names", index)

        requested_names = lit(list(columns))
        extra_names = array_except("names", requested_names)
        return {
            "slots": transform(requested_names, get_slot),
            "others": extra_names,
            "other_slots": transform(extra_names, get_slot),
        }


def parse_json_members(entries: DataFrame) -> DataFrame:
    """Split each ``entry`` map into ``keys`` and ``cells`` arrays.

    The arrays are reversed so that a duplicate key resolves to its last value.
    """
    members = {
        "keys": reverse(map_keys("entry")),
        "cells": reverse(map_values("entry")),
    }
    return entries.withColumns(members).drop("entry")


def with_status(files: DataFrame, feed: FileFeed) -> DataFrame:
    """Add ``names`` and ``status`` to files that have ``raw_names`` and ``is_empty``."""
    names = col("names")
    error_conditions = [
        ("empty", col("is_empty")),
        ("invalid_json", names.isNull()),
        ("name_collision", size(array_distinct(names)) < size(names)),
    ]
    if feed.exact_header:
        error_conditions.append(("header_mismatch", names != lit(list(feed.fields))))
    normalized_df = evaluate_once(files, names=transform("raw_names", feed.column_name))
    return normalized_df.withColumn(
        "status", first_matching_label(error_conditions, default=OK)
    )


def with_header(files: DataFrame, header: Column, feed: FileFeed) -> DataFrame:
    """Add column names and a status to CSV files. ``header`` is null for an empty file."""
    columns = {
        "raw_names": split_fields(header, feed.separator),
        "is_empty": header.isNull(),
    }
    return with_status(files.withColumns(columns), feed)


def parse_file_texts(
    texts: DataFrame, feed: FileFeed, tagged: bool = False
) -> LandedFiles:
    """Parse a batch or streaming DataFrame that holds one whole file per row.

    With ``tagged``, JSON ``entries`` come from ``tagged_json_objects``. Read those directly,
    since ``records`` expects untagged entries.
    """
    text = strip_byte_order_mark(col("file_text"))
    if feed.separator:
        all_lines = split_lines(concat(text, lit("\n")))
        lines = evaluate_once(texts, lines=F.filter(all_lines, has_content))
        data_lines = F.slice("lines", 2, size("lines"))
        files = with_header(
            lines.withColumn("entries", data_lines), get("lines", 0), feed
        )
    else:
        objects = tagged_json_objects(text) if tagged else json_objects(text)
        parsed = evaluate_once(texts, entries=objects, is_empty=~has_content(text))
        keys = array_distinct(flatten(transform("entries", map_keys)))
        keys = transform(keys, json_string) if tagged else keys
        files = with_status(evaluate_once(parsed, raw_names=keys), feed)
    return LandedFiles(
        feed, files.withColumn("record_count", size("entries").cast("long"))
    )
