"""Write web pages as WARC 1.1 archives and read archives in parallel by byte range.

A payload can contain bytes that look like a record, so a task cannot assume that the first magic
bytes in its range mark a record boundary. Instead, each task lists all candidate records with their
next offsets, and pointer jumping finds the chain reachable from the start of the file. Only that
chain is read. In compressed archives the candidates are gzip members, which can also appear
verbatim inside a stored payload.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    least,
    lit,
    lpad,
    nullif,
    regexp_extract,
    replace,
    sequence,
    sha2,
    substring,
    translate,
    unhex,
    when,
)

from tillhouse.functions.names import column_named
from tillhouse.llm.corpus import arrow_schema, release_memory, ship_package
from tillhouse.llm.words import lookup_sorted
from tillhouse.operators.joins import join_lookup
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.storage import (
    Materializer,
    create_folder,
    create_marker,
    list_names,
    materialize,
    rename_file,
    scratch_tables,
)

RANGE_BYTES = 8 << 20

_BLANK_LINE = b"\r\n\r\n"
_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_MAGIC_BYTES, _USUAL_HEADER_BYTES = 10, 2048
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 6
# Decompress in chunks so that false-positive or oversized members are rejected early.
_INFLATE_BYTES = 8 << 10
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http[ \t]*[;\r]", re.IGNORECASE
)
# A header ends at a blank line. It is invalid if another record's magic bytes come first.
_HEADER_END = re.compile(rb"\r\n(?:\r\n|WARC/)")
_RECORD_ID = r"^<urn:x-page:(-?\d+):"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ARROW_SCHEMES = {"s3a": "s3"}
_RECORD_SCHEMA = (
    "path string, offset long, header string, http_header string, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 of a payload, as used in WARC headers."""
    return _base32(F.sha1(payload))


def _base32(sha1: Column) -> Column:
    chunks = (
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in (1, 11, 21, 31)
    )
    alphabets = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return translate(concat(*chunks), *alphabets)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    columns: tuple[str, str, str] = ("page_id", "url", "html"),
    compress: bool = False,
) -> None:
    """Write one record per row of ``pages`` to ``*.warc`` files in a new ``folder``.

    With ``compress``, the files are ``*.warc.gz`` with one gzip member per record, and pyarrow
    must be able to open the folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record and the rest become revisit records. Rows that tie on the lowest id
    are all responses, and null ids sort last. Null HTML becomes an empty payload and a null URL
    becomes ``about:blank``. Tabs and line breaks in URLs are percent-encoded. URLs and payloads may
    be of any length, and other columns are ignored.
    """
    spark = pages.sparkSession
    page_id, url, html = map(column_named, columns)
    payload = coalesce(html, lit("")).cast("binary")
    pages = pages.select(page_id.cast("long"), url, payload).toDF(
        "page_id", "url", "payload"
    )
    pages = pages.withColumn("sha1", F.sha1("payload"))

    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    with scratch_tables(spark) as store:
        eligible_pages = pages.where(F.length("payload") >= min_revisit_bytes)
        originals = eligible_pages.groupBy("content").agg(
            F.min("page_id").alias("first"), count("*").alias("pages")
        )
        originals = store(
            originals.where("pages > 1 AND first IS NOT NULL").drop("pages")
        )
        joined = join_lookup(pages, originals, "content", "left")
        record = _format_record(captured_at or datetime.now(timezone.utc))
        write = _write_compressed if compress else _write_plain
        write(joined.select(record.alias("record")), folder)


def _write_plain(records: DataFrame, folder: str) -> None:
    spark = records.sparkSession
    records.select(col("record").cast("string")).write.text(
        folder, lineSep=_BLANK_LINE.decode()
    )
    for name in list_names(spark, folder):
        if name.startswith("part-"):
            rename_file(spark, f"{folder}/{name}", name.removesuffix(".txt") + ".warc")


def _write_compressed(records: DataFrame, folder: str) -> None:
    """Write a hidden file per task attempt, then commit those Spark accepted by renaming them."""
    spark = records.sparkSession
    ship_package(spark)
    folder = create_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        file_system, path = _resolve_arrow_path(f"{folder}/_{name}")
        with file_system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as file:
            for batch in batches:
                for record in batch["record"]:
                    file.write(
                        gzip.compress(
                            record.as_py() + _BLANK_LINE, _GZIP_LEVEL, mtime=0
                        )
                    )
                release_memory()
        yield pa.record_batch({"name": [name]})

    for (name,) in records.mapInArrow(write_partition, "name string").collect():
        rename_file(spark, f"{folder}/_{name}", name)
    create_marker(spark, f"{folder}/_SUCCESS")


def _resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a pyarrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), rest
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    return pyarrow.fs.FileSystem.from_uri(uri)


def _format_record(captured_at: datetime) -> Column:
    """Serialize a page as a WARC record, without the trailing blank line."""

    def format_field(name: str, *parts: Column | str) -> Column:
        return concat(*(lit(part) for part in (f"{name}: ", *parts, "\r\n")))

    def format_record_id(id_column: str) -> Column:
        page_id = coalesce(col(id_column).cast("string"), lit(""))
        return concat(lit("<urn:x-page:"), page_id, lit(":"), "sha1", lit(">"))

    is_revisit = col("first").isNotNull() & ~col("first").eqNullSafe(col("page_id"))
    url = coalesce("url", lit("about:blank"))
    for control_char in "\t\n\r":
        url = replace(url, lit(control_char), lit(f"%{ord(control_char):02X}"))
    http_header = concat(
        lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        format_field("Content-Length", F.length("payload").cast("string")),
        lit("\r\n"),
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    revisit_fields = concat(
        format_field("WARC-Refers-To", format_record_id("first")),
        format_field("WARC-Profile", _REVISIT_PROFILE),
    )
    header = concat(
        lit("WARC/1.1\r\n"),
        format_field("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        format_field("WARC-Record-ID", format_record_id("page_id")),
        format_field(
            "WARC-Date", f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        format_field("WARC-Target-URI", url),
        format_field("WARC-Payload-Digest", "sha1:", _base32(col("sha1"))),
        when(is_revisit, revisit_fields).otherwise(""),
        format_field("Content-Type", "application/http; msgtype=response"),
        format_field(
            "Content-Length", (F.length(http_header) + F.length(body)).cast("string")
        ),
        lit("\r\n"),
        http_header,
    )
    return concat(header.cast("binary"), body)


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, strict: bool = True
) -> DataFrame:
    """Read records from the WARC archives at ``path``, which pyarrow must be able to open.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``, ``url``, ``refers_to``,
    ``declared_digest``, ``header``, ``http_header`` and ``payload``. A corrupt record fails the
    read unless ``strict`` is false, in which case the rest of that file is skipped.

    A ``*.gz`` file must have one gzip member per record, as crawlers write it, and ``offset``
    refers to the member. A member containing multiple records is treated as corrupt.
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where("length > 0")
    )
    starts = sequence(
        lit(0).cast("long"), col("length") - 1, lit(range_bytes).cast("long")
    )
    ranges = files.withColumn("start", explode(starts))
    ranges = ranges.withColumn("end", least(col("start") + range_bytes, "length"))
    num_partitions = get_shuffle_partitions(spark)
    with scratch_tables(spark) as store:
        ranges = store(ranges)
        max_length = ranges.agg(F.max("length")).first()[0] or 0
        exits = ranges.repartition(num_partitions, "path", "start")
        exits = store(
            exits.mapInArrow(_find_exit_offsets, "path string, offset long, next long")
        )
        entries = _find_reachable_offsets(
            ranges, exits, (max_length - 1) // range_bytes, store
        )
        entries = entries.withColumn(
            "start", col("offset") - col("offset") % range_bytes
        )
        entries = materialize(entries.join(ranges.hint("merge"), ["path", "start"]))

    schema = arrow_schema(_RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for records in _batch_records(_read_record_chain(entry, strict)):
                yield pa.RecordBatch.from_pylist(records, schema)

    records = entries.repartition(num_partitions, "path", "start").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )
    return records.select(
        "path",
        "offset",
        _extract_header_field("header", "WARC-Type").alias("record_type"),
        _extract_header_field("header", "WARC-Record-ID").alias("record_id"),
        _extract_header_field("header", "WARC-Target-URI").alias("url"),
        _extract_header_field("header", "WARC-Refers-To").alias("refers_to"),
        _extract_header_field("header", "WARC-Payload-Digest").alias("declared_digest"),
        "header",
        "http_header",
        "payload",
    )


def extract_page_id(record_id: str) -> Column:
    """Extract the page id from a ``write_warc`` record id, or return null for other ids."""
    return regexp_extract(record_id, _RECORD_ID, 1).try_cast("long")


def full_payload_bytes() -> Column:
    """Return the payload size in bytes, using the original payload's size for revisit records."""
    content_length = _extract_header_field("http_header", "Content-Length").try_cast(
        "long"
    )
    return when(col("record_type") == "revisit", content_length).otherwise(
        F.length("payload")
    )


def _extract_header_field(header: str, name: str) -> Column:
    return nullif(
        regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def _find_reachable_offsets(
    ranges: DataFrame, exits: DataFrame, hops: int, store: Materializer
) -> DataFrame:
    """Find the offset at which each file's record chain enters each range.

    Uses pointer jumping from the start of the file, doubling the jump distance on each iteration.
    """
    reachable = ranges.where("start = 0").select("path", col("start").alias("offset"))
    targets = (
        exits.select("path", col("next").alias("offset")).union(reachable).distinct()
    )
    jumps = store(exits.join(targets.hint("merge"), ["path", "offset"], "left_semi"))
    while hops > 0:
        successors = reachable.join(jumps.hint("merge"), ["path", "offset"]).select(
            "path", "next"
        )
        reachable = store(reachable.union(successors))
        hops = hops // 2
        if hops:
            first_hop = jumps.toDF("path", "offset", "via")
            second_hop = jumps.toDF("path", "via", "next")
            jumps = store(
                first_hop.join(second_hop.hint("merge"), ["path", "via"]).drop("via")
            )
    return reachable


class _Record(NamedTuple):
    """A well-formed record. Its block is loaded lazily, once the record boundary is verified."""

    header: bytes
    successor: int
    block: Callable[[], bytes]


def _parse_header_and_size(start: bytes) -> tuple[bytes, int] | None:
    """Return the leading WARC header and the total record size it implies, or None if invalid."""
    end_match = _HEADER_END.search(start)
    header = (
        start[: end_match.end()] if end_match and end_match[0] == _BLANK_LINE else b""
    )
    length_match = _MAGIC.match(header) and _CONTENT_LENGTH.search(header)
    return (
        (header, len(header) + int(length_match[1]) + len(_BLANK_LINE))
        if length_match
        else None
    )


class _Range:
    """A buffered byte range of an archive. Reads past the buffer fall back to the file."""

    magic = _MAGIC

    def __init__(self, path: str, start: int, end: int, length: int) -> None:
        file_system, file_path = _resolve_arrow_path(path)
        self._file = file_system.open_input_file(file_path)
        self.start = start
        self.end = end
        self.length = length
        self.data = self._file.read_at(
            min(end + _MAGIC_BYTES - 1, length) - start, start
        )

    def __enter__(self) -> _Range:
        return self

    def __exit__(self, *error) -> None:
        self._file.close()

    def read(self, start: int, end: int) -> bytes:
        """Read the bytes between two offsets, stopping at the end of the file."""
        if end <= self.start + len(self.data):
            return self.data[start - self.start : end - self.start]
        return self._file.read_at(min(end, self.length) - start, start)

    def candidates(self) -> Iterator[int]:
        """Return the offsets of candidate records in this range, based on their magic bytes."""
        offsets = (
            self.start + match.start() for match in self.magic.finditer(self.data)
        )
        return (offset for offset in offsets if offset < self.end)

    def record_at(self, offset: int) -> _Record | None:
        """Parse the record at ``offset``, or return None if no well-formed record starts there."""
        prefix = self.read(offset, offset + _USUAL_HEADER_BYTES)
        while _MAGIC.match(prefix) and not _HEADER_END.search(prefix):
            if offset + len(prefix) >= self.length:
                return None
            prefix = self.read(offset, offset + 4 * len(prefix))
        if not (parsed := _parse_header_and_size(prefix)):
            return None
        header = parsed[0]
        next_offset = offset + parsed[1]
        block_end = next_offset - len(_BLANK_LINE)
        if (
            next_offset > self.length
            or self.read(block_end, next_offset) != _BLANK_LINE
        ):
            return None
        return _Record(
            header, next_offset, lambda: self.read(offset + len(header), block_end)
        )


class _GzipRange(_Range):
    """A byte range of an archive in which each record is a gzip member."""

    magic = _GZIP_MAGIC

    def record_at(self, offset: int) -> _Record | None:
        decompressor, content, parsed = (
            zlib.decompressobj(_GZIP_FORMAT),
            bytearray(),
            None,
        )
        while not decompressor.eof:
            chunk = self.read(offset, offset + _INFLATE_BYTES)
            offset = offset + len(chunk)
            search_start = len(content) - _MAGIC_BYTES
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or (
                len(content) >= _MAGIC_BYTES and not _MAGIC.match(content)
            ):
                return None
            if parsed or _HEADER_END.search(content, search_start):
                parsed = parsed or _parse_header_and_size(content)
                if not parsed or len(content) > parsed[1]:
                    return None
        if not parsed or len(content) != parsed[1] or not content.endswith(_BLANK_LINE):
            return None
        header = bytes(parsed[0])
        next_offset = offset - len(decompressor.unused_data)
        return _Record(
            header, next_offset, lambda: bytes(content[len(header) : -len(_BLANK_LINE)])
        )


def _open_range(split: dict, start: int) -> _Range:
    range_cls = _GzipRange if split["path"].endswith(".gz") else _Range
    return range_cls(split["path"], start, split["end"], split["length"])


def _find_exit_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each candidate record to the first offset its chain reaches beyond the current range."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        with _open_range(split, split["start"]) as archive:
            records = (
                (offset, archive.record_at(offset)) for offset in archive.candidates()
            )
            links = [(offset, record.successor) for offset, record in records if record]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T.copy()
        while len((internal_links := lookup_sorted(successors, offsets))[0]):
            successors[internal_links[0]] = successors[internal_links[1]]
        exit_mask = (successors >= split["end"]) & (successors < split["length"])
        paths = pa.repeat(split["path"], exit_mask.sum())
        exits = {
            "path": paths,
            "offset": offsets[exit_mask],
            "next": successors[exit_mask],
        }
        yield pa.record_batch(exits)


def _read_record_chain(entry: dict, strict: bool) -> Iterator[dict]:
    """Yield records from a verified offset to the end of its range."""
    path, offset = entry["path"], entry["offset"]
    with _open_range(entry, offset) as archive:
        while offset < entry["end"]:
            record = archive.record_at(offset)
            if record is None and strict:
                raise ValueError(f"{path} has no whole WARC record at byte {offset}")
            if record is None:
                return
            http_header, payload = b"", record.block()
            if _HTTP_CONTENT_TYPE.search(record.header):
                http_header, _, payload = payload.partition(_BLANK_LINE)
            yield {
                "path": path,
                "offset": offset,
                "header": record.header.decode(errors="replace"),
                "http_header": http_header.decode("latin-1"),
                "payload": payload,
            }
            offset = record.successor


def _batch_records(records: Iterator[dict]) -> Iterator[list[dict]]:
    """Yield records in batches of about ``RANGE_BYTES``, regardless of the compression ratio."""
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["header"]) + len(record["payload"])
        if batch_bytes >= RANGE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
