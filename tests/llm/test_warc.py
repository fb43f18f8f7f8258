"""WARC archives round-trip exactly, regardless of how they are split into byte ranges."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import normalize_rows
from tests.support import make_df
from tillhouse.llm import jobs
from tillhouse.llm.warc import extract_page_id, read_warc, write_warc

PAGES_SCHEMA = "page_id long, url string, html string"
# A synthetic page that embeds complete WARC records. Each one ends where the next begins, and the
# last ends at the next real record, so they look like valid record boundaries.
EMBEDDED_RECORD = "WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 4\r\n\r\nfake"
HTML_WITH_EMBEDDED_RECORDS = "<pre>" + "\r\n\r\n".join([EMBEDDED_RECORD] * 30)


@pytest.mark.parametrize("range_bytes", [97, 1500, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, range_bytes):
    rows = [
        (
            n,
            f"http://example.com/{n}",
            f"é{n}\r\n\r\n" + HTML_WITH_EMBEDDED_RECORDS * (n % 2),
        )
        for n in range(12)
    ]
    write_warc(make_df(spark, rows, PAGES_SCHEMA), str(tmp_path / "an archive"))
    records = read_warc(spark, str(tmp_path / "an archive"), range_bytes)
    actual = records.select(
        extract_page_id("record_id"), "url", col("payload").cast("string")
    )
    assert normalize_rows(actual.collect()) == normalize_rows(rows)
    assert list((tmp_path / "an archive").glob("*.warc"))


def test_round_trip_handles_revisits_and_edge_case_pages(spread_spark, tmp_path):
    rows = [
        (4, "a\r\nWARC-Type: x", "same"),
        *[(2, None, "same")] * 2,
        (None, "", "same"),
    ]
    rows += [
        (-7, "u", None),
        (8, "u", ""),
        (9, "u", "ü" * 5_000_000),
        (None, "u", "alone"),
    ]
    pages = make_df(spread_spark, rows, PAGES_SCHEMA).withColumns(
        {"first": lit(1), "sha1": lit(2)}
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for (page_id, _, html), original_id in zip(
        rows, [2, None, None, 2, None, -7, None, None]
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if original_id else "response",
                original_id,
            )
        )
    actual = jobs.warc_round_trip(spread_spark, str(tmp_path)).collect()
    assert normalize_rows(actual) == normalize_rows(expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_warc(
        make_df(spark, rows, PAGES_SCHEMA), str(tmp_path / "warc"), min_revisit_bytes=3
    )
    revisits = read_warc(spark, str(tmp_path / "warc")).where("record_type = 'revisit'")
    assert revisits.select(extract_page_id("record_id"), "payload").collect() == [
        (4, b"")
    ]


@pytest.mark.parametrize("compress", [False, True])
def test_empty_input_produces_no_records(spark, tmp_path, compress):
    write_warc(
        make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "warc"), compress=compress
    )
    assert read_warc(spark, str(tmp_path / "warc")).collect() == []


def test_compressed_archive_matches_uncompressed_archive(spark, tmp_path):
    rows = [
        (
            n,
            f"http://example.com/{n}",
            f"é{n % 9}" + HTML_WITH_EMBEDDED_RECORDS * (n % 2),
        )
        for n in range(24)
    ]
    pages = make_df(spark, [*rows, (None, None, None)], PAGES_SCHEMA).coalesce(1)
    plain_dir = tmp_path / "plain"
    gzip_dir = tmp_path / "gzip 100%"
    for output_dir in (plain_dir, gzip_dir):
        captured_at = datetime(2025, 1, 1, tzinfo=timezone.utc)
        write_warc(
            pages,
            str(output_dir),
            captured_at=captured_at,
            compress=output_dir == gzip_dir,
        )
    (plain_file,), (gzip_file,) = plain_dir.glob("*.warc"), gzip_dir.glob("*.warc.gz")
    assert gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()

    # Simulate the partial file a task leaves behind when its executor is lost mid-write.
    (gzip_dir / "_part-lost.warc.gz").write_bytes(gzip_file.read_bytes()[:1000])
    plain_df, gzip_df = (
        read_warc(spark, str(path), 701).drop("path", "offset")
        for path in (plain_dir, gzip_dir)
    )
    assert normalize_rows(plain_df.collect()) == normalize_rows(gzip_df.collect())
    with pytest.raises(FileExistsError):
        write_warc(pages, str(gzip_dir), compress=True)


def test_corrupt_record_raises_if_strict_else_stops_reading(spark, tmp_path):
    # Deliberately corrupted: invalid bytes follow the second record.
    record = f"{EMBEDDED_RECORD}\r\n\r\n"
    (tmp_path / "cut.warc").write_bytes((2 * record + "junk" + 2 * record).encode())
    assert read_warc(spark, str(tmp_path), 50, strict=False).count() == 2
    with pytest.raises(
        Exception, match=f"no whole WARC record at byte {2 * len(record)}"
    ):
        read_warc(spark, str(tmp_path), 50).collect()


def _make_resource_record(payload: bytes) -> bytes:
    header = (
        f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("range_bytes", [701, 1 << 20])
def test_ignores_gzip_members_embedded_in_payloads(spark, tmp_path, range_bytes):
    # Simulate a downloaded archive, stored without compression so its gzip members stay intact.
    nested_archive = gzip.compress(_make_resource_record(b"fake")) * 40
    payloads = [
        b"",
        nested_archive,
        random.Random(0).randbytes(20_000),
        b"a" * 9_000_000,
        nested_archive,
        b"z",
    ]
    members = [
        gzip.compress(_make_resource_record(p), 0 if p is nested_archive else 6)
        for p in payloads
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "plain.warc").write_bytes(_make_resource_record(nested_archive))
    offsets = [sum(map(len, members[:n])) for n in range(len(members))]
    records = (
        read_warc(spark, str(tmp_path), range_bytes).orderBy("path", "offset").collect()
    )
    assert [(r.offset, r.payload) for r in records] == [
        *zip(offsets, payloads),
        (0, nested_archive),
    ]


@pytest.mark.parametrize("damage", ["cut off", "wrong checksum", "two records"])
def test_corrupt_gzip_member_raises_if_strict_else_stops_reading(
    spark, tmp_path, damage
):
    # Deliberately corrupted: the second gzip member does not hold exactly one valid record.
    member = gzip.compress(_make_resource_record(b"whole"))
    corrupt_members = {
        "cut off": member[:-3],
        "wrong checksum": member[:-8] + bytes(4) + member[-4:] + member,
        "two records": gzip.compress(2 * _make_resource_record(b"whole")),
    }
    (tmp_path / "cut.warc.gz").write_bytes(member + corrupt_members[damage])
    assert read_warc(spark, str(tmp_path), strict=False).count() == 1
    with pytest.raises(Exception, match=f"no whole WARC record at byte {len(member)}"):
        read_warc(spark, str(tmp_path)).collect()


def read_records_sequentially(archive: bytes) -> list[tuple[dict, bytes]]:
    """Parse an archive from the first byte and return each record's headers and content block."""
    records, stream = [], io.BytesIO(archive)
    while stream.readline():
        headers = dict(
            line[:-2].decode().split(": ", 1) for line in iter(stream.readline, b"\r\n")
        )
        records.append((headers, stream.read(int(headers["Content-Length"]))))
        assert stream.read(4) == b"\r\n\r\n"
    return records


def test_round_trip_matches_sequential_reader(spark, sample_dir, tmp_path):
    pages = jobs.load(spark, sample_dir, "pages")
    pages = pages.union(pages.withColumn("page_id", -1 - col("page_id")).sample(0.3, 1))
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    original_id_by_payload, expected = {}, []
    for page in sorted(jobs.load(spark, str(tmp_path), "pages").collect()):
        payload = (page.html or "").encode()
        original_id = original_id_by_payload.setdefault(payload, page.page_id)
        type_and_reference = (
            ("response", None)
            if original_id == page.page_id
            else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page.page_id, len(payload), digest, *type_and_reference))
    actual = jobs.warc_round_trip(spark, str(tmp_path), str(tmp_path)).collect()
    assert normalize_rows(actual) == normalize_rows(expected)

    archive = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("warc/*.gz")
    )
    expected_blocks = (
        (headers["WARC-Record-ID"], block)
        for headers, block in read_records_sequentially(archive)
    )
    records = read_warc(spark, f"{tmp_path}/warc", 20_000).collect()
    actual_blocks = (
        (r.record_id, r.http_header.encode() + b"\r\n\r\n" + r.payload) for r in records
    )
    assert sorted(actual_blocks) == sorted(expected_blocks)


@pytest.mark.parametrize("compress", [False, True])
def test_handles_long_url_and_repeated_magic_bytes(spark, tmp_path, compress):
    url = "http://example.com/" + random.Random(0).randbytes(1_000_000).hex()
    rows = [(1, url, "a"), (2, "u", "WARC/1.1\r\n" * 100_000), (3, "u", "b")]
    write_warc(
        make_df(spark, rows, PAGES_SCHEMA).coalesce(1),
        f"{tmp_path}/warc",
        compress=compress,
    )
    records = read_warc(spark, f"{tmp_path}/warc", 800_000)
    actual = records.select(
        extract_page_id("record_id"), "url", col("payload").cast("string")
    )
    assert sorted(actual.collect()) == rows


def test_http_header_is_detected_only_from_content_type_field(spark, tmp_path):
    uri_header = (
        b"\r\nWARC-Target-URI: http://example.com/?content-type: application/http\r\n"
    )
    (tmp_path / "a.warc").write_bytes(
        _make_resource_record(b"whole").replace(b"\r\n", uri_header, 1)
    )
    assert read_warc(spark, str(tmp_path)).first().payload == b"whole"
