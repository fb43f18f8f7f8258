from __future__ import annotations

import gzip
import json
import random
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error, spark_partition_id, substring_index

from tests.awkward_feeds import (
    DETAIL_HEADER,
    make_edge_case_tables,
    make_archive_rows,
    json_texts,
)
from tests.support import make_df, collect_sorted_rows, write_files
from tillhouse.feeds import Feeds
from tillhouse.plans import bronze
from tillhouse.quality.files import profile_json_schema
from tillhouse.schema import FEED_SCHEMAS, LOAD_TIME
from tillhouse.sources import folders, readers, storage
from tillhouse.sources.folders import open_folder
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.landing import FILE_FEEDS, ONLINE_FILES, parse_file_texts


def write(path: Path, text: str) -> str:
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_delimited_rows_are_padded_or_truncated_and_read_as_strings(spark, tmp_path):
    path = write(tmp_path / "a.csv", 'A;B\n007; x \n1\n1;2;3\n"";"p;""q"""\n')
    assert set(collect_sorted_rows(readers.read_delimited(spark, path, ";"))) == {
        ("007", " x "),
        ("1", None),
        ("1", "2"),
        (None, 'p;"q"'),
    }


def test_mismatched_header_order_raises(spark, tmp_path):
    paths = [
        write(tmp_path / "a.csv", "A|B\n1|2\n"),
        write(tmp_path / "b.csv", "B|A\n2|1\n"),
    ]
    with pytest.raises(Exception, match="header"):
        readers.read_delimited_files(spark, paths, "|").collect()


def test_json_numbers_keep_their_text_unless_types_are_inferred(spark, tmp_path):
    path = write(tmp_path / "a.json", '[\n{"A": 1.50},\n{"A": 20123456789}\n]')
    assert collect_sorted_rows(readers.read_json_document(spark, path)) == [
        ("1.50",),
        ("20123456789",),
    ]
    assert readers.read_json_document(spark, path, infer_types=True).dtypes == [
        ("A", "double")
    ]


def test_json_records_are_read_once_regardless_of_splits_or_compression(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    numbers = [f"{number}.50" for number in range(50)]
    document = (
        "[\r\n"
        + ",\r\n".join(f'{{"A":\n{number}}}' for number in numbers)
        + "\r\n]\r\n"
    )
    (tmp_path / "plain.json").write_bytes(document.encode("utf-8-sig"))
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(document.encode()))
    rows = readers.read_json_document(session, str(tmp_path)).collect()
    assert sorted(row.A for row in rows) == sorted(numbers * 2)


# These documents are intentionally malformed or incorrectly encoded.
@pytest.mark.parametrize(
    "content",
    [
        b'[{"A": 1},\n{"A"',
        *('[{"A": 1}]'.encode(encoding) for encoding in ("utf-16", "utf-16-be")),
    ],
    ids=["cut", "utf-16", "utf-16-be"],
)
@pytest.mark.parametrize("schema", [None, "A string"])
def test_malformed_json_document_fails_the_scan(spark, tmp_path, content, schema):
    (tmp_path / "a.json").write_bytes(content)
    with pytest.raises(Exception, match="(?i)malformed"):
        readers.read_json_document(spark, str(tmp_path), schema).collect()


def test_bronze_from_plain_readers(spark, tmp_path):
    csv_path = write(tmp_path / "p.csv", "VentaID;Fecha Orden\n1;x\n")
    json_path = write(tmp_path / "o.json", '{"VentaID": 2, "EsRegalo": true}')
    purchases = bronze.bronze_purchases(
        readers.read_delimited(spark, csv_path, ";"),
        readers.read_json_document(spark, json_path),
    )
    assert purchases.columns == [
        "venta_id",
        "fecha_orden",
        "tipo_compra",
        "es_regalo",
        LOAD_TIME,
    ]
    assert collect_sorted_rows(purchases.drop(LOAD_TIME)) == [
        ("1", "x", "Presencial", None),
        ("2", None, "Online", "true"),
    ]

    lines_path = write(tmp_path / "Norte.csv", "Detalle ID|Factura\n1|F\n")
    details = bronze.bronze_details(
        readers.read_delimited(spark, lines_path, "|")
    ).drop(LOAD_TIME)
    assert details.columns == ["detalle_id", "factura", "nombre_archivo"]
    assert collect_sorted_rows(details) == [("1", "F", "Norte.csv")]


@pytest.mark.parametrize(
    "max_whole_bytes", [10**6, 250, 0], ids=["whole", "mixed", "split"]
)
@pytest.mark.parametrize("feed", FILE_FEEDS, ids=lambda feed: feed.name)
def test_folder_read_matches_archive_read(
    spark, awkward_dir, tmp_path, feed, max_whole_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    folder = write_files(tmp_path, make_edge_case_tables()[f"{feed.name}_files"])
    from_folder = open_folder(session, folder, feed, max_whole_bytes)
    # Spark's file sources skip zero-byte files.
    archive = parse_file_texts(
        Feeds(session, awkward_dir).texts(feed).where("file_text != ''"), feed
    )

    def collect_with_relative_paths(df):
        return collect_sorted_rows(
            df.withColumn("file_path", substring_index("file_path", "/", -2))
        )

    assert collect_with_relative_paths(
        bronze.intake_report(from_folder)
    ) == collect_with_relative_paths(bronze.intake_report(archive))
    records = (
        files.records(feed.fields, others_as="others")
        for files in (from_folder, archive)
    )
    assert collect_with_relative_paths(next(records)) == collect_with_relative_paths(
        next(records)
    )


def test_large_csv_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    data_lines = (f"{number}|F|||||1|2" for number in range(9000))
    write(tmp_path / "big.csv", "\n".join([DETAIL_HEADER, *data_lines]))
    lines = bronze.build_bronze_details(
        open_folder(session, str(tmp_path), FILE_FEEDS[2], 1000)
    )
    assert lines.select("detalle_id").distinct().count() == 9000
    assert lines.select(spark_partition_id()).distinct().count() > 5


@pytest.mark.parametrize("indent", [1, None], ids=["many lines", "one line"])
def test_large_json_is_split_across_partitions(spark, tmp_path, indent):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    orders = [
        {"VentaID": n, "Nombres": '}],"[{\\', "Cupones": [{}, {}]} for n in range(3000)
    ]
    write(tmp_path / "big.json", json.dumps(orders, indent=indent))
    landed = open_folder(session, str(tmp_path), ONLINE_FILES, 1000)
    records = landed.records(["venta_id", "nombres"]).drop("file_path")
    assert sorted(collect_sorted_rows(records)) == sorted(
        (str(n), '}],"[{\\') for n in range(3000)
    )
    assert collect_sorted_rows(landed.files.select("status", "record_count")) == [
        ("ok", 3000)
    ]
    assert records.select(spark_partition_id()).distinct().count() > 2


def test_minified_json_splits_can_start_inside_strings(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.files.maxPartitionBytes", "3001")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Synthetic adversarial input: string values that look like record boundaries.
    fragments = ["},{", '"},{"', "\\", "[", "]", "{{", "ñ🎁", '\\"', ",{"]
    notes = [
        "".join(rng.choices(fragments, k=rng.choice([0, 5, 90]))) for _ in range(600)
    ]
    orders = [
        {"id": n, "items": [{"a": 1}] * 2, "note": note} for n, note in enumerate(notes)
    ]
    text = json.dumps(orders, separators=(",", ":"), ensure_ascii=False)
    path = write(tmp_path / "minified.json", "\ufeff" + text)

    chunks_df = folders.read_json_texts(session, [path], 1000).select(
        "*", spark_partition_id()
    )
    texts, partition_ids = zip(*chunks_df.collect())
    assert len(set(partition_ids)) > 2 and max(map(len, texts)) < len(text) / 15
    orders_df = readers.read_json_document(
        session, path, infer_types=True, max_whole_bytes=1000
    )
    assert [row.asDict(True) for row in orders_df.orderBy("id").collect()] == orders


@pytest.mark.parametrize("lines_per_batch", [1, 5])
def test_splitting_corrupt_json_preserves_file_status_and_records(
    spark, tmp_path, lines_per_batch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", lines_per_batch)
    # A synthetic document, plus copies intentionally corrupted at every offset.
    valid_json = '[\n{"A": [1,\n2]},\n{"B": "],"}, {},\r\n{\n"A": 3,\n"C": {}\n}\n]'
    mutations = [
        ("", 1),
        (",\n", 0),
        ("]", 0),
        ('"', 0),
        ("\n", 0),
        ("{", 0),
        (",{", 0),
        ("\\", 0),
    ]
    offsets = range(len(valid_json) + 1)
    corrupted = {
        valid_json[:i] + inserted + valid_json[i + num_deleted :]
        for i in offsets
        for inserted, num_deleted in mutations
    }
    edge_cases = [
        '{\n"A": 1,\n"B": 2\n}',
        '[{"A": 1},\n{"a": 2}]',
        f"{valid_json}\n{valid_json}",
        "[{},\n{}]",
    ]
    folder = write_files(
        tmp_path,
        make_archive_rows([valid_json, *edge_cases, *sorted(corrupted)], "Online.json"),
    )
    unsplit, split = (
        open_folder(session, folder, ONLINE_FILES, size) for size in (999, 0)
    )

    expected_report = collect_sorted_rows(bronze.intake_report(unsplit))
    assert {row[2] for row in expected_report} == {
        "ok",
        "invalid_json",
        "name_collision",
    }
    assert collect_sorted_rows(bronze.intake_report(split)) == expected_report
    assert collect_sorted_rows(split.records(["a", "b", "c"])) == collect_sorted_rows(
        unsplit.records(["a", "b", "c"])
    )


def test_duplicate_json_key_keeps_last_value(spark):
    file = ("a.json", None, '{"Estado": 1, "Estado": 2.50}')
    texts = make_df(spark, [file], FEED_SCHEMAS["online_files"])
    assert collect_sorted_rows(
        parse_file_texts(texts, ONLINE_FILES).records(["estado"])
    ) == [("2.50", "a.json")]


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


def brute_force_profile(texts: list[str]) -> set[tuple]:
    type_names = {
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    occurrences_by_group = defaultdict(list)
    for file_id, text in enumerate(texts):
        try:
            document = json.loads(
                text.removeprefix("﻿"),
                parse_int=RawJsonNumber,
                parse_float=RawJsonNumber,
            )
        except ValueError:
            continue
        records = document if isinstance(document, list) else [document]
        if all(isinstance(record, dict) for record in records):
            for key, value in (pair for record in records for pair in record.items()):
                scalar = json.dumps(value) if isinstance(value, bool) else value
                scalar_text = scalar if isinstance(scalar, str) else None
                occurrences_by_group[key, type_names[type(value)]].append(
                    (file_id, scalar_text)
                )
    profile = set()
    for group, occurrences in occurrences_by_group.items():
        file_ids, scalars = zip(*occurrences)
        min_max = (None, None) if None in scalars else (min(scalars), max(scalars))
        profile.add((*group, len(occurrences), len(set(file_ids)), *min_max))
    return profile


def test_json_profile_matches_brute_force(spark, sample_dir):
    edge_case_json = '{"A": 12.50, "a": "true", "": "[1]", "b": 1, "b": false, "c": {"d": 1, "d": 2}, "e": ""}'
    sample = [
        row.file_text for row in Feeds(spark, sample_dir).texts(ONLINE_FILES).collect()
    ]
    texts = [edge_case_json, *json_texts(), *sample]
    files_df = spark.createDataFrame(
        make_archive_rows(texts, "Online.json"), FEED_SCHEMAS["online_files"]
    )
    assert set(
        collect_sorted_rows(profile_json_schema(files_df))
    ) == brute_force_profile(texts)


def test_overwriting_replaces_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    storage.overwrite_table(make_df(spark, [(1,), (2,)], "a int"), path)
    storage.overwrite_table(make_df(spark, [(3,)], "a int"), path)
    assert collect_sorted_rows(storage.read_table(spark, path)) == [(3,)]


def test_temporary_output_uses_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert storage.resolve_output_folder(spark).startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file
        for file in storage.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_keyed_table_patches_compacts_and_survives_a_failed_write(spark, tmp_path):
    def make_keyed_df(*pairs):
        return make_df(spark, pairs, "key string, value int")

    table = KeyedTable(spark, str(tmp_path), "key", max_patches=2)
    assert not table.exists()
    table.replace(make_keyed_df(("a", 1), ("a", 2), ("b", 1), ("c", 1)))
    initial_snapshot = table.read()
    table.patch(
        make_keyed_df(("a", 3), ("d", 1)),
        removed_keys=make_keyed_df(("a", 0), ("b", 0)),
    )
    table.patch(make_keyed_df(("b", 2), ("b", 2)), removed_keys=make_keyed_df(("d", 0)))
    expected = [("a", 3), ("b", 2), ("b", 2), ("c", 1)]
    assert collect_sorted_rows(table.read()) == expected

    with pytest.raises(Exception, match="disk full"):
        table.patch(
            make_keyed_df(("a", 9)).withColumn(
                "value", raise_error("disk full").cast("int")
            )
        )
    assert collect_sorted_rows(table.read()) == expected

    table.patch(make_keyed_df(("e", 1)))
    assert collect_sorted_rows(table.read()) == [*expected, ("e", 1)]
    assert all("-snapshot-" in file for file in table.read().inputFiles())
    assert initial_snapshot.count() == 4


@pytest.mark.parametrize("max_whole_bytes", [10**6, 0], ids=["whole", "split"])
def test_malformed_csv_parses_the_same_whole_or_split(spark, tmp_path, max_whole_bytes):
    # Deliberately corrupted: an unclosed quote, a lone carriage return and a repeated header.
    lines = [
        '2|F1||H|C|"TV 32|2|10.5',
        "3|F1||H|C|a\rb|1|7",
        DETAIL_HEADER,
        "4|F2||H|C|d|1|8\r",
    ]
    (tmp_path / "a.csv").write_bytes(
        "\r\n".join(["\ufeff", DETAIL_HEADER, *lines]).encode()
    )
    landed = open_folder(spark, str(tmp_path), FILE_FEEDS[2], max_whole_bytes)
    assert collect_sorted_rows(
        bronze.build_bronze_details(landed).select("producto", "precio_unitario")
    ) == [
        ('"TV 32', "10.5"),
        ("Producto", "Precio Unitario"),
        ("a\rb", "7"),
        ("d", "8"),
    ]


@pytest.mark.parametrize("max_whole_bytes", [10**7, 1000], ids=["whole", "split"])
def test_json_read_amplification_is_bounded(spark, tmp_path, max_whole_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    write(
        tmp_path / "big.json",
        json.dumps([{"id": n, "a": [n]} for n in range(20_000)], indent=1),
    )

    def get_bytes_read() -> int:
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(entry.getBytesRead() for entry in statistics)

    bytes_before = get_bytes_read()
    orders = readers.read_json_document(
        session, str(tmp_path), "id string", False, max_whole_bytes
    )
    assert sorted(int(row.id) for row in orders.collect()) == list(range(20_000))
    # Reading to EOF from each of the 43 splits would total over 20 times the file size.
    assert get_bytes_read() - bytes_before < 15 * (tmp_path / "big.json").stat().st_size


def test_file_names_are_url_decoded(spark, tmp_path):
    write(tmp_path / "Uno y+dos.csv", f"{DETAIL_HEADER}\n1|F|||||1|2")
    lines = bronze.bronze_details(
        readers.read_delimited_files(spark, [str(tmp_path)], "|")
    )
    assert lines.first().nombre_archivo == "Uno y+dos.csv"
