"""Record numbers and nested fields trace back to the correct positions in synthetic source files."""

from __future__ import annotations

import json
import random
import re

from pyspark.sql.functions import substring_index

from tests.awkward_feeds import make_edge_case_tables, make_archive_rows, json_texts
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    write_feeds,
    write_files,
)
from tillhouse.feeds import Feeds
from tillhouse.plain_sql import load_statement
from tillhouse.plans import jobs, nested
from tillhouse.plans.bronze import intake_report
from tillhouse.plans.lineage import store_fact_lineage
from tillhouse.plans.refresh import RawInputs
from tillhouse.sources.folders import open_folder
from tillhouse.sources.landing import FILE_FEEDS, ONLINE_FILES, parse_file_texts


def test_record_numbering_includes_records_excluded_from_fact(spark, tmp_path):
    header = "Detalle ID|Factura|Oferta ID|Categoria|Subcategoria|Producto|Unidades|Precio Unitario"
    texts = {
        "store_files": "\nVentaID;Factura\n\n1;none\n \n2;a\n2;a",
        "online_files": '[{}, {"VentaID": 3, "Factura": "b"}]',
        "detail_files": f"{header}\r\n7|B|||||2|1.5\r\n\r\n|\r\n8|A",
    }
    tables = {
        name: [{"file_path": name[0], "file_text": text}]
        for name, text in texts.items()
    }
    data_dir = write_feeds(tmp_path, tables)
    output = f"{tmp_path}/tables"
    first_run = collect_sorted_rows(jobs.fact_row_lineage(spark, data_dir, output))
    assert first_run == [
        ("o", 2, "d", 1, "B", 3, 7, 3.0),
        ("s", 2, "d", 3, "A", 2, 8, None),
        ("s", 3, "d", 3, "A", 2, 8, None),
    ]
    redelivered = {
        "online_files": [{"file_path": "again", "file_text": texts["online_files"]}]
    }
    second_run = collect_sorted_rows(
        jobs.fact_row_lineage(spark, write_feeds(tmp_path, redelivered, part=1), output)
    )
    assert second_run == [("again", 2, "d", 1, "B", 3, 7, 3.0), *first_run]


def test_record_numbers_are_stable_when_files_are_split_across_tasks(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tables, sources = make_edge_case_tables(), []
    for feed in FILE_FEEDS:
        folder = write_files(tmp_path / feed.name, tables[f"{feed.name}_files"])
        sources.append(open_folder(session, folder, feed, max_whole_bytes=250))
    lineage_df = store_fact_lineage(RawInputs(*sources), f"{tmp_path}/lineage")
    relative_paths = {
        name: substring_index(name, "/", -2)
        for name in ("purchase_file", "detail_file")
    }
    assert_matches_sql(
        lineage_df.withColumns(relative_paths),
        load_statement("fact_row_lineage"),
        awkward_dir,
    )


def make_edge_case_document(rng: random.Random) -> str:
    """Generate JSON orders with duplicate, misspelled or missing nested keys and mixed value types."""
    scalars = [
        "null",
        "true",
        "2",
        "-0",
        "2.0",
        "1e2",
        "2147483647",
        "-2147483649",
        "9" * 40,
    ]
    scalars += ['"2"', '""', '" a "', '"n1"', r'"\u00f1\n\"\\"', '"[1]"', '"{}"']

    def make_value(depth: int) -> str:
        kind = rng.choice("sao" if depth else "s")
        if kind == "a":
            return (
                f"[{', '.join(make_value(depth - 1) for _ in range(rng.randrange(4)))}]"
            )
        keys = ["Punto", "Piso", "piso", r"Pi\u0073o"]
        return make_object(keys, depth - 1) if kind == "o" else rng.choice(scalars)

    def make_object(keys: list[str], depth: int, *extra_pairs: str) -> str:
        sampled_keys = rng.choices(keys, k=rng.randrange(5))
        whitespace = rng.choice(" \n\t")
        pairs = [
            f'"{key}"{whitespace}:{make_value(depth)}{whitespace}'
            for key in sampled_keys
        ]
        return "{" + ",".join([*pairs, *extra_pairs]) + "}"

    def make_order() -> str:
        invoice_pairs = [
            f'"{invoice_key}": {rng.choice(scalars)}' for _ in range(rng.randrange(3))
        ]
        return make_object(
            ["Cupones", "Recojo", "Otro"], rng.choice([1, 2]), *invoice_pairs
        )

    invoice_key = rng.choice(["Factura", "factura"])
    return f"[{','.join(make_order() for _ in range(25))}]"


def reference_nested_rows(path: str, text: str) -> list[tuple]:
    class RawNumber(str):
        """The source text of a JSON number."""

    def string_or_none(value):
        return value if type(value) is str else None

    orders = json.loads(
        text.lstrip("\ufeff"), parse_int=RawNumber, parse_float=RawNumber
    )
    rows = []
    for record_number, order in enumerate(
        orders if isinstance(orders, list) else [orders], 1
    ):
        invoice = order.get("Factura", order.get("factura"))
        invoice = None if invoice is None else str(invoice).strip(" ").upper()
        coupons = order.get("Cupones")
        pickup = order.get("Recojo")
        for position, coupon in enumerate(
            coupons if isinstance(coupons, list) else [], 1
        ):
            rows.append(
                (
                    path,
                    record_number,
                    "cupon",
                    position,
                    invoice,
                    string_or_none(coupon),
                    None,
                    None,
                )
            )
        if isinstance(pickup, dict):
            floor = pickup.get("Piso")
            is_integer = isinstance(floor, RawNumber) and re.fullmatch(r"-?\d+", floor)
            floor = (
                int(floor) if is_integer and -(2**31) <= int(floor) < 2**31 else None
            )
            pickup_point = string_or_none(pickup.get("Punto"))
            rows.append(
                (path, record_number, "recojo", 1, invoice, None, pickup_point, floor)
            )
    return rows


def test_nested_fields_match_reference_parser(any_ansi_spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *json_texts(),
        '{"cupones": ["a"]}',
        *(make_edge_case_document(rng) for _ in range(60)),
    ]
    files = make_archive_rows(texts, "Online.json")
    data_dir = write_feeds(tmp_path, {"online_files": files})
    output = f"{tmp_path}/tables"
    for _ in range(2):
        result = collect_sorted_rows(
            jobs.online_nested_fields(any_ansi_spark, data_dir, output)
        )

    intake_rows = collect_sorted_rows(
        intake_report(Feeds(any_ansi_spark, data_dir).landed(ONLINE_FILES))
    )
    assert (
        collect_sorted_rows(any_ansi_spark.read.parquet(f"{output}/online_intake"))
        == intake_rows
    )
    accepted_paths = {path for _, path, status, *_ in intake_rows if status == "ok"}
    files = [
        (f["file_path"], f["file_text"])
        for f in files
        if f["file_path"] in accepted_paths
    ]
    expected = [row for file in files for row in reference_nested_rows(*file)]
    assert sorted(map(repr, result)) == sorted(map(repr, expected))
    assert {row[-1] for row in result} == {None, 0, 2, 2**31 - 1}


def test_nested_fields_avoid_shuffles_and_python_udfs(spark, sample_dir):
    documents = parse_file_texts(
        Feeds(spark, sample_dir).texts(ONLINE_FILES), ONLINE_FILES, tagged=True
    )
    for build_child_table in (nested.coupons, nested.pickups):
        plan = get_physical_plan(
            build_child_table(nested.parse_purchase_objects(documents))
        )
        assert not re.search("Exchange|Python|Arrow", plan)
