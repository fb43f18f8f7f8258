"""Column functions return the same results with ANSI mode on or off and never raise on bad data."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, lit

from tests.support import evaluate
from tillhouse import schema
from tillhouse.functions import dates, file_text, labels, names, numbers, text

INF = float("inf")
AS_OF = date(2025, 6, 16)
YOUNG, MIDDLE, OLD = schema.AGE_LABELS

# Case name -> (function, input schema, expected output for each input).
CASES = {
    "lenient_int": (
        numbers.lenient_int,
        "a string",
        {
            " 12 ": 12,
            "\t+7\n": 7,
            "007": 7,
            "3.9": 3,
            "-3.9": -3,
            "3.": 3,
            ".5": 0,
            " -.5": 0,
            "-2147483648.9": -2147483648,
            "2147483648": None,
            "1e3": None,
            "1,000": None,
            "1.2.3": None,
            "abc": None,
            "": None,
            ".": None,
            "-": None,
            "\xa01": None,
            "١٢": None,
            "1 2": None,
            "1\x00": None,
            None: None,
        },
    ),
    "lenient_double": (
        numbers.lenient_double,
        "a string",
        {
            " 19.9 ": 19.9,
            "1e3": 1000.0,
            "-.5E+1": -5.0,
            "5.": 5.0,
            "Infinity": INF,
            "-Infinity": -INF,
            "1e999": INF,
            "19,90": None,
            "$5": None,
            "5d": None,
            "0x1p3": None,
            "": None,
            "e3": None,
            None: None,
        },
    ),
    "line_amount": (
        numbers.line_amount,
        "a int, b double",
        {
            (3, 2.5): 7.5,
            (-1, 2.5): -2.5,
            (None, 2.5): None,
            (3, None): None,
        },
    ),
    "to_money": (
        numbers.to_money,
        "a double",
        {
            2.675: Decimal("2.68"),
            -2.675: Decimal("-2.68"),
            1.005: Decimal("1.01"),
            1.0049999: Decimal("1.00"),
            1e15: Decimal("1e15"),
            1.1e15: 0,
            INF: 0,
            float("nan"): 0,
            None: 0,
        },
    ),
    "parse_date": (
        lambda a: dates.parse_date(a, schema.ORDER_DATE_FORMAT),
        "a string",
        {
            "2025-06-01": date(2025, 6, 1),
            "1500-02-28": date(1500, 2, 28),
            "2025-02-31": None,
            "01/06/2025": None,
            "2025-6-1": None,
            " 2025-06-01": None,
            "2025-06-01\n": None,
            "2025-06-01 00:00:00": None,
            "0000-01-01": None,
            "+025-06-01": None,
            None: None,
        },
    ),
    "parse_date_formats": (
        lambda a: dates.parse_date_formats(a, schema.LOGISTICS_DATE_FORMATS),
        "a string",
        {
            "29/02/2024": date(2024, 2, 29),
            " 05-06-25 ": date(2025, 6, 5),
            "05-06-98": date(2098, 6, 5),
            "29/02/2025": None,
            "5/6/2025": None,
            "05-06-2025": None,
            "2025-06-05": None,
            "\t05-06-25": None,
            "01/13/2025": None,
            "01/02/20 5": None,
            "01/02/ 205": None,
            None: None,
        },
    ),
    "days_open": (
        lambda a, b: dates.days_open(a, b, AS_OF, schema.OPEN_STATUSES),
        "a string, b date",
        {
            ("Creado", date(2025, 6, 10)): 6,
            ("Programado", date(2025, 6, 17)): -1,
            ("Entregado", date(2025, 6, 10)): None,
            ("Creado", None): None,
            (None, AS_OF): None,
        },
    ),
    "trim_text": (
        text.trim_text,
        "a string",
        {
            " a b ": "a b",
            "\ta\xa0": "\ta\xa0",
            "  ": "",
            None: None,
        },
    ),
    "normalize_code": (
        text.normalize_code,
        "a string",
        {
            " f-1 ": "F-1",
            "ñ": "Ñ",
            "  ": "",
            None: None,
        },
    ),
    "plain_label": (
        text.plain_label,
        "a string",
        {
            "\xa0Pago mixto\t ": "PAGO MIXTO",
            "": "",
            None: None,
        },
    ),
    "title_case": (
        text.title_case,
        "a string",
        {
            " mARÍA  josé ": "María  José",
            "ana-maría": "Ana-maría",
            "o'brien": "O'brien",
            None: None,
        },
    ),
    "full_name": (
        text.full_name,
        "a string, b string",
        {
            ("Ana", "Paz"): "Ana Paz",
            ("Ana", None): "Ana",
            (None, None): "",
            ("", "b"): " b",
        },
    ),
    "split_code": (
        lambda a: array(*text.split_code(a, "-")),
        "a string",
        {
            "7-123": ["7", "123"],
            "7": ["7", None],
            "7-": ["7", ""],
            "x- 1 -2": ["x", "1"],
            "-5": ["", "5"],
            None: [None, None],
        },
    ),
    "pad_to_min_width": (
        lambda a: text.pad_to_min_width(a, 8, "0"),
        "a string",
        {
            "123": "00000123",
            "": "00000000",
            "20123456789": "20123456789",
            None: None,
        },
    ),
    "fold_text": (
        text.fold_text,
        "a string",
        {
            "  NÚÑEZ   Paz ": "nunez paz",
            "Núñez": "nunez",
            "ø\tß": "ø\tß",
            None: None,
        },
    ),
    "decode_labels": (
        lambda a: labels.decode_labels(a, schema.STATUS_LABELS, schema.UNKNOWN_STATUS),
        "a int",
        {
            1: "Creado",
            5: "Entregado",
            0: "No Definido",
            6: "No Definido",
            None: "No Definido",
        },
    ),
    "classify_identifier": (
        lambda a: labels.classify_identifier(a, schema.DOCUMENT_TYPES),
        "a string",
        {
            "00000123": "DNI",
            "ABCDEFGH": "DNI",
            "10123456789": "RUC10",
            "20123456789": "RUC20",
            "30123456789": None,
            "123456789": None,
            None: None,
        },
    ),
    "bucket_labels": (
        lambda a: labels.bucket_labels(a, schema.AGE_BOUNDS, schema.AGE_LABELS),
        "a int",
        {
            -1: YOUNG,
            3: YOUNG,
            4: MIDDLE,
            7: MIDDLE,
            8: OLD,
            None: None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_edge_cases(any_ansi_spark, name):
    function, ddl, expected = CASES[name]
    results = evaluate(any_ansi_spark, function, list(expected), ddl)
    assert dict(zip(expected, results)) == expected


def test_age_labels_match_expected_strings():
    assert schema.AGE_LABELS == ("[0 – 3 días]", "[4 – 7 días]", "[más de 8 días]")


@pytest.mark.parametrize(
    "value", ["2025-6-1", "20250616", "2025-02-31", "", None, datetime(2025, 6, 1)]
)
def test_require_date_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        dates.require_date(value)


def test_rejects_unsorted_bucket_bounds_and_unsupported_date_format(spark):
    with pytest.raises(ValueError):
        labels.bucket_labels(lit(1), [7, 3], ["a", "b", "c"])
    with pytest.raises(ValueError):
        dates.parse_date(lit("1"), "dd MMM yyyy HH")


@pytest.mark.parametrize(
    "in_python, in_spark, expected",
    [
        (
            names.spaced_name,
            names.spaced_name_column,
            {
                "Fecha Orden": "fecha_orden",
                "VentaID": "ventaid",
                "Categoría": "categoría",
                "": "",
            },
        ),
        (
            names.camel_name,
            names.camel_name_column,
            {
                "FechaOrden": "fecha_orden",
                "fechaOrden": "fecha_orden",
                "VentaID": "venta_i_d",
                "Fecha_Orden": "fecha__orden",
                "AñoÚltimo": "añoúltimo",
                "": "",
            },
        ),
    ],
)
def test_python_and_spark_naming_rules_match(spark, in_python, in_spark, expected):
    assert [in_python(name) for name in expected] == list(expected.values())
    assert evaluate(spark, in_spark, list(expected), "a string") == list(
        expected.values()
    )


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    tokens = ["a", " ", "|", '"', "\\", "$1", "é"]

    def make_random_field() -> str:
        return "".join(rng.choices(tokens, k=rng.randint(0, 4)))

    rows = [[make_random_field() for _ in range(rng.randint(2, 5))] for _ in range(500)]
    rows.append(["|" * 100_000, '"' * 100_000])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|", lineterminator="\n").writerows(rows)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate(spark, lambda a: file_text.split_fields(a, "|"), lines, "a string")
        == rows
    )


def reference_json_objects(document: str) -> list[dict] | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            document, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    objects = value if isinstance(value, list) else [value]
    return objects if all(isinstance(entry, dict) for entry in objects) else None


def test_json_objects_matches_strict_parser_on_malformed_documents(spark):
    # A synthetic document, plus copies deliberately corrupted at each character position.
    valid_json = '[{"a": 12.50, "b": "x \\" 1, \\\\", "c": null}, {"d": -1E+3, "e": "\\u00e9", "f": 0}]'
    mutations = [("", 1), ("0", 0), (",", 0), ('"', 0), ("]", 0), ("}", 1), ("-", 0)]
    positions = range(len(valid_json) + 1)
    mutated = [
        valid_json[:i] + inserted + valid_json[i + n_deleted :]
        for i in positions
        for inserted, n_deleted in mutations
    ]
    large_json = json.dumps({"a": 'x"' * 200_000, "b": 1})
    bare_objects = ['{"a": 1}', '{"a": 1}, {"a": 2}', "{1: 2}", '{"a": NaN}']
    documents = [valid_json, large_json, *bare_objects, *mutated]
    parsed = evaluate(spark, file_text.json_objects, documents, "a string")
    assert parsed[0][0]["a"] == "12.50"
    assert dict(zip(documents, parsed)) == {
        doc: reference_json_objects(doc) for doc in documents
    }
