"""Data repairs correct unambiguous values and leave ambiguous ones unchanged."""

from __future__ import annotations

from decimal import Decimal

from tests.support import make_df, collect_sorted_rows, write_feeds
from tillhouse.quality import jobs
from tillhouse.quality.repairs import repair_values


def test_only_unambiguous_values_are_repaired(spark):
    # Synthetic, deliberately malformed units and prices, mapped to their expected output.
    expected = {
        ("2 und", "19,90"): ("2", "19.90", ["decimal_comma", "unit_word"]),
        ("-1 Unidad", " $ 5.00"): ("-1", "5.00", ["currency_sign", "unit_word"]),
        ("3", "S/.7"): ("3", "7", ["currency_sign"]),
        ("1,000", "1,000"): ("1,000", "1,000", []),
        ("2 cajas", "$5,00"): ("2 cajas", "$5,00", []),
        (None, "4.5"): (None, "4.5", []),
    }
    rows = [(index, *values) for index, values in enumerate(expected)]
    line_items_df = make_df(
        spark, rows, "number int, unidades string, precio_unitario string"
    )
    assert [
        row[1:] for row in collect_sorted_rows(repair_values(line_items_df))
    ] == list(expected.values())


def test_invoice_key_is_repaired_only_when_match_is_unique(spark, tmp_path):
    # Synthetic invoice keys: two repairable, one ambiguous, one unrelated and one exact match.
    purchase_keys = ["F1-1\xa0", "F2-2", "F33", "F3_3", "F4-44", "F5-5", "F55", "--"]
    detail_keys = ["F1-1", "f1-1", "\tF2-2", "F3-3", "F44-4", "F5-5", "", None]
    tables = {
        "store_purchases": [{"factura": invoice} for invoice in purchase_keys],
        "purchase_details": [
            {"factura": invoice, "unidades": "1", "precio_unitario": "2.5"}
            for invoice in detail_keys
        ],
    }
    assert set(
        collect_sorted_rows(
            jobs.invoice_key_repairs(spark, write_feeds(tmp_path, tables))
        )
    ) == {
        ("F1-1", "F1-1\xa0", 2, Decimal("5.00")),
        ("\tF2-2", "F2-2", 1, Decimal("2.50")),
    }
