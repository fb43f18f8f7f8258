"""Broadcast size grows linearly, not quadratically, with product name length."""

from __future__ import annotations

from tests.support import collect_sorted_rows, write_feeds
from tillhouse.matching.jobs import product_name_consolidation
from tillhouse.session import clone_session

# Synthetic product names that include a full description.
LONG_NAMES = [
    f"Tetera Sol {letter * 3} " + "con tapa " * 900 + "roja"
    for letter in "abcdefghijkl"
]
SMALL_BROADCAST_CONF = {"spark.sql.maxBroadcastTableSize": "100m"}


def test_long_names_are_consolidated_without_a_large_broadcast(spark, tmp_path):
    line_items = [{"producto": name} for name in [*LONG_NAMES, *["Tetera Sol"] * 5]]
    data_dir = write_feeds(tmp_path, {"purchase_details": line_items})
    mapping_df = product_name_consolidation(
        clone_session(spark, SMALL_BROADCAST_CONF), data_dir
    )
    variants = [(name, "Tetera Sol", "lengthened", 1) for name in LONG_NAMES]
    assert set(collect_sorted_rows(mapping_df)) == {
        ("Tetera Sol", "Tetera Sol", "canonical", 5),
        *variants,
    }
