from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import make_df, collect_sorted_rows
from tillhouse.operators import frames
from tillhouse.operators.daily import daily_balance, fill_missing_days
from tillhouse.operators.latest import get_latest_rows


def test_renames_headers_using_feed_naming_rules(spark):
    df = make_df(spark, [(1, 2, 3)], "`VentaID` int, `Fecha Orden` int, `Nro.Caja` int")
    assert frames.normalize_headers(df).columns == [
        "ventaid",
        "fecha_orden",
        "nro.caja",
    ]
    assert frames.snake_case_headers(df).columns == [
        "venta_i_d",
        "fecha _orden",
        "nro._caja",
    ]
    assert (
        frames.rename_columns(df, {"VentaID": "id", "absent": "x"}).columns[0] == "id"
    )


def test_normalize_headers_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="a_b"):
        frames.normalize_headers(make_df(spark, [], "`A B` int, a_b int"))


def test_stringify_preserves_nulls_and_dotted_column_names(spark):
    df = make_df(
        spark, [(7, True, None, 1)], "`a.b` long, flag boolean, gap int, kept int"
    )
    assert collect_sorted_rows(frames.stringify_columns(df, keep=["kept"])) == [
        ("7", "true", None, 1)
    ]


def test_adds_source_tag_and_load_timestamp(spark):
    load_time = datetime(2025, 6, 16, 12)
    tagged = frames.tag_source(
        make_df(spark, [(1,), (2,)], "a int"), "channel", "Online"
    )
    timestamped = frames.stamp_load_time(tagged, "at", load_time)
    assert collect_sorted_rows(timestamped) == [
        (1, "Online", load_time),
        (2, "Online", load_time),
    ]
    assert frames.stamp_load_time(tagged, "at").select("at").distinct().count() == 1


def test_project_contract_orders_columns_and_reports_all_missing_columns(spark):
    df = make_df(spark, [(1, 2, 3)], "a int, b int, c int")
    assert collect_sorted_rows(frames.project_contract(df, ["c", "a"])) == [(3, 1)]
    with pytest.raises(ValueError, match="'x', 'y'"):
        frames.project_contract(df, ["a", "x", "y"])


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    left = make_df(spark, [(1, 2)] * 2, "a int, b int")
    right = make_df(spark, [(3, 4)], "c int, a int")
    unioned = frames.union_feeds(left, right)
    assert unioned.columns == ["a", "b", "c"]
    assert collect_sorted_rows(unioned) == [(1, 2, None), (1, 2, None), (4, None, 3)]


def test_row_counts_and_previews_handle_small_tables(spark):
    tables = {
        "none": make_df(spark, [], "a int"),
        "three": make_df(spark, [(3,), (1,), (2,)], "a int"),
    }
    assert collect_sorted_rows(frames.row_counts(tables)) == [("none", 0), ("three", 3)]
    assert frames.preview_rows(tables["three"]).count() == 3
    assert collect_sorted_rows(frames.preview_rows(tables["three"], 2, ["a"])) == [
        (1,),
        (2,),
    ]


def test_get_latest_rows_keeps_entire_row_and_breaks_ties_by_greatest_values(spark):
    rows = [
        ("a", 1, "z", 9.0),
        ("a", 2, None, 1.0),
        ("b", 1, None, 5.0),
        ("b", 1, "x", 1.0),
        ("b", 1, "x", 2.0),
    ]
    df = make_df(spark, rows, "key string, at int, label string, value double")
    latest = get_latest_rows(df, ["key"], ["at"], "n")
    assert collect_sorted_rows(latest) == [
        ("a", 2, None, 1.0, 2),
        ("b", 1, "x", 2.0, 3),
    ]


def test_fill_missing_days_covers_full_date_range_per_group(spark):
    days = [date(2024, 2, 27 + offset) for offset in range(3)]
    rows = [("a", days[1], 5), (None, days[0], 1), (None, days[2], 2)]
    daily = make_df(spark, rows, "key string, day date, n int")
    filled = fill_missing_days(daily, ["key"], days[0], days[2]).orderBy("key", "day")
    assert [row.n for row in filled.collect()] == [1, 0, 2, 0, 5, 0]


def test_daily_balance_carries_forward_earlier_events_and_ignores_later_events(spark):
    days = [date(2024, 1, day) for day in range(1, 6)]
    rows = [
        ("a", days[0], 3),
        ("a", days[2], 1),
        ("a", days[2], -2),
        ("a", days[4], 9),
        ("b", None, 1),
    ]
    events = make_df(spark, rows, "key string, on date, change int")
    assert collect_sorted_rows(daily_balance(events, ["key"], days[1], days[2])) == [
        ("a", days[1], 0, 0, 3),
        ("a", days[2], 1, 2, 2),
        ("b", days[1], 0, 0, 0),
        ("b", days[2], 0, 0, 0),
    ]
