"""Helpers for building feed tables and for comparing results with plain SQL."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.schema import FEED_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NON_NULL_DEFAULTS = {
    "received_at": datetime(2025, 1, 1),
    "file_path": "detalles/dia/Tienda.csv",
}


def write_feeds(data_dir: Path, tables: Mapping[str, list[dict]], part: int = 0) -> str:
    """Write one Parquet part file per feed table. Omitted fields without a default are null."""
    for table, ddl in FEED_SCHEMAS.items():
        fields = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            (name, _ARROW_TYPES[type_name]) for name, type_name in fields
        )
        rows = [{**_NON_NULL_DEFAULTS, **row} for row in tables.get(table, [])]
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"{part}.parquet"
        )
    return str(data_dir)


def write_files(output_dir: Path, archive_rows: Iterable[dict]) -> str:
    """Write each archive row's ``file_text`` to its ``file_path`` under ``output_dir``."""
    for row in archive_rows:
        path = output_dir / row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["file_text"].encode())
    return str(output_dir)


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame with three partitions."""
    return spark.createDataFrame(list(rows), ddl).repartition(3)


def evaluate(
    spark: SparkSession, function: Callable[..., Column], inputs: list, ddl: str
) -> list:
    """Apply a column function to each input, which is a value or a tuple of arguments."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = spark.createDataFrame(rows, ddl)
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


def submit_selected_steps(
    request, run_step: Callable[[str], object]
) -> dict[str, Future]:
    """Run a step per ``name`` parameter of the selected tests using this fixture, four at a time."""
    items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in items)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_step, name) for name in names}


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors cannot misalign the compared rows."""
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]
    return exact_keys, [
        (True, 0.0) if is_nan else (False, value) for is_nan, value in float_keys
    ]


def _rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list of {format_type(dtype.value_type)}"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding errors."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a job's result matches the reference SQL run against the same tables."""
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and count the shuffle records written. Adaptive execution must be disabled."""

    def sum_shuffle_records(node) -> int:
        children = node.children()
        metric = node.metrics().get("shuffleRecordsWritten")
        node_records = metric.get().value() if node.nodeName() == "Exchange" else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def get_file_mtimes(root_dir: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``root_dir``."""
    return {
        path: path.stat().st_mtime_ns for path in root_dir.rglob("*") if path.is_file()
    }


def crash(*args, **kwargs):
    """Simulate a cluster failure when patched in place of a pipeline step."""
    raise OSError("lost the cluster")
