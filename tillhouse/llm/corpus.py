"""Shared operator utilities: a document DataFrame wrapper and chunked Arrow UDF helpers."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import estimate_size_bytes, get_shuffle_partitions
from tillhouse.sources.storage import create_file, resolve_output_folder

# Process texts in chunks of about this size to bound Python worker memory.
CHUNK_BYTES = 1 << 20
MAX_CHUNK_ROWS = 1 << 10

# Composite key that distinguishes rows even when ids are duplicated or null.
ROW_KEY = ["row_id", "row_hash"]

_HASHED_BYTES = 8 << 20
_PACKAGE = Path(__file__).parents[1]
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()
_ship_package_lock = Lock()


class Corpus:
    """A document DataFrame with input columns aliased to avoid collisions with internal columns."""

    def __init__(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> None:
        self.spark = docs.sparkSession
        self._names = docs.columns
        self.hidden = docs.toDF(
            *(f"_{position}" for position in range(len(self._names)))
        )
        self._id_col, self._text_col = id_col, text_col
        ship_package(self.spark)

    def column(self, name: str) -> Column:
        """Return an input column by its original name."""
        return col(f"_{self._names.index(name)}")

    @property
    def rows(self) -> DataFrame:
        """All rows, with the aliased input columns plus ``doc_id``, ``text`` and ``ROW_KEY``."""
        doc_id = self.column(self._id_col).cast("long")
        text = self.column(self._text_col).cast("string")
        return self.hidden.select(
            "*",
            doc_id.alias("doc_id"),
            text.alias("text"),
            coalesce(doc_id, lit(-1)).alias("row_id"),
            xxhash64(doc_id.isNull(), doc_id, text).alias("row_hash"),
        )

    def joined(self, annotations_df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to ``annotations_df``, which must have at most one row per ``ROW_KEY``.

        Annotations grow with the corpus, so they are never broadcast. A shuffle hash join avoids
        sorting the texts but cannot spill, so it is used only when annotation partitions are small.
        """
        use_hash_join = estimate_size_bytes(
            annotations_df
        ) <= _HASHED_BYTES * get_shuffle_partitions(self.spark)
        return self.rows.join(
            annotations_df.hint("shuffle_hash" if use_hash_join else "merge"),
            ROW_KEY,
            how,
        )

    def result(self, rows: DataFrame, **results: Column | str) -> DataFrame:
        """Select the input columns under their original names, followed by the result columns."""
        result_names = {name.lower() for name in results}
        input_cols = [
            col(f"_{position}").alias(name)
            for position, name in enumerate(self._names)
            if name.lower() not in result_names
        ]
        result_cols = [
            (col(c) if isinstance(c, str) else c).alias(n) for n, c in results.items()
        ]
        return rows.select(*input_cols, *result_cols)

    def annotated(self, rows: DataFrame, struct: Column) -> DataFrame:
        """Return ``result`` with a column per field of ``struct``, which is evaluated only once."""
        rows = rows.withColumn("found", struct)
        field_names = rows.schema["found"].dataType.names
        return self.result(rows, **{name: col("found")[name] for name in field_names})


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Call this on the driver, as tasks cannot parse DDL."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def chunks(batch: pa.RecordBatch, size_col: str = "text") -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks of about ``CHUNK_BYTES``."""
    column = batch[size_col]
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_func(column).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(batch):
        stop = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + CHUNK_BYTES, "right"
        )
        stop = int(np.clip(stop, start + 1, start + MAX_CHUNK_ROWS))
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory, so workers reused across tasks do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunked_udf(
    func: Callable[[pa.RecordBatch], dict], ddl: str, *columns: str
) -> Column:
    """Build a struct column by applying ``func`` to chunks of ``columns``, sized by the first."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunks(pa.RecordBatch.from_struct_array(batch), columns[0]):
                yield pa.record_batch(func(chunk), schema).to_struct_array()

    # Mark as nondeterministic so Catalyst does not copy the UDF into a filter and run it twice.
    return arrow_udf(process_batches, ddl).asNondeterministic()(F.struct(*columns))


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], ddl: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``rows``. It may return any number of rows."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                yield pa.record_batch(func(chunk), schema)

    return rows.mapInArrow(process_batches, ddl)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def take_rows(
    chunk: pa.RecordBatch, columns: Sequence[str], row_indices: np.ndarray
) -> dict:
    """Return the values of ``columns`` at ``row_indices``, keyed by column name."""
    return {name: chunk[name].take(row_indices) for name in columns}


def list_array(
    counts: Sequence[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split ``values`` into consecutive lists with lengths given by ``counts``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a list column."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), counts), lists.flatten().to_numpy(
        zero_copy_only=False
    )


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, unless loaded from an archive."""
    context = spark.sparkContext
    with _ship_package_lock:
        if context in _contexts_with_package or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE.parent))
        path = f"{resolve_output_folder(spark)}/{_PACKAGE.name}-code.zip"
        create_file(spark, path, buffer.getvalue())
        context.addPyFile(path)
        _contexts_with_package.add(context)
