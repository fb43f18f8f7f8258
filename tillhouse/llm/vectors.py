"""Shared helpers for embedding operators: vector filtering and Arrow/NumPy conversion."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall

from tillhouse.llm.corpus import Corpus


def filter_finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows whose vector contains only finite values.

    Float vectors keep their type; other numeric types are cast to double. Other columns are dropped.
    """
    corpus = Corpus(df, id_col)
    vectors = corpus.hidden.select(
        corpus.column(id_col).cast("long"), corpus.column(vector_col)
    )
    vectors = vectors.toDF("vec_id", "vector")
    if dict(vectors.dtypes)["vector"] != "array<float>":
        vectors = vectors.withColumn("vector", col("vector").cast("array<double>"))
    # Spark orders NaN above infinity, so this comparison also filters out NaN.
    return vectors.where(
        forall("vector", lambda component: F.abs(component) < float("inf"))
    )


def as_matrix(list_array: pa.ListArray, dtype: type) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return (
        list_array.flatten()
        .to_numpy()
        .astype(dtype, copy=False)
        .reshape(len(list_array), -1)
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
