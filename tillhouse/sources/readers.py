"""Wrappers around Spark's built-in CSV and JSON readers, for files known to share a schema.

For landed files whose headers and keys may drift, use ``tillhouse.sources.landing``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StructType

from tillhouse.sources.folders import MAX_WHOLE_FILE_BYTES, read_json_texts
from tillhouse.sources.storage import resolve_output_folder


def read_delimited(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read a CSV file with a header into string columns.

    Short rows are padded with nulls and long rows are truncated.
    """
    return read_delimited_files(spark, [path], separator)


def read_delimited_files(
    spark: SparkSession, paths: Sequence[str], separator: str
) -> DataFrame:
    """Read CSV files into one DataFrame of string columns.

    A header mismatch between files fails the scan instead of misaligning columns.
    """
    return spark.read.csv(
        list(paths), sep=separator, header=True, escape='"', enforceSchema=False
    )


def read_json_document(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
    infer_types: bool = False,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read single-line or multiline UTF-8 JSON documents, one row per top-level object.

    A malformed document fails the scan. Scalars are read as strings (``1.50`` stays ``1.50``)
    unless ``infer_types`` is set. Passing a schema skips the schema inference pass.

    The documents are read once and copied to the shared folder as JSON Lines; those larger than
    ``max_whole_bytes`` are split across tasks. Spark's multiLine mode would read each document in
    a single task and re-read the file for the text of every number.
    """
    texts = read_json_texts(
        spark, [path] if isinstance(path, str) else list(path), max_whole_bytes
    )
    jsonl_path = resolve_output_folder(spark)
    # Like a line break, a tab is whitespace between tokens and invalid inside a string. NUL bytes
    # from other encodings become tabs too. Compressed files are never split mid-line.
    single_line = regexp_replace(texts[0], r"[\r\n\x00]", "\t")
    texts.select(single_line).write.text(jsonl_path, compression="lz4")
    reader = spark.read.options(mode="FAILFAST")
    return reader.json(jsonl_path, schema=schema, primitivesAsString=not infer_types)
