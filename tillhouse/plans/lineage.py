"""Row-level lineage: the source file and record of each fact row's purchase and line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.text import normalize_code
from tillhouse.operators.frames import union_feeds
from tillhouse.operators.joins import join_header_lines
from tillhouse.plans.refresh import RawInputs
from tillhouse.plans.silver import clean_details, purchase_conversions
from tillhouse.schema import DETAIL_FIELDS, INVOICE
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import LandedFiles
from tillhouse.sources.storage import overwrite_table, scratch_tables

PURCHASE_SOURCE_COLUMNS = ("purchase_file", "purchase_record")
LINE_SOURCE_COLUMNS = ("detail_file", "detail_record")
LINEAGE_COLUMNS = (
    *PURCHASE_SOURCE_COLUMNS,
    *LINE_SOURCE_COLUMNS,
    INVOICE,
    "venta_id",
    "detalle_id",
    "subtotal",
)


def store_fact_lineage(inputs: RawInputs, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with one lineage row per fact row derived from ``inputs``.

    A record is a non-blank CSV data line or an object in a JSON document. Records are numbered
    from 1 within each file, independently of other files and of whether they reach the fact.
    """
    fields = ("venta_id", INVOICE)
    spark = inputs.store.whole.sparkSession
    feeds = (
        _read_records_with_source(files, fields, PURCHASE_SOURCE_COLUMNS)
        for files in (inputs.store, inputs.online)
    )
    purchases = union_feeds(*feeds).withColumns(
        {
            "venta_id": purchase_conversions()["venta_id"],
            INVOICE: normalize_code(col(INVOICE)),
        }
    )
    lines = clean_details(
        _read_records_with_source(inputs.details, DETAIL_FIELDS, LINE_SOURCE_COLUMNS),
        keep=LINE_SOURCE_COLUMNS,
    )
    lines = lines.select(INVOICE, "detalle_id", "subtotal", *LINE_SOURCE_COLUMNS)
    # Materialize first so that skew detection does not parse the files a second time.
    with scratch_tables(spark) as write_temp:
        sides = run_concurrently(
            spark, lambda: write_temp(purchases), lambda: write_temp(lines)
        )
        return overwrite_table(
            join_header_lines(*sides, INVOICE).select(*LINEAGE_COLUMNS), path
        )


def _read_records_with_source(
    files: LandedFiles, fields: Sequence[str], source_cols: tuple[str, str]
) -> DataFrame:
    file_col, record_col = source_cols
    return files.records(fields, number_as=record_col).withColumnRenamed(
        "file_path", file_col
    )
