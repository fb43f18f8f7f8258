"""Flatten the coupons and pickup points nested in the online documents into typed child tables.

Bronze keeps nested values only as strings. Here documents are parsed with a type tag on every
string and number, so ``2``, ``2.0`` and ``"2"`` remain distinguishable at any depth. Spark's
VARIANT also distinguishes them, but it rejects values in which any object has duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit, posexplode

from tillhouse.functions.file_text import (
    json_array,
    json_integer,
    json_member,
    json_object,
    json_scalar,
    json_string,
)
from tillhouse.functions.text import normalize_code
from tillhouse.operators.frames import evaluate_once, tag_source, union_feeds
from tillhouse.plans.bronze import store_intake_report
from tillhouse.schema import INVOICE
from tillhouse.sources.landing import OK, ONLINE_FILES, LandedFiles, parse_file_texts
from tillhouse.sources.storage import overwrite_table, scratch_tables

# Columns that link a child row to its parent purchase.
PARENT_COLUMNS = ("file_path", "object_no", INVOICE)


def parse_purchase_objects(tagged_files: LandedFiles) -> DataFrame:
    """Return the ``PARENT_COLUMNS`` and ``members`` of every object in the accepted documents."""
    invoice_key = get("raw_names", array_position("names", INVOICE).cast("int") - 1)
    files = tagged_files.whole.where(col("status") == OK).withColumn(
        "invoice_key", invoice_key
    )
    objects = files.select("file_path", "invoice_key", posexplode("entries"))
    invoice = json_scalar(json_member(col("col"), col("invoice_key")))
    return objects.select(
        "file_path",
        (col("pos") + 1).cast("long").alias("object_no"),
        normalize_code(invoice).alias(INVOICE),
        col("col").alias("members"),
    )


def coupons(objects: DataFrame) -> DataFrame:
    """Explode ``Cupones`` arrays into ``position`` and ``cupon`` (null for non-string elements)."""
    elements = posexplode(json_array(json_member(col("members"), "Cupones")))
    return objects.select(*PARENT_COLUMNS, elements).select(
        *PARENT_COLUMNS,
        (col("pos") + 1).alias("position"),
        json_string(col("col")).alias("cupon"),
    )


def pickups(objects: DataFrame) -> DataFrame:
    """Extract each ``Recojo`` object's ``Punto`` if a string and ``Piso`` if a plain integer."""
    parsed = evaluate_once(
        objects, pickup=json_object(json_member(col("members"), "Recojo"))
    )
    return parsed.dropna(subset=["pickup"]).select(
        *PARENT_COLUMNS,
        json_string(json_member(col("pickup"), "Punto")).alias("punto"),
        json_integer(json_member(col("pickup"), "Piso")).alias("piso"),
    )


def store_nested_fields(texts: DataFrame, root: str) -> DataFrame:
    """Overwrite ``online_coupons`` and ``online_pickups`` under ``root`` and return their union.

    Each document is parsed once, without a shuffle. Documents that bronze rejects produce no rows,
    and every file's validation status is written to ``online_intake``. A value of an unexpected
    type produces no row or a null. For duplicate keys, the last value is used.
    """
    with scratch_tables(texts.sparkSession) as write_temp:
        documents = parse_file_texts(texts, ONLINE_FILES, tagged=True).parsed_once(
            write_temp
        )
        store_intake_report(f"{root}/online_intake", documents)
        objects = parse_purchase_objects(documents)
        stored_coupons = overwrite_table(coupons(objects), f"{root}/online_coupons")
        stored_pickups = overwrite_table(pickups(objects), f"{root}/online_pickups")
    combined = union_feeds(
        tag_source(stored_coupons, "kind", "cupon"),
        tag_source(stored_pickups, "kind", "recojo").withColumn("position", lit(1)),
    )
    return combined.select(
        *PARENT_COLUMNS[:2], "kind", "position", INVOICE, "cupon", "punto", "piso"
    )
