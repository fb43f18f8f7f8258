"""Matching jobs over the feed tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import Feeds
from tillhouse.matching import customers, products


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids in the same department whose names are at most one edit apart."""
    return customers.find_similar_names(Feeds(spark, data_dir).purchases)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that share a document number, directly or transitively."""
    return customers.build_identity_clusters(Feeds(spark, data_dir).purchases)


def product_name_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling, case and suffix variants of each product name to its canonical name."""
    return products.consolidate_names(Feeds(spark, data_dir).details)
