"""Fact table partitioned by order month, so late-arriving rows rewrite only affected partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id

from tillhouse.functions.dates import format_month
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.frames import union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.gold import gold_fact
from tillhouse.schema import INVOICE
from tillhouse.sources.storage import (
    create_marker,
    overwrite_partitions,
    overwrite_table,
    path_exists,
    read_table,
)

MONTH_COLUMN = "order_month"
NULL_MONTH_PARTITION = "sin_fecha"
_SALT_BUCKETS_PER_MONTH = 16


@dataclass(frozen=True)
class MonthlyFact:
    """The gold fact table at ``path``, partitioned by order month."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the initial build has completed."""
        return path_exists(self.spark, f"{self.path}/_built")

    def reset(self, purchases: DataFrame, details: DataFrame) -> None:
        """Rebuild and overwrite the entire fact table."""
        overwrite_table(
            _build_fact_by_month(purchases, details), self.path, [MONTH_COLUMN]
        )
        create_marker(self.spark, f"{self.path}/_built")

    def backfill(
        self,
        purchases: DataFrame,
        details: DataFrame,
        late_purchases: DataFrame,
        late_details: DataFrame,
    ) -> None:
        """Rebuild only the month partitions affected by late-arriving purchases or line items.

        Each partition is recomputed from the full ``purchases`` and ``details``, which must include
        the late rows, and then overwritten, so the backfill is idempotent.
        """
        affected_months = union_feeds(
            _get_fact_months(late_purchases, details),
            _get_fact_months(purchases, late_details),
        )
        # Safe to collect: there is at most one row per calendar month.
        months = sorted(
            row[MONTH_COLUMN] for row in affected_months.distinct().collect()
        )
        if months:
            affected_purchases = purchases.where(_order_month().isin(months))
            overwrite_partitions(
                _build_fact_by_month(affected_purchases, details),
                self.path,
                [MONTH_COLUMN],
            )

    def rows_by_month(self) -> DataFrame:
        """Return the row count of each month partition in a ``rows`` column."""
        fact = read_table(
            self.spark, self.path, f"{INVOICE} string, {MONTH_COLUMN} string"
        )
        return fact.groupBy(MONTH_COLUMN).agg(count("*").alias("rows"))


def backfill_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare monthly row counts before and after a backfill."""
    count_columns = ("rows_before", "rows_after")
    counts = union_feeds(
        before.toDF(MONTH_COLUMN, count_columns[0]),
        after.toDF(MONTH_COLUMN, count_columns[1]),
    )
    monthly_counts = counts.groupBy(MONTH_COLUMN).agg(
        *(sum_or_zero(col(name)).alias(name) for name in count_columns)
    )
    return monthly_counts.withColumn(
        "rewritten", col("rows_before") != col("rows_after")
    )


def _order_month() -> Column:
    return coalesce(format_month("fecha_orden"), lit(NULL_MONTH_PARTITION))


def _get_fact_months(purchases: DataFrame, details: DataFrame) -> DataFrame:
    """Return the order month of each purchase that has a line item in ``details``."""
    orders = purchases.select(INVOICE, _order_month().alias(MONTH_COLUMN))
    invoices = details.select(INVOICE).distinct()
    return join_lookup(orders, invoices, INVOICE, "left_semi").select(MONTH_COLUMN)


def _build_fact_by_month(purchases: DataFrame, details: DataFrame) -> DataFrame:
    """Build the fact table and rebalance it by order month and a salt.

    This keeps the file count per month low without sending a whole month to a single task.
    Adaptive query execution then coalesces small partitions and splits large ones.
    """
    salt = spark_partition_id() % _SALT_BUCKETS_PER_MONTH
    fact = gold_fact(purchases, details).withColumns(
        {MONTH_COLUMN: _order_month(), "_piece": salt}
    )
    return fact.hint("rebalance", MONTH_COLUMN, "_piece").drop("_piece")
