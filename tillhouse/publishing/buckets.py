"""Publish the silver tables to the session catalog, co-bucketed by invoice.

Publishing shuffles each table once. Spark can then join and group them by invoice without a
shuffle. Each bucket is read by one task, so use about one bucket per gigabyte of lines. Rows with
a skewed or null invoice would overload their bucket, so they go to a separate skew partition that
is written by all tasks and joined using salting.

Publications alternate between two copies. The inactive copy is written under staging names while
readers use the active one. A commit then makes both new tables current, so an interrupted run
leaves the published data intact.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when

from tillhouse.operators.frames import union_feeds
from tillhouse.operators.frequent import frequent_values
from tillhouse.plans.gold import fact_rows
from tillhouse.schema import FACT_COLUMNS, INVOICE
from tillhouse.session import run_concurrently, get_shuffle_partitions
from tillhouse.sources.committed_table import CommitLog
from tillhouse.sources.storage import session_setting

BUCKETS = 32
# Boolean partition column that marks rows with a skewed or null invoice, the same in both tables.
SKEWED = "spread"
# An invoice is treated as skewed only if it exceeds this share of either table's rows.
SKEW_SHARE_THRESHOLD = 0.01

_MAX_SHARE_ERROR = 0.001
_JOIN_SIDES = ("purchases", "details")
# Catalog-managed partitions are resolved by table name at execution time, so a query built before
# a publication would read the new files using the old bucket layout.
_MANAGE_PARTITIONS_CONF = "spark.sql.hive.manageFilesourcePartitions"


@dataclass(frozen=True)
class BucketedSilver:
    """The catalog tables ``<prefix>_purchases`` and ``<prefix>_details``, stored under ``root``."""

    spark: SparkSession
    root: str
    prefix: str

    def publish(
        self, purchases: DataFrame, details: DataFrame, num_buckets: int = BUCKETS
    ) -> None:
        """Replace both tables. Readers see the previous version until both are complete."""
        if num_buckets < 1:
            raise ValueError(f"expected at least one bucket, got {num_buckets}")
        last_commit = self._log.last()
        version = last_commit["number"] + 1 if last_commit else 0
        layout = {
            "number": version,
            "publication": uuid.uuid4().hex,
            "buckets": num_buckets,
        }
        save = partial(self._save, layout, _find_skewed_invoices(purchases, details))
        schemas = run_concurrently(
            self.spark,
            partial(save, "purchases", purchases),
            partial(save, "details", details),
        )
        self._log.add(version, {**layout, "columns": dict(zip(_JOIN_SIDES, schemas))})
        self.attach()

    def attach(self) -> None:
        """Register both tables of the latest publication in the catalog. No data files change."""
        layout = self._published()
        for name in _JOIN_SIDES:
            self._forget(self._table(name))
            with session_setting(self.spark, _MANAGE_PARTITIONS_CONF, "false"):
                self.spark.sql(
                    f"CREATE TABLE IDENTIFIER(?) ({layout['columns'][name]}) USING parquet"
                    f" PARTITIONED BY ({SKEWED}) CLUSTERED BY ({INVOICE}) SORTED BY ({INVOICE})"
                    f" INTO {layout['buckets']} BUCKETS OPTIONS (path ?)"
                    " TBLPROPERTIES ('publication' = ?)",
                    [
                        self._table(name),
                        self._folder(layout, name),
                        layout["publication"],
                    ],
                )

    def check(self) -> int:
        """Return the bucket count, raising unless both tables point to the latest publication."""
        layout = self._published()
        if any(self._attached(name) != layout["publication"] for name in _JOIN_SIDES):
            raise RuntimeError(
                f"the {self.prefix} tables are out of date or do not belong together; attach them"
            )
        return layout["buckets"]

    def read(self, name: str, spread: bool) -> DataFrame:
        """Read ``purchases`` or ``details``: the skew partition if ``spread``, else the rest."""
        return self.spark.table(self._table(name)).where(col(SKEWED) == spread)

    def fact(self) -> DataFrame:
        """Return the gold fact rows. Only rows of skewed invoices are shuffled."""
        self.check()
        return union_feeds(self._fact(spread=False), self._fact(spread=True))

    def invoice_counts(self) -> DataFrame:
        """Return each invoice's ``bucket`` and its purchase, line and fact row counts.

        ``bucket`` is null for invoices in the skew partition. Null invoices form one group.
        """

        def count_rows(spread: bool) -> list[DataFrame]:
            tables = {
                "purchases": self.read("purchases", spread),
                "lines": self.read("details", spread),
                "fact_rows": self._fact(spread),
            }
            return [
                df.groupBy(INVOICE).count().toDF(INVOICE, name)
                for name, df in tables.items()
            ]

        cols = ["purchases", "lines", "fact_rows"]
        purchases, lines, fact = count_rows(spread=False)
        bucketed = purchases.join(fact.hint("merge"), INVOICE, "left").join(
            lines, INVOICE, "full"
        )
        bucketed = bucketed.withColumn(
            "bucket", pmod(F.hash(INVOICE), lit(self.check()))
        )
        skewed = (
            union_feeds(*count_rows(spread=True))
            .groupBy(INVOICE)
            .sum(*cols)
            .toDF(INVOICE, *cols)
        )
        return (
            union_feeds(bucketed, skewed)
            .fillna(0, cols)
            .select(INVOICE, "bucket", *cols)
        )

    def _fact(self, spread: bool) -> DataFrame:
        purchases = self.read("purchases", spread)
        details = self.read("details", spread)
        if spread:
            return fact_rows(purchases, details)
        return purchases.join(details.hint("merge"), INVOICE).select(*FACT_COLUMNS)

    def _save(
        self, layout: dict, skewed_invoices: list[str], name: str, df: DataFrame
    ) -> str:
        """Write one table of a publication and return its schema as DDL."""
        # Use a multiple of the bucket count so each task gets non-skewed rows of only one bucket.
        num_buckets = layout["buckets"]
        invoice = col(INVOICE)
        num_tasks = num_buckets * math.ceil(
            get_shuffle_partitions(self.spark) / num_buckets
        )
        salt = F.hash(spark_partition_id(), *df.columns).cast("string")
        df = df.withColumn(SKEWED, invoice.isNull() | invoice.isin(skewed_invoices))
        salted = df.withColumn("_route", when(col(SKEWED), salt).otherwise(invoice))
        writer = (
            salted.repartition(num_tasks, "_route")
            .drop("_route")
            .write.partitionBy(SKEWED)
        )
        writer = writer.bucketBy(num_buckets, INVOICE).sortBy(INVOICE)
        writer = writer.options(
            path=self._folder(layout, name), partitionOverwriteMode="static"
        )
        # Spark only supports bucketed writes to catalog tables.
        staging_table = f"{self._table(name)}_{layout['publication']}"
        try:
            writer.saveAsTable(staging_table, "parquet", "overwrite")
        finally:
            self._forget(staging_table)
        return df.schema.toNullable().toDDL()

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/{self.prefix}_commits")

    def _published(self) -> dict:
        if layout := self._log.last():
            return layout
        raise FileNotFoundError(
            f"the {self.prefix} tables have not been published in {self.root}"
        )

    def _attached(self, name: str) -> str | None:
        """Return the table's publication id in this session's catalog, if any."""
        if not self.spark.catalog.tableExists(self._table(name)):
            return None
        properties = self.spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(?)", [self._table(name)]
        )
        return dict(properties.collect()).get("publication")

    def _forget(self, table_name: str) -> None:
        """Drop an external table. Reject managed tables, as dropping them deletes their files."""
        if self.spark.catalog.tableExists(table_name):
            if self.spark.catalog.getTable(table_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"the name {table_name} is taken; choose another prefix"
                )
            self.spark.sql("DROP TABLE IDENTIFIER(?)", [table_name])

    def _table(self, name: str) -> str:
        return f"{self.prefix}_{name}"

    def _folder(self, layout: dict, name: str) -> str:
        return f"{self.root}/{self._table(name)}/copy-{layout['number'] % 2}"


def _find_skewed_invoices(*tables: DataFrame) -> list[str]:
    """Return the invoices that a frequency sketch guarantees exceed ``SKEW_SHARE_THRESHOLD``.

    Each table contributes fewer than 100 invoices.
    """
    min_share = SKEW_SHARE_THRESHOLD + 2 * _MAX_SHARE_ERROR
    heavy_hitters = (
        frequent_values(df, [INVOICE], min_share, _MAX_SHARE_ERROR) for df in tables
    )
    return sorted({row.value for row in union_feeds(*heavy_hitters).collect()})
