"""Erase customer PII (names and identity documents) from all three layers, keeping the sales.

The layers are partitioned by the month each purchase was received, and every row carries that
purchase's ``received_at`` and ``erased`` flag. Each table can therefore be processed independently,
without rejoining the line items, and only the affected months are rewritten.

The customers to erase are selected once, from silver, and persisted as an *erasure order* before
any table changes. An interrupted order is completed before any further load or erasure, so the
layers are eventually consistent. An order lists only customers with rows left to erase. On most
days that list is small enough to broadcast, so the fact table is rewritten without a shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, count_if, lit, when

from tillhouse.feeds import Feeds
from tillhouse.functions.dates import (
    timestamp_ntz_literal,
    format_month,
    require_naive_datetime,
)
from tillhouse.incremental.deliveries import DeliveryTracker
from tillhouse.operators.frames import stamp_load_time, union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.gold import fact_rows
from tillhouse.plans.silver import clean_purchases, purchase_conversions
from tillhouse.schema import FACT_COLUMNS, LOAD_TIME
from tillhouse.sources import storage
from tillhouse.sources.committed_table import CommitLog
from tillhouse.sources.monthly_table import (
    MAX_REWRITE_BATCH_ROWS,
    MONTH,
    MonthlyTable,
    batch_months,
)

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD = TABLES = ("bronze_purchases", "silver_purchases", "gold_fact")
ERASED = "erased"

_PASSTHROUGH_COLUMNS = ("received_at", ERASED)
_CUSTOMER = "_customer"
_BEFORE = "_before"
_DUE = "_due"
# Sentinel for purchases without a customer id. Real ids are 32-bit, so it cannot collide.
_ANONYMOUS_CUSTOMER_ID = 1 << 32
_ERASURE_REQUEST_SCHEMA = f"{_CUSTOMER} long, {_BEFORE} timestamp_ntz"
_ERASURE_LOG_SCHEMA = (
    "cutoff timestamp_ntz, rows_erased long, table_name string, rewrite int"
)


@dataclass(frozen=True)
class ErasableLayers:
    """The bronze, silver and gold ``TABLES`` under ``root``, and their erasure log."""

    spark: SparkSession
    root: str
    max_step_rows: int = MAX_REWRITE_BATCH_ROWS

    def table(self, name: str) -> MonthlyTable:
        """Return one of the ``TABLES`` by name."""
        return MonthlyTable(self.spark, f"{self.root}/{name}")

    def fact(self) -> DataFrame:
        """Read the fact table, including the ``erased`` flag of each row's purchase."""
        return self.table(GOLD).read().select(*FACT_COLUMNS, ERASED)

    def catch_up(self, feeds: Feeds) -> None:
        """Load new feed files exactly once. Subsequent calls must use the same ``as_of``."""
        storage.pin_settings(self.spark, self.root, as_of=feeds.as_of)
        feed_names = ("store_purchases", "online_purchases", "purchase_details")
        tracker = DeliveryTracker(feeds, feed_names, f"{self.root}/loaded_files")
        inputs = (
            tracker.new.raw_purchases,
            tracker.new.details,
            tracker.so_far("purchase_details").details,
        )
        tracker.load_once(
            partial(self.stage_load, tracker.run, *inputs, feeds.as_of),
            self.reveal_load,
        )

    def stage_load(
        self,
        load_id: int,
        raw_purchases: DataFrame,
        new_details: DataFrame,
        all_details: DataFrame,
        as_of: date | str,
    ) -> None:
        """Stage each table's new rows from new raw purchases and new cleaned line items.

        New line items are joined to earlier purchases as stored, so erased values are not restored.
        """
        self.finish()
        bronze, silver, gold = map(self.table, TABLES)
        raw = bronze.stage_load(raw_purchases.withColumn(ERASED, lit(False)), load_id)
        cleaned = stamp_load_time(
            clean_purchases(raw, as_of, _PASSTHROUGH_COLUMNS), LOAD_TIME
        )
        new_purchase_facts = fact_rows(
            silver.stage_load(cleaned, load_id), all_details, _PASSTHROUGH_COLUMNS
        )
        new_facts = union_feeds(
            new_purchase_facts,
            fact_rows(silver.read(), new_details, _PASSTHROUGH_COLUMNS),
        )
        gold.stage_load(stamp_load_time(new_facts, LOAD_TIME), load_id)

    def reveal_load(self, load_id: int) -> None:
        """Publish a staged load to all tables. Idempotent: a retry adds only what is missing."""
        for name in TABLES:
            self.table(name).reveal_load(load_id)

    def erase(self, cutoff: datetime | date | str) -> None:
        """Erase the PII of customers with no purchases received since ``cutoff``.

        Purchases without a customer id expire individually, based on their own ``received_at``.
        """
        cutoff = require_naive_datetime(cutoff)
        self.finish()
        pending = self._expired(cutoff).where(_DUE)
        self._order(
            pending.select(_CUSTOMER, timestamp_ntz_literal(cutoff).alias(_BEFORE)),
            cutoff,
        )

    def erase_on_request(self, requests: DataFrame) -> None:
        """For each ``cliente_id``, erase PII from purchases received before ``requested_at``.

        Later purchases are untouched until the customer makes a new request. Requests that lack
        either value, match no customer or are already fulfilled are skipped, so pass all requests
        on every call. This also covers older purchases that were loaded late.
        """
        self.finish()
        cutoffs = requests.select(
            col("cliente_id").try_cast("int").cast("long").alias(_CUSTOMER),
            col("requested_at").cast("timestamp_ntz").alias(_BEFORE),
        )
        cutoffs = cutoffs.dropna().groupBy(_CUSTOMER).agg(F.max(_BEFORE).alias(_BEFORE))
        unerased = self._rows(SILVER).where(~col(ERASED))
        earliest = unerased.groupBy(_CUSTOMER).agg(
            F.min("received_at").alias("received_at")
        )
        pending = cutoffs.join(earliest, _CUSTOMER).where(
            col("received_at") < col(_BEFORE)
        )
        self._order(pending.select(_CUSTOMER, _BEFORE), None)

    def finish(self) -> None:
        """Apply the latest erasure order if it has not completed yet."""
        order = self._orders.last()
        if order and not storage.path_exists(self.spark, self._done(order["number"])):
            customers = storage.read_table(
                self.spark, self._customers(order["number"]), _ERASURE_REQUEST_SCHEMA
            )
            cutoff = order["cutoff"] and require_naive_datetime(order["cutoff"])
            for name in TABLES:
                self._erase_from(name, customers, order["last_month"], cutoff)
            storage.create_marker(self.spark, self._done(order["number"]))

    def audit(self, cutoff: datetime | date | str) -> DataFrame:
        """Count the stored rows that should be erased as of ``cutoff``, without modifying data.

        Returns one row per ``table_name``, month and ``staged`` flag. ``row_count`` is the total,
        ``expired_rows`` counts rows that have expired or are flagged as erased, and
        ``exposed_rows`` counts the subset that still holds a name, document or note. Exposure is
        based on the stored values, not the flag. Before an erasure this serves as a dry run;
        afterwards ``exposed_rows`` must be zero.
        """
        cutoff = require_naive_datetime(cutoff)
        before_cutoff = (col("received_at") < timestamp_ntz_literal(cutoff)).alias(
            "old"
        )
        dfs = []
        for name in TABLES:
            table, erased_values = self.table(name), _erased_values(name)
            pii_checks = (
                ~col(c).eqNullSafe(value)
                for c, value in erased_values.items()
                if c != ERASED
            )
            has_pii = reduce(or_, pii_checks).alias("personal")
            for staged, df in (
                (False, table.placed_rows()),
                (True, table.staged_rows()),
            ):
                group_columns = (
                    lit(name).alias("table_name"),
                    MONTH,
                    lit(staged).alias("staged"),
                )
                df = _with_customer_id(df, name).select(
                    *group_columns, _CUSTOMER, ERASED, before_cutoff, has_pii
                )
                dfs.append(df)
        df = union_feeds(*dfs)
        # Pre-aggregate so that high-volume customers do not skew the join.
        df = df.groupBy(*df.columns).count()
        df = df.join(self._expired(cutoff), _CUSTOMER, "left")
        is_expired = col(ERASED) | (col("old") & col(_DUE).isNotNull())
        return df.groupBy("table_name", MONTH, "staged").agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_expired, col("count")).otherwise(0)).alias("expired_rows"),
            F.sum(when(is_expired & col("personal"), col("count")).otherwise(0)).alias(
                "exposed_rows"
            ),
        )

    def read_log(self) -> DataFrame:
        """Read the erasure log: ``rows_erased`` and ``cutoff`` per ``table_name`` and ``rewrite``.

        The cutoff is null for erasures requested by customers.
        """
        return storage.read_table(
            self.spark, f"{self.root}/erasure_log", _ERASURE_LOG_SCHEMA
        )

    def _rows(self, name: str) -> DataFrame:
        return _with_customer_id(self.table(name).read(), name)

    def _expired(self, cutoff: datetime) -> DataFrame:
        """Return customers whose pre-cutoff purchases expired, flagging those pending erasure."""
        before_cutoff = (col("received_at") < timestamp_ntz_literal(cutoff)).eqNullSafe(
            True
        )
        customers = self._rows(SILVER).groupBy(_CUSTOMER)
        customers = customers.agg(
            bool_and(before_cutoff).alias("all_old"),
            bool_or(before_cutoff & ~col(ERASED)).alias(_DUE),
        )
        return customers.where(
            col("all_old") | (col(_CUSTOMER) == _ANONYMOUS_CUSTOMER_ID)
        ).drop("all_old")

    def _order(self, pending: DataFrame, cutoff: datetime | None) -> None:
        """Persist and apply an erasure order for the pending customers, if there are any."""
        with storage.scratch_tables(self.spark) as store:
            pending = store(pending)
            if last_month := pending.agg(format_month(F.max(_BEFORE))).first()[0]:
                order_id = (self._orders.last() or {"number": -1})["number"] + 1
                storage.overwrite_table(pending, self._customers(order_id))
                metadata = {"number": order_id, "last_month": last_month}
                self._orders.add(
                    order_id, {**metadata, "cutoff": cutoff and cutoff.isoformat()}
                )
        self.finish()
        for name in TABLES:
            if not storage.path_exists(self.spark, self._log_of(name)):
                self._log(name, cutoff, 0)
        if orphan_paths := [
            path for name in TABLES for path in self.table(name).abandoned_writes()
        ]:
            raise OSError(
                f"the erasure is complete only once these have been removed: {orphan_paths}"
            )

    def _erase_from(
        self, name: str, customers: DataFrame, last_month: str, cutoff: datetime | None
    ) -> None:
        table = self.table(name)
        table.recover()
        df = self._rows(name).where(col(MONTH) <= last_month)
        flagged = _flag_pending_erasure(
            df.select(MONTH, _CUSTOMER, *_PASSTHROUGH_COLUMNS), customers
        )
        # Safe to collect: at most one row per month.
        counts = flagged.groupBy(MONTH).agg(F.count("*"), count_if(_DUE)).collect()
        pending_counts = {month: count for month, _, count in counts if count}
        row_counts = {
            month: row_count
            for month, row_count, _ in counts
            if month in pending_counts
        }
        updates = {
            column: when(col(_DUE), value).otherwise(col(column))
            for column, value in _erased_values(name).items()
        }
        for months in batch_months(row_counts, self.max_step_rows):
            self._log(name, cutoff, sum(pending_counts[month] for month in months))
            flagged = _flag_pending_erasure(
                df.where(col(MONTH).isin(months)), customers
            )
            erased = flagged.withColumns(updates).select(*df.drop(_CUSTOMER).columns)
            table.rewrite(months, erased, changing=list(updates))
        log.info(
            "erased %d rows of %s in %d months",
            sum(pending_counts.values()),
            name,
            len(pending_counts),
        )

    def _log(self, name: str, cutoff: datetime | None, count: int) -> None:
        """Log a rewrite before it runs, keyed by rewrite number so a retry overwrites the entry."""
        entry = self.spark.range(0, 1, 1, 1).select(
            timestamp_ntz_literal(cutoff), lit(count).cast("long")
        )
        path = f"{self._log_of(name)}/rewrite={self.table(name).rewrites()}"
        storage.overwrite_table(entry.toDF("cutoff", "rows_erased"), path)

    def _log_of(self, name: str) -> str:
        return f"{self.root}/erasure_log/table_name={name}"

    @property
    def _orders(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/orders")

    def _customers(self, order_id: int) -> str:
        return f"{self.root}/orders/customers/{order_id}"

    def _done(self, order_id: int) -> str:
        return f"{self.root}/orders/done/{order_id}"


def _with_customer_id(df: DataFrame, table_name: str) -> DataFrame:
    customer_id = (
        purchase_conversions()["cliente_code"]
        if table_name == BRONZE
        else col("cliente_id")
    )
    return df.withColumn(
        _CUSTOMER, coalesce(customer_id.cast("long"), lit(_ANONYMOUS_CUSTOMER_ID))
    )


def _flag_pending_erasure(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Flag rows that are covered by an erasure order and not yet erased."""
    joined = join_lookup(df, customers, _CUSTOMER, "left")
    return joined.withColumn(_DUE, (col("received_at") < col(_BEFORE)) & ~col(ERASED))


def _erased_values(table_name: str) -> Mapping[str, Column | str | bool | None]:
    """Return the replacement column values for an erased row.

    The silver and gold values match the result of cleaning an erased bronze row.
    """
    if table_name == BRONZE:
        nulls = dict.fromkeys(("nombres", "apellidos", "nota"))
        customer_code = when(
            col(_CUSTOMER) != _ANONYMOUS_CUSTOMER_ID, col(_CUSTOMER).cast("string")
        )
        return {"cliente_code": customer_code, **nulls, ERASED: True}
    return {
        "tipo_documento": None,
        "num_documento": None,
        "nombre_cliente": "",
        ERASED: True,
    }
