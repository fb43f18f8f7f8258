"""Change data capture (CDC) merges for the purchase and fact tables.

Purchases and line items are clustered by invoice, so a merge reads only the data that covers its
invoices. Order ages are computed on read rather than stored, so they match each run's ``as_of``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, when

from tillhouse.functions.labels import all_matching_labels, first_matching_label
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.skipping import build_key_filter
from tillhouse.plans.current import CHANGE_ORDER, get_latest_changes
from tillhouse.plans.silver import with_order_age
from tillhouse.schema import (
    AGE_COLUMNS,
    DEFAULT_AS_OF,
    FACT_COLUMNS,
    FACT_LINE_COLUMNS,
    FACT_PURCHASE_COLUMNS,
    INVOICE,
    SILVER_PURCHASE_COLUMNS,
)
from tillhouse.session import is_broadcastable
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.storage import Materializer, scratch_tables

_PURCHASE_COLUMNS = tuple(
    name for name in SILVER_PURCHASE_COLUMNS if name not in AGE_COLUMNS
)
_HEADER_COLUMNS = tuple(
    name for name in FACT_PURCHASE_COLUMNS if name not in AGE_COLUMNS
)
_STORED_COLUMNS = (*_PURCHASE_COLUMNS, "received_at", *CHANGE_ORDER, "deleted")

# Callback that receives the rows a merge is about to write.
Listener = Callable[[DataFrame, Materializer], None]


class PurchaseStore:
    """A purchase table with one row per invoice and the metadata of its last applied change.

    Deleted invoices are kept as tombstones, flagged ``deleted``, so a late-arriving older change
    cannot restore them. Batches can therefore be applied out of order or replayed.
    """

    def __init__(
        self, spark: SparkSession, path: str, as_of: date | str = DEFAULT_AS_OF
    ) -> None:
        self.table = KeyedTable(spark, path, INVOICE, in_key_order=True)
        self.as_of = as_of

    def exists(self) -> bool:
        """Return whether the purchase table has been initialized."""
        return self.table.exists()

    def reset(self, latest_purchases: DataFrame) -> None:
        """Overwrite the table with one purchase per invoice. Any change supersedes these rows."""
        self.table.replace(_with_default_change_metadata(latest_purchases))

    def read(self) -> DataFrame:
        """Read non-deleted purchases with their ``last_change_id``, which is null if unchanged."""
        active_purchases = with_order_age(
            self.table.read().where(~col("deleted")), self.as_of
        )
        return active_purchases.select(
            *SILVER_PURCHASE_COLUMNS, col("change_id").alias("last_change_id")
        )

    def merge(self, changes: DataFrame, before_write: Listener | None = None) -> None:
        """Atomically apply each invoice's latest cleaned change, if newer than the stored one."""
        version = struct(*CHANGE_ORDER)
        with scratch_tables(self.table.spark) as store:
            applied = self.table.read_near(changes, store).where(
                col("change_id").isNotNull()
            )
            applied = applied.select(INVOICE, version.alias("applied"))
            joined = get_latest_changes(changes).join(applied, INVOICE, "left")
            updates = joined.where(col("applied").isNull() | (version > col("applied")))
            updates = updates.withColumn("received_at", lit(None).cast("timestamp_ntz"))
            self._apply(updates, store, before_write)

    def merge_deliveries(
        self, latest_purchases: DataFrame, before_write: Listener | None = None
    ) -> None:
        """Atomically upsert delivered purchases, one per invoice. Applied changes take precedence."""
        precedence = struct("change_id", "received_at", *_PURCHASE_COLUMNS)
        with scratch_tables(self.table.spark) as store:
            incoming = store(_with_default_change_metadata(latest_purchases))
            existing = self.table.read_near(incoming, store).select(
                INVOICE, precedence.alias("stored")
            )
            joined = incoming.join(existing, INVOICE, "left")
            updates = joined.where(
                col("stored").isNull() | (precedence > col("stored"))
            )
            self._apply(updates, store, before_write)

    def _apply(
        self, updates: DataFrame, store: Materializer, before_write: Listener | None
    ) -> None:
        updates = store(updates.select(*_STORED_COLUMNS))
        if not updates.isEmpty():
            if before_write:
                before_write(updates, store)
            self.table.patch(updates)


def _with_default_change_metadata(purchases: DataFrame) -> DataFrame:
    defaults = {
        "changed_at": lit(None).cast("timestamp_ntz"),
        "change_id": lit(None).cast("long"),
        "deleted": lit(False),
    }
    return purchases.withColumns(defaults).select(*_STORED_COLUMNS)


class FactStore:
    """The fact table of current purchases, stored next to the purchase table it is built from."""

    def __init__(
        self, spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF
    ) -> None:
        self.purchases = PurchaseStore(spark, f"{root}/purchases", as_of)
        self.table = KeyedTable(spark, f"{root}/fact", INVOICE)

    def exists(self) -> bool:
        """Return whether the fact table has been initialized."""
        return self.table.exists()

    def reset(self, latest_purchases: DataFrame, details: DataFrame) -> None:
        """Rebuild both tables from one purchase per invoice and all line items."""
        self.purchases.reset(latest_purchases)
        self.table.replace(_build_fact_rows(self.purchases.table.read(), details))

    def read(self) -> DataFrame:
        """Read the fact table as of the last completed merge."""
        return with_order_age(self.table.read(), self.purchases.as_of).select(
            *FACT_COLUMNS
        )

    def merge(self, changes: DataFrame, details: DataFrame) -> None:
        """Replace the fact rows of the invoices updated by a batch of changes.

        The purchase table commits the batch last. If the merge fails before then, a retry finds
        the same updates and rewrites the same fact rows.
        """
        self.purchases.merge(changes, partial(self._rebuild, details))

    def merge_deliveries(self, latest_purchases: DataFrame, details: DataFrame) -> None:
        """Replace the fact rows of the invoices upserted from newly delivered purchases."""
        self.purchases.merge_deliveries(
            latest_purchases, partial(self._rebuild, details)
        )

    def merge_lines(self, new_lines: DataFrame, details: DataFrame) -> None:
        """Rebuild the fact rows of invoices with new line items, using all their ``details``."""
        with scratch_tables(self.table.spark) as store:
            invoices = store(new_lines.select(INVOICE).distinct())
            candidates = self.purchases.table.read_near(invoices, store)
            affected_purchases = store(candidates.join(invoices, INVOICE, "left_semi"))
            if not affected_purchases.isEmpty():
                self._rebuild(details, affected_purchases, store)

    def _rebuild(
        self, details: DataFrame, purchases: DataFrame, store: Materializer
    ) -> None:
        lines = (
            details
            if is_broadcastable(details)
            else build_key_filter(purchases, INVOICE, store)(details)
        )
        self.table.patch(_build_fact_rows(purchases, lines), removed_keys=purchases)


def _build_fact_rows(purchases: DataFrame, details: DataFrame) -> DataFrame:
    """Build fact rows. Purchases are unique per invoice, so only line items can have key skew."""
    lines = details.select(INVOICE, *FACT_LINE_COLUMNS)
    headers = purchases.where(~col("deleted")).select(*_HEADER_COLUMNS)
    return join_lookup(lines, headers, INVOICE).select(
        *_HEADER_COLUMNS, *FACT_LINE_COLUMNS
    )


def snapshot_diff(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the invoices added, removed or changed between snapshots with one row per invoice."""
    value_columns = sorted(name for name in SILVER_PURCHASE_COLUMNS if name != INVOICE)
    before, after = (
        df.select(INVOICE, struct(*value_columns).alias(side))
        for side, df in (("old", old_snapshot), ("new", new_snapshot))
    )
    change_type = first_matching_label(
        [
            ("added", col("old").isNull()),
            ("removed", col("new").isNull()),
            ("changed", col("old") != col("new")),
        ]
    )
    changed_columns = all_matching_labels(
        {
            name: ~col(f"old.{name}").eqNullSafe(col(f"new.{name}"))
            for name in value_columns
        }
    )
    is_changed = col("difference") == "changed"
    return (
        before.join(after, INVOICE, "full")
        .withColumn("difference", change_type)
        .dropna(subset=["difference"])
        .select(
            INVOICE,
            "difference",
            when(is_changed, changed_columns)
            .otherwise(array())
            .alias("changed_columns"),
            col("old.estado").alias("old_estado"),
            col("new.estado").alias("new_estado"),
        )
    )
