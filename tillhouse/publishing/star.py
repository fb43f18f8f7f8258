"""Star schema: a fact table and four dimensions whose surrogate keys are stable across loads.

A dimension has one member for each attribute combination that has ever appeared in the fact table.
String comparisons are exact and null-safe. A load only appends a partition of new members, with
keys above all existing ones, and does so before writing the fact table. The fact table therefore
never references a missing member, and retrying a failed load never gives a member a second key.

While the sources are append-only, a load joins just the affected invoices and appends the new fact
rows. If a previously loaded row has changed, it rebuilds the whole fact table. Both paths commit
atomically. Order ages would go stale if stored, so they are computed at read time.

Most reports filter by date range, so every fact file is sorted by order date.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    least,
    lit,
    month,
    quarter,
    struct,
    weekday,
    xxhash64,
    year,
)

from tillhouse.functions.dates import require_date
from tillhouse.functions.numbers import sum_money, sum_or_zero, to_money
from tillhouse.incremental.arrivals import Arrivals
from tillhouse.operators.frames import stack_columns, union_feeds
from tillhouse.operators.joins import join_header_lines, join_long_tailed, join_lookup
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.sieves import bloom_anti_join
from tillhouse.plans.gold import count_rows_per_invoice
from tillhouse.plans.silver import with_order_age
from tillhouse.schema import (
    AGE_COLUMNS,
    DEFAULT_AS_OF,
    FACT_COLUMNS,
    FACT_LINE_COLUMNS,
    FACT_PURCHASE_COLUMNS,
    INVOICE,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.committed_table import CommittedTable
from tillhouse.sources.storage import (
    Materializer,
    list_names,
    materialize,
    read_table,
    rename_file,
    scratch_tables,
)

log = logging.getLogger(__name__)

# Maps each dimension to its attribute columns, which its key replaces in the fact table.
DIMENSIONS = {
    "date": ("fecha_orden",),
    "customer": (
        "cliente_id",
        "tipo_documento",
        "num_documento",
        "nombre_cliente",
        "tipo_cliente",
    ),
    "product": ("categoria", "subcategoria", "producto"),
    "seller": ("vendedor", "departamento"),
}
DIMENSION_KEYS = tuple(f"{name}_key" for name in DIMENSIONS)
# Possible outcomes of a fact table load.
REPLACED = "replaced"
APPENDED = "appended"
UNCHANGED = "unchanged"

_HEADER_COLUMNS = tuple(
    name for name in FACT_PURCHASE_COLUMNS if name not in AGE_COLUMNS
)
_LINE_COLUMNS = (INVOICE, *FACT_LINE_COLUMNS)
_NEW_HEADER = "_new_header"
_NEW_LINE = "_new_line"
# Join key that packs a member's attributes into a struct, whose fields compare null-safely.
_MEMBER = "_member"
_MAX_REPORTED_VIOLATIONS = 5
_CALENDAR_COLUMNS = ("year", "quarter", "month", "weekday")


class ReferentialIntegrityError(RuntimeError):
    """A foreign key in the fact table does not match exactly one dimension row."""


@dataclass(frozen=True)
class Dimension:
    """A Parquet table at ``path`` with a surrogate ``key`` per combination of ``columns``."""

    spark: SparkSession
    path: str
    key: str
    columns: Sequence[str]

    def read(self) -> DataFrame:
        """Read all members, each with the number of the ``load`` that inserted it."""
        return read_table(self.spark, self.path)

    def extend(
        self,
        rows: DataFrame,
        store: Materializer,
        add_keys: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Insert the new members in ``rows``. If given, ``add_keys`` derives their keys."""
        members = rows.select(*self.columns).distinct()
        load_count = sum(
            name.startswith("load=") for name in list_names(self.spark, self.path)
        )
        if load_count:
            members = self._with_member(members).join(
                self._with_member(self.read()), _MEMBER, "left_anti"
            )
        members = store(members.select(*self.columns))
        if not load_count or not members.isEmpty():
            staging_path = f"{self.path}/_{uuid.uuid4().hex}"
            (
                add_keys(members) if add_keys else self._numbered(members, load_count)
            ).write.parquet(staging_path)
            rename_file(self.spark, staging_path, f"load={load_count}")

    def to_keys(
        self, rows: DataFrame, join: Callable[..., DataFrame] = join_lookup
    ) -> DataFrame:
        """Replace the attribute columns with the surrogate key, or null for unknown members."""
        key_lookup = self._with_member(self.read()).select(_MEMBER, self.key)
        rows = self._with_member(rows).drop(*self.columns)
        return join(rows, key_lookup, _MEMBER, "left").drop(_MEMBER)

    def _with_member(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_MEMBER, struct(*self.columns))

    def _numbered(self, new_members: DataFrame, load_count: int) -> DataFrame:
        """Assign sequential keys after the current maximum, in attribute order and in parallel."""
        max_key = self.read().agg(F.max(self.key)).first()[0] if load_count else None
        numbered = (
            OrderedGroups.of(new_members, [], self.columns).numbered(self.key).rows
        )
        return numbered.select(
            (col(self.key) + (max_key or 0)).alias(self.key), *self.columns
        )


@dataclass(frozen=True)
class StarSchema:
    """The ``fact`` and ``dim_<name>`` tables under ``root``. Supports one writer at a time."""

    spark: SparkSession
    root: str

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._fact.last_commit() is not None

    def dimension(self, name: str) -> Dimension:
        """Return the dimension called ``name``, which must be in ``DIMENSIONS``."""
        return Dimension(
            self.spark, f"{self.root}/dim_{name}", f"{name}_key", DIMENSIONS[name]
        )

    def fact(
        self, since: date | str | None = None, until: date | str | None = None
    ) -> DataFrame:
        """Read the fact table, with ``DIMENSION_KEYS`` instead of attributes and no age columns.

        ``since`` and ``until`` are inclusive bounds on the order date. They are pushed down to the
        scan, and setting either one excludes rows with a null date.
        """
        fact = self._fact.read()
        date_key = col("date_key")
        if since is not None:
            fact = fact.where(date_key >= _date_to_key(since))
        if until is not None:
            fact = fact.where(date_key.between(1, _date_to_key(until)))
        return fact

    def load(self, purchases: DataFrame, details: DataFrame) -> str:
        """Load the fact table from full silver snapshots, including previously loaded rows.

        Returns ``REPLACED``, ``APPENDED`` or ``UNCHANGED``. New rows are detected by
        ``received_at``; without that column, any change triggers a full rebuild.
        """
        last_commit = self._fact.last_commit()
        previous_state = last_commit.note if last_commit else {}
        headers, lines = run_concurrently(
            self.spark,
            partial(
                Arrivals.of, purchases, _HEADER_COLUMNS, previous_state.get("purchases")
            ),
            partial(Arrivals.of, details, _LINE_COLUMNS, previous_state.get("details")),
        )
        current_state = {"purchases": headers.stock, "details": lines.stock}
        with scratch_tables(self.spark) as store:
            if not (headers.only_grew and lines.only_grew):
                outcome = REPLACED
                join_inputs = headers.all_as_new(_NEW_HEADER), lines.all_as_new(
                    _NEW_LINE
                )
                fact = self._new_pairs(*join_inputs, store)
                self.check_keys(fact)
                self._fact.replace(fact, current_state)
            elif current_state != previous_state:
                outcome = APPENDED
                join_inputs = run_concurrently(
                    self.spark,
                    partial(headers.to_meet, lines, INVOICE, _NEW_HEADER, store),
                    partial(lines.to_meet, headers, INVOICE, _NEW_LINE, store),
                )
                new_facts = self._new_pairs(*join_inputs, store)
                self.check_keys(union_feeds(self.fact(), new_facts))
                self._fact.append(new_facts, current_state)
            else:
                outcome = UNCHANGED
                self.check_keys(self.fact())
        log.info("the fact of %s: %s", self.root, outcome)
        return outcome

    def consolidate(self) -> None:
        """Compact all fact loads into one, range-partitioned by order date.

        This shuffles the fact table once and commits like a load. Keys and rows are unchanged, and
        later loads can still append. Skewed dates are split across partitions, even if all their
        rows belong to one invoice.
        """
        last_commit = self._fact.require_commit()
        fact = self._fact.read(last_commit)
        repartitioned = fact.repartitionByRange("date_key", xxhash64(*fact.columns))
        self._fact.replace(repartitioned, last_commit.note)

    def check_keys(self, fact: DataFrame) -> None:
        """Raise unless every foreign key in ``fact`` matches exactly one dimension row."""
        fact_keys = stack_columns(fact, DIMENSION_KEYS).withColumn("in_fact", lit(True))
        dimension_keys = (
            stack_columns(dimension.read(), [dimension.key]).withColumn(
                "in_fact", lit(False)
            )
            for dimension in map(self.dimension, DIMENSIONS)
        )
        keys = union_feeds(fact_keys, *dimension_keys).groupBy("column_name", "value")
        keys = keys.agg(
            F.max("in_fact").alias("used"), count_if(~col("in_fact")).alias("rows")
        )
        if violations := keys.where("used AND rows != 1").take(
            _MAX_REPORTED_VIOLATIONS
        ):
            messages = (
                f"{row.column_name} {row.value} has {row.rows} rows"
                for row in violations
            )
            raise ReferentialIntegrityError(
                f"in the star at {self.root}, {', '.join(messages)}"
            )

    def read(self, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
        """Return the denormalized fact table with its keys and order ages as of ``as_of``."""

        def read_dimension(name: str) -> DataFrame:
            return self.dimension(name).read().select(f"{name}_key", *DIMENSIONS[name])

        def join_dimension(name: str, rows: DataFrame) -> DataFrame:
            return join_lookup(rows, read_dimension(name), f"{name}_key")

        # Join the largest dimension first, while rows are narrow and hot keys can be sampled
        # from a scan.
        products = read_dimension("product")
        join_customers = partial(join_dimension, "customer")
        fact = self.fact()
        fact = join_long_tailed(
            fact, products, "product_key", "inner", materialize, join_customers
        )
        fact = join_dimension("date", join_dimension("seller", fact))
        return with_order_age(fact, as_of).select(*FACT_COLUMNS, *DIMENSION_KEYS)

    def totals(
        self,
        by: Sequence[str],
        since: date | str | None = None,
        until: date | str | None = None,
    ) -> DataFrame:
        """Aggregate ``lines``, ``units`` and ``amount`` for a period by fact or dimension columns.

        The fact table is pre-aggregated by key, which avoids skew in the dimension joins. Only
        dimensions with a column in ``by`` are read. Each line is converted to whole cents first.
        """
        fact = self.fact(since, until)
        available = {**DIMENSIONS, "date": (*DIMENSIONS["date"], *_CALENDAR_COLUMNS)}
        requested = {
            name: [c for c in columns if c in by] for name, columns in available.items()
        }
        joins = [
            (self.dimension(name), columns)
            for name, columns in requested.items()
            if columns
        ]
        fact_columns = [
            c for c in by if not any(c in columns for columns in requested.values())
        ]
        if unknown := [column for column in fact_columns if column not in fact.columns]:
            raise ValueError(f"the star at {self.root} has no columns {unknown}")
        group_keys = dict.fromkeys(
            [*fact_columns, *(dimension.key for dimension, _ in joins)]
        )
        totals = fact.groupBy(*group_keys).agg(
            count("*").alias("lines"),
            F.sum("unidades").alias("units"),
            sum_money(to_money(col("subtotal"))).alias("amount"),
        )
        for dimension, columns in joins:
            totals = totals.join(
                dimension.read().select(dimension.key, *columns), dimension.key
            )
        return totals.groupBy(*by).agg(
            *(sum_or_zero(col(name)).alias(name) for name in ("lines", "units")),
            sum_money(col("amount")).alias("amount"),
        )

    @property
    def _fact(self) -> CommittedTable:
        return CommittedTable(self.spark, f"{self.root}/fact", ["date_key"])

    def _new_pairs(
        self, headers: DataFrame, lines: DataFrame, store: Materializer
    ) -> DataFrame:
        """Build the fact rows with a new purchase or line, inserting any new dimension members.

        Surrogate keys are resolved on both sides first, keeping attributes out of the fact join.
        Only that join shuffles a line, unless its product is rare or its invoice has no purchase.
        """
        dim_date, dim_customer, dim_product, dim_seller = map(
            self.dimension, DIMENSIONS
        )
        headers, lines = (df.dropna(subset=[INVOICE]) for df in (headers, lines))
        is_orphan = least("purchase_rows", "line_rows") == 0
        orphan_keys = store(
            count_rows_per_invoice(headers, lines).where(is_orphan).select(INVOICE)
        )
        headers = store(bloom_anti_join(headers, orphan_keys, INVOICE))
        run_concurrently(
            self.spark,
            partial(dim_date.extend, headers, store, _build_date_dimension),
            partial(dim_customer.extend, headers, store),
            partial(dim_seller.extend, headers, store),
            partial(
                dim_product.extend, bloom_anti_join(lines, orphan_keys, INVOICE), store
            ),
        )
        headers = dim_customer.to_keys(dim_seller.to_keys(headers)).withColumn(
            dim_date.key, _date_key()
        )
        lines = dim_product.to_keys(lines, partial(join_long_tailed, store=store))
        joined = join_header_lines(
            store(headers.drop(*dim_date.columns)), store(lines), INVOICE
        )
        joined = joined.where(col(_NEW_HEADER) | col(_NEW_LINE))
        fact = store(joined.drop(_NEW_HEADER, _NEW_LINE))
        return fact.select(
            *(name for name in FACT_COLUMNS if name in fact.columns), *DIMENSION_KEYS
        )


def _date_key() -> Column:
    """Return the order date as a yyyyMMdd integer, or 0 if it is null."""
    day = col("fecha_orden")
    return coalesce(year(day) * 10_000 + month(day) * 100 + dayofmonth(day), lit(0))


def _date_to_key(day: date | str) -> int:
    return int(require_date(day).isoformat().replace("-", ""))


def _build_date_dimension(days: DataFrame) -> DataFrame:
    """Add the date key and calendar attributes to each order date. Monday is weekday 1."""
    day = col("fecha_orden")
    return days.select(
        _date_key().alias("date_key"),
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        (weekday(day) + 1).alias("weekday"),
    )
