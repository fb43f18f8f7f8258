"""Running totals and lag/lead over groups of any size.

A standard window sends a whole group to one task. Here rows are range-partitioned into evenly
sized chunks, the window runs within each chunk, and one carry row per boundary corrects the result.
Each step computes its carries eagerly, using only the groups that span chunks, so the final plan
scans and shuffles the rows once regardless of the number of steps.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.sources.storage import checkpoint

MEDIAN = Fraction(1, 2)

_CHUNK = "_chunk"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must have no ties."""

    chunked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    chunks: int
    # Rows of ``chunked`` whose group spans multiple chunks; None if there is only one chunk.
    crossing: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition ``df``, checkpointing so all readers see the same sampled boundaries."""
        partitioned = checkpoint(df.repartitionByRange(*keys, *order))
        chunked = partitioned.withColumn(_CHUNK, spark_partition_id())
        num_chunks = partitioned.rdd.getNumPartitions()
        crossing = _filter_cross_chunk_groups(chunked, keys) if num_chunks > 1 else None
        return cls(chunked, tuple(keys), tuple(order), num_chunks, crossing)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.chunked.drop(_CHUNK)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``; subsequent steps see only the matching rows."""
        return self._each(lambda df: df.where(condition))

    def running_total(
        self, value: Column, name: str, total_as: str | None = None
    ) -> OrderedGroups:
        """Add the cumulative sum of a non-null ``value``, and optionally the group total."""
        running_window = self._within_chunk().rowsBetween(Window.unboundedPreceding, 0)
        columns = {name: F.sum(value).over(running_window)}
        if total_as:
            columns[total_as] = F.sum(value).over(
                Window.partitionBy(_CHUNK, *self.keys)
            )
        local_totals = self._each(lambda df: df.withColumns(columns))
        if self.crossing is None:
            return local_totals

        cross_chunk_window = self._across_chunks()
        preceding_sum = F.sum("_sum").over(
            cross_chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        group_total = F.sum("_sum").over(Window.partitionBy(*self.keys))
        carries = (
            self.crossing.groupBy(_CHUNK, *self.keys)
            .agg(F.sum(value).alias("_sum"))
            .withColumns(
                {"_earlier": preceding_sum, "_elsewhere": group_total - col("_sum")}
            )
            .where(col("_earlier").isNotNull() | (col("_elsewhere") != 0))
            .drop("_sum")
        )
        updates = {name: col(name) + coalesce("_earlier", lit(0))}
        if total_as:
            updates[total_as] = col(total_as) + coalesce("_elsewhere", lit(0))
        return local_totals._with_carries(carries, updates, ["_earlier", "_elsewhere"])

    def numbered(self, name: str, size_as: str | None = None) -> OrderedGroups:
        """Add a 1-based row number within each group, and optionally the group size."""
        return self.running_total(lit(1), name, size_as)

    def previous(self, columns: Mapping[str, str]) -> OrderedGroups:
        """Add lag columns given as ``{new name: column}``; null for a group's first row."""
        return self._neighbour(columns, lag, max_by)

    def following(self, columns: Mapping[str, str]) -> OrderedGroups:
        """Add lead columns given as ``{new name: column}``; null for a group's last row."""
        return self._neighbour(columns, lead, min_by)

    def _neighbour(
        self, columns: Mapping[str, str], offset_fn, boundary_agg
    ) -> OrderedGroups:
        values = struct(*(col(source).alias(name) for name, source in columns.items()))
        adjacent_values = offset_fn(values).over(self._within_chunk())
        groups = self._each(lambda df: df.withColumn("_next_door", adjacent_values))
        if self.crossing is not None:
            carries = (
                self.crossing.groupBy(_CHUNK, *self.keys)
                .agg(boundary_agg(values, struct(*self.order)).alias("_edge"))
                .withColumn("_edge", offset_fn("_edge").over(self._across_chunks()))
                .where(col("_edge").isNotNull())
            )
            updates = {"_next_door": coalesce("_next_door", "_edge")}
            groups = groups._with_carries(carries, updates, ["_edge"])
        return groups._each(
            lambda df: df.select("*", "_next_door.*").drop("_next_door")
        )

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        crossing = None if self.crossing is None else transform(self.crossing)
        return replace(self, chunked=transform(self.chunked), crossing=crossing)

    def _within_chunk(self) -> WindowSpec:
        return Window.partitionBy(_CHUNK, *self.keys).orderBy(*self.order)

    def _across_chunks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_CHUNK)

    def _with_carries(
        self,
        carries: DataFrame,
        updates: Mapping[str, Column],
        temp_columns: Sequence[str],
    ) -> OrderedGroups:
        """Broadcast and apply the carries: at most two per chunk, for its first and last group."""
        aliases = {key: f"_carry_{key}" for key in (_CHUNK, *self.keys)}
        join_conditions = [
            col(key).eqNullSafe(col(name)) for key, name in aliases.items()
        ]
        broadcast_carries = broadcast(checkpoint(carries.withColumnsRenamed(aliases)))
        return self._each(
            lambda df: df.join(broadcast_carries, join_conditions, "left")
            .withColumns(dict(updates))
            .drop(*aliases.values(), *temp_columns)
        )


def _filter_cross_chunk_groups(chunked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of groups that span more than one chunk."""
    if not keys:
        return chunked
    group_key = struct(*keys)
    bounds = chunked.groupBy(_CHUNK).agg(
        array(F.min(group_key), F.max(group_key)).alias("_ends")
    )
    bounds = (
        bounds.select(explode(array_distinct("_ends")).alias("_end"))
        .groupBy("_end")
        .count()
    )
    cross_chunk_keys = checkpoint(bounds.where(col("count") > 1).select("_end"))
    return chunked.join(
        broadcast(cross_chunk_keys), group_key == col("_end"), "left_semi"
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's non-null count ``n`` and its ``ceil(fraction * n)``-th smallest values.

    Spark's ``percentile_disc`` holds a group's distinct values in one task's memory. Use this
    instead for columns with unbounded cardinality, such as prices.
    """
    histogram = df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    ranked = OrderedGroups.of(histogram, keys, [value_col]).running_total(
        col("count"), "_rank", "n"
    )

    def build_quantile_expr(fraction: Fraction) -> Column:
        reaches_rank = (
            col("_rank") * fraction.denominator >= col("n") * fraction.numerator
        )
        return F.min(when(reaches_rank, col(value_col)))

    return ranked.rows.groupBy(*keys).agg(
        F.max("n").alias("n"),
        *(
            build_quantile_expr(fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )
