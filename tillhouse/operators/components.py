"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of the longest path, and no step collects a node's
neighbours in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.storage import materialize, scratch_tables


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Roots and isolated nodes are omitted from the result.
    """
    src, dst = edge_list.columns
    edges = edge_list.where(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    with scratch_tables(edge_list.sparkSession) as write_scratch:
        edges = write_scratch(edges.distinct())
        while not _is_star_forest(edges):
            edges = write_scratch(_small_star(write_scratch(_large_star(edges))))
        return materialize(edges)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = join_lookup(edges, _min_neighbours(edges), "node")
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return joined.select(
        relinked_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    degrees = (
        edges.unpivot([], ["node", "root"], "role", "id")
        .groupBy("id")
        .agg(count_if(col("role") == "node").alias("roots"), count("*").alias("edges"))
    )
    return degrees.where((col("roots") > 0) & (col("edges") > 1)).isEmpty()
