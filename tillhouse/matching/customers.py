"""Match customer ids that probably belong to the same person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    when,
)

from tillhouse.functions.text import fold_text
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import evaluate_once, union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.near_match import find_pairs_one_edit_apart
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.storage import materialize

# Shorter names are too common to identify a customer.
MIN_NAME_LENGTH = 12
CUSTOMERS_PER_CHUNK = 32


def find_similar_names(purchases: DataFrame) -> DataFrame:
    """Return id pairs in the same department whose names are at most one edit apart.

    Each pair includes its minimum edit distance. Distinct names are matched before ids are joined
    back, so a name shared by many orders or ids is compared only once. The id pairs for such a
    name are distributed across many tasks.
    """
    raw_names = (
        purchases.select("departamento", "nombre_cliente", "cliente_id")
        .distinct()
        .dropna()
    )
    normalized = evaluate_once(raw_names, name=fold_text(col("nombre_cliente")))
    customer_names = materialize(
        normalized.where(length("name") >= MIN_NAME_LENGTH)
        .select("departamento", "name", "cliente_id")
        .distinct()
    )
    name_counts = customer_names.groupBy("departamento", "name").count()
    exact_matches = name_counts.where(col("count") > 1).select(
        "departamento", col("name").alias("text_a"), col("name").alias("text_b")
    )
    name_pairs = union_feeds(
        exact_matches,
        find_pairs_one_edit_apart(name_counts.drop("count"), "departamento", "name"),
    )
    return (
        _expand_to_customer_pairs(customer_names, name_counts, name_pairs)
        .where(col("id_a") != col("id_b"))
        .groupBy(
            least("id_a", "id_b").alias("cliente_id_a"),
            greatest("id_a", "id_b").alias("cliente_id_b"),
        )
        .agg(F.min((col("text_a") != col("text_b")).cast("int")).alias("distance"))
    )


def _expand_to_customer_pairs(
    customer_names: DataFrame, name_counts: DataFrame, name_pairs: DataFrame
) -> DataFrame:
    """For each name pair, match every customer named ``text_a`` with every one named ``text_b``.

    The cost scales with output pairs rather than input rows. To avoid skew, the join is salted by
    hashing the ``text_b`` customers into chunks of a fixed target size. An explicit repartition
    distributes the chunks across tasks even when the input is small in bytes.
    """
    name_b_keys = ["departamento", "text_b"]
    chunk_counts = ceil(col("count") / CUSTOMERS_PER_CHUNK).cast("int")
    chunk_counts = materialize(
        name_counts.select("departamento", "name", chunk_counts).toDF(
            *name_b_keys, "pieces"
        )
    )
    ids_b = join_lookup(
        customer_names.toDF(*name_b_keys, "id_b"), chunk_counts, name_b_keys
    )
    ids_b = ids_b.withColumn("piece", pmod(F.hash("id_b"), "pieces"))

    ids_a = customer_names.toDF("departamento", "text_a", "id_a")
    expanded_a = join_lookup(
        ids_a,
        materialize(name_pairs.join(chunk_counts, name_b_keys)),
        ["departamento", "text_a"],
    )
    expanded_a = expanded_a.withColumn(
        "piece", explode(sequence(lit(0), col("pieces") - 1))
    )
    join_keys = [*name_b_keys, "piece"]
    num_partitions = get_shuffle_partitions(customer_names.sparkSession)
    left, right = (
        df.drop("pieces").repartition(num_partitions, *join_keys)
        for df in (expanded_a, ids_b)
    )
    return left.join(right.hint("merge"), join_keys)


def build_identity_clusters(purchases: DataFrame) -> DataFrame:
    """Cluster customer ids that share a document number, directly or transitively.

    Each id is linked only to its document's minimum id, so a document shared by n ids produces n
    edges rather than one per pair. Null and all-zero document numbers produce no edges.
    """
    document = when(col("num_documento").rlike("[^0]"), col("num_documento"))
    customer_documents = purchases.select(
        "cliente_id", document.alias("document")
    ).distinct()
    customer_documents = materialize(customer_documents.dropna(subset=["cliente_id"]))
    valid_documents = customer_documents.dropna(subset=["document"])
    owners = materialize(
        valid_documents.groupBy("document").agg(F.min("cliente_id").alias("owner"))
    )
    edges = join_lookup(valid_documents, owners, "document").select(
        "cliente_id", "owner"
    )
    roots = connected_components(edges).toDF("cliente_id", "root")

    document_ownership = union_feeds(
        customer_documents.select("cliente_id"),
        owners.select(col("owner").alias("cliente_id"), "document"),
    )
    members = materialize(
        document_ownership.groupBy("cliente_id")
        .agg(count("document").alias("documents"))
        .join(roots, "cliente_id", "left")
        .select(
            "cliente_id",
            coalesce("root", "cliente_id").alias("cluster_id"),
            "documents",
        )
    )
    cluster_stats = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), F.sum("documents").alias("cluster_documents")
    )
    return join_lookup(members.drop("documents"), cluster_stats, "cluster_id").select(
        "cliente_id", "cluster_id", "cluster_size", "cluster_documents"
    )
