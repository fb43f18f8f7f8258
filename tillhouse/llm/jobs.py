"""Jobs that run each operator on a full input table, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    substring_index,
    when,
)

from tillhouse.llm.clustering import cluster_vectors
from tillhouse.llm.decontamination import find_benchmark_text
from tillhouse.llm.exact_duplicates import mark_copies, collapse_whitespace
from tillhouse.llm.language import identify_language, learn_profiles
from tillhouse.llm.near_duplicates import group_near_duplicates
from tillhouse.llm.neighbours import build_index, find_neighbours
from tillhouse.llm.repeated_lines import remove_repeated_lines
from tillhouse.llm.repeated_passages import remove_repeats
from tillhouse.llm.sentence_pieces import encode_pieces
from tillhouse.llm.spellings import group_spellings, extract_words
from tillhouse.llm.token_counts import apply_edits, attach_edits, build_token_trees
from tillhouse.llm.toxicity import train_toxicity_model, score_toxicity
from tillhouse.llm.warc import (
    full_payload_bytes,
    extract_page_id,
    payload_digest,
    read_warc,
    write_warc,
)
from tillhouse.sources.storage import resolve_output_folder, read_table


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table such as ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return read_table(spark, f"{data_dir}/{table}.parquet")


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, by the CRC-32 of its id string. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.8."""
    groups = group_near_duplicates(load(spark, data_dir, "documents"), shingle_words=4)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document into SentencePiece ids and decode them again."""
    return encode_pieces(load(spark, data_dir, "documents"), decode=True).select(
        "doc_id",
        "n_tokens",
        _sha256(concat_ws(",", col("ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three quarters of the corpus."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", is_held_out(4, 2))
    profiles = learn_profiles(docs.where(~col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC, with revisit records for duplicate payloads, and read back metadata."""
    warc_dir = f"{resolve_output_folder(spark, output)}/warc"
    write_warc(load(spark, data_dir, "pages"), warc_dir, compress=True)
    declared_digest = substring_index("declared_digest", ":", -1)
    revisit_digest = when(col("record_type") == "revisit", declared_digest)
    return read_warc(spark, warc_dir).select(
        extract_page_id("record_id").alias("page_id"),
        full_payload_bytes().alias("payload_bytes"),
        revisit_digest.otherwise(payload_digest(col("payload"))).alias(
            "payload_digest"
        ),
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    docs = load(spark, data_dir, "documents")
    docs = docs.withColumn("text_sha256", _sha256(collapse_whitespace(col("text"))))
    return mark_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's lines that duplicate an earlier line with at most one word changed."""
    return remove_repeated_lines(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_removed",
        "removed_lines",
        _sha256("kept_text").alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in earlier documents and summarize the remaining text."""
    return remove_repeats(load(spark, data_dir, "documents"), window=13).select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping words and matched items."""
    docs, benchmark = (
        load(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_benchmark_text(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(concat_ws(",", "item_ids")).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a toxicity model trained on two thirds of the labelled documents."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", is_held_out(3, 1))
    model = train_toxicity_model(
        docs, load(spark, data_dir, "labels").where(~is_held_out(3, 1))
    )
    return score_toxicity(docs, model, threshold=0.7).select(
        "doc_id", "held_out", "score", "predicted", size("passages").alias("n_passages")
    )


def edited_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ``edits`` table to the documents and report how their token counts change."""
    docs, edits = (load(spark, data_dir, table) for table in ("documents", "edits"))
    return token_count_changes(attach_edits(docs, edits))


def token_count_changes(docs: DataFrame) -> DataFrame:
    """Return token counts before and after each document's ``edits``, and characters re-encoded."""
    trees = build_token_trees(docs).withColumn("n_tokens_before", col("n_tokens"))
    digest = _sha256("text").alias("edited_sha256")
    return apply_edits(trees).select(
        "doc_id", "n_tokens_before", "n_tokens", "reencoded_chars", digest
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = load(spark, data_dir, "embeddings")
    return find_neighbours(
        build_index(vectors), vectors.where("vec_id % 100 = 0"), k=10
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each repeated word of at least seven letters to its canonical spelling."""
    return group_spellings(
        extract_words(load(spark, data_dir, "documents"), 7), min_length=7
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 64-dimensional embedding to one of eight clusters, with distance and inertia."""
    clustering = cluster_vectors(
        load(spark, data_dir, "embeddings"), 64, k=8, rounds=10, seed=3
    )
    clusters = clustering.clusters.select(
        "cluster",
        col("inertia").try_cast("long").alias("cluster_inertia"),
        clustering.clusters.agg(F.sum("inertia").try_cast("long"))
        .scalar()
        .alias("inertia"),
        _sha256(concat_ws(",", col("centroid").cast("array<string>"))).alias(
            "centroid_sha256"
        ),
    )
    members = clustering.members.join(broadcast(clusters), "cluster")
    return members.select("vec_id", "cluster", "distance", *clusters.columns[1:])
