"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the columns of ``docs``. ``sf_dir`` contains the ``documents``,
``labels`` and ``benchmark`` tables.

Rows with null or empty text pass every stage and produce no token ids. Very long texts are checked
and encoded without truncation. Rows with a null id skip both dedup stages, but are still dropped if
toxic or contaminated. Identical rows are kept or dropped together, extra columns pass through to
the last stage, and empty input produces empty output. Unless the labels include both classes, no
document is classified as toxic.

Stage order matters: line dedup removes the lines a near-duplicate shares with its original, so the
remaining text may fall below the similarity threshold and survive near-duplicate removal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from tillhouse.functions.names import column_named
from tillhouse.llm.decontamination import find_benchmark_text
from tillhouse.llm.jobs import load
from tillhouse.llm.near_duplicates import group_near_duplicates
from tillhouse.llm.repeated_lines import remove_repeated_lines
from tillhouse.llm.sentence_pieces import encode_pieces
from tillhouse.llm.toxicity import train_toxicity_model, score_toxicity
from tillhouse.sources.storage import materialize, scratch_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels and drop the documents it classifies as toxic."""
    model = train_toxicity_model(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")
    )
    return _unpack_metadata(
        score_toxicity(_pack_metadata(docs), model).where("predicted = 0"), docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents this leaves blank."""
    deduped_df = remove_repeated_lines(_pack_metadata(docs))
    has_removed_lines = col("n_removed") > 0
    kept_text = col("kept_text")
    deduped_df = deduped_df.where(
        ~has_removed_lines | kept_text.rlike(r"[^\x20\x09-\x0D]")
    )
    return _unpack_metadata(deduped_df, docs, text=kept_text, n_chars=length(kept_text))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (80% similarity on five-word shingles)."""
    groups_df = group_near_duplicates(
        _pack_metadata(docs), shingle_words=5, threshold=0.8
    )
    return _unpack_metadata(groups_df.where("kept"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item."""
    overlap_df = find_benchmark_text(
        _pack_metadata(docs), load(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(overlap_df.where("NOT contaminated"), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode back to the original text."""
    encoded_df = encode_pieces(docs.select("doc_id", "text"), decode=True)
    round_trip = col("decoded") == coalesce("text", lit(""))
    return encoded_df.select(
        "doc_id", "n_tokens", "ids", round_trip.alias("round_trip")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each stage."""
    docs = load(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as write_scratch:
        for _, stage in cleaning_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except id and text into a struct so operators cannot overwrite them."""
    metadata_cols = [
        column_named(name) for name in docs.columns if name not in ("doc_id", "text")
    ]
    return docs.select("doc_id", "text", struct(*metadata_cols).alias("others"))


def _unpack_metadata(
    packed_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns and types of ``docs``, applying any column overrides."""
    exprs_by_name = {"doc_id": col("doc_id"), "text": col("text"), **overrides}
    columns = (
        exprs_by_name.get(field.name, col("others")[field.name])
        .cast(field.dataType)
        .alias(field.name)
        for field in docs.schema
    )
    return packed_df.select(*columns)
