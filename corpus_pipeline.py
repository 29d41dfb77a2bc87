"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `labels`
and `benchmark` tables. Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import sentence_pieces
from emberline.llm.decontamination import drop_contaminated
from emberline.llm.line_dedup import remove_similar_lines
from emberline.llm.quality_classifier import score_quality
from emberline.llm.queries import (
    MIN_QUALITY_SCORE,
    documents,
    load_default_piece_model,
    train_quality_model,
)
from emberline.llm.simhash import drop_near_duplicates
from emberline.llm.steps import apply_preserving_columns
from emberline.queries.dataset import Dataset
from emberline.sources.scratch import materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null text is scored as empty."""
    model = train_quality_model(docs, sf_dir)
    meets_threshold = F.col("score") >= MIN_QUALITY_SCORE
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter(meets_threshold)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute `n_chars`. No rows are dropped."""
    deduplicated_df = apply_preserving_columns(docs, remove_similar_lines)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, Dataset(spark, sf_dir).table("benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and a `round_trip` decoding check. No rows are dropped."""
    return sentence_pieces.encode(docs, load_default_piece_model(), verify=True)


STAGES = [
    ("quality_classifier", classify_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on `documents`, materializing the output of each."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
