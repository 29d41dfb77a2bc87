"""Corpus operators exposed as `(spark, data_dir)` queries over the full tables in a directory.

The directory contains `documents`, `labels`, `benchmark` and `conversations`. Vocabulary files are
read from the directory set in the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import sentence_pieces
from emberline.llm.chain_crf import ChainCrf
from emberline.llm.decontamination import flag_contaminated
from emberline.llm.line_dedup import remove_similar_lines
from emberline.llm.quality_classifier import score_quality, train_line_model
from emberline.llm.quality_rules import apply_quality_rules
from emberline.llm.quote_threads import format_conversations, link_replies
from emberline.llm.simhash import near_duplicate_groups
from emberline.llm.substring_dedup import remove_repeated_passages
from emberline.llm.token_counts import count_tokens
from emberline.operators.skew import spread
from emberline.queries.dataset import Dataset

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
MIN_QUALITY_SCORE = 0.3


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and report their positions."""
    deduplicated = remove_repeated_passages(documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "text", "n_removed_words", "removed", "short_repeats"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    benchmark = Dataset(spark, data_dir).table("benchmark")
    return flag_contaminated(documents(spark, data_dir), benchmark).select(
        "doc_id", "contaminated", "n_items", "item_id", "share", "n_changed_slots"
    )


def sentencepiece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that decoding round-trips."""
    encoded = sentence_pieces.encode(
        documents(spark, data_dir), load_default_piece_model(), verify=True
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return apply_quality_rules(documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rules"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    counts = count_tokens(
        documents(spark, data_dir), _tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE)
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines from each document and report their line numbers."""
    return remove_similar_lines(documents(spark, data_dir)).select(
        "doc_id",
        "text",
        F.size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether it was held out from training."""
    docs = documents(spark, data_dir)
    return score_quality(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def chat_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with the chat template, in reply order and with quotes removed."""
    return format_conversations(
        link_replies(Dataset(spark, data_dir).table("conversations"))
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(Dataset(spark, data_dir).table("documents"))


def train_quality_model(docs: DataFrame, data_dir: str) -> ChainCrf:
    """Train the line model on the labels in `data_dir`, excluding the 20% holdout set."""
    labels = Dataset(docs.sparkSession, data_dir).table("labels")
    return train_line_model(docs, labels.filter(~_is_held_out()))


def load_default_piece_model() -> sentence_pieces.PieceModel:
    return sentence_pieces.load_piece_model(_tokenizer_path(PIECE_MODEL_FILE))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
