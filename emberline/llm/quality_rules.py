"""Quality rules with thresholds derived from the corpus for each language and source."""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.arrays import (
    interval_mask,
    distinct_counts,
    occurrences,
    segment_ids,
    segment_hashes,
    segment_sums,
    window_hashes,
)
from emberline.llm.characters import CharacterBuffer, WordSpans, as_written
from emberline.llm.steps import broadcast_if_fits
from emberline.llm.tasks import with_computed_columns
from emberline.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)

# Hard limits: shorter or more repetitive texts fail regardless of corpus statistics.
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30

# Adjacent sketch buckets differ by this factor, which bounds the relative quantile error at 0.5%.
_BUCKET_GROWTH_FACTOR = 1.01
_ZERO_BUCKET = -(2**20)


class QualityRule(NamedTuple):
    """A ratio of two counts, and whether low or high outliers fail a document.

    `least_spread` is a floor on the interquartile range, so that a group with nearly constant
    values does not reject every small deviation.
    """

    name: str
    count: str
    per: str
    least_spread: float
    low_fails: bool = False
    high_fails: bool = True

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.5, low_fails=True),
    QualityRule(
        "letters", "n_letters", "word_chars", 0.05, low_fails=True, high_fails=False
    ),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("capitals", "n_capitals", "word_chars", 0.05),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.08),
)


def apply_quality_rules(
    docs: DataFrame,
    *,
    by: Sequence[str] = ("lang", "source"),
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_group: int = 100,
) -> DataFrame:
    """Flag documents that are outliers within their group.

    A value fails a rule if it is more than `iqr_multiplier` interquartile ranges outside its
    group's quartiles. Unlike a fixed percentile cutoff, this rejects nothing from a clean group. A
    group with fewer than `min_group` documents falls back to the quartiles of its parent group,
    formed by dropping the last column of `by`: by default the language, then the whole corpus.

    Returns one row per input row with `doc_id`, the `by` columns, the `COUNT_COLUMNS`,
    `base_failed` (violates the hard length or repetition limit), `failed_rules` and `kept`. A null
    language or source forms its own group. A null text is treated as empty and therefore fails.
    """
    text_counts = materialize(
        add_text_counts(docs.select("doc_id", *by, "text")).drop("text")
    )
    sketches = materialize(build_rule_sketches(text_counts, by, rules))
    thresholds = materialize(
        _compute_thresholds(sketches, by, rules, iqr_multiplier, min_group)
    )
    row_bytes = F.octet_length(F.to_json("group")) + 64 * len(rules)

    def flag_violation(rule: QualityRule) -> Column:
        limits = F.col("limits")[rule.name]
        too_low = rule.value < limits["low"]
        too_high = rule.value > limits["high"]
        return F.when(
            (too_low & rule.low_fails) | (too_high & rule.high_fails), rule.name
        )

    is_repetitive = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (
        text_counts.join(
            broadcast_if_fits(thresholds, row_bytes),
            F.struct(*by) == F.col("group"),
            "left",
        )
        .select(
            "doc_id",
            *by,
            *COUNT_COLUMNS,
            ((F.col("n_words") < LEAST_WORDS) | is_repetitive).alias("base_failed"),
            F.array_compact(F.array(*map(flag_violation, rules))).alias("failed_rules"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def add_text_counts(docs: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`, computed over the full `text`. Words are split on ASCII whitespace.

    Only lines containing a word are counted, and `n_dup_lines` counts those that duplicate an
    earlier line. `n_repeat_words` counts words covered by an n-gram of `REPEAT_WINDOW` words that
    occurs more than once in the text.
    """
    return with_computed_columns(
        docs,
        ["text"],
        _count_batch,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )


def repeated_words(
    words: WordSpans, text_offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in their text."""
    text_ids = segment_ids(text_offsets)
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + ngram_size <= text_offsets[1:][text_ids]
    )
    starts = starts[
        occurrences(window_hashes(words.hashes, ngram_size)[starts], text_ids[starts])
        > 1
    ]
    return interval_mask(starts, starts + ngram_size, len(text_ids))


def _count_batch(batch: pa.RecordBatch) -> dict:
    characters = CharacterBuffer(batch["text"])
    words = characters.words(as_written)
    line_bounds = characters.line_bounds
    text_bounds = characters.text_bounds
    word_offsets = words.within(text_bounds)
    has_words = np.diff(words.within(line_bounds)) > 0
    line_text_ids = segment_ids(np.searchsorted(line_bounds, text_bounds))[has_words]
    line_hashes = segment_hashes(characters.codes, line_bounds)[has_words]
    n_lines = np.bincount(line_text_ids, minlength=len(batch))
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": segment_sums(words.ends - words.starts, word_offsets),
        "n_symbols": segment_sums(
            characters.mapped(SYMBOLS.__contains__, bool), text_bounds
        ),
        "n_dup_lines": n_lines
        - distinct_counts(line_hashes, line_text_ids, len(batch)),
        "n_repeat_words": segment_sums(
            repeated_words(words, word_offsets, REPEAT_WINDOW), word_offsets
        ),
        "n_lines": n_lines,
        "n_letters": segment_sums(characters.mapped(str.isalpha, bool), text_bounds),
        "n_capitals": segment_sums(characters.mapped(str.isupper, bool), text_bounds),
    }


def build_rule_sketches(
    text_counts: DataFrame, by: Sequence[str], rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per group and `rule`: the value count `n` per logarithmic `bucket`.

    This is DDSketch (Masson et al., VLDB 2019). Its size depends on the range of the values rather
    than their count, and the result is independent of row order and partitioning.
    """
    rule_values = (
        F.struct(F.lit(rule.name).alias("rule"), rule.value.alias("value"))
        for rule in rules
    )
    bucket = F.coalesce(
        F.ceil(F.log("value") / math.log(_BUCKET_GROWTH_FACTOR)), F.lit(_ZERO_BUCKET)
    )
    return (
        text_counts.select(*by, F.inline(F.array(*rule_values)))
        .filter("value IS NOT NULL")
        .groupBy(*by, "rule", bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Losslessly merge sketches from finer-grained groups or from several corpora."""
    return sketches.groupBy(*by, "rule", "bucket").agg(F.sum("n").alias("n"))


def estimate_quartiles(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the value count `n` and the `lower` and `upper` quartiles per group and `rule`."""
    sketch_window = Window.partitionBy(*by, "rule")
    cdf = F.sum("n").over(sketch_window.orderBy("bucket")) / F.sum("n").over(
        sketch_window
    )

    def quantile(probability: float) -> Column:
        bucket = F.min(F.when(F.col("reached") >= probability, F.col("bucket")))
        return (
            2
            * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), bucket)
            / (_BUCKET_GROWTH_FACTOR + 1)
        )

    return (
        merge_sketches(sketches, by)
        .withColumn("reached", cdf)
        .groupBy(*by, "rule")
        .agg(
            F.sum("n").alias("n"),
            quantile(0.25).alias("lower"),
            quantile(0.75).alias("upper"),
        )
    )


def _compute_thresholds(
    sketches: DataFrame,
    by: Sequence[str],
    rules: Sequence[QualityRule],
    iqr_multiplier: float,
    min_group: int,
) -> DataFrame:
    """Return a map from rule name to `low` and `high` thresholds for each `group`."""

    def join_level_quartiles(groups: DataFrame, depth: int) -> DataFrame:
        join_key = F.struct(*by[:depth], "rule")
        level_quartiles = (
            estimate_quartiles(sketches, by[:depth])
            .filter(F.col("n") >= (min_group if depth else 0))
            .select(
                join_key.alias("key"),
                F.struct("lower", "upper").alias(f"level_{depth}"),
            )
        )
        return groups.join(level_quartiles, join_key == F.col("key"), "left").drop(
            "key"
        )

    depths = range(len(by), -1, -1)
    quartiles = F.coalesce(*(f"level_{depth}" for depth in depths))
    min_iqr_by_rule = F.create_map(
        *(F.lit(item) for rule in rules for item in (rule.name, rule.least_spread))
    )
    margin = iqr_multiplier * F.greatest(
        quartiles["upper"] - quartiles["lower"], min_iqr_by_rule[F.col("rule")]
    )
    limits = F.struct(
        (quartiles["lower"] - margin).alias("low"),
        (quartiles["upper"] + margin).alias("high"),
    )
    return (
        reduce(join_level_quartiles, depths, sketches.select(*by, "rule").distinct())
        .groupBy(F.struct(*by).alias("group"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rule", limits))).alias("limits")
        )
    )
