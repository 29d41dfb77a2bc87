"""Document quality scoring with a conditional random field that labels each line good or bad."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.arrays import (
    offsets_from_lengths,
    distinct_counts,
    occurrences,
    segment_ids,
    concat_ranges,
    segment_hashes,
    segment_sums,
)
from emberline.llm.chain_crf import ChainCrf, fit_chain_crf
from emberline.llm.characters import CharacterBuffer, as_written
from emberline.llm.quality_rules import SYMBOLS, repeated_words
from emberline.llm.tasks import to_list_array, with_computed_columns

_CHARACTER_CLASSES = (
    str.isalpha,
    str.isupper,
    str.isdigit,
    SYMBOLS.__contains__,
    "!?".__contains__,
    ".,".__contains__,
)
_SHORT_WORD, _LONG_WORD, _REPEAT_WINDOW = 3, 15, 3

# All lines of a document share one label, so chain documents to train on label transitions too.
_DOCUMENTS_PER_CHAIN = 2


class LineBatch:
    """Per-line features for a batch of texts. Every text has at least one line, possibly empty."""

    def __init__(self, texts: pa.Array):
        characters = CharacterBuffer(texts)
        self.lengths = np.diff(characters.line_bounds)
        self.bounds = np.searchsorted(characters.line_bounds, characters.text_bounds)
        base = self._own_features(characters)
        text_ids = segment_ids(self.bounds)
        line_ids = np.arange(len(base))
        prev_ids = np.maximum(line_ids - 1, self.bounds[:-1][text_ids])
        next_ids = np.minimum(line_ids + 1, self.bounds[1:][text_ids] - 1)
        inv_n_lines = 1 / np.diff(self.bounds)[text_ids]
        log_size = np.log(np.diff(characters.text_bounds))[text_ids]
        self.features = np.c_[
            base,
            base[prev_ids],
            base[next_ids],
            prev_ids == line_ids,
            next_ids == line_ids,
            inv_n_lines,
            log_size,
            log_size * inv_n_lines,
        ]

    def _own_features(self, characters: CharacterBuffer) -> np.ndarray:
        words = characters.words(as_written)
        line_offsets = words.within(characters.line_bounds)
        word_lengths = words.ends - words.starts
        is_repeated = repeated_words(
            words, words.within(characters.text_bounds), _REPEAT_WINDOW
        )
        inv_n_words = 1 / np.maximum(np.diff(line_offsets), 1)
        return np.column_stack(
            [
                np.log1p(np.diff(line_offsets)),
                np.log1p(segment_sums(word_lengths, line_offsets) * inv_n_words),
                segment_sums(word_lengths <= _SHORT_WORD, line_offsets) * inv_n_words,
                segment_sums(word_lengths >= _LONG_WORD, line_offsets) * inv_n_words,
                segment_sums(is_repeated, line_offsets) * inv_n_words,
                distinct_counts(
                    words.hashes, segment_ids(line_offsets), len(inv_n_words)
                )
                * inv_n_words,
                occurrences(
                    segment_hashes(words.hashes, line_offsets), segment_ids(self.bounds)
                )
                > 1,
                *(
                    segment_sums(
                        characters.mapped(predicate, bool), characters.line_bounds
                    )
                    / self.lengths
                    for predicate in _CHARACTER_CLASSES
                ),
            ]
        )


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_docs: int = 5000,
    max_lines: int = 50,
    penalty: float = 3.0,
) -> ChainCrf:
    """Train a line quality model from document `labels` (`doc_id`, and `quality` 0 or 1).

    Each line inherits its document's label. Features describe the line and its two neighbours, and
    are derived only from `text`. Training uses at most `max_docs` documents, sampled by a hash of
    their id, and the middle `max_lines` lines of each. Labels other than 0 and 1 are ignored. With
    no labelled documents, every score is 0.5.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id", "quality"]
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(sample_order).limit(max_docs)
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    extract_features = partial(_middle_line_features, max_lines=max_lines)
    table = (
        with_computed_columns(
            sample, ["text"], extract_features, "features array<float>, n_lines int"
        )
        .drop("text")
        .orderBy(sample_order)
        .limit(max_docs)
        .toArrow()
    )
    n_lines = table["n_lines"].to_numpy()
    n_features = LineBatch(pa.array([""])).features.shape[1]
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    chain_offsets = np.unique(
        np.r_[offsets_from_lengths(n_lines)[::_DOCUMENTS_PER_CHAIN], len(features)]
    )
    line_labels = np.repeat(table["quality"].to_numpy().astype(np.int64), n_lines)
    return fit_chain_crf(
        features.astype(np.float64), line_labels, chain_offsets, penalty
    )


def _middle_line_features(batch: pa.RecordBatch, max_lines: int) -> dict:
    lines = LineBatch(batch["text"])
    counts = np.minimum(np.diff(lines.bounds), max_lines)
    starts = (lines.bounds[:-1] + lines.bounds[1:] - counts) // 2
    features = lines.features[concat_ranges(starts, counts)].astype(np.float32)
    return {
        "features": to_list_array(
            features.ravel(), offsets_from_lengths(counts) * features.shape[1]
        ),
        "n_lines": counts,
    }


def score_quality(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Add `line_scores`, the probability that each line is good, and the document `score`.

    `score` is the mean of the line scores weighted by line length, including the line feed. A null
    or empty text is scored as one empty line. Each row is scored independently, using all its lines.
    """
    score_fn = partial(_score_batch, model=model)
    return with_computed_columns(
        docs, ["text"], score_fn, "score double, line_scores array<float>"
    )


def _score_batch(batch: pa.RecordBatch, model: ChainCrf) -> dict:
    lines = LineBatch(batch["text"])
    line_scores = model.marginals(lines.features, lines.bounds)
    score = segment_sums(line_scores * lines.lengths, lines.bounds) / segment_sums(
        lines.lengths, lines.bounds
    )
    return {
        "score": score.clip(0, 1),
        "line_scores": to_list_array(line_scores.astype(np.float32), lines.bounds),
    }
