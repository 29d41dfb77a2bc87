"""Token counting for byte-level BPE tokenizers, with caching to avoid re-encoding words."""

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from emberline.llm.arrays import segment_hashes, segment_sums
from emberline.llm.characters import ASCII_SPACE, CharacterBuffer
from emberline.llm.tasks import SelfContainedPickle, slices, with_computed_columns

_OTHER, _LETTER, _STOP, _SPACE, _UNUSUAL_SPACE = range(5)
_PUNCTUATION = ".,:;!?"

# Candidate entry for the broadcast table. Pieces over the length limit are only cached on workers.
_CANDIDATE_DTYPE = np.dtype(
    [("hash", np.uint64), ("votes", np.int64), ("length", np.int32)]
)
_MAX_CANDIDATE_LENGTH = 64


class TokenCountTable:
    """Fixed-size hash table mapping pre-token hashes to token counts, using 12 bytes per slot.

    The table is direct-mapped: each hash has one slot, and a collision evicts the existing entry.
    """

    def __init__(self, slots: int):
        self._hashes = np.zeros(slots, np.uint64)
        self._lengths = np.zeros(slots, np.int32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or 0 on a miss."""
        slots = hashes % len(self._hashes)
        return np.where(self._hashes[slots] == hashes, self._lengths[slots], 0)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        """Store token counts. If several input hashes map to the same slot, keep the first."""
        slots, first_idx = np.unique(hashes % len(self._hashes), return_index=True)
        self._hashes[slots], self._lengths[slots] = (
            hashes[first_idx],
            lengths[first_idx],
        )


class PreTokens:
    """A batch of texts, split into pieces only where the tokenizer's regex is guaranteed to split.

    Splits occur before whitespace that follows non-whitespace, and before punctuation that follows
    a letter. A piece may span several pre-tokens; the tokenizer splits it further when encoding.
    """

    def __init__(self, texts: pa.Array):
        characters = CharacterBuffer(texts)
        classes = characters.mapped(_character_class)
        left, right = classes[:-1], classes[1:]
        splits = np.zeros(len(classes) + 1, bool)
        splits[1:-1] = (left < _SPACE) & (right == _SPACE) | (left == _LETTER) & (
            right == _STOP
        )
        separators = characters.text_bounds[1:] - 1
        splits[characters.text_bounds] = splits[separators] = True
        self._joined = characters.joined
        self._bounds = np.flatnonzero(splits)
        self._separators = np.searchsorted(self._bounds, separators)
        self.hashes = segment_hashes(characters.codes, self._bounds)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self._bounds)

    def texts(self, indices: np.ndarray) -> list[str]:
        spans = zip(self._bounds[indices].tolist(), self._bounds[indices + 1].tolist())
        return [self._joined[start:end] for start, end in spans]

    def totals(self, lengths: np.ndarray) -> np.ndarray:
        """Sum the per-piece `lengths` for each text, excluding separators."""
        bounds = np.r_[0, self._separators + 1]
        return (
            segment_sums(lengths.astype(np.int64), bounds) - lengths[self._separators]
        )


def _character_class(character: str) -> int:
    if character in ASCII_SPACE:
        return _SPACE
    if character.isspace() or unicodedata.ucd_3_2_0.category(character) == "Zs":
        return _UNUSUAL_SPACE
    # A letter in both the oldest and newest Unicode tables is also a letter for the tokenizer.
    if character.isalpha() and unicodedata.ucd_3_2_0.category(character)[0] == "L":
        return _LETTER
    return _STOP if character in _PUNCTUATION else _OTHER


class TokenCounter:
    """Counts tokens per piece using the frequent-piece table, then a worker cache, then encoding.

    Spark keeps a broadcast object for the lifetime of a Python worker, so the cache persists too.
    """

    def __init__(
        self, definition: str, frequent_table: TokenCountTable, cache_slots: int
    ):
        self._definition = definition
        self._frequent = frequent_table
        self._cache_slots = cache_slots

    def lengths(self, pieces: PreTokens) -> np.ndarray:
        lengths = self._frequent.get(pieces.hashes)
        table_misses = np.flatnonzero(lengths == 0)
        lengths[table_misses] = self._cache.get(pieces.hashes[table_misses])
        cache_misses = table_misses[lengths[table_misses] == 0]
        new_hashes, first_idx, inverse = np.unique(
            pieces.hashes[cache_misses], return_index=True, return_inverse=True
        )
        counts = _encoded_lengths(
            self._tokenizer, pieces.texts(cache_misses[first_idx])
        )
        self._cache.put(new_hashes, counts)
        lengths[cache_misses] = counts[inverse]
        return lengths

    @cached_property
    def _cache(self) -> TokenCountTable:
        return TokenCountTable(self._cache_slots)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def _encoded_lengths(tokenizer: Tokenizer, pieces: list[str]) -> np.ndarray:
    encoding = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
    return np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(pieces))


def count_tokens(
    docs_df: DataFrame,
    tokenizer_file: str | os.PathLike,
    *,
    table_slots: int = 2**18,
    cache_slots: int = 2**22,
) -> DataFrame:
    """Add `n_tokens` and UTF-8 `n_bytes` for each full `text`, without shuffling text or words.

    Counts match the `tokenizers` library with no added special tokens, truncation or padding. A
    first pass over all documents builds the broadcast table (see `build_frequent_piece_table`).
    `table_slots` and `cache_slots` affect performance only, never the counts. Each row is counted
    independently, and null text is treated as empty.
    """
    definition = _read_tokenizer_definition(tokenizer_file)
    frequent_table = build_frequent_piece_table(docs_df, definition, table_slots)
    counter = docs_df.sparkSession.sparkContext.broadcast(
        SelfContainedPickle(TokenCounter(definition, frequent_table, cache_slots))
    )

    def count_batch(batch: pa.RecordBatch) -> dict:
        pieces = PreTokens(batch["text"])
        return {
            "n_bytes": pc.binary_length(batch["text"]).fill_null(0),
            "n_tokens": pieces.totals(counter.value.lengths(pieces)),
        }

    return with_computed_columns(
        docs_df, ["text"], count_batch, "n_bytes bigint, n_tokens bigint"
    )


def _read_tokenizer_definition(tokenizer_file: str | os.PathLike) -> str:
    definition = json.loads(Path(tokenizer_file).read_text("utf-8"))
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    added_pieces = PreTokens(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    if (
        definition.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        or np.any(added_pieces.totals(np.ones(len(added_pieces.hashes))) > 1)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    return json.dumps(definition | {"truncation": None, "padding": None})


def build_frequent_piece_table(
    docs_df: DataFrame, definition: str, slots: int
) -> TokenCountTable:
    """Build a token count lookup table for the most frequent pieces across all documents.

    Each task emits at most `slots` candidates, and a tree aggregation keeps the top `slots` by
    vote count. Only these bounded-size summaries leave a task.
    """
    select_fn = partial(_select_candidates, definition=definition, slots=slots)
    merge_fn = partial(_merge_top_candidates, limit=slots)
    summary_rdd = docs_df.select("text").mapInArrow(select_fn, "candidates binary").rdd
    candidate_rdd = summary_rdd.map(
        lambda row: np.frombuffer(row.candidates, _CANDIDATE_DTYPE)
    )
    top_k = candidate_rdd.treeAggregate(
        np.zeros(0, _CANDIDATE_DTYPE), merge_fn, merge_fn, depth=4
    )
    table = TokenCountTable(slots)
    table.put(top_k["hash"], top_k["length"])
    return table


def _select_candidates(
    batches: Iterator[pa.RecordBatch], definition: str, slots: int
) -> Iterator[pa.RecordBatch]:
    """Run a streaming majority vote per slot and yield pieces with a margin above 1 as one row."""
    candidates = np.zeros(slots, _CANDIDATE_DTYPE)
    texts = np.empty(slots, object)
    hashes = candidates["hash"]
    votes = candidates["votes"]
    for batch in slices(batches):
        pieces = PreTokens(batch["text"])
        eligible_idx = np.flatnonzero(pieces.sizes <= _MAX_CANDIDATE_LENGTH)
        slot_idx = pieces.hashes[eligible_idx] % slots
        is_match = hashes[slot_idx] == pieces.hashes[eligible_idx]
        np.add.at(votes, slot_idx, np.where(is_match, 1, -1))
        replacement_idx = np.flatnonzero(~is_match & (votes[slot_idx] < 0))
        evicted, first_idx = np.unique(slot_idx[replacement_idx], return_index=True)
        new_idx = eligible_idx[replacement_idx[first_idx]]
        hashes[evicted], texts[evicted] = pieces.hashes[new_idx], np.array(
            pieces.texts(new_idx), object
        )
        votes[evicted] = -votes[evicted]
    selected = candidates[votes > 1]
    if len(selected):
        tokenizer = Tokenizer.from_str(definition)
        selected["length"] = _encoded_lengths(tokenizer, texts[votes > 1].tolist())
        yield pa.record_batch({"candidates": [selected.tobytes()]})


def _merge_top_candidates(one: np.ndarray, other: np.ndarray, limit: int) -> np.ndarray:
    """Sum the votes of two candidate arrays by hash and return the top `limit`, highest first."""
    combined = np.concatenate([one, other])
    _, first_idx, inverse = np.unique(
        combined["hash"], return_index=True, return_inverse=True
    )
    merged = combined[first_idx]
    merged["votes"] = np.bincount(inverse, combined["votes"], len(merged))
    return merged[np.argsort(-merged["votes"], kind="stable")[:limit]]
