"""Task-local candidate filters for an exact Jaccard similarity join.

Implements the prefix, length and positional filters of Xiao et al. (WWW 2008) and the bitmap filter
of Sandes et al. (2020). None of them can reject a pair that meets the threshold.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from emberline.llm.arrays import (
    offsets_from_lengths,
    run_offsets,
    segment_ids,
    positions,
    concat_ranges,
    segment_sums,
)
from emberline.llm.characters import CharacterBuffer, normalised
from emberline.llm.tasks import to_binary_array, to_byte_buffer

_TOKENS_PER_BITMAP_WORD = 64
_MOST_BITMAP_WORDS = 64
_PAIR_BATCH_SIZE = 2**18

# Hash collisions inflate token frequencies, which slows the join but never loses a match.
NUM_COUNTERS = 2**20


def counter(tokens: np.ndarray) -> np.ndarray:
    """Map each token hash to one of `NUM_COUNTERS` buckets."""
    return tokens.view(np.int64) & NUM_COUNTERS - 1


class LineTokenSets:
    """The distinct tokens of every line in a batch of texts.

    If `frequencies` is given (a level below 128 for each `counter` bucket), tokens are sorted by
    ascending frequency and then by hash, so the order is consistent across batches.
    """

    def __init__(self, texts: pa.Array, frequencies: np.ndarray | None = None):
        characters = CharacterBuffer(texts)
        words = characters.words(normalised)
        token_ids, vocabulary = pd.factorize(words.hashes)
        if frequencies is not None:
            levels = frequencies[counter(vocabulary)].astype(np.uint64)
            order = np.argsort(levels << 57 | vocabulary >> 7)
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            vocabulary = vocabulary[order]
            token_ids = rank[token_ids]
        packed_keys = np.sort(
            segment_ids(words.within(characters.line_bounds)) << 32 | token_ids
        )
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
        self.tokens = vocabulary[packed_keys & 2**32 - 1]
        self.bounds = np.searchsorted(
            packed_keys, np.arange(len(characters.line_bounds)) << 32
        )
        self.lines_of_texts = np.searchsorted(
            characters.line_bounds, characters.text_bounds
        )


def compute_signatures(
    batch: pa.RecordBatch,
    frequencies: np.ndarray,
    threshold: Fraction,
    max_rare_level: int,
) -> dict:
    """Compute the `size`, `digest`, `bitmap` and `prefix` of each line that has tokens.

    `prefix` holds the line's rarest tokens at four bytes each. The first `n_rare` of them have a
    frequency level of at most `max_rare_level`.
    """
    token_sets = LineTokenSets(batch["text"], frequencies)
    non_empty = np.flatnonzero(np.diff(token_sets.bounds))
    sizes = np.diff(token_sets.bounds)[non_empty]
    offsets = offsets_from_lengths(sizes)
    prefix_sizes = sizes - _scale_ceil(sizes, threshold) + 1
    prefixes = token_sets.tokens[concat_ranges(offsets[:-1], prefix_sizes)]
    prefix_offsets = offsets_from_lengths(prefix_sizes)
    return {
        "doc_id": batch["doc_id"].take(
            segment_ids(token_sets.lines_of_texts)[non_empty]
        ),
        "line": positions(token_sets.lines_of_texts)[non_empty],
        "size": sizes,
        "digest": segment_sums(token_sets.tokens, offsets).view(np.int64),
        "bitmap": _bitmaps(token_sets.tokens, sizes),
        "prefix": to_binary_array((prefixes >> 32).astype(np.uint32), prefix_offsets),
        "n_rare": segment_sums(
            frequencies[counter(prefixes)] <= max_rare_level, prefix_offsets
        ),
    }


def _bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an XOR bitmap for each token set.

    Each token flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    required_words = np.clip(sizes / _TOKENS_PER_BITMAP_WORD, 1, _MOST_BITMAP_WORDS)
    widths = 2 ** np.ceil(np.log2(required_words)).astype(np.int64)
    offsets = offsets_from_lengths(widths)
    local_bit = tokens.view(np.int64) & np.repeat(64 * widths - 1, sizes)
    global_bit = np.repeat(64 * offsets[:-1], sizes) + local_bit
    parity = np.bincount(global_bit, minlength=64 * offsets[-1]) & 1
    return to_binary_array(np.packbits(parity, bitorder="little"), 8 * offsets)


def propose(batch: pa.RecordBatch, threshold: Fraction, quota: int) -> dict:
    """Pair each probe posting with the earlier indexed lines in its cell that pass all filters.

    A probe stops at `quota` candidates and sets `cut_short` on its rows if there may be more. The
    scan starts at the preceding posting in (size, doc_id, line) order, so near duplicates match
    each other immediately.
    """
    postings = _Postings(batch, threshold)
    probes = np.flatnonzero(postings.probing)
    low, high = postings.fitting_sizes(probes)
    range_sizes, n_scanned = high - low, 0
    active = np.flatnonzero(range_sizes > 1)
    n_found = np.zeros(len(probes), np.int64)
    pairs = [(active[:0], active[:0])]
    has_more = range_sizes > 1
    while len(active):
        stride = max(1, min(_PAIR_BATCH_SIZE // len(active), 4 * n_scanned + 8))
        steps = np.minimum(range_sizes[active] - n_scanned, stride)
        probe_ids = np.repeat(active, steps)
        candidates = probes[probe_ids] - concat_ranges(n_scanned + 1, steps)
        candidates += np.where(candidates < low[probe_ids], range_sizes[probe_ids], 0)
        passed = postings.passing(probes[probe_ids], candidates)
        probe_ids = probe_ids[passed]
        candidates = candidates[passed]
        within_quota = (
            n_found[probe_ids]
            + np.arange(len(probe_ids))
            - np.searchsorted(probe_ids, probe_ids)
            < quota
        )
        pairs.append((probe_ids[within_quota], candidates[within_quota]))
        n_found += np.bincount(probe_ids, minlength=len(n_found))
        n_scanned += stride
        has_more[active] = range_sizes[active] > n_scanned
        active = active[has_more[active] & (n_found[active] < quota)]
    probe_ids, candidates = map(np.concatenate, zip(*pairs))
    probe_rows = probes[probe_ids]
    return {
        "doc_id": postings.doc_id[probe_rows],
        "line": postings.line[probe_rows],
        "match_doc_id": postings.doc_id[candidates],
        "match_line": postings.line[candidates],
        "token": postings.cell[probe_rows].astype(np.int32),
        "cut_short": (has_more | (n_found > quota))[probe_ids],
    }


class _Postings:
    """The postings of one or more complete cells, sorted by (cell, size, doc_id, line)."""

    def __init__(self, batch: pa.RecordBatch, threshold: Fraction):
        self._threshold = threshold
        batch = batch.sort_by(
            [(name, "ascending") for name in ("cell", "size", "doc_id", "line")]
        )
        self.cell, self.doc_id, self.line, self._size, position = (
            batch[name].to_numpy().astype(np.int64)
            for name in ("cell", "doc_id", "line", "size", "position")
        )
        self.probing, self._indexed = (
            (
                np.array(batch[name])
                if name in batch.schema.names
                else np.ones(len(batch), bool)
            )
            for name in ("probing", "indexed")
        )
        # Positional filter: if this is the first shared token, only tokens from this position on
        # can overlap, which puts an upper bound on the size of a matching set.
        self._largest = (
            _scale_floor(self._size - position, 1 + 1 / threshold) - self._size
        )
        data, offsets = to_byte_buffer(batch["bitmap"])
        self._bitmaps = data.view(np.uint64)
        self._bitmap_bounds = offsets // 8
        self._folded = np.bitwise_xor.reduceat(self._bitmaps, self._bitmap_bounds[:-1])

    def fitting_sizes(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's [low, high) range of postings within the length and positional bounds.

        The range is extended to include the row itself.
        """
        cell_keys = segment_ids(run_offsets(self.cell)) << 40
        sort_keys = cell_keys + self._size
        low = np.searchsorted(
            sort_keys, (cell_keys + _scale_ceil(self._size, self._threshold))[rows]
        )
        high = np.searchsorted(sort_keys, (cell_keys + self._largest)[rows], "right")
        return low, np.maximum(high, rows + 1)

    def passing(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the indices of pairs whose candidate is an earlier line and passes all filters."""
        max_diff_ratio = (1 - self._threshold) / (1 + self._threshold)
        max_distance = _scale_floor(
            self._size[rows] + self._size[candidates], max_diff_ratio
        )
        folded_distance = np.bitwise_count(
            self._folded[rows] ^ self._folded[candidates]
        )
        pairs = np.flatnonzero(folded_distance <= max_distance)
        left, right = rows[pairs], candidates[pairs]
        same_doc = self.doc_id[right] == self.doc_id[left]
        is_earlier = np.where(
            same_doc,
            self.line[right] < self.line[left],
            self.doc_id[right] < self.doc_id[left],
        )
        size_ok = (self._size[left] <= self._largest[right]) & (
            self._size[right] <= self._largest[left]
        )
        pairs = pairs[is_earlier & size_ok & self._indexed[right]]
        return pairs[
            self._differing_bits(rows[pairs], candidates[pairs]) <= max_distance[pairs]
        ]

    def _differing_bits(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return each pair's Hamming distance, XOR-folding the wider bitmap onto the narrower."""
        widths = np.diff(self._bitmap_bounds)
        min_widths = np.minimum(widths[rows], widths[candidates])
        offsets = offsets_from_lengths(min_widths)
        diff_bits = np.zeros(offsets[-1], np.uint64)
        for side in (rows, candidates):
            pair_ids = segment_ids(offsets_from_lengths(widths[side]))
            word_ids = concat_ranges(0, widths[side])
            words = self._bitmaps[self._bitmap_bounds[side][pair_ids] + word_ids]
            np.bitwise_xor.at(
                diff_bits, offsets[pair_ids] + word_ids % min_widths[pair_ids], words
            )
        return segment_sums(np.bitwise_count(diff_bits).astype(np.int64), offsets)


def _scale_floor(values: np.ndarray, factor: Fraction) -> np.ndarray:
    return values * factor.numerator // factor.denominator


def _scale_ceil(values: np.ndarray, factor: Fraction) -> np.ndarray:
    return -_scale_floor(-values, factor)
