"""A hierarchical index for Hamming search over codes in Gray order (Tang et al., EDBT 2015).

Codes that are adjacent in Gray order share many bits. Each tree node stores the bits common to
all codes in its subtree that no ancestor already stores, so a search compares each bit once
while descending and prunes a subtree as soon as the accumulated distance exceeds the radius.
"""

from typing import NamedTuple

import numpy as np

from emberline.llm.arrays import run_offsets, segment_ids, positions, concat_ranges

_FAN_OUT = 4


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _TreeLevel(NamedTuple):
    siblings: np.ndarray  # Offsets that group this level's nodes by parent.
    mask: np.ndarray
    pattern: np.ndarray
    first_code: np.ndarray


class GrayIndex:
    """An index with one tree per cell of codes. `order` maps index positions to input rows."""

    def __init__(self, codes: np.ndarray, cells: np.ndarray):
        self.order = np.lexsort((gray_rank(codes), cells))
        self._codes = pattern = codes[self.order]
        cell_offsets = run_offsets(cells[self.order])
        self._roots = segment_ids(cell_offsets)
        self._levels: list[_TreeLevel] = []
        mask = ~np.zeros_like(pattern)
        first_code = np.arange(len(pattern))
        while len(pattern) >= len(cell_offsets):
            first_child = np.flatnonzero(positions(cell_offsets) % _FAN_OUT == 0)
            siblings = np.r_[first_child, len(pattern)]
            parent = segment_ids(siblings)
            parent_mask = np.bitwise_and.reduceat(
                mask & ~(pattern ^ pattern[first_child][parent]), first_child
            )
            self._levels.append(
                _TreeLevel(siblings, mask & ~parent_mask[parent], pattern, first_code)
            )
            mask = parent_mask
            pattern = pattern[first_child]
            first_code = first_code[first_child]
            cell_offsets = np.searchsorted(first_child, cell_offsets)
        self._levels.append(_TreeLevel(cell_offsets, mask, pattern, first_code))

    def earlier_neighbours(
        self, queries: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each queried code with earlier codes in its cell within Hamming distance `radius`."""
        nodes = self._roots[queries]
        distance = np.zeros(len(queries), np.uint8)
        for level in reversed(self._levels):
            n_children = level.siblings[nodes + 1] - level.siblings[nodes]
            nodes = concat_ranges(level.siblings[nodes], n_children)
            queries = np.repeat(queries, n_children)
            distance = np.repeat(distance, n_children)
            diff_bits = (self._codes[queries] ^ level.pattern[nodes]) & level.mask[
                nodes
            ]
            distance += np.bitwise_count(diff_bits)
            is_candidate = (distance <= radius) & (level.first_code[nodes] < queries)
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
            distance = distance[is_candidate]
        return queries, nodes
