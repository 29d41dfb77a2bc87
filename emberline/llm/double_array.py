"""A double-array trie (Aoe, 1989) with vectorized lookup from many start offsets."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby

import numpy as np


class DoubleArrayTrie:
    """A mapping from byte strings to non-negative integers.

    Byte `b` transitions from node `n` to node `base[n] + b` if `check[base[n] + b] == n`.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        base, check, value = {}, {}, {}
        occupied, search_start = bytearray(b"\1"), 1
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            base[node] = _find_free_base(occupied, list(children), search_start)
            # Skip free slots more than one node's span (256) behind to keep the search short.
            search_start = max(search_start, base[node] - 256)
            for byte, child_keys in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                queue.append((child, depth + 1, child_keys))
        size = max(base.values(), default=0) + 256
        self.base = _to_dense_array(base, size, 0)
        self.check = _to_dense_array(check, size, -1)
        self.value = _to_dense_array(value, size, -1)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (start, end, value) arrays for keys that match at `starts` and end by `limits`."""
        results = [(starts[:0], starts[:0], self.value[:0])]
        nodes, depth = np.zeros(len(starts), np.int32), 0
        while len(starts):
            children = self.base[nodes] + data[starts + depth]
            is_valid = self.check[children] == nodes
            values = self.value[children]
            depth += 1
            matched = np.flatnonzero(is_valid & (values >= 0))
            results.append((starts[matched], starts[matched] + depth, values[matched]))
            active = np.flatnonzero(is_valid & (starts + depth < limits))
            starts = starts[active]
            limits = limits[active]
            nodes = children[active]
        return tuple(map(np.concatenate, zip(*results)))


def _find_free_base(occupied: bytearray, labels: list[int], search_start: int) -> int:
    """Return the smallest base >= `search_start` that maps all sorted `labels` to free slots."""
    slot = search_start + labels[0]
    while True:
        occupied.extend(bytes(max(0, slot + 1024 - len(occupied))))
        slot = occupied.index(0, slot)
        if not any(occupied[slot - labels[0] + label] for label in labels[1:]):
            return slot - labels[0]
        slot += 1


def _to_dense_array(
    values_by_index: dict[int, int], size: int, fill_value: int
) -> np.ndarray:
    array = np.full(size, fill_value, np.int32)
    array[list(values_by_index)] = list(values_by_index.values())
    return array
