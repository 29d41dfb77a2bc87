"""NumPy helpers for ragged arrays: many short segments concatenated into one flat array.

`offsets` always holds the start index of each segment, followed by the end of the last one.
"""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal keys. `keys` must not be empty."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = offsets_from_lengths(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return concat_ranges(0, np.diff(offsets))


def group_by_position(element_positions: np.ndarray) -> list[np.ndarray]:
    """Group element indices by ascending position, to iterate over all segments in lockstep."""
    if not len(element_positions):
        return []
    order = np.argsort(
        element_positions.astype(np.min_scalar_type(element_positions.max())),
        kind="stable",
    )
    return np.split(order, run_offsets(element_positions[order])[1:-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Booleans are counted, and hashes wrap around on overflow."""
    totals = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking indices covered by any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def segment_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each segment of unsigned values."""
    terms = positions(offsets).view(np.uint64)
    terms += np.uint64(1)
    terms *= _HASH_INCREMENT
    terms += values
    return _mix_bits(segment_sums(_mix_bits(terms), offsets))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each range of non-zero bytes, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def read_chunks(chunk_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[chunk_starts] << (8 * np.maximum(8 - remaining, 0)).view(
            np.uint64
        )

    lengths = ends - starts
    hashes = _mix_bits(read_chunks(starts, lengths))
    long_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_idx] - 1) >> 3
    tail_starts = np.repeat(starts[long_idx], tail_counts) + 8 * concat_ranges(
        1, tail_counts
    )
    hashes[long_idx] += segment_hashes(
        read_chunks(tail_starts, np.repeat(ends[long_idx], tail_counts) - tail_starts),
        offsets_from_lengths(tail_counts),
    )
    return hashes


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the sliding window of `size` hashes starting at each index, truncated at the end."""
    result = np.zeros(len(hashes), np.uint64)
    for offset in range(min(size, len(hashes))):
        result *= _HASH_INCREMENT
        result[: len(hashes) - offset] += hashes[offset:]
    return _mix_bits(result)


def occurrences(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return, for each hash, the number of times it occurs within its group."""
    keys = hashes + _mix_bits(group_ids.astype(np.uint64))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def distinct_counts(hashes: np.ndarray, group_ids: np.ndarray, size: int) -> np.ndarray:
    """Count the distinct hashes in each of `size` groups."""
    counts = np.bincount(group_ids, 1 / occurrences(hashes, group_ids), size)
    return np.rint(counts).astype(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value, in place."""
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values
