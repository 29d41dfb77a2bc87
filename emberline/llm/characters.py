"""Vectorized line and word splitting over a batch of texts stored as one code point array."""

import unicodedata
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from emberline.llm.arrays import (
    offsets_from_lengths,
    run_offsets,
    byte_hashes,
    segment_hashes,
)

ASCII_SPACE = " \t\n\v\f\r"


def as_written(character: str) -> int:
    """Map a character for case-sensitive tokenization on ASCII whitespace, which maps to 0."""
    return 0 if character in ASCII_SPACE else ord(character) + 1


def normalised(character: str) -> int:
    """Map letters, marks and digits to their lowercase code point, and all other characters to 0."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in encoded]


class WordSpans(NamedTuple):
    """The start offset, end offset and 64-bit hash of each word in a batch."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def within(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert character offsets to word offsets."""
        return np.searchsorted(self.starts, char_offsets)


class CharacterBuffer:
    """Concatenated texts, each terminated by a newline so that no word or line spans two texts."""

    def __init__(self, texts: pa.Array):
        strings = to_python_strings(texts)
        self.joined = "\n".join([*strings, ""])
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32)
        self.text_bounds = offsets_from_lengths([len(text) + 1 for text in strings])
        self._alphabet = [
            *range(128),
            *np.unique(self.codes[self.codes > 127]).tolist(),
        ]

    @cached_property
    def line_bounds(self) -> np.ndarray:
        return np.r_[0, np.flatnonzero(self.codes == ord("\n")) + 1]

    def mapped(
        self, char_map: Callable[[str], int], dtype: type = np.uint8
    ) -> np.ndarray:
        """Apply `char_map` to every character, calling it once per distinct character."""
        return self._table(char_map).astype(dtype).take(self.codes)

    def words(self, char_map: Callable[[str], int]) -> WordSpans:
        """Tokenize into runs of characters that `char_map` maps to non-zero values."""
        table = self._table(char_map)
        byte_codes = np.minimum(table, 255).astype(np.uint8).take(self.codes)
        boundaries = np.flatnonzero(np.diff(byte_codes != 0, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        hashes = byte_hashes(byte_codes, starts, ends)
        # Codes wider than one byte were clamped to 255, so mix in their full values to avoid collisions.
        if len(wide_idx := np.flatnonzero(byte_codes == 255)):
            word_idx = np.searchsorted(starts, wide_idx, "right") - 1
            offsets = run_offsets(word_idx)
            hashes[word_idx[offsets[:-1]]] ^= segment_hashes(
                table[self.codes[wide_idx]], offsets
            )
        return WordSpans(starts, ends, hashes)

    def _table(self, char_map: Callable[[str], int]) -> np.ndarray:
        table = np.zeros(self._alphabet[-1] + 1, np.uint32)
        table[self._alphabet] = [char_map(chr(code)) for code in self._alphabet]
        return table
