"""Encode and decode text with a SentencePiece vocabulary using the unigram model (Kudo, 2018)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from emberline.llm.arrays import (
    offsets_from_lengths,
    interval_mask,
    group_by_position,
    segment_ids,
    positions,
    concat_ranges,
    segment_sums,
)
from emberline.llm.characters import to_python_strings
from emberline.llm.double_array import DoubleArrayTrie
from emberline.llm.tasks import (
    SelfContainedPickle,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    with_computed_columns,
)

SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ ".encode()

# Out-of-vocabulary characters score this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class PieceModel:
    """A unigram tokenizer whose size is independent of the corpus, suitable for broadcasting.

    `surfaces` holds the bytes for each token id, with space markers replaced by spaces. `scores`
    holds the log probabilities, with NaN for ids excluded from matching. `byte_ids` maps each of
    the 256 byte values to its fallback token id.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: Sequence[float],
        byte_ids: Sequence[int],
    ):
        self.scores = np.array(scores, np.float64)
        self.byte_ids = np.array(byte_ids, np.int32)
        pieces = {surfaces[id_]: id_ for id_ in np.flatnonzero(~np.isnan(self.scores))}
        self._trie = DoubleArrayTrie(pieces)
        self._unknown_score = np.nanmin(self.scores) - _UNKNOWN_PENALTY
        self._pieces_span_words = any(b" " in piece.lstrip(b" ") for piece in pieces)
        self._surfaces = pa.array([*surfaces, UNKNOWN_SURFACE], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        prefixed = pa.array(
            [text and " " + text for text in to_python_strings(texts)],
            pa.large_string(),
        )
        data, text_offsets = to_byte_buffer(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._pieces_span_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids_by_word = to_list_array(
            *self._segment(*to_byte_buffer(words.dictionary))
        ).take(words.indices)
        offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return to_list_array(ids_by_word.values, offsets, texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = len(self.scores)
        flat_ids = ids.flatten().cast(pa.int64()).fill_null(unknown_id).to_numpy()
        surfaces = self._surfaces.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        data, piece_offsets = to_byte_buffer(surfaces)
        joined = to_binary_array(
            data, piece_offsets[offsets_from_lengths(ids.value_lengths().fill_null(0))]
        )
        texts = [text.removeprefix(" ") for text in to_python_strings(joined)]
        return pa.array(texts, pa.string(), mask=np.array(ids.is_null()))

    def _segment(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment each UTF-8 sequence into its most likely pieces and return ids and offsets."""
        starts, ends, ids = self._lattice(data, offsets)
        scores = np.where(ids < 0, self._unknown_score, self.scores[ids])
        path = _viterbi_path(starts, ends, scores, len(data))
        id_at_byte = np.full(len(data), -1, np.int32)
        id_at_byte[starts[path]] = ids[path]
        unknown_edges = path[ids[path] < 0]
        fallback_positions = concat_ranges(
            starts[unknown_edges], ends[unknown_edges] - starts[unknown_edges]
        )
        id_at_byte[fallback_positions] = self.byte_ids[data[fallback_positions]]
        return id_at_byte[id_at_byte >= 0], offsets_from_lengths(
            segment_sums(id_at_byte >= 0, offsets)
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every matching piece, with -1 for unknown characters."""
        char_offsets = np.r_[np.flatnonzero(data & 0xC0 != 0x80), len(data)]
        limits = offsets[1:][segment_ids(offsets)[char_offsets[:-1]]]
        starts, ends, ids = self._trie.matches(data, char_offsets[:-1], limits)
        unknown_ends = np.zeros(len(data), np.int64)
        unknown_ends[char_offsets[:-1]] = char_offsets[1:]
        unknown_ends[starts[ends == unknown_ends[starts]]] = 0
        unknown_starts = np.flatnonzero(unknown_ends)
        unknown_ids = np.full(len(unknown_starts), -1, np.int32)
        return (
            np.r_[starts, unknown_starts],
            np.r_[ends, unknown_ends[unknown_starts]],
            np.r_[ids, unknown_ids],
        )


def _viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edges of the best-scoring path from 0 to `size`. Ties favour a longer last edge.

    Every path passes through the cut points (positions that no edge spans), so the segments between
    them are independent and can be processed in lockstep.
    """
    is_cut_point = ~interval_mask(starts + 1, ends, size + 1)
    cut_points = np.flatnonzero(is_cut_point)
    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for step, edges in enumerate(group_by_position(positions(cut_points)[starts])):
        targets = ends[edges]
        totals = scores[edges] + (best_scores[starts[edges]] if step else 0)
        improved = np.flatnonzero(totals > best_scores[targets])
        best_scores[targets[improved]], backpointers[targets[improved]] = (
            totals[improved],
            edges[improved],
        )
    path = [backpointers[:0]]
    frontier = cut_points[1:]
    while len(frontier):
        path.append(backpointers[frontier])
        frontier = starts[path[-1]]
        frontier = frontier[~is_cut_point[frontier]]
    return np.concatenate(path)


def load_piece_model(path: str) -> PieceModel:
    """Load the vocabulary from a SentencePiece model file, which must have byte fallback.

    BPE models store merge ranks instead of log probabilities. The ranks are converted to
    probabilities using Zipf's law, so decoding is unaffected but encoding can differ from BPE.
    """
    processor = SentencePieceProcessor(model_file=path)
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(processor.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte fallback")
    surfaces = []
    scores = np.full(len(processor), np.nan)
    for id_ in range(len(processor)):
        if processor.is_byte(id_):
            surfaces.append(bytes([byte_ids.index(id_)]))
        elif processor.is_control(id_):
            surfaces.append(b"")
        elif processor.is_unknown(id_):
            surfaces.append(UNKNOWN_SURFACE)
        else:
            surfaces.append(
                processor.id_to_piece(id_).replace(SPACE_MARKER, " ").encode()
            )
            scores[id_] = (
                np.nan if processor.is_unused(id_) else processor.get_score(id_)
            )
    scored_ids = np.flatnonzero(~np.isnan(scores))
    if np.all(scores[scored_ids] % 1 == 0):
        weights = 1 / np.arange(1, len(scored_ids) + 1)
        scores[scored_ids] = np.log(weights / weights.sum()).astype(np.float32)
    return PieceModel(surfaces, scores, byte_ids)


def encode(docs: DataFrame, model: PieceModel, *, verify: bool = False) -> DataFrame:
    """Tokenize each full `text` into its most likely pieces, adding `token_ids` and `n_tokens`.

    The only normalisation is one leading space marker. Out-of-vocabulary characters and literal
    marker characters use byte fallback, so encoding is lossless. With `verify`, the ids are decoded
    and a `round_trip` column records whether they match the input. Empty text yields no ids, and
    null text yields null ids and a token count of zero. Rows are encoded independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        SelfContainedPickle(model)
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = broadcast_model.value.encode(batch["text"])
        result = {"token_ids": ids, "n_tokens": ids.value_lengths().fill_null(0)}
        if verify:
            result["round_trip"] = pc.equal(
                broadcast_model.value.decode(ids), batch["text"]
            ).fill_null(True)
        return result

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return with_computed_columns(docs, ["text"], encode_batch, schema)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids` into a `text` column. A null array yields null text.

    The leading space marker is dropped and the others become spaces. Control ids are skipped,
    unknown and null ids decode to " ⁇ ", and invalid UTF-8 bytes decode to U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(SelfContainedPickle(model))

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {"text": broadcast_model.value.decode(batch["token_ids"])}

    return with_computed_columns(df, ["token_ids"], decode_batch, "text string")
