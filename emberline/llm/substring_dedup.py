"""Deduplicate passages across a corpus by hashing its lines or paragraphs."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.arrays import (
    offsets_from_lengths,
    run_offsets,
    interval_mask,
    segment_ids,
    concat_ranges,
    segment_hashes,
    segment_sums,
    window_hashes,
)
from emberline.llm.characters import CharacterBuffer, WordSpans, normalised
from emberline.llm.steps import join_decisions, select_docs_with_id, stored_result
from emberline.llm.tasks import to_list_array, map_slices, with_computed_columns
from emberline.sources.scratch import materialize

# Number of word n-grams per window. The n-gram with the minimum hash is the window's seed.
_WINNOW_WINDOW = 11

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    rank: str | None = None,
    paragraphs: bool = False,
    min_words: int = 40,
    window_words: int | None = 40,
) -> DataFrame:
    """Keep the first occurrence of each unit of text and remove later duplicates.

    Units are lines, or blank-line-separated `paragraphs`, compared by a 64-bit digest of their
    words, ignoring case and punctuation. Occurrences are ordered by the `rank` column (nulls last),
    then `doc_id`, then offset. Adjacent duplicate units are merged into one span, which is removed
    if it has at least `min_words` words or covers the whole document. A common phrase within new
    text is therefore kept, while a fully duplicated text is removed regardless of length.

    Line matching misses passages embedded mid-line, so every sliding window of `window_words` words
    is also a unit. This detects the full extent of any duplicate of at least that length.

    Returns the documents with the deduplicated `text`, `n_removed_words`, the `removed` spans, and
    `short_repeats` (duplicate spans too short to remove). Spans are end-exclusive code point
    offsets into the original text. Rows with null text, no words or a null `doc_id` are unchanged.
    Rows that share a `doc_id` are treated as copies of one document and have the same spans
    removed.
    """
    joined, repeats_col = join_decisions(
        docs, _find_repeated_units(docs, rank, paragraphs, window_words)
    )
    return with_computed_columns(
        joined,
        ["text", F.col(repeats_col)["units"].alias("units")],
        partial(_remove_spans, min_words=min_words),
        f"text string, removed {_SPANS_TYPE}, n_removed_words bigint, short_repeats {_SPANS_TYPE}",
    ).drop(repeats_col)


@stored_result
def _find_repeated_units(
    docs: DataFrame, rank: str | None, paragraphs: bool, window_words: int | None
) -> DataFrame:
    """Return the word ranges in each document that duplicate an earlier unit."""
    rank_cols = (
        [F.struct(docs[rank].isNull().alias("last"), docs[rank].alias("value"))]
        if rank
        else []
    )
    texts = select_docs_with_id(docs, *(column.alias("rank") for column in rank_cols))
    passthrough_ddl = ", ".join(f"{name} {dtype}" for name, dtype in texts.dtypes[1:])
    schema = f"digest bigint, start int, end int, {passthrough_ddl}"
    # Hashing the texts twice is cheaper than materializing their units.
    units = map_slices(texts, partial(_hash_units, paragraphs=paragraphs), schema)
    if window_words:
        candidates = texts.join(_find_candidate_windows(texts, window_words), "doc_id")
        windows = map_slices(
            candidates.select(*texts.columns, "units"),
            partial(_hash_windows, size=window_words),
            schema,
        )
        units = units.union(windows)
    sort_key = F.struct(*["rank"] * len(rank_cols), "doc_id", "start")
    first_occurrences = materialize(
        units.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    # In periodic text, a window can overlap its own first occurrence, which must be kept intact.
    start_sql = (
        "IF(doc_id = first.doc_id, greatest(start, first.start + end - start), start)"
    )
    return _collect_ranges_by_document(
        units.join(first_occurrences, "digest")
        .filter("doc_id != first.doc_id OR start != first.start")
        .withColumn("start", F.expr(start_sql))
    )


@stored_result
def _find_candidate_windows(texts: DataFrame, size: int) -> DataFrame:
    """Return the word ranges in each document where a window with a duplicate seed may start.

    Identical windows have identical seeds, so no other window can have a duplicate. Adjacent
    windows usually share a seed, so shuffling seeds is much cheaper than shuffling windows.
    """
    seeds = map_slices(
        texts.select("text", "doc_id"),
        partial(_extract_seeds, size=size),
        "digest bigint, start int, end int, doc_id bigint",
    )
    duplicate_digests = materialize(
        seeds.groupBy("digest").count().filter("count > 1").drop("count")
    )
    return _collect_ranges_by_document(seeds.join(duplicate_digests, "digest"))


def _collect_ranges_by_document(units: DataFrame) -> DataFrame:
    """Collect each document's ranges into `units`, merging overlapping and adjacent ones."""
    grouped = units.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("units"),
        F.max("end").alias("reach"),
    )
    return with_computed_columns(
        grouped,
        ["units", "reach"],
        _merge_ranges,
        "units array<struct<start: int, end: int>>",
    ).drop("reach")


def _merge_ranges(batch: pa.RecordBatch) -> dict:
    # Pad each text by one position so that ranges from different texts are never merged.
    text_offsets = offsets_from_lengths(batch["reach"].to_numpy() + 1)
    starts, ends = map(np.sort, _placed(batch["units"], text_offsets))
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.r_[True, has_gap]]
    ends = ends[np.r_[has_gap, True]]
    return {"units": _to_span_lists(starts, ends, text_offsets)}


def _hash_units(batch: pa.RecordBatch, paragraphs: bool) -> dict:
    characters = CharacterBuffer(batch["text"])
    words = characters.words(normalised)
    text_offsets = words.within(characters.text_bounds)
    offsets = np.unique(words.within(_unit_offsets(characters, paragraphs)))
    return _build_digest_rows(
        batch,
        text_offsets,
        segment_hashes(words.hashes, offsets),
        offsets[:-1],
        offsets[1:],
    )


def _extract_seeds(batch: pa.RecordBatch, size: int) -> dict:
    """Return each seed with the range of start positions of the windows that contain it."""
    hashes, text_offsets = _word_hashes(batch)
    winnow_size = min(_WINNOW_WINDOW, (size + 1) // 2)
    digests = window_hashes(hashes, size - winnow_size + 1)
    seed_positions = _winnow(
        digests, _remaining_word_counts(text_offsets) >= size, winnow_size
    )
    starts = np.maximum(
        seed_positions - winnow_size + 1,
        text_offsets[segment_ids(text_offsets)[seed_positions]],
    )
    return _build_digest_rows(
        batch, text_offsets, digests[seed_positions], starts, seed_positions + 1
    )


def _hash_windows(batch: pa.RecordBatch, size: int) -> dict:
    """Hash every window that starts in one of its document's candidate ranges."""
    hashes, text_offsets = _word_hashes(batch)
    range_starts, range_ends = _placed(batch["units"], text_offsets)
    starts = concat_ranges(range_starts, range_ends - range_starts)
    starts = starts[_remaining_word_counts(text_offsets)[starts] >= size]
    digests = window_hashes(hashes, size)[starts]
    return _build_digest_rows(
        batch.drop_columns("units"), text_offsets, digests, starts, starts + size
    )


def _word_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    characters = CharacterBuffer(batch["text"])
    words = characters.words(normalised)
    return words.hashes, words.within(characters.text_bounds)


def _remaining_word_counts(text_offsets: np.ndarray) -> np.ndarray:
    return text_offsets[1:][segment_ids(text_offsets)] - np.arange(text_offsets[-1])


def _build_digest_rows(
    batch: pa.RecordBatch,
    text_offsets: np.ndarray,
    digests: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict:
    row_ids = segment_ids(text_offsets)[starts]
    return {name: batch[name].take(row_ids) for name in batch.schema.names[1:]} | {
        "digest": digests.view(np.int64),
        "start": starts - text_offsets[row_ids],
        "end": ends - text_offsets[row_ids],
    }


def _unit_offsets(characters: CharacterBuffer, paragraphs: bool) -> np.ndarray:
    line_offsets = characters.line_bounds
    if not paragraphs:
        return line_offsets
    is_blank = segment_sums(~characters.mapped(str.isspace, bool), line_offsets) == 0
    return np.r_[line_offsets[1:][is_blank], characters.text_bounds]


def _winnow(
    hashes: np.ndarray, is_window_start: np.ndarray, winnow_size: int
) -> np.ndarray:
    """Return the positions of the minimum hashes in each valid window of `winnow_size` hashes."""

    def shifted_views(values: np.ndarray, left_pad: int) -> list[np.ndarray]:
        padded = np.pad(values, (left_pad, winnow_size - left_pad))
        return [padded[shift : shift + len(values)] for shift in range(winnow_size)]

    window_mins = reduce(np.minimum, shifted_views(hashes, 0))
    window_mins[~is_window_start] = 0
    return np.flatnonzero(
        hashes == reduce(np.maximum, shifted_views(window_mins, winnow_size - 1))
    )


def _remove_spans(batch: pa.RecordBatch, min_words: int) -> dict:
    has_repeats = pc.and_(batch["units"].is_valid(), batch["text"].is_valid())
    characters = CharacterBuffer(pc.if_else(has_repeats, batch["text"], ""))
    words = characters.words(normalised)
    text_offsets = characters.text_bounds
    run_starts, run_ends, is_whole_text = _repeated_word_runs(
        batch["units"], words.within(text_offsets)
    )
    should_remove = is_whole_text | (run_ends - run_starts >= min_words)
    starts, ends = _to_character_spans(
        characters, words, run_starts[should_remove], run_ends[should_remove]
    )

    span_offsets = np.searchsorted(starts, text_offsets)
    kept_starts = np.sort(np.r_[text_offsets[:-1], ends])
    kept_ends = np.sort(np.r_[starts, text_offsets[1:] - 1])
    fragments = pa.array(
        [characters.joined[start:end] for start, end in zip(kept_starts, kept_ends)]
    )
    deduplicated = pc.binary_join(
        to_list_array(fragments, span_offsets + np.arange(len(span_offsets))), ""
    )
    return {
        "text": pc.if_else(has_repeats, deduplicated, batch["text"]),
        "removed": _to_span_lists(starts, ends, text_offsets),
        "n_removed_words": segment_sums(
            (run_ends - run_starts)[should_remove], span_offsets
        ),
        "short_repeats": _to_span_lists(
            *_to_character_spans(
                characters, words, run_starts[~should_remove], run_ends[~should_remove]
            ),
            text_offsets,
        ),
    }


def _to_span_lists(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    """Convert sorted batch-relative ranges into one list of text-relative spans per text."""
    span_offsets = np.searchsorted(starts, text_offsets)
    base_offsets = text_offsets[segment_ids(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return to_list_array(spans, span_offsets)


def _placed(units: pa.Array, text_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text ranges into batch-relative starts and ends, clipped to each text's end."""
    row_ids = pc.list_parent_indices(units).to_numpy()
    return tuple(
        np.minimum(
            text_offsets[row_ids] + endpoints.to_numpy(), text_offsets[row_ids + 1]
        )
        for endpoints in units.flatten().flatten()
    )


def _repeated_word_runs(
    units: pa.Array, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each duplicate word run's start, exclusive end, and whether it covers a whole text."""
    starts, ends = _placed(units, text_offsets)
    duplicate_row_ids = np.r_[
        np.where(
            interval_mask(starts, ends, text_offsets[-1]), segment_ids(text_offsets), -1
        ),
        -1,
    ]
    offsets = run_offsets(duplicate_row_ids)
    is_duplicate = duplicate_row_ids[offsets[:-1]] >= 0
    run_starts = offsets[:-1][is_duplicate]
    run_ends = offsets[1:][is_duplicate]
    return (
        run_starts,
        run_ends,
        run_ends - run_starts == np.diff(text_offsets)[duplicate_row_ids[run_starts]],
    )


def _to_character_spans(
    characters: CharacterBuffer,
    words: WordSpans,
    run_starts: np.ndarray,
    run_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word runs to character spans, extended to line boundaries if no word intervenes."""
    line_offsets = characters.line_bounds
    text_offsets = characters.text_bounds
    line_start = line_offsets[
        np.searchsorted(line_offsets, words.starts[run_starts], "right") - 1
    ]
    line_end = line_offsets[
        np.searchsorted(line_offsets, words.starts[run_ends - 1], "right")
    ]
    starts = np.where(
        words.within(line_start) == run_starts, line_start, words.starts[run_starts]
    )
    ends = np.minimum(line_end, np.r_[words.starts, line_offsets[-1]][run_ends])
    return starts, np.minimum(
        ends, text_offsets[np.searchsorted(text_offsets, starts, "right")] - 1
    )
