"""Near-duplicate document detection using SimHash (Charikar, 2002) and a Gray-order index."""

from functools import partial, reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.gray_index import GrayIndex
from emberline.llm.steps import (
    join_decisions,
    broadcast_if_fits,
    select_docs_with_id,
    stored_result,
)
from emberline.llm.tasks import map_cells
from emberline.operators.components import connected_components
from emberline.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SEARCH_BATCH_SIZE = 512


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return one row per `doc_id` with its 64-bit SimHash `fingerprint`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    the XXH64 hash of more than half of the shingles. Text shorter than `shingle_words` forms a
    single shingle, and text with no words has fingerprint zero.
    """
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    shingle = F.concat_ws(
        " ", *(F.get("words", F.col("at") + k) for k in range(shingle_words))
    )
    hashes = (
        select_docs_with_id(docs)
        .select("doc_id", words.alias("words"))
        .withColumn("at", F.explode(starts))
        .select(
            "doc_id",
            F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0).alias("h"),
        )
    )
    # Each sum packs the vote counts for two bit positions, one in each 32-bit half.
    packed_counts = [
        F.sum(F.shiftrightunsigned("h", bit).bitwiseAND(2**32 + 1)) for bit in range(32)
    ]
    votes = hashes.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.array(*packed_counts).alias("votes")
    )
    majority_bits_sql = """transform(votes, (pair, bit) -> shiftleft(
        bigint(2 * (pair & 4294967295) > n) | shiftleft(bigint(2 * (pair >> 32) > n), 32), bit))"""
    fingerprint = F.expr(
        f"aggregate({majority_bits_sql}, 0L, (bits, more) -> bits | more)"
    )
    return votes.select("doc_id", fingerprint.alias("fingerprint"))


@stored_result
def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 50_000,
) -> DataFrame:
    """Cluster near-duplicates, returning `fingerprint` and `component_id` for each `doc_id`.

    Fingerprints match if their Hamming distance is at most `max_distance`, and each connected
    component is labelled with its minimum `doc_id`. The search is exact. Fingerprints are
    deduplicated first, and `cell_rows` caps the number per index without affecting the result.

    Null and empty texts have fingerprint zero and are matched like any other. Rows that share a
    `doc_id` are fingerprinted as one document. Rows with a null `doc_id` are excluded.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    by_fingerprint = fingerprints.groupBy("fingerprint")
    nodes = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    edges = map_cells(
        _partition_into_cells(nodes.drop("copies"), max_distance, cell_rows),
        partial(_spanning_edges, max_distance=max_distance),
        "node bigint, other bigint",
    )
    components = materialize(connected_components(edges))
    labels = materialize(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    duplicate_labels = materialize(
        nodes.join(components.join(labels, "component"), "node", "left")
        .filter("copies > 1 OR least IS NOT NULL")
        .select("fingerprint", F.coalesce("least", "node").alias("least"))
    )
    return fingerprints.join(duplicate_labels, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep only the rows with the minimum `doc_id` in each of the `near_duplicate_groups`.

    Rows with a null `doc_id` are also kept.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, **options)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    joined, decision_col = join_decisions(docs, broadcast_if_fits(duplicate_ids))
    return joined.filter(F.col(decision_col).isNull()).drop(decision_col)


def _partition_into_cells(
    nodes: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Partition fingerprints into size-bounded cells so that every matching pair shares a cell.

    By the pigeonhole principle, matching fingerprints agree on at least one of `max_distance + 1`
    bit blocks, so cells are keyed by block and value. Oversized cells are split recursively on
    their remaining bits.
    """
    completed, masks = [], {0}
    pending = nodes.withColumn("mask", F.lit(0).cast("long"))
    while True:
        refined = {mask: _refine_mask(mask, max_distance + 1) for mask in masks}
        mask_lookup = F.map_from_arrays(
            _long_array_literal(refined),
            F.array(*map(_long_array_literal, refined.values())),
        )
        assigned = pending.withColumn(
            "mask", F.explode(mask_lookup[F.col("mask")])
        ).withColumn("cell", F.expr("xxhash64(mask, fingerprint & mask)"))
        oversized = materialize(
            assigned.filter(64 - F.bit_count("mask") > max_distance)
            .groupBy("cell")
            .count()
            .filter(F.col("count") > cell_rows)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, assigned).drop("mask")
        oversized = broadcast_if_fits(oversized)
        completed.append(assigned.join(oversized, "cell", "left_anti"))
        pending = materialize(
            assigned.join(oversized, "cell", "left_semi").drop("cell").distinct()
        )
        masks = {mask for child_masks in refined.values() for mask in child_masks}


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits evenly into `num_blocks` blocks and return `mask` extended by each."""
    unset_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [
        reduce(or_, unset_bits[block::num_blocks], mask) for block in range(num_blocks)
    ]


def _long_array_literal(masks) -> Column:
    return F.lit(np.array(list(masks), np.uint64).view(np.int64))


def _spanning_edges(batch: pa.RecordBatch, max_distance: int) -> dict:
    """Use union-find to emit at most one edge per row, preserving connectivity within each cell."""
    index = GrayIndex(
        batch["fingerprint"].to_numpy().view(np.uint64), batch["cell"].to_numpy()
    )
    row_ids = np.arange(len(batch))
    roots = row_ids.copy()
    for start in range(0, len(row_ids), _SEARCH_BATCH_SIZE):
        src, dst = index.earlier_neighbours(
            row_ids[start : start + _SEARCH_BATCH_SIZE], max_distance
        )
        while (is_unmerged := roots[src] != roots[dst]).any():
            src = roots[src[is_unmerged]]
            dst = roots[dst[is_unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    nodes = batch["node"].to_numpy()[index.order]
    is_child = roots != row_ids
    return {"node": nodes[is_child], "other": nodes[roots[is_child]]}
