"""Near-duplicate line removal using an exact set-similarity join."""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.arrays import distinct_counts, segment_ids
from emberline.llm.characters import CharacterBuffer, normalised
from emberline.llm.prefix_filter import (
    NUM_COUNTERS,
    LineTokenSets,
    counter,
    propose,
    compute_signatures,
)
from emberline.llm.steps import (
    join_decisions,
    broadcast_if_fits,
    select_docs_with_id,
    stored_result,
)
from emberline.llm.tasks import map_cells, map_slices, slices, with_computed_columns
from emberline.sources.scratch import materialize

PLACE = ["doc_id", "line"]
MATCH = ["match_doc_id", "match_line"]
SAME_SET = ["digest", "bitmap"]

_LEVELS_PER_DOUBLING = 3

# Maximum candidates per posting in the first pass, and the multiplier for each later pass.
_FIRST_QUOTA, _QUOTA_GROWTH = 2, 256


def remove_similar_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove the near-duplicate lines found by `similar_lines` from each document.

    Adds `removed_lines`, their zero-based line numbers in the original text. A text becomes empty
    if all its lines are removed, and a null text stays null. Rows that share a `doc_id` are treated
    as copies of one document and have the same lines removed.
    """
    line_numbers = F.sort_array(F.collect_list("line")).alias("lines")
    removals = materialize(
        similar_lines(docs, **options).groupBy("doc_id").agg(line_numbers)
    )
    joined, removal_col = join_decisions(
        docs, broadcast_if_fits(removals, 16 + 4 * F.size("lines"))
    )
    removed_lines = F.col(removal_col)["lines"]

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    # Wrap in a one-element array so the text is split once rather than once per retained line.
    deduplicated_text = F.transform(F.array(F.split("text", "\n")), rebuild_text)[0]
    is_unchanged = removed_lines.isNull() | F.col("text").isNull()
    output_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(deduplicated_text),
        "removed_lines": F.coalesce(removed_lines, F.array()),
    }
    return joined.withColumns(output_columns).drop(removal_col)


@stored_result
def similar_lines(
    docs: DataFrame, *, threshold: float = 0.8, block_rows: int = 4000
) -> DataFrame:
    """Find lines whose token Jaccard similarity to an earlier line is at least `threshold`.

    Tokens are case-insensitive runs of letters and digits. Lines are ordered by `doc_id`, then line
    number, and the earlier line may itself be a duplicate. The join is exact: lines are joined on
    their rarest tokens, pruned by length, positional and bitmap filters, and verified on their full
    token sets. The search for a line stops at its first verified match, so the cost of a cluster of
    near duplicates is linear in its size. A token with more than `block_rows` lines is split across
    tasks.

    Returns one row per matched line: `doc_id`, `line` (zero-based), the `match_doc_id` and
    `match_line` of one earlier line, and their `similarity`. Lines without tokens, null texts and
    rows with a null `doc_id` never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = select_docs_with_id(docs)
    frequencies = docs.sparkSession.sparkContext.broadcast(_token_frequencies(texts))
    max_rare_level = int(_LEVELS_PER_DOUBLING * math.log2(block_rows))
    lines = materialize(
        map_slices(
            texts,
            lambda batch: compute_signatures(
                batch, frequencies.value, exact_threshold, max_rare_level
            ),
            "doc_id bigint, line int, size int, digest bigint, bitmap binary, "
            "prefix binary, n_rare int",
        )
    )
    token_sets = materialize(_distinct_token_sets(lines))
    frequent_postings = _build_postings(token_sets, "n_rare")
    skewed_tokens = materialize(
        _block_counts(frequent_postings, block_rows, "blocks").filter("blocks > 1")
    )
    skewed_tokens = broadcast_if_fits(skewed_tokens)
    postings = (
        _build_postings(token_sets)
        .join(skewed_tokens, "token", "left")
        .fillna(1, "blocks")
        .withColumn("block", F.pmod(F.xxhash64(*PLACE), "blocks"))
    )

    matches = [_find_exact_duplicates(lines, token_sets)]
    quota = _FIRST_QUOTA
    cells = postings.withColumn("cell", _cell_key(F.col("block")))
    # For a skewed token, the first pass only compares lines within the same block.
    incomplete = materialize(
        frequent_postings.join(skewed_tokens, "token").select(*PLACE, "token")
    )
    while True:
        candidates = map_cells(
            cells.drop("token", "block", "blocks"),
            partial(propose, threshold=exact_threshold, quota=quota),
            "doc_id bigint, line int, match_doc_id bigint, match_line int, "
            "token int, cut_short boolean",
        )
        matches.append(_verified(candidates, texts, exact_threshold))
        incomplete = incomplete.union(
            candidates.filter("cut_short").select(*PLACE, "token")
        )
        unresolved = materialize(
            incomplete.join(matches[-1], PLACE, "left_anti").distinct()
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, matches)
        cells = _build_fallback_cells(unresolved, postings, block_rows)
        incomplete = unresolved.limit(0)
        quota *= _QUOTA_GROWTH


def _token_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the log-scaled token frequency of each hash bucket across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for batch in slices(batches):
            np.add.at(
                counts,
                counter(CharacterBuffer(batch["text"]).words(normalised).hashes),
                1,
            )
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"counter": nonzero, "n": counts[nonzero]})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "counter bigint, n bigint"
    )
    level = F.least(F.ceil(_LEVELS_PER_DOUBLING * F.log2(F.sum("n"))), F.lit(127))
    # Counts are already aggregated per task, so shuffle them without another map-side aggregation.
    by_counter = partial_counts.repartition("counter").groupBy("counter")
    totals = by_counter.agg(level.cast("byte").alias("level")).toArrow()
    frequencies = np.zeros(NUM_COUNTERS, np.int8)
    frequencies[totals["counter"].to_numpy()] = totals["level"].to_numpy()
    return frequencies


def _distinct_token_sets(lines: DataFrame) -> DataFrame:
    """Return the earliest line for each token set, with the set's occurrence count as `copies`."""
    first_line = F.min(F.struct(*PLACE, "size", "n_rare", "prefix")).alias("first")
    token_sets = lines.groupBy(SAME_SET).agg(first_line, F.count("*").alias("copies"))
    return token_sets.select(*SAME_SET, "first.*", "copies")


def _find_exact_duplicates(lines: DataFrame, token_sets: DataFrame) -> DataFrame:
    """Return lines with the same token set as an earlier line. These need no similarity search."""
    earliest = token_sets.filter("copies > 1").select(
        *SAME_SET, F.struct(*PLACE).alias("first")
    )
    return (
        lines.join(earliest, SAME_SET)
        .filter(F.struct(*PLACE) != F.col("first"))
        .select(*PLACE, "first.*", F.lit(1.0))
        .toDF(*PLACE, *MATCH, "similarity")
        .distinct()
    )


def _build_postings(token_sets: DataFrame, start_expr: str = "0") -> DataFrame:
    """Explode each prefix into one row per `token`, from the `position` given by `start_expr`."""
    position_expr = f"explode(sequence({start_expr}, int(length(prefix) DIV 4) - 1))"
    return (
        token_sets.filter(f"{start_expr} < length(prefix) DIV 4")
        .withColumn("position", F.expr(position_expr))
        .withColumn("token", F.expr("hash(substring(prefix, 4 * position + 1, 4))"))
        .select(*PLACE, "size", "bitmap", "position", "token")
    )


def _block_counts(postings: DataFrame, block_rows: int, name: str) -> DataFrame:
    return postings.groupBy("token").agg(F.ceil(F.count("*") / block_rows).alias(name))


def _cell_key(salt: Column) -> Column:
    """Build a salted key with the token in the low 32 bits and `salt` in the high 32 bits."""
    return F.shiftleft(salt, 32).bitwiseXOR(F.col("token").cast("long"))


def _build_fallback_cells(
    unresolved: DataFrame, postings: DataFrame, block_rows: int
) -> DataFrame:
    """Build size-bounded cells that pair each unresolved posting with all others for its token."""
    group_counts = materialize(_block_counts(unresolved, block_rows, "groups"))
    token_postings = materialize(
        postings.join(broadcast_if_fits(group_counts), "token")
    )
    index_side = token_postings.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    )
    probe_side = (
        token_postings.join(unresolved, [*PLACE, "token"], "left_semi")
        .withColumn("group", F.pmod(F.xxhash64(*PLACE), "groups"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    return (
        index_side.withColumn("probing", F.lit(False))
        .unionByName(probe_side.withColumn("probing", F.lit(True)))
        .withColumn("indexed", ~F.col("probing"))
        .withColumn(
            "cell", _cell_key(F.col("block") * F.col("groups") + F.col("group"))
        )
        .drop("group", "groups")
    )


@stored_result
def _verified(
    candidates: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each line's earliest candidate that meets `threshold`, rereading the line texts."""
    pairs = materialize(candidates.select(*PLACE, *MATCH).distinct())
    # Encode the earlier line of each pair as the bitwise complement of its line number.
    line_keys = pairs.select(PLACE).union(
        pairs.selectExpr("match_doc_id", "~match_line")
    )
    lines_by_doc = materialize(
        line_keys.groupBy("doc_id").agg(F.collect_set("line").alias("wanted"))
    )
    lines = materialize(
        texts.join(broadcast_if_fits(lines_by_doc, 16 + 4 * F.size("wanted")), "doc_id")
        .select("doc_id", "wanted", F.split("text", "\n").alias("lines"))
        .withColumn("line", F.explode("wanted"))
        .selectExpr(*PLACE, "get(lines, greatest(line, ~line)) AS text")
    )
    probe_lines = lines.filter("line >= 0")
    match_lines = lines.filter("line < 0").withColumn("line", F.bitwise_not("line"))
    text_pairs = pairs.join(match_lines.toDF(*MATCH, "match_text"), MATCH).join(
        probe_lines, PLACE
    )
    overlaps = with_computed_columns(
        text_pairs,
        ["text", "match_text"],
        _compute_overlap,
        "shared bigint, either bigint",
    )
    is_similar = (
        F.col("shared") * threshold.denominator >= F.col("either") * threshold.numerator
    )
    match = F.struct(*MATCH, F.expr("shared / either AS similarity"))
    return (
        overlaps.groupBy(PLACE)
        .agg(F.min(F.when(is_similar & (F.col("shared") > 0), match)).alias("match"))
        .filter("match IS NOT NULL")
        .select(*PLACE, "match.*")
    )


def _compute_overlap(batch: pa.RecordBatch) -> dict:
    """Return the token intersection (`shared`) and union (`either`) sizes for each line pair."""
    token_sets = LineTokenSets(pa.concat_arrays(batch.columns))
    pair_ids = segment_ids(token_sets.bounds) % len(batch)
    union_sizes = distinct_counts(token_sets.tokens, pair_ids, len(batch))
    return {
        "shared": np.bincount(pair_ids, minlength=len(batch)) - union_sizes,
        "either": union_sizes,
    }
