import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from emberline.llm import queries, simhash
from emberline.llm.gray_index import GrayIndex, gray_rank
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_article,
    collect_by_doc_id,
    documents,
    split_on_whitespace,
    prose,
)


def fingerprint(text: str | None) -> int:
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [] if root in component_ids else [root]
        while stack:
            component_ids[current := stack.pop()] = root
            neighbours = (
                n
                for n in fingerprints
                if (fingerprints[n] ^ fingerprints[current]).bit_count() <= max_distance
            )
            stack += [
                node
                for node in neighbours
                if node not in component_ids and node not in stack
            ]
    return component_ids


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(0).integers(0, 2**64, 1000, np.uint64)
    assert (gray_rank(ranks ^ ranks >> 1) == ranks).all()


@pytest.mark.parametrize("size", [1, 2, 5, 700])
@pytest.mark.parametrize("radius", [0, 2, 5])
def test_index_finds_exactly_the_pairs_within_hamming_radius_per_cell(size, radius):
    rng = np.random.default_rng(size)
    codes = rng.integers(0, 2**64, size, np.uint64) & np.uint64(0x8100_F000_0303_0011)
    cells = rng.integers(0, 3, size)
    index = GrayIndex(codes, cells)
    codes = codes[index.order]
    cells = cells[index.order]
    is_neighbour = (np.bitwise_count(codes[:, None] ^ codes) <= radius) & (
        cells[:, None] == cells
    )
    actual_pairs = index.earlier_neighbours(np.arange(size), radius)
    assert sorted(zip(*actual_pairs)) == sorted(
        zip(*np.nonzero(np.tril(is_neighbour, -1)))
    )


@pytest.mark.parametrize(("distance", "cell_rows"), [(2, 50_000), (2, 12), (4, 50_000)])
def test_near_duplicate_groups_match_brute_force(
    spark, as_if_large, distance, cell_rows
):
    rng = random.Random(distance)
    base_texts = [prose(rng, size) for size in (60, 200, 900)]
    texts = [
        f"{rng.choice(base_texts)} {prose(rng, rng.randint(0, 3))}" for _ in range(250)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        base_texts[0].upper(),
        generate_article(rng, lines=4000),
    ]

    result = simhash.near_duplicate_groups(
        documents(spark, texts), max_distance=distance, cell_rows=cell_rows
    )

    rows = collect_by_doc_id(result)
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in rows.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in rows.items()
    } == connected_components(fingerprints, distance)
    assert (
        len({row.component_id for row in rows.values()})
        < len(set(fingerprints.values())) - 30
    )


def test_keeps_first_document_per_group(spark):
    docs_df = documents(spark, ["a b c d", "other words", "A  B\nC d", None, ""])
    assert list(collect_by_doc_id(simhash.drop_near_duplicates(docs_df))) == [0, 1, 3]


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in sample_texts.items()}
    component_ids = connected_components(fingerprints, 2)
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    }
    assert collect_by_doc_id(queries.simhash_near_dedup(spark, sample_dir)) == expected
