import random
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from emberline.llm import line_dedup, queries
from emberline.llm.line_dedup import remove_similar_lines, similar_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_article,
    collect_by_doc_id,
    documents,
    normalize_words,
    prose,
)


def build_token_sets(texts: dict[int, str | None]) -> dict[tuple, frozenset]:
    return {
        (doc_id, line_number): tokens
        for doc_id in sorted(texts)
        for line_number, line in enumerate((texts[doc_id] or "").split("\n"))
        if (tokens := frozenset(normalize_words(line)))
    }


def find_near_duplicate_lines(
    token_sets: dict[tuple, frozenset], threshold: float
) -> set[tuple]:
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen, duplicate_keys = set(), set()
    for line_key, tokens in token_sets.items():
        sizes = ((len(tokens & other), len(tokens) + len(other)) for other in seen)
        if any(
            denominator * overlap >= numerator * (total - overlap)
            for overlap, total in sizes
        ):
            duplicate_keys.add(line_key)
        seen.add(tokens)
    return duplicate_keys


def generate_similar_lines(rng: random.Random) -> list[str]:
    """Generate clusters of lines of varying length with similarities near common thresholds."""
    lines = [" ".join(rng.sample("abcdefghij", rng.randint(1, 9))) for _ in range(150)]
    for size in (4, 5, 9, 10, 30, 60, 66, 125, 135, 700):
        words = [f"w{word_id}" for word_id in rng.sample(range(3 * size + 50), size)]
        for _ in range(40):
            extra_words = [
                f"w{rng.randrange(2000)}" for _ in range(rng.randint(0, size // 6 + 1))
            ]
            lines.append(
                " ".join(
                    rng.sample(words, size - rng.randint(0, size // 5)) + extra_words
                )
            )
    return rng.sample(lines, len(lines))


@pytest.mark.parametrize(
    ("threshold", "block_rows"), [(0.8, 4000), (0.8, 6), (0.55, 25), (1.0, 4000)]
)
def test_similarity_join_matches_brute_force(spark, as_if_large, threshold, block_rows):
    lines = generate_similar_lines(random.Random(block_rows))
    texts = [
        "\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)
    ] + EDGE_CASE_TEXTS * 2
    token_sets = build_token_sets(dict(enumerate(texts)))

    docs_df = documents(spark, texts)
    matches = similar_lines(
        docs_df, threshold=threshold, block_rows=block_rows
    ).collect()

    assert sorted(row[:2] for row in matches) == sorted(
        find_near_duplicate_lines(token_sets, threshold)
    )
    for row in matches:
        left = token_sets[row[:2]]
        right = token_sets[row[2:4]]
        assert row[2:4] < row[:2]
        assert row.similarity == len(left & right) / len(left | right) >= threshold


def test_removes_chained_near_duplicates_and_preserves_other_lines(spark):
    long_text = generate_article(random.Random(1), lines=5000)
    texts = [
        "a b c d\n\n---",
        "New!\r\nA, b c d e\n\n---\nb c d e f a\nnew\n",
        "d c b a a",
        None,
        f"{long_text}\n{long_text}",
    ]
    result = collect_by_doc_id(remove_similar_lines(documents(spark, texts)))
    assert [(row.text, row.removed_lines) for row in result.values()] == [
        (texts[0], []),
        ("New!\r\n\n---\n", [1, 4, 5]),
        ("", [0]),
        (None, []),
        (long_text, list(range(5000, 10_000))),
    ]


def test_large_near_duplicate_cluster_avoids_quadratic_candidate_pairs(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = line_dedup._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    template = prose(random.Random(2), 20)
    docs_df = documents(spark, [f"{template} n{i}" for i in range(5000)])
    assert similar_lines(docs_df, block_rows=500).count() == 4999
    assert sum(candidate_counts) < 6 * 5000


def test_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    table = pq.read_table(data_dir / "documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"]))
    duplicate_keys = find_near_duplicate_lines(build_token_sets(texts), 0.8)
    result = collect_by_doc_id(queries.line_dedup(spark, str(data_dir)))
    for doc_id, text in texts.items():
        expected_lines = [
            line
            for line_number, line in enumerate(text.split("\n"))
            if (doc_id, line_number) not in duplicate_keys
        ]
        assert result[doc_id].text == "\n".join(expected_lines)
    assert (
        sum(row.n_removed_lines for row in result.values()) == len(duplicate_keys) > 0
    )
