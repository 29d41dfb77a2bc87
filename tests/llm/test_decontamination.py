"""Tests for benchmark decontamination. The benchmark questions defined here are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from emberline.llm import queries
from emberline.llm.decontamination import drop_contaminated, flag_contaminated
from emberline.sources.scratch import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_article,
    collect_by_doc_id,
    documents,
    normalize_words,
)

QUESTION_TEMPLATE = (
    "{0} buys {1} {2} of flour and gives {3} {2} to {4}. "
    "How much flour does {5} have left after {4} has gone home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Maria", 12, "kg", 5, "Tom", "Maria")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "name the largest moon around"),
    (3, "17 + 25 = 42"),
    (4, None),
    (5, "?"),
]


@pytest.fixture
def benchmark(spark):
    return create_local_df(
        spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1], "item_id bigint, text string"
    )


@pytest.mark.parametrize("large", [False, True])
def test_flags_copies_with_consistent_parameter_substitutions(
    request, spark, benchmark, large
):
    if large:
        request.getfixturevalue("as_if_large")
    filler = generate_article(random.Random(1))
    cases = {
        f"{filler} {ORIGINAL_QUESTION} {filler}": (1, 0),
        ORIGINAL_QUESTION.title(): (1, 0),
        ORIGINAL_QUESTION.upper().replace(" ", " ,\n"): (1, 0),
        QUESTION_TEMPLATE.format(
            "Élodie", "1,200.5", "pounds", "three", "Raj", "Élodie"
        ): (1, 8),
        " ".join(ORIGINAL_QUESTION.split()[4:19]): (1, 0),
        f"{filler} Name the Largest moon around {filler}": (2, 0),
        "so 17 + 25 = 42, then": (3, 0),
        # Inconsistent substitutions: one name maps to two, then two names map to one.
        QUESTION_TEMPLATE.format("Ana", 12, "kg", 5, "Raj", "Zoe"): (None, 0),
        QUESTION_TEMPLATE.format("Ana", 12, "kg", 5, "Ana", "Ana"): (None, 0),
        ORIGINAL_QUESTION.replace("flour", "sugar").replace("left", "over"): (None, 0),
        " ".join(ORIGINAL_QUESTION.split()[:9]): (None, 0),
        "1 + 2 = 3": (None, 0),
        filler: (None, 0),
        **dict.fromkeys(EDGE_CASE_TEXTS, (None, 0)),
    }

    result = collect_by_doc_id(flag_contaminated(documents(spark, cases), benchmark))

    assert {
        row.text: (row.item_id, row.n_changed_slots) for row in result.values()
    } == cases
    assert all(
        row.contaminated == (row.n_items == 1) == (row.share > 0)
        for row in result.values()
    )


def test_detects_benchmark_item_at_end_of_long_document(spark, benchmark):
    long_text = generate_article(random.Random(2), lines=8000)
    clean_df = drop_contaminated(
        documents(spark, [long_text, f"{long_text} {ORIGINAL_QUESTION}"]), benchmark
    )
    assert list(collect_by_doc_id(clean_df)) == [0]


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    assert (
        drop_contaminated(
            documents(spark, [ORIGINAL_QUESTION]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_query_flags_exactly_the_documents_with_ngram_overlap(
    spark, sample_dir, sample_texts
):
    def extract_ngrams(text: str) -> set[tuple]:
        words = normalize_words(text)
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_texts = pq.read_table(f"{sample_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, benchmark_texts))
    result = collect_by_doc_id(queries.benchmark_decontamination(spark, sample_dir))
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in sample_texts.items()
    }
    assert {doc_id: row.contaminated for doc_id, row in result.items()} == expected
    assert any(expected.values())
