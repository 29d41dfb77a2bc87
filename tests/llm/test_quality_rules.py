import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from emberline.llm import queries
from emberline.llm.quality_rules import (
    QualityRule,
    apply_quality_rules,
    estimate_quartiles,
    build_rule_sketches,
)
from emberline.sources.scratch import create_local_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_article,
    collect_by_doc_id,
    documents,
    split_on_whitespace,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_counts(text: str | None) -> list:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    ]


def test_base_counts_match_python_reference(spark, as_if_large):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a ", "\n", "é# ", " \n", "a\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, generate_article(rng, lines=5000) * 2]
    result = collect_by_doc_id(apply_quality_rules(documents(spark, texts)))
    assert [[row[name] for name in BASE_COLUMNS] for row in result.values()] == list(
        map(base_counts, texts)
    )


def test_merged_sketches_approximate_global_quartiles(spark):
    values = (
        np.random.default_rng(0).lognormal(6, 2, 3000).astype(int).tolist() + [0] * 300
    )
    rows = [(i % 7, value, 100) for i, value in enumerate(values)]
    counts_df = create_local_df(spark, rows, "source int, hits bigint, size bigint")
    sketches = build_rule_sketches(
        counts_df, ["source"], [QualityRule("ratio", "hits", "size", 0)]
    )
    estimate = estimate_quartiles(sketches, []).first()
    expected = np.quantile(values, [0.25, 0.75], method="inverted_cdf") / 100
    assert estimate.n == len(values)
    assert [estimate.lower, estimate.upper] == pytest.approx(expected, rel=0.005)


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(spark):
    rng = random.Random(2)

    def generate_markup_text() -> str:
        return generate_article(rng).replace(" ", "* ", 20)

    groups = {
        ("en", "prose"): [
            generate_markup_text(),
            generate_article(rng).upper(),
            *(generate_article(rng) for _ in range(200)),
        ],
        ("en", "markup"): [generate_markup_text() for _ in range(30)],
        ("en", "tiny"): [generate_markup_text(), generate_markup_text()],
        (None, None): [generate_markup_text() for _ in range(30)],
        (None, "tiny"): [generate_markup_text()],
        ("fr", "tiny"): [generate_markup_text(), generate_article(rng)],
    }
    rows = [(0, text, *group, 0) for group, texts in groups.items() for text in texts]

    result = apply_quality_rules(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), min_group=30
    )

    assert result.count() == len(rows)
    assert sorted(
        result.where("NOT kept").select("lang", "source", "failed_rules").collect()
    ) == [
        ("en", "prose", ["capitals"]),
        ("en", "prose", ["symbols"]),
        ("en", "tiny", ["symbols"]),
        ("en", "tiny", ["symbols"]),
        ("fr", "tiny", ["symbols"]),
    ]


def test_query_keeps_high_quality_and_rejects_low_quality_documents(
    spark, sample_dir, sample_texts
):
    result = collect_by_doc_id(queries.quality_rules(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        assert [result[doc_id][name] for name in BASE_COLUMNS] == base_counts(text)
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    pass_rate_by_label = (
        labels.doc_id.map(lambda doc_id: result[doc_id].kept)
        .groupby(labels.quality)
        .mean()
    )
    assert pass_rate_by_label[1] > 0.93 and pass_rate_by_label[0] < 0.2
