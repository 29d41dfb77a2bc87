import random

import pytest

from emberline.llm import queries
from emberline.llm.substring_dedup import remove_repeated_passages
from emberline.sources.scratch import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_article,
    collect_by_doc_id,
    documents,
    normalize_words,
    prose,
)


def remove_spans(text: str | None, spans: list) -> str | None:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def test_line_hash_dedup_matches_python_reference(spark, as_if_large):
    rng = random.Random(1)
    line_pool = [prose(rng, rng.randint(1, 6)) for _ in range(150)] + ["", "---"]
    transforms = (str, str.upper, lambda line: f"  * {line}!")
    texts = [
        "\n".join(
            rng.choice(transforms)(rng.choice(line_pool))
            for _ in range(rng.randint(1, 6))
        )
        for _ in range(80)
    ] + EDGE_CASE_TEXTS * 2

    result = collect_by_doc_id(
        remove_repeated_passages(
            documents(spark, texts), min_words=1, window_words=None
        )
    )

    seen = set()
    for text, row in zip(texts, result.values(), strict=True):
        expected_lines, n_removed = [], 0
        lines = (text or "").split("\n")
        for line in [f"{line}\n" for line in lines[:-1]] + lines[-1:]:
            words = tuple(normalize_words(line))
            if words and words in seen:
                n_removed += len(words)
            else:
                expected_lines.append(line)
            seen.add(words)
        assert (
            row.text
            == (text and "".join(expected_lines))
            == remove_spans(text, row.removed)
        )
        assert row.n_removed_words == n_removed


def test_removes_duplicate_passages_within_lines_and_keeps_short_boilerplate(spark):
    rng = random.Random(2)
    passages = [prose(rng, 50) for _ in range(30)]
    texts = [
        f"All rights reserved.\n{prose(rng, 20)} é{doc_id} {passage} é{doc_id} {prose(rng, 20)}"
        for doc_id, passage in enumerate(passages * 2)
    ]

    result = collect_by_doc_id(remove_repeated_passages(documents(spark, texts)))

    assert [result[doc_id].text for doc_id in range(30)] == texts[:30]
    for doc_id, passage in enumerate(passages, start=30):
        ((start, end),) = result[doc_id].removed
        assert texts[doc_id][start:end].strip() in passage
        assert result[doc_id].n_removed_words >= 40


@pytest.mark.parametrize("size", [40, 8])
def test_removes_entire_duplicate_passage_at_or_above_min_words(
    spark, as_if_large, size
):
    rng = random.Random(4)
    passages = [prose(rng, n_words) for n_words in range(size - 1, size + 29)]
    texts = [
        f"a{doc_id} {passage} z{doc_id}" for doc_id, passage in enumerate(passages * 2)
    ]

    result = remove_repeated_passages(
        documents(spark, texts), min_words=size, window_words=size
    )

    assert [
        (row.text, row.n_removed_words) for row in collect_by_doc_id(result).values()
    ] == [
        *((text, 0) for text in texts[:31]),
        *((f"a{doc_id} z{doc_id}", size + doc_id - 31) for doc_id in range(31, 60)),
    ]


def test_removes_entire_passage_when_fragments_first_occur_in_separate_documents(spark):
    words = prose(random.Random(5), 45).split()
    fragments = [words[:39], words[6:], words, words]
    texts = [
        f"a{doc_id} {' '.join(fragment)} z{doc_id}"
        for doc_id, fragment in enumerate(fragments)
    ]
    result = collect_by_doc_id(remove_repeated_passages(documents(spark, texts)))
    assert [row.text for row in result.values()] == [*texts[:3], "a3 z3"]


def test_empties_short_duplicate_document_and_reports_short_repeated_lines(spark):
    texts = [
        "Good day.\nSee you",
        "Good day.\nSee you",
        "Good day.\nSomething new\nSee you",
        None,
    ]
    result = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts))
    ).values()
    assert [row.text for row in result] == [texts[0], "", *texts[2:]]
    assert [
        (row.n_removed_words, row.removed, row.short_repeats) for row in result
    ] == [
        (0, [], []),
        (4, [(0, 17)], []),
        (0, [], [(0, 10), (24, 31)]),
        (0, [], []),
    ]


def test_keeps_lowest_rank_then_lowest_doc_id_with_null_ranks_last(spark):
    rows = [
        (1, "same words", None),
        (2, "same words", 7),
        (4, "same words", 5),
        (3, "Same, words", 5),
    ]
    docs_df = create_local_df(spark, rows, "doc_id int, text string, crawl int")
    result = collect_by_doc_id(
        remove_repeated_passages(docs_df, rank="crawl", min_words=1)
    )
    assert [row.text for row in result.values()] == ["", "", "Same, words", ""]


def test_paragraph_matching_ignores_line_wrapping(spark):
    texts = ["a b\nc d\n\ne f", "x\n \nA b c\nd.\n\ne f\ng"]
    result = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts), paragraphs=True, min_words=1)
    )
    assert (result[1].text, result[1].removed) == ("x\n \n\ne f\ng", [(4, 13)])


def test_keeps_first_occurrence_in_periodic_and_long_texts(spark):
    long_text = generate_article(random.Random(3), lines=4000)
    result = collect_by_doc_id(
        remove_repeated_passages(
            documents(spark, ["la " * 500, long_text, f"New\n{long_text}"])
        )
    )
    assert [row.text for row in result.values()] == ["la " * 40, long_text, "New\n"]


def test_query_trims_all_long_duplicates_and_preserves_unique_content(
    spark, sample_dir, sample_texts
):
    result = collect_by_doc_id(queries.substring_dedup(spark, sample_dir))
    seen_hashes, vocabulary = set(), set()
    for doc_id, text in sample_texts.items():
        words, row = normalize_words(text), result[doc_id]
        ngram_hashes = {
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        }
        assert row.text == remove_spans(text, row.removed)
        assert row.n_removed_words >= 40 or not ngram_hashes & seen_hashes
        seen_hashes |= ngram_hashes
        vocabulary |= set(normalize_words(row.text))
        assert vocabulary.issuperset(words)
    assert 0.05 < sum(bool(row.removed) for row in result.values()) / len(result) < 0.3
