import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberline.llm import queries
from emberline.llm.token_counts import (
    TokenCountTable,
    PreTokens,
    TokenCounter,
    count_tokens,
    build_frequent_piece_table,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_article,
    collect_by_doc_id,
    documents,
)
from tests.support import get_physical_plan

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0\x1c\x85᠎​　.,!a1é",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
    "  ",
]


@pytest.fixture(scope="module")
def library(vocabularies):
    return Tokenizer.from_file(str(vocabularies / queries.BYTE_LEVEL_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def counter(library):
    return TokenCounter(library.to_str(), TokenCountTable(1), cache_slots=64)


def reference_token_count(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_pre_tokenization_preserves_token_count(library, counter, texts):
    pre_tokens = PreTokens(pa.array(texts))
    assert list(pre_tokens.totals(counter.lengths(pre_tokens))) == [
        reference_token_count(library, text) for text in texts
    ]


@pytest.mark.parametrize("sizes", [{}, {"table_slots": 7, "cache_slots": 3}])
def test_counts_match_reference_regardless_of_table_and_cache_size(
    spark, vocabularies, library, sizes
):
    texts = [*EDGE_CASE_TEXTS, generate_article(random.Random(1), lines=3000)]
    tokenizer_path = vocabularies / queries.BYTE_LEVEL_TOKENIZER_FILE
    result = collect_by_doc_id(
        count_tokens(documents(spark, texts), tokenizer_path, **sizes)
    )
    assert [(row.n_bytes, row.n_tokens) for row in result.values()] == [
        (len((text or "").encode()), reference_token_count(library, text))
        for text in texts
    ]


def test_small_broadcast_table_has_high_hit_rate(spark, library, sample_texts):
    texts = list(sample_texts.values())
    table = build_frequent_piece_table(
        documents(spark, texts[100:]), library.to_str(), 2**14
    )
    assert np.mean(table.get(PreTokens(pa.array(texts[:100])).hashes) > 0) > 0.65


def test_lookup_table_is_built_from_all_documents_in_all_partitions(spark, library):
    words = [f" word{i}" for i in range(9)]
    texts = [" filler"] * 9000 + [word * 50 for word in words]
    table = build_frequent_piece_table(
        documents(spark, texts).repartition(9), library.to_str(), 2**16
    )
    pre_tokens = PreTokens(pa.array(words))
    assert list(pre_tokens.totals(table.get(pre_tokens.hashes))) == [
        reference_token_count(library, word) for word in words
    ]


def test_rejects_non_byte_level_tokenizer(spark, vocabularies):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        count_tokens(documents(spark, ["x"]), vocabularies / "word_bpe_49k.json")


def test_query_matches_reference_without_hash_shuffle(
    spark, library, sample_dir, sample_texts
):
    result = queries.token_counts(spark, sample_dir)
    assert "hashpartitioning" not in get_physical_plan(result)
    expected_counts = {
        doc_id: reference_token_count(library, text)
        for doc_id, text in sample_texts.items()
    }
    assert collect_by_doc_id(result) == {
        doc_id: (
            doc_id,
            len(text.encode()),
            expected_counts[doc_id],
            expected_counts[doc_id] > 512,
        )
        for doc_id, text in sample_texts.items()
    }
