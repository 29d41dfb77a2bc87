import pickle
import random
import subprocess
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from emberline.llm import queries
from emberline.llm.double_array import DoubleArrayTrie
from emberline.llm.sentence_pieces import PieceModel, decode, encode
from emberline.sources.scratch import create_local_df
from emberline.llm.tasks import SelfContainedPickle
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_article,
    collect_by_doc_id,
    documents,
)

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def model():
    return queries.load_default_piece_model()


@given(st.sets(st.binary(min_size=1, max_size=3)), st.binary(max_size=20))
@settings(deadline=None, database=None)
def test_trie_finds_all_key_occurrences(keys, noise):
    entries = {key: key_id for key_id, key in enumerate(keys)}
    data = noise + b"".join(keys)
    starts = np.arange(len(data))
    matches = DoubleArrayTrie(entries).matches(
        np.frombuffer(data, np.uint8), starts, np.full_like(starts, len(data))
    )
    spans = (
        (start, end) for start in starts for end in range(start + 1, len(data) + 1)
    )
    assert set(zip(*matches)) == {
        (start, end, entries[data[start:end]])
        for start, end in spans
        if data[start:end] in entries
    }


@given(
    st.dictionaries(
        st.text("abé ", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.lists(st.text("abé c", min_size=1, max_size=14), min_size=1, max_size=4),
)
@settings(deadline=None, database=None, max_examples=300)
def test_viterbi_finds_optimal_segmentation(piece_scores, texts):
    unknown_score = min(piece_scores.values()) - 10

    @cache
    def compute_best_score(text: str) -> float:
        prefix_scores = {text[0]: unknown_score} | piece_scores if text else {}
        candidate_scores = (
            score + compute_best_score(text[len(prefix) :])
            for prefix, score in prefix_scores.items()
            if text.startswith(prefix)
        )
        return max(candidate_scores, default=0)

    scores = [np.nan] * 256 + list(piece_scores.values())
    small_model = PieceModel(
        BYTE_TOKENS + [piece.encode() for piece in piece_scores], scores, range(256)
    )
    encoded = small_model.encode(pa.array(texts))
    for text, ids in zip(texts, encoded.to_pylist()):
        leading_byte_ids = [id_ for id_ in ids if id_ < 256 and id_ & 0xC0 != 0x80]
        total_score = sum(
            scores[id_] for id_ in ids if id_ >= 256
        ) + unknown_score * len(leading_byte_ids)
        assert total_score == compute_best_score(f" {text}")
    assert small_model.decode(encoded).to_pylist() == texts


@given(st.lists(st.none() | st.text(), min_size=1))
@settings(deadline=None, database=None)
def test_encode_decode_round_trips_arbitrary_text(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_encoding_matches_sentencepiece_given_same_log_scores(
    model, vocabularies, sample_texts
):
    model_proto = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto()
    model_proto.ParseFromString((vocabularies / queries.PIECE_MODEL_FILE).read_bytes())
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    for piece, score in zip(model_proto.pieces, np.nan_to_num(model.scores)):
        piece.score = score
    reference_processor = SentencePieceProcessor(
        model_proto=model_proto.SerializeToString()
    )
    sentences = [
        sentence for text in sample_texts.values() for sentence in text.split(".")
    ]
    texts = sentences[:5000] + EDGE_CASE_TEXTS[1:11]

    actual = model.encode(pa.array(texts)).to_pylist()
    expected = reference_processor.encode(texts)

    # Ignore order: permutations of the same pieces tie exactly, and rounding may favour any of them.
    assert list(map(sorted, actual)) == list(map(sorted, expected))


def test_pickled_model_works_without_emberline_installed(model, tmp_path):
    script = """import pickle, sys, pyarrow
sys.modules["emberline"] = None
model = pickle.load(sys.stdin.buffer)
print(model.decode(model.encode(pyarrow.array(["a text"])))[0], end="")"""
    payload = pickle.dumps(SelfContainedPickle(model))
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert stdout == b"a text"


def test_edge_case_and_long_texts_round_trip_through_spark(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_article(random.Random(1), lines=20_000),
        "文字" * 200_000,
    ]
    encoded_df = encode(documents(spark, texts), model)
    decoded = collect_by_doc_id(decode(encoded_df.drop("text"), model))
    assert [row.text for row in decoded.values()] == texts
    assert [(row.token_ids, row.n_tokens) for row in decoded.values()][:2] == [
        (None, 0),
        ([], 0),
    ]


def test_decode_handles_control_and_invalid_token_ids(spark, model):
    bos_id = 1
    eos_id = 2
    incomplete_utf8_id = int(model.byte_ids[0xC3])
    tokens_df = create_local_df(
        spark,
        [([bos_id, incomplete_utf8_id, -1, None, 10**6, eos_id],)],
        "token_ids array<bigint>",
    )
    assert decode(tokens_df, model).first().text == "� ⁇  ⁇  ⁇ "


def test_sentencepiece_decodes_query_token_ids(
    spark, vocabularies, sample_dir, sample_texts
):
    reference_processor = SentencePieceProcessor(
        model_file=str(vocabularies / queries.PIECE_MODEL_FILE)
    )
    result = collect_by_doc_id(queries.sentencepiece_encoding(spark, sample_dir))
    assert {
        doc_id: reference_processor.decode(row.token_ids)
        for doc_id, row in result.items()
    } == sample_texts
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in result.values()
    )
