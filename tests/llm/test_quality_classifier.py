import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberline.llm import queries
from emberline.llm.chain_crf import ChainCrf, ChainBatch, negative_log_likelihood
from emberline.llm.quality_classifier import score_quality, train_line_model
from emberline.sources.scratch import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_article,
    collect_by_doc_id,
    documents,
)

CHAIN_BOUNDARIES = np.array([0, 1, 6, 8])


def compute_label_sequence_probabilities(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    """Return the probability of every possible label sequence for a single chain."""
    weights = {
        labels: np.exp(
            emissions @ labels
            + sum(transitions[label_pair] for label_pair in pairwise(labels))
        )
        for labels in product((0, 1), repeat=len(emissions))
    }
    return {
        labels: weight / sum(weights.values()) for labels, weight in weights.items()
    }


def test_marginals_and_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8, 3))
    labels = rng.integers(0, 2, 8)
    parameters = rng.normal(size=7)
    model = ChainCrf(parameters[:3], 0.0, parameters[3:].reshape(2, 2))
    marginals, loss = [], 0
    for start, end in pairwise(CHAIN_BOUNDARIES):
        probs = compute_label_sequence_probabilities(
            features[start:end] @ model.weights, model.transitions
        )
        marginals.extend(sum(prob * np.array(path) for path, prob in probs.items()))
        loss -= np.log(probs[tuple(labels[start:end])])

    def objective(theta: np.ndarray) -> tuple:
        return negative_log_likelihood(
            theta, features, labels, ChainBatch(CHAIN_BOUNDARIES)
        )

    numerical_gradient = [
        (objective(parameters + step)[0] - loss) / 1e-6 for step in np.eye(7) * 1e-6
    ]
    assert model.marginals(features, CHAIN_BOUNDARIES) == pytest.approx(marginals)
    assert objective(parameters)[0] == pytest.approx(loss)
    assert objective(parameters)[1] == pytest.approx(numerical_gradient, abs=1e-4)


def test_document_score_is_length_weighted_mean_of_line_scores(spark):
    rng = random.Random(1)

    def generate_corrupted_text(n_lines: int) -> str:
        # Synthetic low-quality text, corrupted on purpose.
        return generate_article(rng, n_lines).upper().replace(" ", "### ")

    texts = [
        (
            generate_article(rng, rng.randint(1, 6))
            if n % 2
            else generate_corrupted_text(rng.randint(1, 6))
        )
        for n in range(200)
    ]
    label_rows = [(n, n % 2) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = train_line_model(
        documents(spark, texts),
        create_local_df(spark, label_rows, "doc_id int, quality int"),
    )
    mixed_text = "\n".join(
        [
            generate_article(rng, 3, words=40),
            generate_corrupted_text(3),
            generate_article(rng, 3),
        ]
    )

    result = collect_by_doc_id(
        score_quality(
            documents(
                spark, [mixed_text, generate_article(rng, 5000), *EDGE_CASE_TEXTS]
            ),
            model,
        )
    )

    assert np.round(result[0].line_scores).tolist() == [1, 1, 1, 0, 0, 0, 1, 1, 1]
    assert result[1].score > 0.9
    assert result[2].score == pytest.approx(result[3].score)
    for row in result.values():
        lengths = [len(line) + 1 for line in (row.text or "").split("\n")]
        assert row.score == pytest.approx(
            np.average(row.line_scores, weights=lengths), abs=1e-6
        )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, ["some\ntext", None])
    model = train_line_model(
        docs_df, create_local_df(spark, [], "doc_id int, quality int")
    )
    assert [
        row.score for row in score_quality(docs_df, model).collect()
    ] == pytest.approx([0.5, 0.5])


def test_high_quality_text_passes_threshold_when_truncated_mid_sentence(
    spark, sample_dir
):
    docs_df = queries.documents(spark, sample_dir)
    high_quality_df = docs_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).where("quality = 1")
    truncated_df = high_quality_df.withColumn(
        "text", F.substring_index(F.translate("text", "\n", " "), " ", 60)
    )
    scores = score_quality(
        truncated_df, queries.train_quality_model(docs_df, sample_dir)
    ).collect()
    assert np.mean([row.score >= 0.3 for row in scores]) > 0.97


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, tmp_path, sample_dir
):
    result = collect_by_doc_id(queries.quality_classifier(spark, sample_dir))
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(lambda doc_id: result[doc_id].held_out)
    predicted = labels.doc_id.map(lambda doc_id: result[doc_id].predicted)
    assert (predicted == labels.quality)[held_out].mean() > 0.93

    labels.loc[held_out, "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    masked_columns = {"lang": F.lit("x"), "source": F.lit("x")}
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumns(
        masked_columns
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_result = collect_by_doc_id(queries.quality_classifier(spark, str(tmp_path)))
    assert [row.score for row in rerun_result.values()] == pytest.approx(
        [row.score for row in result.values()]
    )
