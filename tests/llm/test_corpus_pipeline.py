import random
import textwrap

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emberline.sources.scratch import create_local_df, materialize
from tests.llm.corpus import generate_article, collect_by_doc_id, documents, prose

USER_COLUMNS = dict.fromkeys(
    ["score", "line_scores", "removed_lines", "original", "_work"], "mine"
)


@pytest.fixture
def corpus(spark, tmp_path):
    """Build clean documents (0-39), low-quality documents (40-59) and a case per later stage."""
    rng = random.Random(1)
    benchmark_text = prose(rng, 20)
    long_article = generate_article(rng, lines=10)
    texts = [long_article, *(generate_article(rng) for _ in range(39))]
    texts += [generate_article(rng).replace(" ", "### ") for _ in range(20)]
    texts += [
        f"{generate_article(rng)}\n{texts[1].splitlines()[0]} Too.",
        textwrap.fill(long_article, 90),
        f"{generate_article(rng)} {benchmark_text} {generate_article(rng)}",
        texts[2],
        texts[3],
    ]
    labels_df = create_local_df(
        spark, [(n, int(n < 40)) for n in range(60)], "doc_id bigint, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark_df = create_local_df(
        spark, [(0, benchmark_text)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return documents(spark, texts).withColumns(
        {name: F.lit("mine") for name in USER_COLUMNS}
    )


def test_each_stage_removes_expected_content_and_preserves_columns(
    spark, tmp_path, corpus
):
    docs_df = corpus
    snapshots = [collect_by_doc_id(corpus)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == corpus.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        snapshots.append(collect_by_doc_id(docs_df))

    removed_ids = [
        sorted(before.keys() - after.keys())
        for before, after in zip(snapshots, snapshots[1:])
    ]
    assert removed_ids == [list(range(40, 60)), [], [61, 64], [62], []]
    initial, final = snapshots[0], snapshots[-1]
    assert [final[n].text for n in range(40)] == [initial[n].text for n in range(40)]
    assert (final[60].text, final[63].text) == (
        initial[60].text.rpartition("\n")[0],
        "",
    )
    for row in final.values():
        assert row.round_trip and row.n_chars == len(row.text)
        assert USER_COLUMNS.items() <= row.asDict().items()


def test_each_stage_handles_all_null_rows(spark, tmp_path, corpus):
    null_df = create_local_df(
        spark, [[None] * 5] * 2, documents(spark, []).schema.toDDL()
    )
    for name, stage in corpus_pipeline.STAGES:
        output_rows = (
            stage(spark, null_df, str(tmp_path)).select(null_df.columns).collect()
        )
        assert output_rows == null_df.collect() or (name, output_rows) == (
            "quality_classifier",
            [],
        )


def test_empty_input_produces_empty_output(spark, tmp_path, corpus):
    corpus.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
