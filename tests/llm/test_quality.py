import numpy as np
import pytest

from tallyfold.llm.quality import fit_quality_model, quality_score, predict_knn
from tallyfold.llm.queries import quality_scores
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df


def make_corrupted_text(seed):
    """Return deliberately corrupted synthetic text."""
    return " ".join(f"{word.upper()}!!" for word in generate_text(seed, 8).split() * 6)


def labels(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, quality int", rows)
    )


def scores_by_text(spark, model, rows, **options):
    scored_rows = (
        make_documents_df(spark, rows)
        .select("text", quality_score(spark, model, **options))
        .collect()
    )
    assert len(scored_rows) == len(rows)
    return dict(scored_rows)


def test_knn_weights_by_cosine_similarity_and_includes_ties():
    examples = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0, 1]])
    example_labels = np.array([1, 0, 1, 0.0])
    scores = predict_knn(
        np.array([[1, 0], [0, 1], [-1, 0.0]]), examples, example_labels, neighbours=2
    )
    assert scores == pytest.approx([(1 + 0.6) / (1 + 0.6 + 0.6), 0, 0.5])


def test_blockwise_knn_matches_full_matrix_product():
    rng = np.random.default_rng(0)
    vectors = rng.random((300, 5))
    examples = rng.random((50, 5))
    example_labels = rng.integers(0, 2, 50)
    nearest = np.argsort(-(vectors @ examples.T))[:, :7]
    weights = np.take_along_axis(vectors @ examples.T, nearest, axis=1)
    assert predict_knn(vectors, examples, example_labels, 7) == pytest.approx(
        (weights * example_labels[nearest]).sum(1) / weights.sum(1)
    )


def test_handles_edge_case_labels_and_texts(spark):
    rows = make_edge_case_documents() + [
        (100 + n, make_corrupted_text(n) if n % 2 else generate_text(n, 50))
        for n in range(60)
    ]
    label_rows = [(100 + n, 1 - n % 2) for n in range(60)] + [
        (8, 0),
        (8, 1),
        (9, None),
        (3, 7),
        (None, 1),
        (999, 1),
    ]
    model = fit_quality_model(make_documents_df(spark, rows), labels(spark, label_rows))
    assert sorted(model.labels) == [0] * 30 + [0.5] + [1] * 30

    held_out = [
        (500, make_corrupted_text("unseen")),
        (501, generate_text("unseen", 60)),
        (502, generate_text("long", 1000) * 500),
    ]
    scores = scores_by_text(
        spark, model, make_edge_case_documents() + held_out, neighbours=5
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == pytest.approx(scores[""])
    assert scores[held_out[0][1]] < 0.1 and scores[held_out[1][1]] > 0.8
    assert (
        len(
            fit_quality_model(
                make_documents_df(spark, rows),
                labels(spark, label_rows),
                max_examples=12,
            ).examples
        )
        == 12
    )


def test_score_defaults_to_one_half_without_training_examples(spark):
    model = fit_quality_model(make_documents_df(spark, []), labels(spark, []))
    assert set(scores_by_text(spark, model, make_edge_case_documents()).values()) == {
        0.5
    }
    assert scores_by_text(spark, model, []) == {}


def test_held_out_accuracy(spark, large_sample_dir):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    held_out_df = (
        quality_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    acceptance_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.1
