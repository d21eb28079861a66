from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, lit

from stationflow.llm import queries
from stationflow.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    with_quality,
)
from stationflow.llm.text_statistics import style_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    corpus,
    is_determined_by_text,
    make_labels,
    get_executed_plan,
    make_prose,
)


def junk(seed: int) -> str:
    """Generate synthetic low-quality text using one of three corruption patterns."""
    words = make_prose(60 + seed % 200, seed).split()
    return ["### ".join(words), "!! ".join(words).upper(), " ".join(words[:4] * 30)][
        seed % 3
    ]


LABELS = [int(seed % 4 > 0) for seed in range(240)]
TEXTS = [
    make_prose(60 + seed, seed) if is_clean else junk(seed)
    for seed, is_clean in enumerate(LABELS)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        corpus(spark, TEXTS).repartition(3), make_labels(spark, LABELS)
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    bandwidths = np.array([0.5, 2.0, 1.0])
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)[:, :-1]
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T, np.exp(-squared_distances / 2), atol=0.03
    )


@given(
    st.lists(
        st.lists(st.integers(0, 1), min_size=1, max_size=4), min_size=1, max_size=9
    )
)
def test_isotonic_curve_matches_max_min_formula(labels):
    def pooled_mean(first: int, last: int) -> float:
        return np.concatenate(labels[first : last + 1]).mean()

    indices = range(len(labels))
    expected = [
        max(min(pooled_mean(i, j) for j in indices[k:]) for i in indices[: k + 1])
        for k in indices
    ]
    curve = fit_isotonic_curve(
        [(k, sum(labels[k]), len(labels[k])) for k in reversed(indices)]
    )
    np.testing.assert_allclose(np.interp(indices, *curve), expected)


def test_distributed_fit_matches_closed_form_ridge_solution(model):
    features = model.features(style_statistics(make_text_batch(TEXTS)))
    penalties = np.diag(np.append(np.full(256, 0.1), 0))
    expected = np.linalg.solve(
        features.T @ features + penalties, features.T @ np.array(LABELS)
    )
    np.testing.assert_allclose(model.weights, expected, atol=1e-6)


def test_classifies_unseen_clean_and_corrupted_texts(spark, model):
    seeds = range(1000, 1030)
    unseen_docs = corpus(
        spark, [*(make_prose(150, seed) for seed in seeds), *map(junk, seeds)]
    )
    assert [row.predicted for row in with_quality(unseen_docs, model).collect()] == [
        1
    ] * 30 + [0] * 30


def test_generalizes_to_texts_much_longer_than_training_examples(model):
    long_text = make_prose(30_000, 0)
    scores = model.quality_scores(
        make_text_batch([long_text, "### ".join(long_text.split())])
    ).to_pylist()
    assert scores == pytest.approx([1, 0], abs=0.3)


def test_held_out_recall_on_sample(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    recalls = scored.groupBy("quality").agg(
        avg((scored.predicted == scored.quality).cast("int"))
    )
    assert [recall >= 0.9 for _, recall in recalls.collect()] == [True, True]


def test_edge_case_scores_are_probabilities_determined_by_text(odd_docs, model):
    scored = with_quality(odd_docs.withColumn("score", lit("mine")), model)
    rows = scored.collect()
    assert scored.columns == [*odd_docs.columns, "score", "predicted"]
    assert len(rows) == odd_docs.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert is_determined_by_text(rows, "score")
    assert "Exchange" not in get_executed_plan(scored)


@pytest.mark.parametrize("labels", [[0], [1] * len(EDGE_CASE_TEXTS)])
def test_single_class_training_set_yields_constant_score(spark, odd_docs, labels):
    model = fit_quality_model(odd_docs, make_labels(spark, labels))
    assert {row.score for row in with_quality(odd_docs, model).collect()} == {labels[0]}


def test_handles_missing_labels_and_empty_input(spark, odd_docs, no_docs, model):
    assert fit_quality_model(odd_docs, make_labels(spark, [None])) is None
    assert fit_quality_model(no_docs, make_labels(spark, LABELS)) is None
    assert set(with_quality(odd_docs, None).select("score", "predicted").collect()) == {
        (0.5, 1)
    }
    assert with_quality(no_docs, model).collect() == []
