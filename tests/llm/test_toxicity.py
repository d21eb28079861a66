from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, lit

from stationflow.llm import queries
from stationflow.llm.toxicity import (
    NGRAM_SIZES,
    fit_toxicity_model,
    log_count_ratios,
    present_ngrams,
    with_toxicity,
)
from tests.llm.corpora import (
    LONG_TEXT,
    make_text_batch,
    corpus,
    is_determined_by_text,
    make_labels,
    get_executed_plan,
    make_prose,
    replace_words,
)

# Synthetic words that stand in for real insults.
INSULTS = ["zhwyxqa", "jyxxwoch"]
LABELS = [int(seed % 5 == 0) for seed in range(300)]
TEXTS = [
    f"{make_prose(20 + seed % 70, seed)} {INSULTS[seed % 2] * is_toxic} {make_prose(20, -seed)}"
    for seed, is_toxic in enumerate(LABELS)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(
        corpus(spark, TEXTS).repartition(3), make_labels(spark, LABELS)
    )


def reference_ngrams(text: str) -> set[str]:
    padded = [f" {word} " for word in text.lower().split()]
    return {
        w[i : i + n] for w in padded for n in NGRAM_SIZES for i in range(len(w) - n + 1)
    }


@settings(deadline=None)
@given(st.text("abBÉ \n", max_size=20), st.text("abBÉ \n", max_size=20))
def test_hashes_correspond_to_distinct_within_word_ngrams(text_a, text_b):
    hashes_a, hashes_b = present_ngrams(make_text_batch([text_a, text_b])).to_pylist()
    assert (len(hashes_a), len(hashes_b)) == (
        len(reference_ngrams(text_a)),
        len(reference_ngrams(text_b)),
    )
    assert len({*hashes_a} & {*hashes_b}) == len(
        reference_ngrams(text_a) & reference_ngrams(text_b)
    )


def test_log_count_ratios_use_laplace_smoothing(spark):
    counts = spark.createDataFrame([(0, 5), (8, 1)], ["clean", "toxic"])
    expected = [math.log((6 / 8) / (1 / 10)), math.log((2 / 8) / (9 / 10))]
    assert [row.ratio for row in log_count_ratios(counts).collect()] == pytest.approx(
        expected
    )


def test_detects_insults_in_unseen_forms_and_at_end_of_long_text(spark, model):
    clean = [make_prose(100, 1000), LONG_TEXT, ""]
    toxic = [f"{make_prose(100, 1000)} ZHWYXQAS!", f"{LONG_TEXT} jyxxwoch", "zhwyxqa"]
    predictions = (
        with_toxicity(corpus(spark, clean + toxic), model).select("predicted").collect()
    )
    assert [row.predicted for row in predictions] == [0, 0, 0, 1, 1, 1]


def fit_with_extra_texts(spark, texts: list[str], label: int):
    labels = make_labels(spark, LABELS + [label] * len(texts))
    return fit_toxicity_model(corpus(spark, TEXTS + texts), labels)


@pytest.mark.parametrize("label", [0, 1])
def test_training_deduplicates_heavily_repeated_long_text(spark, label):
    long_text = make_prose(15_000, 2000)
    duplicates_model = fit_with_extra_texts(
        spark, [long_text] * (len(TEXTS) // 2), label
    )
    expected = [0, 1] * 20
    unseen_texts = [
        f"{make_prose(60, 3000 + n)} {INSULTS[n // 20] * is_toxic}"
        for n, is_toxic in enumerate(expected)
    ]
    predictions = (
        with_toxicity(corpus(spark, unseen_texts), duplicates_model)
        .select("predicted")
        .collect()
    )
    assert [row.predicted for row in predictions] == expected

    baseline = fit_with_extra_texts(spark, [long_text], label)
    assert duplicates_model.ngrams.tolist() == baseline.ngrams.tolist()
    assert [duplicates_model.bias, *duplicates_model.weights] == pytest.approx(
        [baseline.bias, *baseline.weights]
    )


def test_near_duplicates_do_not_displace_discriminative_ngrams(spark):
    long_text = make_prose(15_000, 2000)
    near_duplicates = [replace_words(long_text, [n], n) for n in range(len(TEXTS) // 2)]
    model_ngrams = set(fit_with_extra_texts(spark, near_duplicates, 1).ngrams.tolist())
    assert (
        set(present_ngrams(make_text_batch(INSULTS)).flatten().to_pylist())
        <= model_ngrams
    )

    long_text_ngrams, *other_ngrams = present_ngrams(
        make_text_batch([long_text, *TEXTS])
    ).to_pylist()
    discriminative_ngrams = set(long_text_ngrams).difference(*other_ngrams)
    assert len(discriminative_ngrams) > 20_000 and discriminative_ngrams <= model_ngrams


def test_held_out_recall_and_false_positive_rate_on_sample(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        scored.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[0] <= 0.02
    assert positive_rate_by_label[1] >= 0.6


def test_edge_case_scores_are_probabilities_determined_by_text(odd_docs, model):
    scored = with_toxicity(odd_docs.withColumn("score", lit("mine")), model)
    rows = scored.collect()
    assert scored.columns == [*odd_docs.columns, "score", "predicted"]
    assert len(rows) == odd_docs.count()
    assert all(0 <= row.score < 0.7 and row.predicted == 0 for row in rows)
    assert is_determined_by_text(rows, "score")
    assert "Exchange" not in get_executed_plan(scored)


@pytest.mark.parametrize(
    ("labels", "score"), [([None], 1 / 2), ([0] * 6, 1 / 8), ([1] * 6, 7 / 8)]
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(
    spark, odd_docs, labels, score
):
    model = fit_toxicity_model(odd_docs, make_labels(spark, labels))
    (row,) = with_toxicity(odd_docs, model).select("score").distinct().collect()
    assert row.score == pytest.approx(score)


def test_empty_input_returns_no_rows(spark, no_docs):
    model = fit_toxicity_model(no_docs, make_labels(spark, LABELS))
    assert with_toxicity(no_docs, model).collect() == []
