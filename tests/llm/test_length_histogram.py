from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit

from stationflow.llm import queries
from stationflow.llm.byte_bpe import token_count
from stationflow.llm.length_histogram import (
    context_limit_stats,
    length_histogram,
    length_quantiles,
)

LENGTHS = np.array([*np.random.default_rng(0).integers(3, 400, 197), 25_000, 7, 7])


def reference_limit_stats(lengths: np.ndarray, limit: int) -> tuple:
    counts = (
        (lengths == limit).sum(),
        (lengths > limit).sum(),
        (lengths <= limit).mean(),
    )
    return limit, *counts, np.minimum(lengths, limit).sum(), len(lengths), lengths.sum()


def assert_limits_match_reference(actual, lengths) -> None:
    lengths = np.array(lengths)
    assert sorted(actual.collect()) == [
        reference_limit_stats(lengths, limit) for limit in range(lengths.max() + 1)
    ]


@pytest.fixture(scope="module")
def histogram(spark):
    return length_histogram(
        spark.createDataFrame(zip(LENGTHS.tolist()), ["n"]), col("n")
    )


def test_stats_cover_every_limit_up_to_max_length(histogram):
    assert_limits_match_reference(context_limit_stats(histogram), LENGTHS)


def test_explicit_limits_at_between_and_above_observed_lengths(histogram):
    limits = [0, 7, 2048, 25_000, 10**10]
    actual = sorted(context_limit_stats(histogram, limits).collect())
    assert actual == [reference_limit_stats(LENGTHS, limit) for limit in limits]


def test_quantiles_match_lengths_at_exact_ranks(histogram):
    ranks = {0.0: 1, 0.07: 14, 0.5: 100, 0.501: 101, 0.995: 199, 1.0: 200}
    actual = dict(length_quantiles(histogram, list(ranks)).collect())
    assert actual == {
        quantile: np.sort(LENGTHS)[rank - 1] for quantile, rank in ranks.items()
    }


def test_token_counts_query_on_sample_data(
    spark, sample_dir, sample_texts, tiktoken_ids
):
    lengths = [len(tiktoken_ids(text)) for text in sample_texts.values()]
    assert_limits_match_reference(queries.token_counts(spark, sample_dir), lengths)


def test_counts_every_edge_case_row(odd_docs, vocabulary, tiktoken_ids):
    lengths = np.array([len(tiktoken_ids(row.text)) for row in odd_docs.collect()])
    histogram = length_histogram(
        odd_docs.withColumn("length", lit("x")), token_count(vocabulary)
    )
    actual = sorted(context_limit_stats(histogram, [0, 100]).collect())
    assert actual == [
        reference_limit_stats(lengths, 0),
        reference_limit_stats(lengths, 100),
    ]


def test_null_lengths_count_as_zero_and_empty_corpus_returns_no_rows(spark, no_docs):
    assert_limits_match_reference(
        context_limit_stats(length_histogram(spark.range(2), lit(None))), [0, 0]
    )
    empty_histogram = length_histogram(no_docs, length("text"))
    assert (
        context_limit_stats(empty_histogram).collect()
        == length_quantiles(empty_histogram, [0.5]).collect()
        == []
    )
