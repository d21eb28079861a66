from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from stationflow.llm.phrase_fingerprints import (
    lz78_phrases,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpora import (
    LONG_TEXT,
    is_determined_by_text,
    get_executed_plan,
    make_prose,
)


def compute_similarities(spark, pairs, **options) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints = with_fingerprints(pairs_df, first="one", second="other", **options)
    return [
        row[0]
        for row in fingerprints.select(
            fingerprint_similarity("first", "second")
        ).collect()
    ]


def test_lz78_extends_known_phrases_by_one_character():
    assert lz78_phrases("aababcabcdab") == {"a", "ab", "abc", "abcd"}
    assert lz78_phrases("ééé😀") == {"é", "éé", "😀"}
    assert lz78_phrases("") == set()


def test_similarity_estimates_jaccard_index_of_phrase_sets(spark):
    text = make_prose(600, 1)
    other_text = make_prose(600, 2)
    pairs = [
        (text, text[:prefix_len] + other_text[prefix_len:])
        for prefix_len in range(0, 4000, 500)
    ]
    pairs += [(text, text), (text, "0123456789" * 300)]
    for (text_a, text_b), estimate in zip(
        pairs, compute_similarities(spark, pairs, n_minima=1024)
    ):
        phrases_a = lz78_phrases(text_a)
        phrases_b = lz78_phrases(text_b)
        assert estimate == pytest.approx(
            len(phrases_a & phrases_b) / len(phrases_a | phrases_b), abs=0.06
        )


def test_end_of_long_text_affects_similarity(spark):
    changed = (
        LONG_TEXT[: len(LONG_TEXT) // 2] + LONG_TEXT[len(LONG_TEXT) // 2 :].upper()
    )
    assert 0.2 < compute_similarities(spark, [(LONG_TEXT, changed)])[0] < 0.6


def test_empty_texts_match_only_other_empty_texts(spark):
    assert compute_similarities(
        spark, [(None, ""), ("", "a"), (None, make_prose(50, 1))]
    ) == [1.0, 0.0, 0.0]
    null_similarity = fingerprint_similarity(lit(None).cast("string"), lit("00ff"))
    assert spark.range(1).select(null_similarity).first()[0] is None


def test_edge_case_rows_keep_columns_and_equal_texts_share_fingerprints(odd_docs):
    result = with_fingerprints(
        odd_docs.withColumn("fingerprint", lit(0)).repartition(3)
    )
    rows = result.collect()
    assert result.columns == [*odd_docs.columns, "fingerprint"]
    assert len(rows) == odd_docs.count()
    assert is_determined_by_text(rows, "fingerprint")
    assert len({row.fingerprint for row in rows}) == len(
        {row.text or "" for row in rows}
    )


def test_handles_empty_input_and_avoids_shuffle(no_docs, odd_docs):
    assert with_fingerprints(no_docs).collect() == []
    assert "Exchange" not in get_executed_plan(with_fingerprints(odd_docs))
