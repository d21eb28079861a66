from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from stationflow.llm.batches import slice_by_bytes
from stationflow.llm.corpus import sample_labelled_texts
from stationflow.llm.lookup import salted_lookup
from stationflow.llm.words import TokenizedTexts, factorize_keys
from tests.llm.corpora import make_text_batch, corpus, make_labels

TEXTS = st.lists(st.text("ab é \x1c\t\n\v\f\r", max_size=12), min_size=1, max_size=8)


@given(TEXTS, st.integers(1, 30))
def test_tokenizes_any_slice_on_ascii_whitespace(texts, max_bytes):
    actual = []
    for batch in slice_by_bytes(make_text_batch(texts), max_bytes):
        tokenized = TokenizedTexts.of(batch)
        words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
        actual += [
            words[start:end]
            for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
        ]
    assert actual == [text.encode().split() for text in texts]


def test_factorize_keys_avoids_integer_overflow():
    columns = np.array(
        [[0, 1 << 30, 0, 7], *[[2**31 - 1, 2**31 - 1, 2**31 - 1, 5]] * 3]
    )
    assert factorize_keys(*columns).tolist() == [0, 1, 0, 2]


def test_labelled_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = corpus(spark, ["text"] * 40)
    labels = make_labels(spark, [None, 2, *[0] * 30]).union(
        make_labels(spark, [None, None, 1])
    )
    labels_by_id = dict(
        sample_labelled_texts(docs, labels, 100).select("doc_id", "label").collect()
    )
    assert labels_by_id == {2: 1} | dict.fromkeys(range(3, 32), 0)
    assert sample_labelled_texts(docs, labels, 10).count() == 10


def test_salted_lookup_distributes_hot_and_null_keys_across_partitions(spark):
    key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id"))
    df = spark.range(90_000).withColumn("key", key)
    key_counts = df.dropna().groupBy("key").count().hint("merge")
    joined = salted_lookup(df, key_counts, "key", "count", deal_by="id")
    result = joined.withColumn("task", spark_partition_id()).toPandas()

    assert result["count"].value_counts().to_dict() == {1: 30_000, 30_000: 30_000}
    assert len(result) == 90_000
    for skewed_rows in (result[result.key == -1], result[result.key.isna()]):
        assert skewed_rows.task.nunique() == result.task.nunique() > 1
