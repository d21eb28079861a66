from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, pmod, split, when

from stationflow.llm import queries
from stationflow.llm.sharding import (
    assign_shards,
    place_by_dot_product,
    with_load_metrics,
    write_shards,
)
from tests.llm.corpora import corpus, make_prose


def shard_by_word_count(docs, n_shards: int):
    return assign_shards(with_load_metrics(docs, F.size(split("text", " "))), n_shards)


def assert_contiguous_slots(assignments) -> None:
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def compute_load_imbalance(assignments, metric: str) -> float:
    totals = assignments.assign(n_rows=1).groupby("shard")[metric].sum()
    return (totals.max() - totals.min()) / totals.mean()


@pytest.fixture(scope="module")
def loaded(spark):
    """Build 30,000 rows with skewed sizes: a third in one group and 1% of the rest in another."""
    row_id = col("id")
    size = (exp(pmod(F.hash(row_id), 600) / 100) * 20).cast("long")
    return spark.range(30_000).select(
        row_id.alias("doc_id"),
        size.alias("size"),
        (size / (2 + row_id % 5)).cast("long").alias("n_tokens"),
        when(row_id % 3 == 0, -1)
        .when(row_id % 100 == 1, -2)
        .otherwise(row_id)
        .alias("group"),
    )


def test_assigns_each_load_to_bin_with_matching_capacity():
    capacity = np.array([[1.0, 0.1, 0.1], [0.1, 1.0, 0.1], [0.1, 0.1, 1.0]])
    bins, residual = place_by_dot_product(np.eye(3)[::-1] * 0.9, capacity)
    assert bins.tolist() == [2, 1, 0]
    np.testing.assert_allclose(residual, 0.1)


def test_balances_all_load_metrics_and_splits_only_oversized_groups(loaded):
    assignments = assign_shards(loaded, 8).toPandas()
    assert sorted(assignments.doc_id) == list(range(30_000))
    assert_contiguous_slots(assignments)
    assert compute_load_imbalance(assignments, "size") < 0.02
    assert compute_load_imbalance(assignments, "n_tokens") < 0.05
    assert compute_load_imbalance(assignments, "n_rows") < 0.05
    shards_per_group = assignments.groupby("group").shard.nunique()
    assert shards_per_group[shards_per_group > 1].index.tolist() == [-1]

    repartitioned = assign_shards(loaded.repartition(5), 8).toPandas()
    assert sorted(map(tuple, repartitioned.values)) == sorted(
        map(tuple, assignments.values)
    )


def test_shard_manifest_query_on_sample(spark, sample_dir, sample_texts):
    manifest = queries.shard_manifest(spark, sample_dir).toPandas()
    encoded = [sample_texts[doc_id].encode() for doc_id in manifest.doc_id]
    assert sorted(manifest.doc_id) == sorted(sample_texts)
    assert manifest["size"].tolist() == [len(text) + 8 for text in encoded]
    assert manifest.text_crc32.tolist() == list(map(zlib.crc32, encoded))
    assert set(manifest.shard) == set(range(24))
    assert manifest.groupby("text_crc32").shard.nunique().max() == 1
    assert compute_load_imbalance(manifest, "size") < 0.05
    assert_contiguous_slots(manifest)


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(odd_docs):
    assignments = shard_by_word_count(
        odd_docs.withColumn("shard", lit("x")), 24
    ).toPandas()
    assert len(assignments) == odd_docs.count()
    assert assignments.shard.between(0, 23).all()
    assert assignments[assignments.text.isna()]["size"].tolist() == [8]
    assert (
        assignments[["lane", "block", "carried", "given", "dotted.name"]] == "mine"
    ).all(axis=None)
    assert_contiguous_slots(assignments)


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert shard_by_word_count(no_docs, 24).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        shard_by_word_count(no_docs, 0)


def test_writes_texts_to_shards_in_slot_order(spark, tmp_path):
    texts = [make_prose(10 + seed, seed) for seed in range(60)]
    write_shards(shard_by_word_count(corpus(spark, texts), 3), str(tmp_path / "shards"))
    tables = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}") for shard in range(3)
    ]
    assert all(table["slot"].to_pylist() == list(range(len(table))) for table in tables)
    assert sorted(
        text for table in tables for text in table["text"].to_pylist()
    ) == sorted(texts)
