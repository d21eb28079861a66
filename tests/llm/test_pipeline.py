from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from stationflow.scratch import materialize
from tests.llm.corpora import corpus, make_labels, make_prose, replace_words

CLEAN = [make_prose(60 + seed, seed) for seed in range(120)]
# Synthetic low-quality text.
JUNK = [make_prose(60 + seed, 200 + seed).replace(" ", "$$$ ") for seed in range(45)]
SHORT = [make_prose(20 + seed % 25, 300 + seed) for seed in range(60)]
BAD_HOST_TEXTS = [make_prose(100, 400)]
DUPLICATES = [CLEAN[100], replace_words(CLEAN[110], [50], 0)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    hosts = [f"site{i % 10}" for i in range(165)] + ["stubs"] * 61 + ["site0"] * 2
    docs = corpus(
        spark, CLEAN + JUNK + SHORT + BAD_HOST_TEXTS + DUPLICATES, sources=hosts
    )
    docs.write.parquet(str(path / "documents.parquet"))
    labels = make_labels(spark, [1] * len(CLEAN) + [0] * len(JUNK) + [1] * len(SHORT))
    labels.withColumnRenamed("label", "quality").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_each_stage_removes_expected_documents_and_remainder_is_packed(spark, folder):
    docs, removed = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered = materialize(stage(spark, docs, folder))
        assert filtered.schema == docs.schema
        removed.append([row.text for row in sorted(docs.exceptAll(filtered).collect())])
        docs = filtered
    assert removed == [JUNK, SHORT + BAD_HOST_TEXTS, DUPLICATES]

    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(chunk.doc_id for chunk in packed) == list(range(len(CLEAN)))
    assert all(
        chunk.length == chunk.doc_tokens == len(chunk.ids) / 4 for chunk in packed
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filters_do_not_modify_retained_edge_case_rows(
    spark, folder, odd_docs, name, stage
):
    conflicting_columns = [
        "score",
        "predicted",
        "n_words",
        "kept",
        "component_id",
        "n_shingles",
    ]
    docs = odd_docs.withColumns({column: lit("mine") for column in conflicting_columns})
    filtered = stage(spark, docs, folder)
    assert filtered.columns == docs.columns
    assert set() < set(filtered.collect()) <= set(docs.collect())


def test_packing_includes_all_edge_case_rows(spark, folder, odd_docs):
    docs = odd_docs.withColumns(
        {column: lit("mine") for column in ["ids", "start", "offset"]}
    )
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.filter("start = 0").count() == docs.count()


def test_empty_corpus_produces_no_chunks(spark, no_docs, tmp_path):
    for table in ("documents", "labels"):
        no_docs.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
