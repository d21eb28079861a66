"""Read corpus tables and sample labelled texts for classifier training."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from stationflow.schemas import BIGINT, INT, TEXT, schema
from stationflow.session import apply_defaults
from stationflow.sources.inputs import ensure_parallelism

DOCUMENTS_SCHEMA = schema(
    doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT
)
LABELS_SCHEMA = schema(doc_id=BIGINT, quality=INT, toxic=INT)

MAX_LABELLED = 50_000


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    reader = apply_defaults(spark).read.schema(DOCUMENTS_SCHEMA)
    return ensure_parallelism(reader.parquet(f"{corpus_dir}/documents.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of ids reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def read_training_labels(
    spark: SparkSession, corpus_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label`` (from ``label_col``), excluding the holdout set."""
    labels = spark.read.schema(LABELS_SCHEMA).parquet(f"{corpus_dir}/labels.parquet")
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_labelled`` ids, sampled by hash.

    Labels other than 0 and 1 are ignored, and an id with both is labelled 1. The limit keeps the
    labels small enough to broadcast, which avoids shuffling the texts.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
