"""Four-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. The
filtering stages preserve all input columns, regardless of their names. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from stationflow.llm.cached_tokenizer import CachedTokenizer
from stationflow.llm.carried import pack_passthrough, unpack_passthrough
from stationflow.llm.corpus import read_documents, read_training_labels, tokenizer_file
from stationflow.llm.host_rules import drop_failing
from stationflow.llm.near_duplicates import drop_near_duplicates
from stationflow.llm.packing import chunk_documents, choose_bucket_count, pack_chunks
from stationflow.llm.quality_classifier import fit_quality_model, with_quality
from stationflow.llm.queries import WORD_TOKENIZER_FILE
from stationflow.scratch import new_scratch_path, materialize_to_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and drop documents that score below 0.5.

    Null text is treated as empty, and duplicate rows score the same. With no labels, keep all rows.
    """
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    return unpack_passthrough(
        with_quality(pack_passthrough(docs, "text"), model).filter("predicted = 1")
    )


def keep_passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from hosts where most fail.

    Null or empty text counts as too short. Rows without a source are evaluated on text alone, and
    duplicate rows get the same result.
    """
    return drop_failing(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and one row per duplicate id.

    Rows with no words or no id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into 2048-token sequences.

    Every row is packed; null or empty text produces only the EOS token.
    """
    chunks = chunk_documents(docs, CachedTokenizer(tokenizer_file(WORD_TOKENIZER_FILE)))
    return pack_chunks(chunks, choose_bucket_count(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_passing_rules),
    ("near_duplicates", keep_one_per_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each output to the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        docs = materialize_to_path(
            spark, stage(spark, docs, sf_dir), f"{scratch_dir}/{name}"
        )
    return docs
