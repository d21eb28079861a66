"""Predefined queries over a corpus directory with ``documents`` and ``labels`` Parquet datasets."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, lit, sha2

from stationflow.llm.batches import utf8
from stationflow.llm.byte_bpe import (
    TOKEN_ID_DTYPE,
    ByteBpe,
    token_count,
    with_round_trip,
)
from stationflow.llm.cached_tokenizer import CachedTokenizer
from stationflow.llm.corpus import (
    is_held_out,
    read_documents,
    read_training_labels,
    tokenizer_file,
)
from stationflow.llm.host_rules import with_host_verdicts, with_rule_counts
from stationflow.llm.length_histogram import context_limit_stats, length_histogram
from stationflow.llm.licenses import with_licenses
from stationflow.llm.near_duplicates import find_near_duplicates
from stationflow.llm.packing import chunk_documents, choose_bucket_count, pack_chunks
from stationflow.llm.quality_classifier import fit_quality_model, with_quality
from stationflow.llm.sharding import assign_shards, with_load_metrics
from stationflow.llm.toxicity import fit_toxicity_model, with_toxicity

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
N_SHARDS = 24

# Equivalent reference queries for DuckDB, run against a view named ``documents``.
HOST_RULE_VERDICTS_SQL = (files(__package__) / "host_rule_verdicts.sql").read_text()
NEAR_DUPLICATE_GROUPS_SQL = (
    files(__package__) / "near_duplicate_groups.sql"
).read_text()


def _load_byte_vocabulary(tokenizer_dir: str | None) -> ByteBpe:
    return ByteBpe.from_rank_file(tokenizer_file(BYTE_RANKS_FILE, tokenizer_dir))


def _select_predictions(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of high quality; training excludes held-out labels."""
    docs = read_documents(spark, sf_dir)
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    return _select_predictions(with_quality(docs, model))


def host_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule counts and whether it passes the rule and host-level filters."""
    docs = read_documents(spark, sf_dir).select("doc_id", "source", "text")
    return with_host_verdicts(with_rule_counts(docs).drop("text")).drop("source")


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the documents and tokens that fit each context limit, up to the longest document."""
    n_tokens = token_count(_load_byte_vocabulary(tokenizer_dir))
    return context_limit_stats(
        length_histogram(read_documents(spark, sf_dir), n_tokens)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic; training excludes held-out labels."""
    docs = read_documents(spark, sf_dir)
    model = fit_toxicity_model(docs, read_training_labels(spark, sf_dir, "toxic"))
    return _select_predictions(with_toxicity(docs, model))


def shard_manifest(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a manifest of document slots and checksums for 24 balanced shards.

    Shards are balanced by bytes, tokens and rows. The ``law`` column names the sharding guarantee:
    near-equal byte sizes. Assignments are not guaranteed to be stable when a shard is added, so
    ``grown_shard`` is always null.
    """
    metrics_df = with_load_metrics(
        read_documents(spark, sf_dir), token_count(_load_byte_vocabulary(tokenizer_dir))
    )
    checksum = crc32(utf8("text")).alias("text_crc32")
    entries_df = metrics_df.select("doc_id", "size", checksum, "n_tokens", "group")
    return assign_shards(entries_df, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses that each document mentions or quotes, with their positions."""
    return with_licenses(read_documents(spark, sf_dir).select("doc_id", "text")).drop(
        "text"
    )


def packing_layout(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's checksum and position in the packed 2048-token sequences."""
    docs = read_documents(spark, sf_dir)
    chunks_df = chunk_documents(
        docs, CachedTokenizer(tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir))
    )
    checksum = crc32("ids").alias("ids_crc32")
    entries_df = chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_chunks(entries_df, choose_bucket_count(docs))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return find_near_duplicates(read_documents(spark, sf_dir))


def encoding_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    return with_round_trip(
        read_documents(spark, sf_dir), _load_byte_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
