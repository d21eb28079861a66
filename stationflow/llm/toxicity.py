"""A toxicity classifier: logistic regression on character n-grams with naive Bayes scaling.

Each feature is a binary n-gram indicator scaled by its toxic-to-clean log-count ratio (Wang and
Manning, ACL 2012), so the n-grams that naive Bayes finds most informative are regularised least.
Using presence rather than frequency lets a single insult count in a text of any length, and
character n-grams match its inflections in any language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log, when
from pyspark.sql.pandas.types import to_arrow_type

from stationflow.llm import ragged
from stationflow.llm.batches import map_texts, prepare_workers, slice_by_bytes, utf8
from stationflow.llm.corpus import MAX_LABELLED, sample_labelled_texts
from stationflow.llm.words import TokenizedTexts
from stationflow.schemas import INT, schema
from stationflow.scratch import Scratch

# Longer n-grams distinguish slurs from harmless words made of the same syllables.
NGRAM_SIZES = (4, 6, 8)
_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _hash_char_ngrams(vocabulary: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each word, lower-cased and padded with a space at both ends.

    Returns a hash matrix (one row per character, one column per n-gram size) and the word index
    of each row. N-grams that would cross a word boundary are marked -1.
    """
    padded = b"".join(b" %b \n" % word for word in vocabulary.to_pylist())
    characters = np.frombuffer(
        padded.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
    )
    is_separator = characters == ord("\n")
    hashes = np.full((len(characters), len(NGRAM_SIZES)), -1, np.int32)
    state = np.zeros(len(characters), np.uint32)
    crosses_boundary = np.zeros(len(characters), bool)
    for size in range(1, max(NGRAM_SIZES) + 1):
        last_chars = characters[size - 1 :]
        state = (
            state[: len(last_chars)] ^ (state[: len(last_chars)] >> 15) ^ last_chars
        ) * _HASH_MULTIPLIER
        crosses_boundary = (
            crosses_boundary[: len(last_chars)] | is_separator[size - 1 :]
        )
        if size in NGRAM_SIZES:
            buckets = (state >> (32 - _HASH_BITS)).view(np.int32)
            hashes[: len(last_chars), NGRAM_SIZES.index(size)] = np.where(
                crosses_boundary, -1, buckets
            )
    return hashes, np.cumsum(is_separator)


def present_ngrams(
    texts: pa.BinaryArray, among: np.ndarray | None = None
) -> pa.ListArray:
    """Return each text's sorted, distinct n-gram hashes, optionally restricted to ``among``."""
    tokens = TokenizedTexts.of(texts)
    hashes, word_indices = _hash_char_ngrams(tokens.vocabulary)
    hash_mask = np.zeros((1 << _HASH_BITS) + 1, bool)
    hash_mask[slice(-1) if among is None else among] = True
    flat_indices = np.flatnonzero(hash_mask[hashes])
    ngram_counts = np.bincount(
        word_indices[flat_indices // len(NGRAM_SIZES)], minlength=len(tokens.vocabulary)
    )
    hashes_by_word = ragged.to_list_array(
        hashes.ravel()[flat_indices], ragged.lengths_to_offsets(ngram_counts)
    )

    has_ngrams = ngram_counts[tokens.codes] > 0
    row_word_keys = ragged.distinct(
        tokens.rows[has_ngrams] << 32 | tokens.codes[has_ngrams]
    )
    rows = row_word_keys >> 32
    word_codes = row_word_keys & 0xFFFFFFFF
    flat_hashes = hashes_by_word.take(word_codes).flatten().to_numpy()
    row_hash_keys = ragged.distinct(
        np.repeat(rows, ngram_counts[word_codes]) << 32 | flat_hashes
    )
    offsets = np.searchsorted(row_hash_keys, np.arange(len(texts) + 1) << 32)
    return ragged.to_list_array(row_hash_keys.astype(np.int32), offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: a text's log-odds are ``bias`` plus the ``weights`` of its ``ngrams``."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float

    def toxicity_scores(self, texts: pa.BinaryArray) -> pa.DoubleArray:
        text_ngrams = present_ngrams(texts, self.ngrams)
        weights = self.weights[
            np.searchsorted(self.ngrams, text_ngrams.flatten().to_numpy())
        ]
        rows = ragged.offsets_to_row_indices(text_ngrams.offsets.to_numpy())
        log_odds = self.bias + np.bincount(rows, weights, len(texts))
        return pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))


def _partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts that contain each n-gram within one partition."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for batch in batches:
        for label, label_counts in enumerate(counts):
            for texts in slice_by_bytes(
                batch["text"].filter(batch["label"].to_numpy() == label)
            ):
                np.add.at(
                    label_counts,
                    present_ngrams(texts).flatten().to_numpy(),
                    np.int32(1),
                )
    seen = np.flatnonzero(counts[0] | counts[1])
    yield pa.record_batch([seen, *counts[:, seen]], ["ngram", "clean", "toxic"])


def _likelihood_ratio_statistic(n_clean: int, n_toxic: int) -> Column:
    """Return the likelihood-ratio (G-test) statistic for independence of n-gram and label."""

    def log_likelihood(clean: Column, toxic: Column) -> Column:
        terms = (
            when(n > 0, n * log(n / (clean + toxic))).otherwise(0)
            for n in (clean, toxic)
        )
        return sum(terms)

    clean, toxic = col("clean"), col("toxic")
    alternative_ll = log_likelihood(clean, toxic) + log_likelihood(
        n_clean - clean, n_toxic - toxic
    )
    return 2 * (alternative_ll - log_likelihood(lit(n_clean), lit(n_toxic)))


def log_count_ratios(counts: DataFrame) -> DataFrame:
    """Add ``ratio``, each n-gram's Laplace-smoothed log-count ratio of ``toxic`` to ``clean``."""
    clean = col("clean") + 1
    toxic = col("toxic") + 1
    total_clean, total_toxic = counts.agg(F.sum(clean), F.sum(toxic)).first()
    return counts.withColumn(
        "ratio", log((toxic / total_toxic) / (clean / total_clean))
    )


def _scaled_features(
    ngrams_df: DataFrame, ngrams: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Convert each row's ``ngrams`` to a sparse ``features`` vector of ratios; keep ``label``."""
    fields = list(to_arrow_type(VectorUDT.sqlType()))

    def to_sparse_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = ragged.lengths_to_offsets(
                batch["ngrams"].value_lengths().to_numpy()
            )
            indices = np.searchsorted(
                ngrams, batch["ngrams"].flatten().to_numpy()
            ).astype(np.int32)
            # Spark stores a vector as its type (0 is sparse), size, indices and values.
            parts = [
                np.zeros(len(batch), np.int8),
                np.full(len(batch), len(ngrams), np.int32),
                ragged.to_list_array(indices, offsets),
                ragged.to_list_array(ratios[indices], offsets),
            ]
            arrays = [
                pa.array(part).cast(field.type) for part, field in zip(parts, fields)
            ]
            features = pa.StructArray.from_arrays(arrays, fields=fields)
            yield pa.record_batch([features, batch["label"]], ["features", "label"])

    return ngrams_df.mapInArrow(
        to_sparse_vectors, schema(features=VectorUDT(), label=INT)
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    min_lr_statistic: float = 20.0,
    penalty: float = 0.1,
    max_labelled: int = MAX_LABELLED,
) -> ToxicityModel:
    """Fit the model on at most ``max_labelled`` documents from ``labels`` (``doc_id``, ``label``).

    Label 1 is toxic. Examples are deduplicated by text and label, since copies add no evidence.
    Every n-gram with a likelihood-ratio statistic of at least ``min_lr_statistic`` is selected, so
    only the hash space bounds the feature count; the default admits 1 in 100,000 n-grams by chance.
    If none qualify (e.g. one class or no labels), every text scores the smoothed toxic class prior.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    with Scratch(spark) as scratch:
        labelled = (
            sample_labelled_texts(docs, labels, max_labelled)
            .select("text", "label")
            .distinct()
        )
        examples = scratch.keep(labelled.select(utf8("text").alias("text"), "label"))
        n_clean, n_toxic = examples.agg(
            *(count_if(examples.label == k) for k in (0, 1))
        ).first()
        counts = scratch.keep(
            examples.mapInArrow(_partition_counts, "ngram long, clean int, toxic int")
            .groupBy("ngram")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        )
        lr_statistic = _likelihood_ratio_statistic(n_clean, n_toxic)
        significant_df = log_count_ratios(counts).where(
            lr_statistic >= min_lr_statistic
        )
        selected = significant_df.select("ngram", "ratio").toArrow().sort_by("ngram")
        ngrams = selected["ngram"].to_numpy().astype(np.int32)
        ratios = selected["ratio"].to_numpy()
        if not selected.num_rows:
            return ToxicityModel(
                ngrams, ratios, math.log((n_toxic + 1) / (n_clean + 1))
            )

        ngrams_col = map_texts(
            partial(present_ngrams, among=ngrams), "array<int>", "text"
        )
        ngrams_df = scratch.keep(
            examples.select(ngrams_col.alias("ngrams"), "label").hint("rebalance")
        )
        regression = LogisticRegression(
            regParam=penalty / (n_clean + n_toxic), standardization=False, tol=1e-4
        ).fit(_scaled_features(ngrams_df, ngrams, ratios))
    return ToxicityModel(
        ngrams, regression.coefficients.toArray() * ratios, regression.intercept
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the text, so duplicate rows get the same score. A null or empty text
    has no n-grams and is scored from the model's bias alone. No shuffle is required.
    """
    score = map_texts(model.toxicity_scores, "double", "text")
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
