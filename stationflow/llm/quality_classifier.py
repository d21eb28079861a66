"""Quality classifier: kernel ridge regression on document statistics with probability calibration.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel, so training
only needs fixed-size normal equations, which each partition accumulates over its own rows. Keeping
the sums per fold gives every row an out-of-fold score, and isotonic regression on those scores
provides the calibration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod

from stationflow.llm import ragged
from stationflow.llm.batches import make_arrow_udf, map_texts
from stationflow.llm.corpus import MAX_LABELLED, sample_labelled_texts
from stationflow.llm.text_statistics import style_statistics
from stationflow.scratch import Scratch

_N_FOLDS = 5
# Ridge scores are clipped to [-1, 2] and binned in steps of 1/256 before calibration.
_STEPS_PER_UNIT = 256
_LOWEST_SCORE = -1.0
_HIGHEST_SCORE = 2.0
# Floor on the standard deviation, so scaling does not over-amplify near-constant statistics.
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return each row's features, with a constant 1 appended for the intercept."""
        cosines = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over ``features``, with a calibration curve from score to probability.

    Statistics are clipped to the training range, ``lowest`` to ``highest``. Outside that range the
    kernel approximation decays to noise, so a book would get an arbitrary score purely because of
    its length.
    """

    lowest: np.ndarray
    highest: np.ndarray
    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def quality_scores(self, texts: pa.BinaryArray) -> pa.DoubleArray:
        statistics = style_statistics(texts).clip(self.lowest, self.highest)
        ridge_scores = self.features(statistics) @ self.weights
        # Round off floating-point noise: a matrix product's low-order bits depend on row position.
        return pa.array(np.interp(ridge_scores, self.knots, self.chances).round(9))


def fit_isotonic_curve(
    groups: Sequence[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to ``(score, label sum, count)`` groups; return knots and values.

    Uses the pool adjacent violators algorithm, merging groups until their mean labels increase.
    """
    pools: list[tuple[float, float, float, int]] = []
    for score, label_sum, count in sorted(groups):
        min_score = score
        while pools and pools[-1][2] * count >= label_sum * pools[-1][3]:
            min_score, _, pooled_sum, pooled_count = pools.pop()
            label_sum, count = label_sum + pooled_sum, count + pooled_count
        pools.append((min_score, score, label_sum, count))
    curve = {
        knot: label_sum / count
        for *bounds, label_sum, count in pools
        for knot in bounds
    }
    return np.array(list(curve)), np.array(list(curve.values()))


def _statistics_lists(texts: pa.BinaryArray) -> pa.ListArray:
    return ragged.matrix_to_list_array(style_statistics(texts))


def _to_matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _partition_moments(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of ``Z'[Z y]``, ordered by fold, for a partition's features Z and labels y."""
    n_weights = len(features.phases) + 1
    moments = np.zeros((_N_FOLDS, n_weights, n_weights + 1))
    for batch in batches:
        rows = np.column_stack(
            [features(_to_matrix(batch["statistics"])), batch["label"]]
        )
        folds = batch["fold"].to_numpy()
        for fold in range(_N_FOLDS):
            fold_rows = rows[folds == fold]
            moments[fold] += fold_rows[:, :-1].T @ fold_rows
    equations = ragged.matrix_to_list_array(moments.reshape(-1, n_weights + 1))
    yield pa.record_batch([np.arange(len(equations)), equations], ["row", "moments"])


def _fold_moments(train_df: DataFrame, features: FourierFeatures) -> np.ndarray:
    moments_df = (
        train_df.mapInArrow(
            partial(_partition_moments, features=features),
            "row long, moments array<double>",
        )
        .groupBy("row")
        .agg(Summarizer.sum(array_to_vector(col("moments"))))
    )
    moments = np.stack(
        [equation.toArray() for _, equation in sorted(moments_df.collect())]
    )
    return moments.reshape(_N_FOLDS, len(features.phases) + 1, -1)


def _solve_ridge(moments: np.ndarray, penalty: float) -> np.ndarray:
    penalties = np.append(np.full(len(moments) - 1, penalty), 1e-9)
    return np.linalg.solve(moments[:, :-1] + np.diag(penalties), moments[:, -1])


def _fit_calibration(
    train_df: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def score_out_of_fold(statistics: pa.ListArray, folds: pa.Array) -> pa.DoubleArray:
        terms = features(_to_matrix(statistics)) * out_of_fold_weights[folds.to_numpy()]
        return pa.array(terms.sum(axis=1).clip(_LOWEST_SCORE, _HIGHEST_SCORE))

    score = make_arrow_udf(score_out_of_fold, "double")("statistics", "fold")
    bins_df = (
        train_df.select(score.alias("score"), "label")
        .groupBy(F.round(col("score") * _STEPS_PER_UNIT).alias("step"))
        .agg(avg("score"), F.sum("label"), F.count("*"))
    )
    return fit_isotonic_curve(bins_df.drop("step").collect())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    penalty: float = 0.1,
    max_labelled: int = MAX_LABELLED,
    seed: int = 0,
) -> QualityModel | None:
    """Train on the texts of at most ``max_labelled`` IDs from ``labels`` (``doc_id``, ``label``).

    Label 1 means high quality. Returns None if no document is labelled. If all labels are equal,
    the model gives every text the same score.
    """
    statistics = map_texts(_statistics_lists, "array<double>", "text").alias(
        "statistics"
    )
    fold = pmod(F.hash("doc_id"), _N_FOLDS).alias("fold")
    with Scratch(docs.sparkSession) as scratch:
        labelled_df = sample_labelled_texts(docs, labels, max_labelled)
        train_df = scratch.keep(
            labelled_df.select(statistics, "label", fold).hint("rebalance")
        )
        if train_df.isEmpty():
            return None
        summarize = Summarizer.metrics("min", "max", "std").summary
        (summary,) = train_df.agg(
            summarize(array_to_vector(train_df.statistics))
        ).first()
        min_values, max_values, stddevs = (vector.toArray() for vector in summary)
        bandwidths = np.maximum(stddevs, _MIN_SCALE) * np.sqrt(len(stddevs))
        features = FourierFeatures.draw(bandwidths, n_features, seed)

        moments_by_fold = _fold_moments(train_df, features)
        moments = moments_by_fold.sum(axis=0)
        out_of_fold_weights = np.stack(
            [_solve_ridge(moments - held_out, penalty) for held_out in moments_by_fold]
        )
        curve = _fit_calibration(train_df, features, out_of_fold_weights)
    return QualityModel(
        min_values, max_values, features, _solve_ridge(moments, penalty), *curve
    )


def with_quality(
    docs: DataFrame, model: QualityModel | None, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (probability of high quality) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the text, so duplicate rows get the same score. Null text is treated
    as empty. A text longer than any training example is not truncated, but its length statistic is
    clipped to the training maximum. Without a model, every text scores 0.5. Requires no shuffle.
    """
    score = map_texts(model.quality_scores, "double", "text") if model else lit(0.5)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
