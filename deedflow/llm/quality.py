"""Quality classifier based on regularized quadratic discriminant analysis of text statistics.

See Friedman, "Regularized Discriminant Analysis" (1989). Each class is modeled as a Gaussian whose
covariance is shrunk toward the pooled covariance and then toward the overall feature variances.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from deedflow.llm.documents import text_or_empty
from deedflow.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    ship_package,
    make_text_udf,
)
from deedflow.llm.text_statistics import STATISTICS, compute_text_statistics
from deedflow.operators.joins import salted_lookup
from deedflow.sources.scratch import Scratch

_NUM_FEATURES = len(STATISTICS)
_MIN_VARIANCE = 1e-4
_EVIDENCE_BIN_WIDTH = 0.01


class Gaussian(NamedTuple):
    """A multivariate normal, stored as its mean and its covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, omitting the constant that depends only on the dimension."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(self.whitening.diagonal()).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Gaussians for labels 0 and 1, with a linear calibration from evidence to log odds."""

    classes: tuple[Gaussian, Gaussian]
    slope: float = 1.0
    intercept: float = 0.0

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio, arcsinh-compressed because real data is heavy-tailed."""
        negative, positive = self.classes
        return np.arcsinh(
            positive.log_density(features) - negative.log_density(features)
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * self.evidence(features) + self.intercept)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add `statistics`, the classifier's feature vector. Null text is treated as empty."""
    statistics_udf = make_text_udf(
        docs.sparkSession, _compute_statistics, "statistics ARRAY<DOUBLE>"
    )
    return docs.withColumn("statistics", statistics_udf(text_or_empty())["statistics"])


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.01,
) -> QualityModel:
    """Fit on all `with_statistics` rows whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    `pooling` is the weight of the pooled covariance in each class covariance, and `shrinkage` is
    the weight of the diagonal. Other labels, null ids and ids with conflicting labels are ignored.
    If either class is missing, every text is scored with the smoothed fraction of label 1 (0.5 if
    there are no labels). Only moment sums and a histogram are collected to the driver.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
        )
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter("label = highest")
    )
    doc_features = features_df.select(col("doc_id").cast("long"), "statistics")
    with Scratch(features_df.sparkSession) as scratch:
        examples = salted_lookup(doc_features, valid_labels, ["doc_id"], "inner")
        examples = scratch.store(examples.select("label", "statistics"))
        moments = _sum_moments(examples)
        num_negative, num_positive = moments[:, 0, 0]
        if not (num_negative and num_positive):
            std_normal = Gaussian.of(np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES))
            return QualityModel(
                (std_normal, std_normal),
                intercept=np.log((num_positive + 1) / (num_negative + 1)),
            )
        return _calibrate_model(
            QualityModel(fit_regularized_gaussians(moments, pooling, shrinkage)),
            examples,
        )


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1, to the output of `with_statistics`."""
    ship_package(features_df.sparkSession)

    @arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.scores(_to_feature_matrix(statistics)))

    return features_df.withColumn("score", score("statistics"))


def fit_regularized_gaussians(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> tuple[Gaussian, ...]:
    """Fit one regularized Gaussian per class from its summed outer products of (1, features)."""

    def compute_mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / sums[0, 0]
        return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

    means, covariances = zip(*map(compute_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=moments[:, 0, 0])
    _, overall_cov = compute_mean_and_covariance(moments.sum(axis=0))
    diagonal_cov = np.diag(np.maximum(overall_cov.diagonal(), _MIN_VARIANCE))
    blended_covs = [
        (1 - pooling) * covariance + pooling * pooled_cov for covariance in covariances
    ]
    return tuple(
        Gaussian.of(mean, (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov)
        for mean, blended_cov in zip(means, blended_covs)
    )


def _compute_statistics(texts: pa.Array) -> Columns:
    return {
        "statistics": pa.FixedSizeListArray.from_arrays(
            compute_text_statistics(texts).ravel(), _NUM_FEATURES
        )
    }


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _NUM_FEATURES)


def _iter_examples(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield batch["label"].to_numpy(), _to_feature_matrix(batch["statistics"])


def _sum_moments(examples: DataFrame) -> np.ndarray:
    partial_sums = map_batches(
        examples, _compute_partition_moments, "cell INT, sum DOUBLE"
    )
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for flat_index, total in partial_sums.groupBy("cell").sum("sum").collect():
        moments.flat[flat_index] = total
    return moments


def _compute_partition_moments(batches: Batches) -> Iterator[Columns]:
    sums = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for labels, features in _iter_examples(batches):
        design_matrix = np.column_stack([np.ones(len(features)), features])
        for label in (0, 1):
            sums[label] += (
                design_matrix[labels == label].T @ design_matrix[labels == label]
            )
    yield {"cell": np.arange(sums.size), "sum": sums.ravel()}


def _calibrate_model(model: QualityModel, examples: DataFrame) -> QualityModel:
    """Calibrate the model with Platt scaling, fit on a fine-grained evidence histogram of all examples."""
    binned = map_batches(
        examples, partial(_bin_evidence, model), "step BIGINT, label INT"
    )
    histogram = binned.groupBy("step", "label").count().collect()
    bins, labels, counts = np.array(sorted(histogram)).T
    num_negative, num_positive = np.bincount(labels, counts)
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design_matrix = np.column_stack([bins * _EVIDENCE_BIN_WIDTH, np.ones(len(bins))])

    # The logistic loss has curvature at most 1/4, so Newton steps using that bound never overshoot.
    inverse_hessian_bound = np.linalg.pinv(design_matrix.T * counts @ design_matrix / 4)
    coefs = np.zeros(2)
    for _ in range(5000):
        update = inverse_hessian_bound @ (
            design_matrix.T @ (counts * (targets - _logistic(design_matrix @ coefs)))
        )
        coefs += update
        if np.abs(update).max() < 1e-6:
            break
    return replace(model, slope=float(coefs[0]), intercept=float(coefs[1]))


def _bin_evidence(model: QualityModel, batches: Batches) -> Iterator[Columns]:
    for labels, features in _iter_examples(batches):
        bins = np.rint(model.evidence(features) / _EVIDENCE_BIN_WIDTH).astype(np.int64)
        yield {"step": bins, "label": labels}


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
