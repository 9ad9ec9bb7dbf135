"""A document quality classifier trained by positive-unlabelled (PU) learning, with trusted documents as positives.

Given the class ``prior`` (the fraction of high-quality documents), the loss on negatives is the loss on all unlabelled
documents minus the contribution of the positives among them. This estimate is unbiased but can go negative, which
leads to overfitting, so it is clamped at zero (Kiryo et al., 2017). The prior is estimated from the score range with
the lowest ratio of unlabelled to trusted documents (Garg et al., 2021). All aggregations use the full dataset.
"""

from __future__ import annotations

import math
import operator
import string
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from siftmill.arrays import to_list_array, to_matrix
from siftmill.llm.rows import bytes_or_empty, column
from siftmill.operators.joins import salted_join
from siftmill.operators.sums import sum_over_batches
from siftmill.session import materialize

# Lowercase letters, uppercase letters, digits, sentence terminators, other punctuation, and symbols.
_BYTE_CLASSES = (
    *(string.ascii_lowercase, string.ascii_uppercase, string.digits),
    *(".?", ",;:'\"()-", "!#$%&*+/<=>@[]^_{|}~"),
)
_IS_IN_CLASS = np.array(
    [[chr(byte) in members for members in _BYTE_CLASSES] for byte in range(256)], float
)
_N_STATISTICS = len(_BYTE_CLASSES) + 7
_N_WEIGHTS = 2 * _N_STATISTICS + 1
_SCORE_BINS = 1000


def _compute_text_statistics(text: bytes) -> list[float]:
    """Compute byte-class frequency, length, repetition and layout statistics for a text."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _IS_IN_CLASS
    )
    return [
        *np.sqrt(class_counts / max(len(text), 1)),
        math.log(n_words),
        math.log1p(len(text) / n_words),
        math.log(n_words / n_lines),
        math.log1p(len(set(words))) / math.log1p(n_words),
        sum(map(operator.eq, words, words[1:])) / n_words,
        len(set(lines)) / n_lines,
        sum(line[-1] in b'.?!"' for line in lines) / n_lines,
    ]


def _build_statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(
        [_compute_text_statistics(text.as_py()) for text in texts], np.float32
    ).reshape(-1, _N_STATISTICS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on each text statistic's deviation above and below its mean over trusted documents."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        prior: float | None = None,
        penalty: float = 1e-4,
    ) -> QualityModel:
        """Train on all of ``docs`` as unlabelled examples, and on those whose id is in ``trusted`` as positives.

        Trusted documents should be a representative sample of the positives. ``prior`` is estimated if not given.
        Duplicate rows in ``docs`` each count, ids in ``trusted`` are deduplicated, and a null id is never trusted.
        If there are no trusted documents, the model is left untrained and every score is 0.5.
        """

        @arrow_udf("array<float>")
        def statistics_udf(texts: pa.Array) -> pa.Array:
            return to_list_array(_build_statistics_matrix(texts))

        labels_df = trusted.select(
            column(key).alias("id"), lit(True).alias("trusted")
        ).distinct()
        stats_df = docs.select(
            column(key).alias("id"),
            statistics_udf(bytes_or_empty(text)).alias("statistics"),
        )
        train_df = materialize(
            salted_join(stats_df, labels_df, "id", ["statistics"])
            .drop("id")
            .fillna(False, ["trusted"])
        )
        moments = sum_over_batches(train_df, _trusted_moments, 2 + 2 * _N_STATISTICS)
        (n_all, n_trusted), (mean, mean_square) = moments[:2], moments[2:].reshape(
            2, -1
        ) / max(moments[1], 1)
        model = cls(
            mean,
            np.sqrt(np.maximum(mean_square - mean**2, 1e-4)),
            np.zeros(_N_WEIGHTS),
            0.5,
        )
        if not n_trusted:
            return model
        # Small trusted sets have more sampling noise and need stronger regularization.
        risk = _NonNegativeRisk(train_df, n_all, n_trusted, penalty + 1 / n_trusted)
        if prior is None:
            model = risk.minimize(model, tolerance=1e-3)
            prior = _estimate_prior(
                sum_over_batches(
                    train_df, partial(_score_histograms, model), 2 * _SCORE_BINS
                )
            )
        return risk.minimize(replace(model, prior=prior), tolerance=1e-4)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = (statistics - self.center) / self.scale
        log_excess = np.log1p(np.maximum(np.hstack([z_scores, -z_scores]) - 1, 0))
        return np.hstack([np.ones((len(statistics), 1)), log_excess])

    def chances(self, statistics: np.ndarray) -> np.ndarray:
        return _sigmoid(np.einsum("if,f->i", self.features(statistics), self.weights))

    def score(self, text: str = "text") -> Column:
        """Return the probability that a text is high quality. Null texts are treated as empty."""

        @arrow_udf("double")
        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(self.chances(_build_statistics_matrix(texts)))

        return predict(bytes_or_empty(text))


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return to_matrix(batch["statistics"]).astype(float), batch["trusted"].to_numpy(
        zero_copy_only=False
    )


def _trusted_moments(batch: pa.RecordBatch) -> np.ndarray:
    statistics, is_trusted = _unpack_batch(batch)
    positives = statistics[is_trusted]
    return np.concatenate(
        [
            [len(statistics), len(positives)],
            positives.sum(axis=0),
            (positives**2).sum(axis=0),
        ]
    )


def _score_histograms(model: QualityModel, batch: pa.RecordBatch) -> np.ndarray:
    statistics, is_trusted = _unpack_batch(batch)
    scores = model.chances(statistics)
    return np.concatenate(
        [
            np.histogram(values, _SCORE_BINS, (0, 1))[0]
            for values in (scores, scores[is_trusted])
        ]
    )


def _estimate_prior(histograms: np.ndarray) -> float:
    """Estimate the class prior from the unlabelled and trusted score histograms.

    Above a threshold that only positives reach, the unlabelled fraction equals the prior times the trusted fraction.
    """
    tail_counts = histograms.reshape(2, -1)[:, ::-1].cumsum(axis=1)
    totals = tail_counts[:, -1:]
    unlabelled_frac, trusted_frac = (tail_counts / totals)[:, tail_counts[1] > 0]
    best_bin = np.argmin((unlabelled_frac + (1 / np.sqrt(totals)).sum()) / trusted_frac)
    return min(float(unlabelled_frac[best_bin] / trusted_frac[best_bin]), 1.0)


def _loss_sums(model: QualityModel, batch: pa.RecordBatch) -> np.ndarray:
    """Sum the logistic loss, gradient and Hessian for trusted as positive, trusted as negative and all as negative."""
    statistics, is_trusted = _unpack_batch(batch)
    features, sums = model.features(statistics), []
    for rows in (-features[is_trusted], features[is_trusted], features):
        logits = rows @ model.weights
        probs = _sigmoid(logits)
        sums += [
            [np.logaddexp(0, logits).sum()],
            probs @ rows,
            ((rows.T * probs * (1 - probs)) @ rows).ravel(),
        ]
    return np.concatenate(sums)


@dataclass(frozen=True)
class _NonNegativeRisk:
    """The non-negative PU risk ``positive + max(0, negative)`` with a ridge penalty. It is convex in the weights."""

    table: DataFrame
    n_all: float
    n_trusted: float
    penalty: float

    def minimize(
        self, model: QualityModel, tolerance: float, max_iter: int = 50
    ) -> QualityModel:
        """Run Newton's method with one table scan per iteration, halving any step that increases the risk."""
        best_risk, step = np.inf, np.zeros(_N_WEIGHTS)
        for _ in range(max_iter):
            candidate = replace(model, weights=model.weights + step)
            positive, negative = self._parts(candidate)
            risk = positive[0] + max(negative[0], 0)
            if risk > best_risk:
                step /= 2
                continue
            model, best_risk = candidate, risk
            step, predicted_risk = _newton_step(positive, negative)
            if risk - predicted_risk < tolerance:
                break
        return model

    def _parts(self, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the regularized positive risk and the negative risk, each as its value, gradient and Hessian."""
        sums = sum_over_batches(
            self.table, partial(_loss_sums, model), 3 * (1 + _N_WEIGHTS + _N_WEIGHTS**2)
        )
        trusted_as_pos, trusted_as_neg, all_as_neg = sums.reshape(3, -1)
        ridge = np.concatenate(
            [
                [model.weights @ model.weights / 2],
                model.weights,
                np.eye(_N_WEIGHTS).ravel(),
            ]
        )
        weight = model.prior / self.n_trusted
        return (
            weight * trusted_as_pos + self.penalty * ridge,
            all_as_neg / self.n_all - weight * trusted_as_neg,
        )


def _newton_step(
    positive: np.ndarray, negative: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the step that minimizes ``positive + max(0, negative)``, and the predicted risk after that step.

    Both terms are approximated as quadratics. The result is the Newton step of ``positive + multiplier * negative``
    for the smallest multiplier, capped at 1, that reduces ``negative`` to zero.
    """

    def unpack_derivatives(term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return term[1 : 1 + _N_WEIGHTS], term[1 + _N_WEIGHTS :].reshape(_N_WEIGHTS, -1)

    def predict_risk(term: np.ndarray, step: np.ndarray) -> float:
        gradient, hessian = unpack_derivatives(term)
        return term[0] + gradient @ step + step @ hessian @ step / 2

    low, high = 0.0, 1.0
    for _ in range(30):
        multiplier = (low + high) / 2
        gradient, hessian = unpack_derivatives(positive + multiplier * negative)
        step = np.linalg.solve(hessian, -gradient)
        low, high = (
            (multiplier, high)
            if predict_risk(negative, step) > 0
            else (low, multiplier)
        )
    return step, predict_risk(positive, step) + max(predict_risk(negative, step), 0)
