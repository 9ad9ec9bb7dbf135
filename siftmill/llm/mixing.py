"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` contributes an expected ``r * t * p[d]`` tokens
to domain ``d``. The rates minimize the squared errors between these totals and the targets, each divided by the
domain's available tokens. They are fitted by accelerated projected gradient descent over all documents.

Each step updates a rate by the dot product of its posteriors and one small vector of scaled residuals. No rate
table has to be rewritten: each task replays the steps on its own rows, and a failed task can simply be retried.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    xxhash64,
)

from siftmill.arrays import to_list_array, to_matrix
from siftmill.functions.literals import array_literal
from siftmill.llm.domains import DomainClassifier
from siftmill.llm.rows import (
    bytes_or_empty,
    document_key,
    expand_row_struct,
    to_row_struct,
)
from siftmill.memory import run_and_release_memory
from siftmill.operators.sums import sum_over_batches
from siftmill.session import materialize, small_batches

log = logging.getLogger(__name__)


def _token_count(text: str, tokens: Column | None) -> Column:
    @arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array([len(value.as_py().split()) for value in texts], pa.int64())

    return (
        count_words(bytes_or_empty(text))
        if tokens is None
        else greatest(tokens, lit(0))
    ).alias("n_tokens")


@dataclass(frozen=True)
class DescentState:
    """Gradient descent history from which any document's sampling rate can be recomputed."""

    start: float
    steps: tuple[np.ndarray, ...] = ()
    scale: float = 1.0

    def replay(
        self, posteriors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Replay all steps and return the rates, the Nesterov lookahead point and the last projected gradient."""
        rates = lookahead = prev_lookahead = np.full(len(posteriors), self.start, float)
        for step, residuals in enumerate(self.steps):
            prev_rates = rates
            rates = np.maximum(
                lookahead - np.einsum("id,d->i", posteriors, residuals), 0
            )
            prev_lookahead = lookahead
            lookahead = rates + step / (step + 3) * (rates - prev_rates)
        return self.scale * rates, self.scale * lookahead, prev_lookahead - rates


def _token_sums(descent: DescentState, batch: pa.RecordBatch) -> np.ndarray:
    """Return per-domain token totals at the current and lookahead rates, followed by the squared projected gradient."""
    posteriors = to_matrix(batch["posteriors"])
    tokens = batch["n_tokens"].to_numpy()
    rates, lookahead, gradient = descent.replay(posteriors)
    return np.append(
        (np.stack([rates, lookahead]) * tokens) @ posteriors, tokens @ gradient**2
    )


def _compute_max_rate(posteriors_df: DataFrame, descent: DescentState) -> float:
    @arrow_udf("double")
    def compute_rates(posteriors: pa.Array) -> pa.Array:
        return pa.array(descent.replay(to_matrix(posteriors))[0])

    return posteriors_df.agg(F.max(compute_rates("posteriors"))).first()[0] or 0.0


def fit_rates(
    posteriors_df: DataFrame,
    shares: np.ndarray,
    total_tokens: float | None = None,
    max_rate: float | None = None,
    tolerance: float = 1e-4,
) -> tuple[DescentState, np.ndarray, np.ndarray]:
    """Fit nonnegative rates to ``(n_tokens, posteriors)`` rows; return the state, target tokens and expected tokens.

    Iteration stops when every total is within ``tolerance * total_tokens`` of its target, or when the projected
    gradient vanishes. In the latter case the targets are infeasible, and the best fit is returned with a warning.

    If ``max_rate`` is set and any rate exceeds it, all rates and targets are scaled down by the same factor, which
    reduces the token count but preserves the domain proportions.
    """
    if max_rate is not None and not max_rate > 0:
        raise ValueError("max_rate must be positive")

    def compute_totals(descent: DescentState) -> tuple[np.ndarray, np.ndarray, float]:
        sums = sum_over_batches(
            posteriors_df, partial(_token_sums, descent), 2 * len(shares) + 1
        )
        return *sums[:-1].reshape(2, -1), sums[-1]

    available = compute_totals(DescentState(1.0))[0]
    budget = available.sum() if total_tokens is None else total_tokens
    targets = budget * shares
    descent = DescentState(budget / available.sum() if available.any() else 1.0)
    expected = lookahead = available * descent.start
    while np.abs(expected - targets).max() > tolerance * budget:
        # This scaling bounds the curvature by 1, so a unit step never overshoots.
        residuals = np.divide(
            lookahead - targets,
            available,
            out=np.zeros_like(targets),
            where=available > 0,
        )
        descent = replace(descent, steps=(*descent.steps, residuals))
        expected, lookahead, squared_gradient = compute_totals(descent)
        if squared_gradient <= available.sum() * (tolerance * descent.start / 10) ** 2:
            break
    if np.abs(expected - targets).max() > 10 * tolerance * budget:
        log.warning(
            "the mixture is expected to hold %s tokens, not %s",
            expected.round(),
            targets.round(),
        )
    if (
        max_rate is not None
        and (highest_rate := _compute_max_rate(posteriors_df, descent)) > max_rate
    ):
        descent = replace(descent, scale=np.nextafter(max_rate / highest_rate, 0))
    return descent, descent.scale * targets, descent.scale * expected


@dataclass(frozen=True)
class Mixture:
    """Fitted document sampling rates, with the target and expected token counts for each domain."""

    classifier: DomainClassifier
    descent: DescentState
    target_tokens: Mapping[str, float]
    expected_tokens: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        weights: Mapping[str, float],
        text: str = "text",
        tokens: Column | None = None,
        **options,
    ) -> Mixture:
        """Fit rates that allocate the total token count of ``docs`` by ``weights``, passing ``options`` to ``fit_rates``.

        ``tokens`` is the per-document token count and defaults to the word count. Domains without a weight get a
        target of zero. Weights of domains unknown to the classifier are redistributed among the others; if no
        positive weight remains, every rate is 1.
        """
        if any(not 0 <= weight < np.inf for weight in weights.values()):
            raise ValueError("weights must be finite and not negative")
        if unknown_domains := weights.keys() - set(classifier.domains):
            log.warning(
                "there are no labelled documents of %s", sorted(unknown_domains)
            )
        shares = np.array(
            [weights.get(domain, 0.0) for domain in classifier.domains], float
        )
        if not shares.any():
            return cls(classifier, DescentState(1.0), {}, {})
        columns = _token_count(text, tokens), classifier.posteriors(text).alias(
            "posteriors"
        )
        with small_batches(docs.sparkSession):
            posteriors_df = materialize(docs.select(*columns))
        descent, *totals = fit_rates(posteriors_df, shares / shares.sum(), **options)
        return cls(
            classifier,
            descent,
            *(dict(zip(classifier.domains, values.tolist())) for values in totals),
        )

    @property
    def target_gap(self) -> float:
        """Largest per-domain difference between expected and target tokens, as a fraction of total target tokens."""
        errors = (
            abs(self.expected_tokens[domain] - target)
            for domain, target in self.target_tokens.items()
        )
        return max(errors, default=0.0) / (sum(self.target_tokens.values()) or 1)

    def assign(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        tokens: Column | None = None,
        seed: int = 0,
    ) -> DataFrame:
        """Add ``n_tokens``, ``posteriors`` (by domain), ``rate`` and ``n_copies`` (the stochastically rounded rate).

        Rounding depends only on the seed, id and text, so retries and duplicate rows get the same result. Empty or
        null text has no tokens and does not affect any total.
        """

        @arrow_udf("posteriors array<double>, rate double")
        def predict_rates(texts: pa.Array) -> pa.Array:
            posteriors = run_and_release_memory(self.classifier.predict, texts)
            rates = self.descent.replay(posteriors)[0]
            return pa.StructArray.from_arrays(
                [to_list_array(posteriors), pa.array(rates)], ["posteriors", "rate"]
            )

        uniform_draw = (
            pmod(xxhash64(lit(seed), document_key(key, text)), 2**32) / 2**32
        ).alias("draw")
        rates_df = docs.select(
            to_row_struct(docs),
            uniform_draw,
            _token_count(text, tokens),
            predict_rates(bytes_or_empty(text)).alias("fitted"),
        )
        new_cols = {
            "n_tokens": col("n_tokens"),
            "posteriors": map_from_arrays(
                array_literal(self.classifier.domains, "string"), "fitted.posteriors"
            ),
            "rate": col("fitted.rate"),
            "n_copies": floor(col("fitted.rate") + col("draw")).cast("int"),
        }
        return expand_row_struct(rates_df, new_cols)

    def sample(self, docs: DataFrame, **options) -> DataFrame:
        """Return the resampled corpus: each ``assign`` row repeated ``n_copies`` times, with a 1-based ``copy_no``."""
        assigned = self.assign(docs, **options)
        copy_numbers = F.slice(sequence(lit(0), "n_copies"), 2, col("n_copies"))
        copies = assigned.select(
            to_row_struct(assigned), explode(copy_numbers).alias("copy_no")
        )
        return expand_row_struct(copies, {"copy_no": col("copy_no")})
