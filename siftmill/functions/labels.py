"""Column expressions for encoding labels and converting scores to predicted classes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    exists,
    exp,
    get,
    greatest,
    isnan,
    least,
    lit,
    log,
    map_from_arrays,
    size,
    when,
)

from siftmill.functions.literals import array_literal

DECISION_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-7


def is_binary(label: Column) -> Column:
    """Check whether the label is 0 or 1. Never returns null."""
    return label.isNotNull() & label.isin(0, 1)


def binarize_label(label: Column, negative_class: str) -> Column:
    """Return 0 for an exact match with ``negative_class`` and 1 for anything else, including null."""
    return when(label == negative_class, 0).otherwise(1)


def category_flags(label: Column, categories: Mapping[str, object]) -> Column:
    """Build a map from each category name to whether ``label`` equals that category's value."""
    names = array(*map(lit, categories))
    return map_from_arrays(
        names, array(*(label.eqNullSafe(value) for value in categories.values()))
    )


def class_name(class_index: Column, classes: Sequence[str]) -> Column:
    """Return the class name for a zero-based index, or null if the index is out of range."""
    return get(array_literal(classes, "string"), class_index)


def threshold_class(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0."""
    return (score > threshold).cast("int")


def is_probability(score: Column) -> Column:
    """Check whether the score is in [0, 1]. Returns false for NaN."""
    return score.between(0.0, 1.0)


def is_valid_score_array(scores: Column) -> Column:
    """Check whether ``scores`` is a non-empty array with no null or NaN elements. Never returns null."""
    has_missing = exists(scores, lambda score: score.isNull() | isnan(score))
    return scores.isNotNull() & (size(scores) > 0) & ~has_missing


def argmax_class(scores: Column) -> Column:
    """Return the zero-based index of the highest score. Ties resolve to the lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def cross_entropy(probability: Column) -> Column:
    """Compute the log loss from the true class's probability, which is clipped to keep the loss finite and positive."""
    return -log(
        least(greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY))
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
