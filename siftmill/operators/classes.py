"""Class balance, class weights and label encoding."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, log, try_divide, when

from siftmill.operators.joins import lookup_join
from siftmill.operators.ordering import add_row_number


class ClassCounts(NamedTuple):
    """Row counts for labels 0 and 1."""

    negative: int
    positive: int

    @classmethod
    def of(cls, df: DataFrame, label: str = "label") -> ClassCounts:
        return cls(*class_balance(df, label).select("n_negative", "n_positive").first())

    def require_both(self) -> ClassCounts:
        """Return the counts, or raise ``ValueError`` if either class is missing, since training needs both."""
        if not all(self):
            raise ValueError(f"training needs rows of both labels, but found {self}")
        return self

    @property
    def weights(self) -> list[float | None]:
        """Balanced class weights, which give both classes the same total weight; None for a missing class."""
        return [sum(self) / (2 * count) if count else None for count in self]

    def weight_of(self, label: Column) -> Column:
        """Return the balanced class weight for each row's ``label``."""
        negative_weight, positive_weight = self.weights
        return (
            when(label == 0, negative_weight)
            .when(label == 1, positive_weight)
            .cast("double")
        )


def class_balance(df: DataFrame, label: str = "label") -> DataFrame:
    """Return one row with the 0/1 label counts, their ratio, prior log odds and class weights; null where undefined."""
    counts = df.agg(
        count_if(col(label) == 0).alias("n_negative"),
        count_if(col(label) == 1).alias("n_positive"),
    )
    n_negative = col("n_negative")
    n_positive = col("n_positive")
    return counts.select(
        "*",
        try_divide(n_negative, n_positive).alias("imbalance_ratio"),
        log(try_divide(n_positive, n_negative)).alias("prior_log_odds"),
        try_divide(n_negative + n_positive, 2 * n_negative).alias("weight_0"),
        try_divide(n_negative + n_positive, 2 * n_positive).alias("weight_1"),
    )


def fit_class_codes(df: DataFrame) -> DataFrame:
    """Assign a zero-based ``class_code`` to each distinct non-null ``class_name``, in code point order."""
    numbered = add_row_number(
        df.select("class_name").dropna().distinct(), ["class_name"], "number"
    )
    return numbered.select(
        "class_name", (col("number") - 1).cast("int").alias("class_code")
    )


def encode_classes(
    df: DataFrame, codes: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Add the ``class_code`` for each row's ``class_name``; null for unknown names."""
    return lookup_join(df, codes, "class_name", row_key).select(
        *df.columns, "class_code"
    )


def decode_classes(
    df: DataFrame, codes: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Add the ``class_name`` for each row's ``class_code``; null for unknown codes."""
    return lookup_join(df, codes, "class_code", row_key).select(
        *df.columns, "class_name"
    )
