"""Shared input helpers for the policy jobs. Policies are deduplicated by ``id``."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from siftmill.functions.labels import is_binary
from siftmill.functions.literals import quoted
from siftmill.operators.columns import sentinel_to_null
from siftmill.operators.dedupe import drop_copies, drop_copies_in_place
from siftmill.operators.selection import FeatureFilters, FilterResult
from siftmill.operators.splits import stratified_split
from siftmill.session import materialize_as_parquet
from siftmill.sources.inputs import DataLocation, read_input
from siftmill.sources.outputs import JobOutput
from siftmill.sources.schemas import POLICIES

TEST_FRACTION = 0.2
SEED = 101
PREPARATION_FILE = "preparation.json"


def get_feature_columns(policies: DataFrame) -> list[str]:
    """Return all column names except ``id`` and ``target``, in schema order."""
    return [name for name in policies.columns if name not in ("id", "target")]


def has_target() -> Column:
    """Return a predicate for policies whose target is 0 or 1."""
    return is_binary(col("target"))


def read_policies(
    spark: SparkSession,
    data: DataLocation,
    selector: Callable[[Iterable[str]], list[str]] = list,
    reused: bool = True,
) -> tuple[DataFrame, list[str]]:
    """Return deduplicated policies with missing values as nulls, and the feature names chosen by ``selector``.

    If ``reused`` is true, the result is materialized as Parquet so that deduplication runs only once.
    """
    raw_df = read_input(spark, data, POLICIES)
    features = selector(get_feature_columns(raw_df))
    projected_df = raw_df.selectExpr("id", "target", *map(quoted, features))
    policies = sentinel_to_null(
        (drop_copies_in_place if reused else drop_copies)(projected_df, "id"),
        ["target", *features],
    )
    return materialize_as_parquet(policies) if reused else policies, features


def prepare_feature_matrix(
    out: JobOutput,
    policies: DataFrame,
    features: list[str],
    test_fraction: float,
    seed: int,
    filters: FeatureFilters,
) -> tuple[DataFrame, FilterResult]:
    """Split the labelled policies, fit the filters on the training rows, and save ``matrix`` and its preprocessing steps."""
    split_df = stratified_split(
        policies.filter(has_target()), "id", "target", test_fraction, seed
    )
    filter_result = filters.fit(split_df, features, col("split") == "train")
    filter_result.preparation.save(out.spark, out.path(PREPARATION_FILE))
    return (
        out.table(
            "matrix",
            filter_result.preparation.transform(split_df),
            partition_by=["split"],
        ),
        filter_result,
    )
