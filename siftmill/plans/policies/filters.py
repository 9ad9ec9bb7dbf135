"""Drop uninformative features and write the resulting table as ``policies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftmill.functions.sequences import feature_array
from siftmill.operators.columns import code_columns, mark_categorical, numeric_columns
from siftmill.operators.correlation import MAX_CORRELATION, correlated_pairs
from siftmill.operators.preparation import fill_values
from siftmill.operators.profile import summarize
from siftmill.operators.selection import (
    MAX_MISSING_PCT,
    MAX_MODE_PCT,
    MIN_VARIANCE,
    FeatureFilters,
    hardly_varies,
    is_dominated,
    is_sparse,
    normalized_spreads,
)
from siftmill.plans.policies.table import get_feature_columns, read_policies
from siftmill.session import create_local_df
from siftmill.sources.inputs import DataLocation
from siftmill.sources.outputs import JobOutput


def policy_clean_table(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    max_missing_pct: float = MAX_MISSING_PCT,
) -> DataFrame:
    """Deduplicate policies, convert sentinels to null, drop sparse features and mark code columns as categorical.

    The written table has one column per feature; the returned DataFrame holds the same values in a ``features`` array.
    """
    out = JobOutput(spark, "policy_clean_table", output)
    policies, features = read_policies(spark, data)
    summaries = summarize(policies, features)
    pruned_df = policies.drop(
        *(name for name in features if is_sparse(summaries[name], max_missing_pct))
    )
    saved_df = out.table(
        "policies", mark_categorical(pruned_df, code_columns(features))
    )
    return saved_df.select(
        "id", "target", feature_array(get_feature_columns(saved_df)).alias("features")
    )


def policy_dominated_columns(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    max_mode_pct: float = MAX_MODE_PCT,
) -> DataFrame:
    """Report the mode of each binary or categorical column, and drop the near-constant ones."""
    out = JobOutput(spark, "policy_dominated_columns", output)
    policies, features = read_policies(spark, data)
    rows = [
        (
            (
                name,
                int(summary.mode),
                100 * summary.n_mode / summary.n_values,
                is_dominated(summary, max_mode_pct),
            )
            if summary.n_values
            else (name, None, None, False)
        )
        for name, summary in summarize(policies, [], code_columns(features)).items()
    ]
    out.table(
        "policies", policies.drop(*(name for name, *_, dropped in rows if dropped))
    )
    return create_local_df(
        spark, rows, "feature string, top_code int, top_pct double, dropped boolean"
    )


def policy_low_variance(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    min_variance: float = MIN_VARIANCE,
) -> DataFrame:
    """Drop numeric features with low variance after L2-normalizing each row.

    Sparse features are excluded from the check; missing values in the others are imputed with the mean.
    """
    out = JobOutput(spark, "policy_low_variance", output)
    policies, features = read_policies(spark, data)
    summaries = summarize(policies, numeric_columns(features))
    candidate_cols = [
        name for name, summary in summaries.items() if not is_sparse(summary)
    ]
    dispersion_stats = normalized_spreads(
        policies, candidate_cols, fill_values(summaries, default=0.0)
    )
    rows = [
        (name, stats.variance, hardly_varies(stats, min_variance))
        for name, stats in dispersion_stats.items()
    ]
    out.table(
        "policies", policies.drop(*(name for name, _, dropped in rows if dropped))
    )
    return create_local_df(
        spark, rows, "feature string, scaled_variance double, dropped boolean"
    )


def policy_correlated_pairs(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    max_correlation: float = MAX_CORRELATION,
) -> DataFrame:
    """List highly correlated pairs of numeric features, and drop the later column of each pair."""
    out = JobOutput(spark, "policy_correlated_pairs", output)
    policies, features = read_policies(spark, data)
    pairs = correlated_pairs(policies, numeric_columns(features), max_correlation)
    rows = pairs.collect()
    out.table("policies", policies.drop(*(row.dropped_feature for row in rows)))
    return create_local_df(spark, rows, pairs.schema)


def policy_filter_audit(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    filters: FeatureFilters = FeatureFilters(),
) -> DataFrame:
    """Apply the sparsity, near-constant, variance and correlation filters in order, and report each feature's outcome."""
    out = JobOutput(spark, "policy_filter_audit", output)
    policies, features = read_policies(spark, data)
    filter_result = filters.fit(policies, features)
    out.table("policies", policies.drop(*filter_result.preparation.dropped))
    return filter_result.table(spark)
