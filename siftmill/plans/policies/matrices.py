"""Impute, scale and split policies for modelling.

Fitted parameters are saved as ``preparation.json``; ``prepare_with_saved_steps`` applies them to other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, size

from siftmill.functions.sequences import feature_array
from siftmill.operators.columns import CATEGORICAL, numeric_columns, role_of
from siftmill.operators.preparation import (
    Preparation,
    bounds_of,
    fill_gaps,
    fill_values,
    normalize_rows,
)
from siftmill.operators.profile import compute_dispersion_stats, summarize
from siftmill.operators.selection import FeatureFilters
from siftmill.operators.splits import hash_split
from siftmill.plans.policies.table import (
    PREPARATION_FILE,
    SEED,
    TEST_FRACTION,
    has_target,
    prepare_feature_matrix,
    read_policies,
)
from siftmill.sources.inputs import DataLocation, read_input
from siftmill.sources.outputs import JobOutput
from siftmill.sources.schemas import POLICIES


def policy_imputation(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Impute missing values in all policies using the means and modes of the labelled rows.

    Binary features are not imputed and keep their nulls. ``n_filled`` counts the imputed values in each row.
    """
    out = JobOutput(spark, "policy_imputation", output)
    policies, features = read_policies(spark, data)
    categorical_cols = [name for name in features if role_of(name) == CATEGORICAL]
    impute_values = fill_values(
        summarize(
            policies.filter(has_target()), numeric_columns(features), categorical_cols
        )
    )
    preparation = Preparation(impute_values)
    preparation.save(spark, out.path(PREPARATION_FILE))
    n_filled = len(impute_values) - size(
        array_compact(feature_array(list(impute_values)))
    )
    imputed_df = preparation.transform(policies.withColumn("n_filled", n_filled))
    return imputed_df.select(
        "id", feature_array(features).alias("features"), "n_filled"
    )


def policy_row_normalization(spark: SparkSession, data: DataLocation) -> DataFrame:
    """L2-normalize each policy's mean-imputed numeric features, returning the original norm in ``norm``."""
    policies, numeric_cols = read_policies(spark, data, numeric_columns)
    imputed_df = fill_gaps(
        policies, fill_values(summarize(policies, numeric_cols), default=0.0)
    )
    return normalize_rows(imputed_df, numeric_cols).select(
        "id", "norm", feature_array(numeric_cols).alias("features")
    )


def policy_minmax_scaling(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Min-max scale numeric features to [0, 1] based on the labelled policies. Others may fall outside this range."""
    out = JobOutput(spark, "policy_minmax_scaling", output)
    policies, numeric_cols = read_policies(spark, data, numeric_columns)
    preparation = Preparation(
        bounds=bounds_of(
            compute_dispersion_stats(policies.filter(has_target()), numeric_cols),
            numeric_cols,
        )
    )
    preparation.save(spark, out.path(PREPARATION_FILE))
    return preparation.transform(policies).select(
        "id", feature_array(numeric_cols).alias("features")
    )


def policy_model_matrix(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    filters: FeatureFilters = FeatureFilters(),
) -> DataFrame:
    """Split the labelled policies and build filtered, imputed and scaled feature arrays.

    All parameters are fitted on the training rows. The ``matrix`` table has one column per feature and is
    partitioned by split.
    """
    out = JobOutput(spark, "policy_model_matrix", output)
    matrix, filter_result = prepare_feature_matrix(
        out, *read_policies(spark, data), test_share, seed, filters
    )
    return matrix.select(
        "id", "target", "split", feature_array(filter_result.kept).alias("features")
    )


def prepare_with_saved_steps(
    spark: SparkSession, data: DataLocation, *, preparation: str
) -> DataFrame:
    """Apply the imputation, scaling and feature selection saved in the ``preparation`` file to new policies."""
    policies, _ = read_policies(spark, data, reused=False)
    return Preparation.load(spark, preparation).transform(policies)


def approx_policy_split(
    spark: SparkSession,
    data: DataLocation,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled policies by a hash of their id, so that assignments stay stable as new policies arrive."""
    labelled_df = (
        read_input(spark, data, POLICIES)
        .filter(has_target())
        .select("id", "target")
        .distinct()
    )
    return hash_split(labelled_df, "id", test_share, seed)
