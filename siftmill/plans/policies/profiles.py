"""Profile the policy table. Null, NaN and -1 are treated as missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from siftmill.operators.columns import (
    unpivot_columns,
    code_columns,
    numeric_columns,
    role_of,
)
from siftmill.operators.correlation import correlation_matrix
from siftmill.operators.dedupe import drop_copies
from siftmill.operators.profile import (
    categorical_distributions,
    histograms,
    infer_column_types,
    missing_profile,
)
from siftmill.operators.selection import MAX_MISSING_PCT
from siftmill.plans.policies.table import get_feature_columns, read_policies
from siftmill.session import create_local_df, repartition_small_scan
from siftmill.sources.csv_files import format_float_columns, read_csv, write_csv
from siftmill.sources.inputs import DataLocation, read_input
from siftmill.sources.outputs import JobOutput
from siftmill.sources.schemas import POLICIES


def policy_csv_inferred_types(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Export the raw table as ``policies.csv``, then find each column's type and range from those files alone.

    This is what a consumer without the schema would see. Every row counts, and -1 is an ordinary number here.
    """
    out = JobOutput(spark, "policy_csv_inferred_types", output)
    write_csv(
        out,
        "policies.csv",
        format_float_columns(repartition_small_scan(read_input(spark, data, POLICIES))),
        quote_all=False,
    )
    return infer_column_types(
        read_csv(spark, out.path("policies.csv"), multi_line=False)
    )


def policy_missing_profile(
    spark: SparkSession, data: DataLocation, *, max_missing_pct: float = MAX_MISSING_PCT
) -> DataFrame:
    """Report each column's role and missing rate. Columns above ``max_missing_pct`` are flagged as ``sparse``."""
    policies = drop_copies(read_input(spark, data, POLICIES), "id")
    roles = {"target": "target"} | {
        name: role_of(name) for name in get_feature_columns(policies)
    }
    roles_df = create_local_df(spark, roles.items(), "column_name string, role string")
    profile = roles_df.join(missing_profile(policies, list(roles)), "column_name")
    return profile.withColumn(
        "sparse", 100 * col("n_missing") > max_missing_pct * col("n_rows")
    )


def policy_value_distribution(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return value counts and percentages for the target and each binary or categorical column, e.g. for pie charts."""
    policies, code_cols = read_policies(spark, data, code_columns, reused=False)
    return categorical_distributions(policies, ["target", *code_cols])


def policy_histograms(
    spark: SparkSession, data: DataLocation, *, bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram over the range of each numeric feature, ignoring missing values."""
    policies, numeric_cols = read_policies(spark, data, numeric_columns)
    unpivoted_df = unpivot_columns(policies, numeric_cols).withColumn("n", lit(1))
    return histograms(
        unpivoted_df, dict.fromkeys(numeric_cols, bins)
    ).withColumnRenamed("name", "feature")


def policy_correlation_matrix(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the correlation matrix of the numeric features using pairwise complete observations."""
    return correlation_matrix(
        *read_policies(spark, data, numeric_columns, reused=False)
    )
