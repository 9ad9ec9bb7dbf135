import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnotnull
from siftmill.operators.columns import role_of, sentinel_to_null
from siftmill.operators.profile import histograms, infer_column_types, null_profile
from siftmill.plans.policies.filters import policy_clean_table, policy_filter_audit
from siftmill.plans.policies.matrices import (
    policy_model_matrix,
    prepare_with_saved_steps,
)
from siftmill.session import create_local_df
from tests.support import collect_sorted_rows


def test_column_roles_are_inferred_from_name_substrings():
    assert [role_of(name) for name in ("cat_bin", "location", "price")] == [
        "binary",
        "categorical",
        "numeric",
    ]


def test_sentinels_and_nan_become_null(spark):
    df = create_local_df(spark, [(-1, float("nan"), -2.0)], "a int, b double, c double")
    assert collect_sorted_rows(sentinel_to_null(df, df.columns)) == [(None, None, -2.0)]


def test_histograms_keep_empty_bins_and_widen_range_of_constant_columns(spark):
    rows = [(0, 0.0, 2), (0, 3.0, 1), (1, 7.0, 4), (2, None, 1)]
    value_counts_df = create_local_df(spark, rows, "position int, value double, n int")
    assert collect_sorted_rows(
        histograms(value_counts_df, {"a": 3, "flat": 2, "blank": 2})
    ) == [
        *(("a", 0, 0, 1, 2), ("a", 1, 1, 2, 0), ("a", 2, 2, 3, 1)),
        *(("flat", 0, 6.5, 7, 0), ("flat", 1, 7, 7.5, 4)),
    ]


def test_single_value_widens_inferred_type(spark):
    rows = [("1", "1", "1", None), ("2", "2.5", "x", None)]
    df = create_local_df(spark, rows, "a string, b string, c string, d string")
    assert [row[2] for row in collect_sorted_rows(infer_column_types(df))] == [
        "integer",
        "float",
        "text",
        "empty",
    ]


def test_null_profile_of_an_empty_table(spark):
    assert collect_sorted_rows(null_profile(create_local_df(spark, [], "a int"))) == [
        ("a", 0, 1, 0, None)
    ]


def test_output_tables_preserve_column_names_and_categorical_metadata(
    spark, tiny_data, tmp_path
):
    policy_clean_table(spark, tiny_data, tmp_path / "clean")
    for field in spark.read.parquet(str(tmp_path / "clean/policies")).schema:
        assert field.metadata.get("categorical", False) == (
            role_of(field.name) != "numeric"
        )
    audit_df = policy_filter_audit(spark, tiny_data, tmp_path / "audit")
    selected_cols = [row.feature for row in audit_df.collect() if row.outcome == "kept"]
    assert pq.read_table(tmp_path / "audit/policies").column_names == [
        "id",
        "target",
        *selected_cols,
    ]


def test_model_matrix_matches_pandas_reference(spark, untidy_data, tmp_path):
    matrix_pdf = (
        policy_model_matrix(spark, untidy_data, tmp_path)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    raw_pdf = (
        pd.read_parquet(f"{untidy_data}/policies.parquet")
        .drop_duplicates()
        .set_index("id")
        .sort_index()
    )
    raw_pdf = raw_pdf.mask(raw_pdf == -1).dropna(subset="target").drop(columns="target")
    is_train = matrix_pdf.split == "train"
    assert matrix_pdf.index.equals(raw_pdf.index)
    assert (~is_train).sum() == -(-len(raw_pdf) // 5)

    raw_pdf = raw_pdf.loc[:, raw_pdf.isna().mean() <= 0.6]
    numeric_cols = [name for name in raw_pdf if role_of(name) == "numeric"]
    raw_pdf = raw_pdf[
        [
            name
            for name in raw_pdf
            if name in numeric_cols
            or raw_pdf[name].value_counts(normalize=True).max() <= 0.9
        ]
    ]
    expected = raw_pdf.fillna(raw_pdf[is_train][numeric_cols].mean()).fillna(
        raw_pdf[is_train].mode().iloc[0]
    )
    expected[numeric_cols] = (
        expected[numeric_cols]
        .div(np.linalg.norm(expected[numeric_cols], axis=1), axis=0)
        .fillna(0)
    )
    high_variance_cols = [
        name for name in numeric_cols if expected[is_train][name].var() > 0.006
    ]
    correlated_mask = np.tril(
        raw_pdf[is_train][high_variance_cols].corr().abs() > 0.5, -1
    ).any(axis=1)
    selected_cols = [
        name
        for name, is_correlated in zip(high_variance_cols, correlated_mask)
        if not is_correlated
    ]
    expected[selected_cols] = (
        expected[selected_cols] - expected[is_train][selected_cols].min()
    ) / np.ptp(expected[is_train][selected_cols].to_numpy(), axis=0)
    expected = expected.drop(columns=list(set(numeric_cols) - set(selected_cols)))
    np.testing.assert_allclose(np.stack(matrix_pdf.features), expected, atol=1e-9)

    prepared_df = prepare_with_saved_steps(
        spark, untidy_data, preparation=str(tmp_path / "preparation.json")
    )
    prepared_df = prepared_df.where(isnotnull("target")).sort("id")
    np.testing.assert_allclose(
        prepared_df.drop("id", "target").toPandas(), expected, atol=1e-9
    )
