import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col
from siftmill.operators.splits import stratified_folds
from siftmill.plans.policies.models import policy_feature_reduction
from siftmill.sources.outputs import saved_model
from siftmill.sources.schemas import SchemaError
from tests.support import collect_sorted_rows


@pytest.fixture
def planted(spark):
    """Return a DataFrame with one column designed to trigger each feature filter."""
    return spark.range(300).selectExpr(
        "id",
        "INT(sin(id) > 0.3) AS label",
        "IF(id = 7, -1, sin(id)) AS signal",
        "IF(id % 10 < 7, -1, cos(id)) AS sparse",
        "IF(id < 5, 1, 0) AS rare_bin",
        "id % 3 AS kind_cat",
        "5 + id / 1e6 AS flat",
        "IF(id % 10 < 5, DOUBLE('NaN'), -2 * sin(id)) AS echo",
    )


def predict_probabilities(model, df):
    return collect_sorted_rows(
        model.transform(df).select("id", vector_to_array(col("probability"))[1])
    )


def test_folds_are_balanced_and_independent_of_partitioning(spark, many_slices):
    df = spark.range(1003).selectExpr("id", "INT(id % 25 = 0) AS label")
    folds_df = stratified_folds(df, "id", "label", 5, seed=101)
    fold_sizes = folds_df.toPandas().value_counts(["label", "fold"]).unstack()
    assert (
        (np.ptp(fold_sizes, axis=1) <= 1).all()
        and np.ptp(fold_sizes.sum()) <= 1
        and list(fold_sizes) == list(range(5))
    )
    assert collect_sorted_rows(
        stratified_folds(df.repartition(7), "id", "label", 5, seed=101)
    ) == collect_sorted_rows(folds_df)
    assert collect_sorted_rows(
        stratified_folds(df, "id", "label", 5, seed=102)
    ) != collect_sorted_rows(folds_df)


def preprocess_with_pandas(raw_pdf, is_train):
    """Return features for all rows, with feature selection, imputation and scaling fitted on the training rows."""
    raw_pdf = raw_pdf.loc[:, raw_pdf[is_train].isna().mean() <= 0.6]
    categorical_cols = [name for name in raw_pdf if "bin" in name or "cat" in name]
    numeric_cols = [name for name in raw_pdf if name not in categorical_cols]
    train_pdf = raw_pdf[is_train]
    categorical_cols = [
        name
        for name in categorical_cols
        if train_pdf[name].value_counts(normalize=True).max() <= 0.9
    ]
    scaled_pdf = raw_pdf[numeric_cols].fillna(train_pdf[numeric_cols].mean())
    scaled_pdf = scaled_pdf.div(
        np.sqrt((scaled_pdf**2).sum(axis=1)).replace(0, 1), axis=0
    )
    scaled_pdf = scaled_pdf.loc[:, scaled_pdf[is_train].var() > 0.006]
    scaled_pdf = scaled_pdf.loc[
        :, ~np.tril(train_pdf[scaled_pdf.columns].corr().abs() > 0.5, -1).any(axis=1)
    ]
    scaled_pdf = (scaled_pdf - scaled_pdf[is_train].min()) / np.ptp(
        scaled_pdf[is_train], axis=0
    )
    return np.column_stack(
        [
            scaled_pdf,
            raw_pdf[categorical_cols].fillna(
                train_pdf[categorical_cols].mode().iloc[0]
            ),
            np.ones(len(raw_pdf)),
        ]
    )
