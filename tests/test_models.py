import numpy as np
import pytest
from siftmill.models.training import TrainingConfig
from siftmill.operators.joins import BROADCAST_LIMIT_SETTING
from siftmill.operators.sums import sum_over_partitions


@pytest.fixture
def word_order(spark):
    """Return two-word texts whose label depends only on word order."""
    text_expr = "IF(id % 4 = 0, 'dogs bite', 'bite dogs') AS text"
    return spark.range(600).selectExpr(
        "id",
        "INT(id % 4 = 0) AS label",
        text_expr,
        "IF(id < 500, 'train', 'val') AS split",
    )


@pytest.mark.parametrize("fan_in", [2, 32])
def test_tree_aggregation_sums_partition_results(spark, fan_in):
    def summarize_partition(batches):
        values = [value for batch in batches for value in batch["id"].to_pylist()]
        return [1, len(values), sum(values)]

    assert sum_over_partitions(
        spark.range(100, numPartitions=10), summarize_partition, 3, fan_in
    ).tolist() == [10, 100, 4950]


def assert_gradient_matches_finite_differences(gradient, loss_fn, weights):
    numerical_gradient = [
        (loss_fn(weights + step) - loss_fn(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_shard_count_scales_with_rows_while_jobs_per_epoch_stay_bounded():
    layouts = [
        TrainingConfig(0.01, epochs=1, batch_size=50).layout(n_rows)
        for n_rows in (100, 70_000, 10**8, 10**10)
    ]
    assert layouts == [(1, 1), (8, 1), (2000, 5), (200_000, 5)]
