import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc

from siftmill.operators import splits
from siftmill.plans.policies.matrices import approx_policy_split
from siftmill.plans.tweets.rows import tweet_epoch_batches, tweet_stratified_split
from tests.support import physical_plan, collect_sorted_rows


@pytest.fixture
def labelled(spark):
    return spark.range(20_000).withColumn("label", (col("id") % 13 == 0).cast("int"))


@pytest.mark.parametrize(
    ("sizes", "share", "quotas"),
    [
        ({0: 348, 1: 51}, 0.3, {0: 105, 1: 15}),
        ({0: 5, 1: 5}, 0.3, {0: 2, 1: 1}),
        ({0: 100}, 0.07, {0: 7}),
        ({0: 1, 1: 2}, 0.3, {0: 0, 1: 1}),
        ({0: 3, None: 3}, 0.5, {0: 2, None: 1}),
        ({}, 0.3, {}),
    ],
)
def test_class_quotas_use_largest_remainder_method(sizes, share, quotas):
    assert splits.allocate_class_quotas(sizes, share) == quotas


def test_stratified_split_has_exact_sizes_without_shuffle(labelled):
    split_df = splits.stratified_split(
        labelled, "id", "label", 0.3, seed=1, val_share=0.1
    )
    assert "Exchange" not in physical_plan(split_df)
    assert collect_sorted_rows(split_df.groupBy("label", "split").count()) == [
        *((0, "test", 5538), (0, "train", 11631), (0, "val", 1292)),
        *((1, "test", 462), (1, "train", 969), (1, "val", 108)),
    ]


def test_split_depends_on_seed_but_not_on_partitioning_or_sort_threshold(
    labelled, monkeypatch
):
    def collect_test_rows(df, seed):
        return collect_sorted_rows(
            splits.stratified_split(df, "id", "label", 0.3, seed).where(
                "split = 'test'"
            )
        )

    expected = collect_test_rows(labelled, 1)
    assert collect_test_rows(labelled, 2) != expected
    assert (
        collect_test_rows(labelled.repartition(3).sortWithinPartitions(desc("id")), 1)
        == expected
    )
    monkeypatch.setattr(splits, "_ROWS_TO_SORT", 2)
    assert collect_test_rows(labelled, 1) == expected


def test_stratified_split_handles_empty_input_and_no_label_column(labelled):
    assert (
        splits.stratified_split(labelled.limit(0), "id", "label", 0.3, 1).count() == 0
    )
    assert (
        splits.stratified_split(labelled, "id", None, 0.25, 1)
        .where("split = 'test'")
        .count()
        == 5000
    )


def test_hash_split_assignments_are_stable_when_rows_are_added(spark):
    before, after = (
        collect_sorted_rows(splits.hash_split(spark.range(row_count), "id", 0.2, 101))
        for row_count in (500, 900)
    )
    assert after[:500] == before


def test_validation_split_takes_the_last_rows(spark, many_slices):
    split_df = splits.validation_split(spark.range(11).repartition(3), "id", 0.2)
    assert [name for _, name in collect_sorted_rows(split_df)] == ["train"] * 8 + [
        "val"
    ] * 3


def test_tweet_split_is_uniform_across_ids_and_written_to_parquet(
    spark, untidy_data, tmp_path
):
    split_pdf = (
        tweet_stratified_split(spark, untidy_data, tmp_path)
        .toPandas()
        .sort_values("id")
    )
    is_test = (split_pdf.split == "test").to_numpy()
    assert (
        is_test.sum()
        == -(-3 * len(split_pdf) // 10)
        == pq.read_table(tmp_path / "tweets/split=test").num_rows
    )
    assert all(0.2 < decile.mean() < 0.4 for decile in np.array_split(is_test, 10))


def test_policy_split_test_fraction_is_within_tolerance(spark, large_data):
    split_pdf = approx_policy_split(spark, large_data).toPandas().sort_values("id")
    is_test = (split_pdf.split == "test").to_numpy()
    assert split_pdf.id.is_unique
    for subset in [
        is_test[split_pdf.target == 0],
        is_test[split_pdf.target == 1],
        *np.array_split(is_test, 10),
    ]:
        assert abs(subset.sum() - 0.2 * len(subset)) <= 1 + 2 * math.sqrt(len(subset))


def test_epochs_are_shuffled_independently_and_written_in_batch_order(
    spark, untidy_data, tmp_path, many_slices
):
    batches_pdf = tweet_epoch_batches(
        spark, untidy_data, tmp_path, batch_size=7
    ).toPandas()
    positions_pdf = batches_pdf.pivot(
        index="id", columns="epoch", values="place"
    ).reset_index()
    assert (batches_pdf.batch_no == (batches_pdf.place - 1) // 7).all()
    assert np.abs(positions_pdf.rank().corr() - np.eye(3)).to_numpy().max() < 0.2
    for epoch in (0, 1):
        part_files = sorted((tmp_path / f"batches/epoch={epoch}").glob("part-*"))
        stored_positions = [
            position
            for path in part_files
            for position in pq.read_table(path)["place"].to_pylist()
        ]
        assert len(part_files) > 1
        assert stored_positions == list(range(1, len(positions_pdf) + 1))
