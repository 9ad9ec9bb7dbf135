"""Results must not change when executors lose their cached blocks and shuffle files mid-computation."""

import numpy as np
from siftmill.operators.metrics import roc_curve
from siftmill.operators.splits import shuffle
from siftmill.session import cached, materialize
from tests.support import collect_sorted_rows


def simulate_executor_loss(spark):
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def materialize_with_executor_loss(df):
    materialized_df = materialize(df)
    simulate_executor_loss(df.sparkSession)
    return materialized_df


def test_simulated_executor_loss_forces_recomputation(spark):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        call_count.add(1)
        return batches

    with cached(
        spark.range(9, numPartitions=1)
        .mapInArrow(count_calls, "id bigint")
        .repartition(2, "id")
    ) as df:
        assert (df.count(), df.count(), call_count.value) == (9, 9, 1)
        simulate_executor_loss(spark)
        assert (df.count(), call_count.value) == (9, 2)


def test_ranks_and_running_totals_survive_executor_loss(spark, many_slices):
    scored_df = spark.range(5000).selectExpr(
        "id", "INT(id % 3 = 0) AS label", "id % 997 / 997 AS score"
    )
    for compute in (lambda: shuffle(scored_df, "id", 1), lambda: roc_curve(scored_df)):
        interrupted_df = compute()
        simulate_executor_loss(spark)
        assert collect_sorted_rows(interrupted_df) == collect_sorted_rows(compute())
