"""Shard training data for iterative fitting, independently of the cluster configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

_SMALL_TABLE_SHARDS = 8


def shard_count(size: int, min_size: int, max_size: int) -> int:
    """Return the shard count: a few shards of at least ``min_size``, or more if needed to stay within ``max_size``."""
    return max(1, min(_SMALL_TABLE_SHARDS, size // min_size), -(-size // max_size))


def task_count(spark: SparkSession, n_shards: int, max_shards_per_task: int) -> int:
    """Return a task count that keeps all cores busy through the last wave. The shards themselves are unchanged."""
    n_cores = spark.sparkContext.defaultParallelism
    return max(
        1, min(n_shards, n_cores * -(-n_shards // (n_cores * max_shards_per_task)))
    )


def repartition_evenly(df: DataFrame, n_partitions: int, *key_cols: str) -> DataFrame:
    """Hash-partition ``df`` by a unique key into ``n_partitions`` balanced partitions in pseudorandom row order.

    Partition contents and order depend only on the key, so a lost partition is recomputed deterministically.
    """
    return df.repartition(n_partitions, *key_cols).sortWithinPartitions(
        xxhash64(*key_cols), *key_cols
    )
