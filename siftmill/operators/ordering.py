"""Exact row numbers, running totals and top-k selection without moving a whole group into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from siftmill.functions.literals import array_literal
from siftmill.session import materialize

Order = Sequence[Column | str]


def add_row_number(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Sort by ``order`` and add a global 1-based row number as column ``name``.

    Rows are numbered within each partition, and only one summary row per partition is collected to compute the
    global offsets. Checkpointing freezes the partition boundaries, which Spark chooses by sampling.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.sort(*order).withColumns(position_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_row"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_row_number = 1
    for partition_id, first_row_id, n_rows in partition_stats:
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += n_rows
    return sorted_df.withColumn(
        name, col("_row") + array_literal(offsets, "bigint")[col("_slice")]
    ).drop(*position_cols)


def add_running_totals(
    df: DataFrame, by: Sequence[str], order: Order, count_cols: Sequence[str]
) -> DataFrame:
    """Add ``<col>_running`` and ``<col>_total`` for each of ``count_cols``, grouped by the ``by`` columns.

    ``order`` must be unique within a group. Range partitioning spreads large groups evenly across partitions, and
    windows are evaluated per partition. Only a partition's first and last groups can span other partitions, so
    the offset table has at most two rows per partition and is safe to broadcast.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    n_partitions = max(partitioned_df.rdd.getNumPartitions(), 1)
    partitioned_df = partitioned_df.withColumn("_group", struct(*by) if by else lit(0))

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_slice", "_group")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            "_slice",
            "_group",
            count("*").over(group_window).alias("_n_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}_before")
                for name in count_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"_{name}_overall")
                for name in count_cols
            ),
        )
        .filter(col("_n_slices") > 1)
    )

    local_window = Window.partitionBy("_slice", "_group").orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = {}
    for name in count_cols:
        new_cols[f"{name}_running"] = F.sum(name).over(running_window) + coalesce(
            f"_{name}_before", lit(0)
        )
        new_cols[f"{name}_total"] = coalesce(
            f"_{name}_overall", F.sum(name).over(total_window)
        )
    # Repartition by ID because hash partitioning would send several range partitions to the same task.
    joined_df = partitioned_df.join(
        broadcast(offsets_df), ["_slice", "_group"], "left"
    ).repartitionById(n_partitions, "_slice")
    return joined_df.withColumns(new_cols).select(*df.columns, *new_cols)


def number_within(
    df: DataFrame, by: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order``, as column ``name``."""
    numbered_df = add_running_totals(df.withColumn("_one", lit(1)), by, order, ["_one"])
    return numbered_df.select(*df.columns, col("_one_running").alias(name))


def top_rows(
    df: DataFrame, order: Order, k: int, by: Sequence[str] = (), name: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows by ``order``, globally or per group, with a 1-based rank in column ``name``.

    Each task keeps its local top ``k`` rows per group before the shuffle. For grouped data, Spark only does this
    up to ``windowGroupLimitThreshold``, so a larger ``k`` falls back to range-partitioned row numbering.
    """
    if not by:
        ranked_df = (
            df.sort(*order)
            .limit(k)
            .withColumn(name, row_number().over(Window.orderBy(*order)))
        )
    elif k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            name, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked_df = number_within(df, by, order, name)
    return ranked_df.filter(col(name) <= k).withColumn(name, col(name).cast("int"))
