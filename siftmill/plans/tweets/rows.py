"""Select, split and order tweets without any text processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siftmill.functions.labels import is_binary
from siftmill.operators.classes import class_balance
from siftmill.operators.dedupe import keep_first
from siftmill.operators.ordering import top_rows
from siftmill.operators.splits import epoch_batches, stratified_split
from siftmill.plans.tweets.corpus import is_trainable
from siftmill.sources.inputs import DataLocation, read_input
from siftmill.sources.outputs import JobOutput
from siftmill.sources.schemas import TWEETS


def tweet_first_rows(
    spark: SparkSession, data: DataLocation, *, rows: int = 5000
) -> DataFrame:
    """Preview the first ``rows`` tweets by id, which matches source file order, numbered by ``row_no``."""
    return top_rows(read_input(spark, data, TWEETS), ["id"], rows, name="row_no")


def tweet_dedupe(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Deduplicate tweets on exact text and label, keeping the lowest id and counting occurrences in ``n_copies``."""
    return keep_first(read_input(spark, data, TWEETS), "id")


def tweet_class_balance(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report the class imbalance, along with the class weights and output bias that compensate for it."""
    return class_balance(read_input(spark, data, TWEETS))


def tweet_stratified_split(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    test_share: float = 0.3,
    seed: int = 100,
) -> DataFrame:
    """Split the labelled tweets into train and test sets of exact sizes, stratified by label.

    The assignment is deterministic given the seed and the ids. Writes the ``tweets`` table, partitioned by split.
    """
    out = JobOutput(spark, "tweet_stratified_split", output)
    labelled_df = read_input(spark, data, TWEETS).filter(is_binary(col("label")))
    split_df = stratified_split(labelled_df, "id", "label", test_share, seed)
    return out.table("tweets", split_df, partition_by=["split"]).select(
        "id", "label", "split"
    )


def tweet_epoch_batches(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    batch_size: int = 10,
    epochs: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Assign the trainable tweets to mini-batches, reshuffling for every epoch.

    ``batches`` is partitioned by epoch. Reading a partition's files in name order yields texts and labels in batch order.
    """
    out = JobOutput(spark, "tweet_epoch_batches", output)
    batches = epoch_batches(
        read_input(spark, data, TWEETS).filter(is_trainable()),
        "id",
        batch_size,
        epochs,
        seed,
    )
    saved_df = out.table(
        "batches",
        batches.sortWithinPartitions("epoch", "place"),
        partition_by=["epoch"],
    )
    return saved_df.drop("tweet")
