"""Derive training decisions from trial logs. If an epoch was logged again after a restart, its latest entry is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftmill.operators.trials import (
    best_learning_rates,
    early_stopping,
    select_checkpoints,
)
from siftmill.sources.inputs import DataLocation, read_input
from siftmill.sources.schemas import EPOCH_LOGS


def trial_early_stopping(
    spark: SparkSession, data: DataLocation, *, patience: int = 10
) -> DataFrame:
    """Return each trial's early stopping epoch based on validation AUC, and the best epoch to restore."""
    return early_stopping(read_input(spark, data, EPOCH_LOGS), "val_auc", patience)


def trial_best_checkpoint(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the epochs where a trial's validation loss reached a new minimum. ``kept`` flags the best checkpoint."""
    return select_checkpoints(read_input(spark, data, EPOCH_LOGS), "val_loss")


def trial_best_learning_rate(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the learning rate with the lowest loss for each trial that ran a learning rate sweep."""
    return best_learning_rates(read_input(spark, data, EPOCH_LOGS))
