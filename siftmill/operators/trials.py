"""Early stopping, checkpoint selection and learning rate selection from training logs.

Logs are first deduplicated to one row per trial and epoch with an aggregation, so a trial with many duplicate
entries does not cause skew. Each window partition then holds at most 65,536 rows, regardless of trial length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    isnan,
    isnull,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

_BLOCK_BITS = 16


@dataclass(frozen=True)
class _EpochHistory:
    """Computes running aggregates over the preceding epochs of a trial.

    Epochs are bucketed into blocks. If the logs span several blocks, each is its own window partition, and a second
    window over the per-block aggregates carries forward the values from preceding blocks.
    """

    in_blocks: bool

    @classmethod
    def of(cls, logs: DataFrame) -> _EpochHistory:
        min_epoch, max_epoch = (
            logs.agg(F.min("epoch"), F.max("epoch")).fillna(0).first()
        )
        return cls(max_epoch - min_epoch >= 1 << _BLOCK_BITS)

    def look_back(
        self,
        epochs: DataFrame,
        max_cols: Mapping[str, Column],
        sum_cols: Mapping[str, Column],
    ) -> DataFrame:
        """Add the named running maxima and sums over each row's preceding epochs, or null if there are none."""

        def add_running_aggs(
            df: DataFrame, cols: Mapping[str, Column], keys: list[str], order_by: str
        ) -> DataFrame:
            window = (
                Window.partitionBy(*keys)
                .orderBy(order_by)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return df.withColumns(
                {name: aggregate(name, col).over(window) for name, col in cols.items()}
            )

        def aggregate(name: str, col: Column) -> Column:
            return F.max(col) if name in max_cols else F.sum(col)

        cols = {**max_cols, **sum_cols}
        if not self.in_blocks:
            return add_running_aggs(epochs, cols, ["trial_id"], "epoch")

        bucketed = epochs.withColumn("_block", shiftright("epoch", _BLOCK_BITS))
        block_keys = ["trial_id", "_block"]
        block_aggs = bucketed.groupBy(*block_keys).agg(
            *(aggregate(name, col).alias(name) for name, col in cols.items())
        )
        prefix_aggs = add_running_aggs(
            block_aggs, {name: F.col(name) for name in cols}, ["trial_id"], "_block"
        )
        df = add_running_aggs(bucketed, cols, block_keys, "epoch")
        df = df.join(
            prefix_aggs.select(*block_keys, struct(*cols).alias("_carried")), block_keys
        )
        combined = {}
        for name in cols:
            local = F.col(name)
            prefix = F.col("_carried")[name]
            combined[name] = (
                greatest(local, prefix)
                if name in max_cols
                else coalesce(local + prefix, local, prefix)
            )
        return df.withColumns(combined).drop("_block", "_carried")


def _is_finite(col_name: str) -> Column:
    return F.abs(F.col(col_name)) < float("inf")


def _is_improvement(score: Column, prev_best_col: str) -> Column:
    return score.isNotNull() & coalesce(score > F.col(prev_best_col), lit(True))


def deduplicate_epoch_logs(logs: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return one row per ``trial_id`` and ``epoch``, keeping the ``metrics`` with the latest ``logged_at``."""
    return logs.groupBy("trial_id", "epoch").agg(
        *(max_by(name, "logged_at").alias(name) for name in metrics)
    )


def early_stopping(
    logs: DataFrame, metric: str = "val_auc", patience: int = 10, maximize: bool = True
) -> DataFrame:
    """Return each trial's ``stop_epoch``, ``best_epoch`` and best metric value.

    A trial stops after ``patience`` epochs without improvement. Epochs with a null metric are skipped, and NaN counts
    as no improvement. Epochs after the stop are ignored, and ``stop_epoch`` is null if the trial never stops.
    """
    history = _EpochHistory.of(logs)
    value = F.col(metric)
    step = F.col("step")
    score = when(~isnan(value), value if maximize else -value)
    has_value = value.isNotNull().cast("int")
    epochs = history.look_back(
        deduplicate_epoch_logs(logs, [metric]), {"record": score}, {"step": has_value}
    )
    epochs = epochs.withColumn("step", coalesce(step, lit(0)) + has_value)

    improvement = when(_is_improvement(score, "record"), struct("epoch", step, value))
    epochs = history.look_back(epochs, {"best": improvement}, {})
    should_stop = improvement.isNull() & (
        step - coalesce("best.step", lit(0)) >= patience
    )
    trials = epochs.groupBy("trial_id").agg(
        F.min(when(should_stop, struct("epoch", "best"))).alias("stop"),
        F.max(improvement).alias("overall"),
    )
    best = when(isnull("stop"), F.col("overall")).otherwise(F.col("stop.best"))
    return trials.select(
        "trial_id",
        F.col("stop.epoch").alias("stop_epoch"),
        best["epoch"].alias("best_epoch"),
        best[metric].alias(f"best_{metric}"),
    )


def select_checkpoints(
    logs: DataFrame, metric: str = "val_loss", maximize: bool = False
) -> DataFrame:
    """Return the epochs whose finite ``metric`` improves on all earlier ones. ``kept`` flags the last per trial."""
    score = F.col(metric) if maximize else -F.col(metric)
    epochs = deduplicate_epoch_logs(logs, [metric]).filter(_is_finite(metric))
    improved = (
        _EpochHistory.of(logs)
        .look_back(epochs, {"record": score}, {})
        .filter(_is_improvement(score, "record"))
    )
    best = epochs.groupBy("trial_id").agg(F.max(score).alias("final"))
    return improved.join(best, "trial_id").select(
        "trial_id", "epoch", metric, (score == F.col("final")).alias("kept")
    )


def best_learning_rates(logs: DataFrame) -> DataFrame:
    """Return the earliest lowest-loss epoch and its learning rate for each trial that used multiple rates."""
    epochs = deduplicate_epoch_logs(logs, ["learning_rate", "loss"]).filter(
        _is_finite("learning_rate") & _is_finite("loss")
    )
    trials = epochs.groupBy("trial_id").agg(
        count("*").cast("int").alias("n_epochs"),
        F.min(struct("loss", "epoch", "learning_rate")).alias("best"),
        (F.min("learning_rate") < F.max("learning_rate")).alias("is_sweep"),
    )
    return trials.filter("is_sweep").select(
        "trial_id",
        "n_epochs",
        F.col("best.epoch").alias("best_epoch"),
        F.col("best.learning_rate").alias("best_rate"),
        F.col("best.loss").alias("best_loss"),
    )
