"""Data-parallel training of small networks by parameter averaging (McDonald, Hall and Mann, 2010).

Rows are hash-partitioned into shards, and the shard count scales with the row count. In each Spark job, every shard
runs mini-batch Adam on its next slice of rows, starting from the shared state, and Spark averages the weights and
Adam's moments. The result depends only on the data and the config, not on the cluster. The same jobs evaluate the
previous epoch's weights on all rows, so computing every epoch's loss costs one extra pass in total.

A large table needs millions of small optimizer steps, so these run in the JVM if the network supports it. The steps
and batches are identical, up to 32-bit rounding in sums. On a small table the JIT compiler would not warm up in time.
"""

from __future__ import annotations

import io
import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from siftmill.arrays import pack_rows, to_matrix
from siftmill.models.shards import shard_count
from siftmill.operators.joins import require_broadcastable
from siftmill.operators.sums import sum_packed_arrays, sum_over_partitions
from siftmill.session import cached, materialize
from siftmill.sources.java_functions import has_vector_module, java_map_partitions

log = logging.getLogger(__name__)

SPLITS = ("train", "val")
_MOMENTUM, _DECAY, _EPSILON = 0.9, 0.999, 1e-7
_MIN_SHARD_ROWS = 500
_MAX_SLICES = 5
# Slices are cheap to process, so above this shard count each task handles several shards sequentially.
_SINGLE_SHARD_TASKS, _MAX_SHARDS_PER_TASK = 24, 32
_MIN_COMPILED_ROWS = 200_000
_SLICES_SCHEMA = "shard int, slice int, arrays binary"
_BATCHES_SCHEMA = "tally binary, x binary, y binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sharding settings.

    ``shards`` shards train in parallel and are averaged after about ``slice_rows`` rows each. The default shard count
    keeps an epoch within five jobs. If ``epochs_per_decade`` is set, the learning rate grows tenfold over that many
    epochs.
    """

    learning_rate: float
    epochs: int
    batch_size: int
    shards: int | None = None
    slice_rows: int = 10_000
    epochs_per_decade: float | None = None
    seed: int = 1

    @property
    def rates(self) -> list[float]:
        """The learning rate for each epoch."""
        return [
            self.learning_rate * 10 ** (epoch / (self.epochs_per_decade or math.inf))
            for epoch in range(self.epochs)
        ]

    def layout(self, n_train: int) -> tuple[int, int]:
        """Return the number of shards and of slices per shard for ``n_train`` training rows."""
        n_shards = self.shards or shard_count(
            n_train, _MIN_SHARD_ROWS, _MAX_SLICES * self.slice_rows
        )
        return n_shards, math.ceil(n_train / (n_shards * self.slice_rows))


class EvaluationMetrics(NamedTuple):
    """A network's metrics on a set of rows. A metric is None if it is undefined or training diverged."""

    n_rows: int
    loss: float | None = None
    accuracy: float | None = None
    auc: float | None = None


class Network(Protocol):
    """A differentiable classifier whose weights are one flat ``float32`` array."""

    tally_size: int
    # Name and parameters of the Java function that runs a slice's optimizer steps, if available.
    compiled_steps: tuple[str, Sequence[float]] | None

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Return the initial weights for training."""

    def gradient(
        self,
        weights: np.ndarray,
        x: np.ndarray,
        y: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Compute the gradient of a mini-batch's mean loss."""

    def tally(
        self, weights: np.ndarray, x: np.ndarray, y: np.ndarray, split: np.ndarray
    ) -> np.ndarray:
        """Compute the ``tally_size`` sums per split from which the evaluation metrics are derived."""


class EpochResult(NamedTuple):
    """The weights after an epoch and their metric sums for each split in ``SPLITS``."""

    number: int
    weights: np.ndarray
    tally: np.ndarray


def select_examples(df: DataFrame, key: str, x: Column, y: Column) -> DataFrame:
    """Select ``key``, ``x``, ``y`` and the split's index in ``SPLITS`` for the ``train`` and ``val`` rows."""
    split = col("split")
    split_index = (split == SPLITS[1]).cast("int")
    return df.filter(split.isin(*SPLITS)).select(
        key, x.alias("x"), y.alias("y"), split_index.alias("split")
    )


def unflatten_weights(
    weights: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split a flat array into views with the given shapes."""
    views, offset = [], 0
    for shape in shapes:
        views.append(
            weights[offset : (offset := offset + math.prod(shape))].reshape(shape)
        )
    return views


def _adam_step(
    state: np.ndarray, gradient: np.ndarray, rate: float, step: float
) -> None:
    """Apply one in-place Adam update to ``state``: the weights and the first and second moment estimates."""
    rate *= math.sqrt(1 - _DECAY**step) / (1 - _MOMENTUM**step)
    # The tiny offset keeps the moments of zero-gradient weights out of the subnormal range, where arithmetic is slow.
    gradient += 1e-15
    weights, first_moment, second_moment = state
    first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
    second_moment += (1 - _DECAY) * (np.square(gradient) - second_moment)
    weights -= rate * first_moment / (np.sqrt(second_moment) + _EPSILON)


def _pack_slice(key: str, table: pa.Table) -> pa.Table:
    """Serialize a slice into a single row, which Spark transfers to a task much faster than thousands of lists."""
    table = table.sort_by(key, null_placement="at_start")
    buffer = io.BytesIO()
    for values in (
        to_matrix(table["x"].combine_chunks()),
        table["y"].to_numpy(),
        table["split"].to_numpy(),
    ):
        np.save(buffer, values)
    return table.select(["shard", "slice"])[:1].append_column(
        "arrays", pa.array([buffer.getvalue()])
    )


def _process_slices(
    visit: Callable[[int, bytes], np.ndarray],
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    return sum(
        (
            visit(row["shard"], row["arrays"])
            for batch in batches
            for row in batch.to_pylist()
        ),
        np.zeros(size),
    )


def _process_slice(
    network: Network,
    batch_size: int,
    rate: float | None,
    shared: Broadcast,
    shard: int,
    arrays: bytes,
) -> np.ndarray:
    """Evaluate one slice, then train on it unless ``rate`` is None.

    Return a flat array of the metric sums, the training row count, and the updated step count and state, both
    weighted by that row count.
    """
    eval_weights, initial_state, steps, seed = shared.value
    result = np.zeros(len(SPLITS) * network.tally_size + 2 + initial_state.size)
    metric_sums, progress, weighted_state = unflatten_weights(
        result, [(len(SPLITS), network.tally_size), (2,), initial_state.shape]
    )
    buffer = io.BytesIO(arrays)
    rng = np.random.default_rng([*seed, shard])
    x, y, split = (np.load(buffer) for _ in range(3))
    with np.errstate(over="ignore", invalid="ignore"):
        metric_sums[:], state = (
            network.tally(
                initial_state[0] if eval_weights is None else eval_weights, x, y, split
            ),
            initial_state.copy(),
        )
        train_indices = (
            rng.permutation(np.flatnonzero(split == 0)) if rate is not None else []
        )
        for offset in range(0, len(train_indices), batch_size):
            batch_indices, steps = (
                train_indices[offset : offset + batch_size],
                steps + 1,
            )
            _adam_step(
                state,
                network.gradient(state[0], x[batch_indices], y[batch_indices], rng),
                rate,
                steps,
            )
        progress[:], weighted_state[:] = (
            len(train_indices),
            len(train_indices) * steps,
        ), len(train_indices) * state
    return result


def _iter_training_batches(
    network: Network,
    measured: np.ndarray,
    seed: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's metric sums and its training rows, in the same order as ``_process_slice`` uses."""
    for shard, arrays in (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["arrays"])
    ):
        buffer, rng = io.BytesIO(arrays.as_py()), np.random.default_rng([*seed, shard])
        x, y, split = (np.load(buffer) for _ in range(3))
        with np.errstate(over="ignore", invalid="ignore"):
            metric_sums, train_indices = network.tally(
                measured, x, y, split
            ), rng.permutation(np.flatnonzero(split == 0))
        columns = {
            "tally": metric_sums.astype("<f8"),
            "x": x.take(train_indices, axis=0).astype("<i4"),
            "y": y[train_indices].astype("<i4"),
        }
        yield pa.record_batch(
            {name: pack_rows(values[None]) for name, values in columns.items()}
        )


def train_epochs(
    df: DataFrame, key: str, n_train: int, network: Network, config: TrainingConfig
) -> Iterator[EpochResult]:
    """Train on the output of ``select_examples``, which has ``n_train`` training rows. Stop iterating to stop early."""
    spark = df.sparkSession
    n_metric_sums = len(SPLITS) * network.tally_size
    weights = network.initial_weights(np.random.default_rng(config.seed))
    state, steps = np.stack([weights, 0 * weights, 0 * weights]), 0.0
    require_broadcastable(
        spark, weights.nbytes + state.nbytes, "the weights with their optimizer state"
    )
    n_shards, n_slices = config.layout(n_train)
    bucket_counts = {"shard": n_shards, "slice": n_slices}
    bucketed = df.withColumns(
        {
            name: pmod(xxhash64(key, lit(name)), n).cast("int")
            for name, n in bucket_counts.items()
        }
    )
    n_tasks = max(
        min(n_shards, _SINGLE_SHARD_TASKS), -(-n_shards // _MAX_SHARDS_PER_TASK)
    )
    grouped = bucketed.repartitionById(n_tasks, "shard").groupBy(*bucket_counts)
    compiled_steps = (
        n_train >= _MIN_COMPILED_ROWS
        and has_vector_module(spark)
        and getattr(network, "compiled_steps", None)
    )

    def run_round(
        slice_df: DataFrame,
        rate: float | None,
        measured: np.ndarray | None,
        seed: tuple[int, ...],
    ) -> np.ndarray:
        """Sum the results of ``_process_slice``, or its JVM equivalent, over one slice of every shard."""
        initial_state = state if rate is not None else state[:1]
        size = n_metric_sums + 2 + initial_state.size
        if compiled_steps and rate is not None:
            function_name, network_params = compiled_steps
            params = np.array(
                [
                    *network_params,
                    config.batch_size,
                    rate,
                    steps,
                    _MOMENTUM,
                    _DECAY,
                    _EPSILON,
                ],
                "<f8",
            )
            prepare_batches = partial(
                _iter_training_batches,
                network,
                initial_state[0] if measured is None else measured,
                seed,
            )
            sums = java_map_partitions(
                slice_df.mapInArrow(prepare_batches, _BATCHES_SCHEMA),
                function_name,
                b"".join([params, initial_state]),
                "numbers binary",
            )
            return sum_packed_arrays(sums, n_tasks, size)
        broadcast_state = spark.sparkContext.broadcast(
            (measured, initial_state, steps, seed)
        )
        slice_func = partial(
            _process_slice, network, config.batch_size, rate, broadcast_state
        )
        sums = sum_over_partitions(
            slice_df, partial(_process_slices, slice_func, size), size
        )
        broadcast_state.destroy()
        return sums

    with cached(
        materialize(
            grouped.applyInArrow(lambda group: _pack_slice(key, group), _SLICES_SCHEMA)
        )
    ) as shards:
        slices = [shards.filter(f"slice = {index}") for index in range(n_slices)]
        for epoch, rate in enumerate([*config.rates, None]):
            epoch_start_weights, metric_sums = state[0], np.zeros(n_metric_sums)
            for index in (
                np.random.default_rng([config.seed, epoch])
                .permutation(n_slices)
                .tolist()
            ):
                # The last pass only evaluates. An epoch's first slice already starts from the weights being evaluated.
                eval_weights = epoch_start_weights if metric_sums.any() else None
                with np.errstate(over="ignore", invalid="ignore"):
                    sums = run_round(
                        slices[index], rate, eval_weights, (config.seed, epoch, index)
                    )
                metric_sums += sums[:n_metric_sums]
                if n_trained_rows := sums[n_metric_sums]:
                    sums /= n_trained_rows
                    steps = float(sums[n_metric_sums + 1])
                    state = (
                        sums[n_metric_sums + 2 :]
                        .astype(np.float32)
                        .reshape(state.shape)
                    )
            if epoch:
                log.info("finished epoch %d of %d", epoch, config.epochs)
                yield EpochResult(
                    epoch - 1, epoch_start_weights, metric_sums.reshape(len(SPLITS), -1)
                )
