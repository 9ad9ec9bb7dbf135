"""Element-wise sums of per-partition arrays, such as gradients or histograms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructType

from siftmill.arrays import pack_rows

FAN_IN = 32
_CHUNK_SCHEMA = (
    StructType()
    .add("piece", IntegerType())
    .add("task", IntegerType())
    .add("numbers", BinaryType())
)
_COLLECTED_BYTES = 4 * 2**20
_BYTES_PER_ADDER = 16 * 2**20


def _make_chunk_batch(piece: int, task: int, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "piece": np.int32([piece]),
            "task": np.int32([task]),
            "numbers": pack_rows(numbers[None]),
        }
    )


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    fan_in: int = FAN_IN,
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's batches and sum the resulting arrays of ``size`` elements.

    Up to ``fan_in`` small arrays are collected directly. Otherwise they are chunked and reduced on the executors,
    so the driver receives only the sum. Both paths sum in partition order. Returns zeros if there are no partitions.
    """

    def compute_chunks(
        chunk_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        values = np.ascontiguousarray(partition_fn(filter(len, batches)), dtype).ravel()
        partition_id = TaskContext.get().partitionId()
        return (
            _make_chunk_batch(i, partition_id, values[start : start + chunk_size])
            for i, start in enumerate(range(0, size, chunk_size))
        )

    def build_chunks(chunk_size: int) -> DataFrame:
        return df.mapInArrow(partial(compute_chunks, chunk_size), _CHUNK_SCHEMA)

    return _sum_chunks(build_chunks, df.rdd.getNumPartitions(), size, fan_in, dtype)


def sum_packed_arrays(
    df: DataFrame, n_partitions: int, size: int, dtype: type = np.float64
) -> np.ndarray:
    """Sum packed ``numbers`` arrays as in ``sum_over_partitions``. Each partition must hold at most one row."""

    def build_chunks(chunk_size: int) -> DataFrame:
        n_bytes = chunk_size * np.dtype(dtype).itemsize
        last_chunk_id = (size - 1) // chunk_size
        chunk_expr = f"posexplode(transform(sequence(0, {last_chunk_id}), n -> substring(numbers, n * {n_bytes} + 1, {n_bytes})))"
        columns = (
            [f"{chunk_expr} AS (piece, numbers)"]
            if last_chunk_id
            else ["0 AS piece", "numbers"]
        )
        return df.selectExpr("spark_partition_id() AS task", *columns)

    return _sum_chunks(build_chunks, n_partitions, size, FAN_IN, dtype)


def _sum_chunks(
    build_chunks: Callable[[int], DataFrame],
    n_partitions: int,
    size: int,
    fan_in: int,
    dtype: type,
) -> np.ndarray:
    total = np.zeros(size, dtype)
    sum_on_driver = n_partitions <= 1 or (
        n_partitions <= fan_in and n_partitions * total.nbytes <= _COLLECTED_BYTES
    )
    n_chunks = (
        1
        if sum_on_driver
        else max(-(-n_partitions * total.nbytes // _BYTES_PER_ADDER), 1)
    )
    chunk_size = max(-(-size // n_chunks), 1)

    def reduce_chunks(chunks: pa.Table) -> pa.Table:
        chunk_sum = sum(
            np.frombuffer(packed.as_buffer(), dtype)
            for packed in chunks.sort_by("task")["numbers"]
        )
        return pa.table(_make_chunk_batch(chunks["piece"][0].as_py(), 0, chunk_sum))

    chunks_df = build_chunks(chunk_size)
    if not sum_on_driver:
        chunks_df = (
            chunks_df.repartitionById(n_chunks, "piece")
            .groupBy("piece")
            .applyInArrow(reduce_chunks, _CHUNK_SCHEMA)
        )
    collected = chunks_df.toArrow()
    if not sum_on_driver:
        chunks_df.rdd.cleanShuffleDependencies()
    for i, packed in zip(collected["piece"].to_pylist(), collected["numbers"]):
        total[i * chunk_size : (i + 1) * chunk_size] += np.frombuffer(
            packed.as_buffer(), dtype
        )
    return total


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the ``size``-element arrays that ``batch_fn`` returns for each batch. Returns zeros if ``df`` is empty."""
    fan_in = max(FAN_IN, 2**20 // size)
    return sum_over_partitions(
        df, lambda batches: sum(map(batch_fn, batches), np.zeros(size)), size, fan_in
    )
