"""Corpus-wide counts of keys that occur at nearly every text position, such as suffix anchors.

Shuffling one row per occurrence would move many times the size of the corpus. Instead, documents are hashed into
blocks of a few megabytes, and each block pre-aggregates its counts and emits one row of packed integers per hash
partition of the count table. The number of blocks and partitions scales with the corpus, and even a hot key
contributes at most one entry per block to its partition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from siftmill.llm.ragged import sizes_to_bounds, from_binary, run_bounds, to_binary
from siftmill.memory import run_and_release_memory

BLOCK_BYTES_SETTING = "spark.siftmill.textBlockBytes"
DEFAULT_BLOCK_BYTES = 8 * 2**20
# About one key in a million collides at this width, so key matches are only candidates and are verified afterwards.
KEY_BITS = 40
COUNTS_SCHEMA = "part int, block int, gaps binary, counts binary"
_TOTALS_SCHEMA = "block int, part int, totals binary"
_ROW_BYTES = 64
# The cost per byte of text is much higher than in an ordinary shuffle, so use smaller tasks than usual.
_TASKS_PER_PARTITION = 4


@dataclass(frozen=True)
class BlockLayout:
    """The number of blocks a corpus is split into and the number of tasks that process them."""

    n_blocks: int
    n_tasks: int

    @classmethod
    def of(cls, *corpora: DataFrame) -> BlockLayout:
        """Create a layout sized for the largest corpus, measured by its ``text`` column."""
        spark = corpora[0].sparkSession
        corpus_bytes = max(
            df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
            for df in corpora
        )
        block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))
        n_blocks = max(
            math.ceil(corpus_bytes / block_bytes), spark.sparkContext.defaultParallelism
        )
        max_tasks = _TASKS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        return cls(n_blocks, min(n_blocks, max_tasks))

    def blocks(self, docs: DataFrame) -> GroupedData:
        """Group rows into blocks by the hash of ``id`` and ``text``. Repeated reads in a query reuse one shuffle."""
        block_id = pmod(xxhash64("id", "text"), lit(self.n_blocks)).cast("int")
        return self.grouped(docs.withColumn("block", block_id), "block")

    def grouped(self, df: DataFrame, id_col: str) -> GroupedData:
        """Group by a block or partition id column, distributing the groups evenly across tasks."""
        return df.repartitionById(self.n_tasks, id_col).groupBy(id_col)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode integers as varints (7 bits per byte, high bit set on the last byte), split into rows at ``bounds``."""
    remaining = values.astype(np.uint64)
    max_bytes = max(math.ceil(int(remaining.max(initial=0)).bit_length() / 7), 1)
    encoded = np.empty((len(remaining), max_bytes), np.uint8)
    is_used = np.empty((len(remaining), max_bytes), bool)
    sizes = np.zeros(len(remaining), np.uint8)
    has_more = True
    for byte_index in range(max_bytes):
        is_used[:, byte_index] = has_more
        sizes += has_more
        has_more = remaining > 127
        encoded[:, byte_index] = remaining.astype(
            np.uint8
        ) & 127 | ~has_more * np.uint8(128)
        remaining >>= 7
    return to_binary(encoded[is_used], sizes_to_bounds(sizes)[bounds])


def unpack(rows: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into the original integers and row bounds."""
    data, offsets = from_binary(rows)
    starts = np.flatnonzero(np.append(True, data > 127))
    encoded = data[starts[:-1]]
    values = (encoded & 127).astype(np.int64)
    pending = np.flatnonzero(encoded < 128)
    byte_index = 1
    while len(pending):
        # Use a slice while every value has more bytes, as it is much faster than fancy indexing.
        indexer = slice(len(values)) if len(pending) == len(values) else pending
        encoded = data[byte_index:][starts[indexer]]
        values[indexer] |= (encoded & 127).astype(np.int64) << 7 * byte_index
        pending = pending[encoded < 128]
        byte_index = byte_index + 1
    return values, np.searchsorted(starts, offsets)


def hashes_to_addresses(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
    """Convert well-mixed hashes to addresses, with the partition id in the high bits and the key in the low bits."""
    partition_ids = (hashes >> KEY_BITS) * n_partitions >> 64 - KEY_BITS
    return partition_ids << KEY_BITS | hashes & (2**KEY_BITS - 1)


def get_partition_bounds(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct partition ids in sorted ``addresses`` and the bounds of each partition."""
    partition_ids = (addresses >> KEY_BITS).astype(np.int32)
    bounds = run_bounds(partition_ids)
    return partition_ids[bounds[:-1]], bounds


def pack_keys(addresses: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode the keys of sorted ``addresses`` and pack them into one row per partition."""
    deltas = np.diff(addresses, prepend=np.uint64(0))
    deltas[bounds[:-1]] = addresses[bounds[:-1]] & (2**KEY_BITS - 1)
    return pack(deltas, bounds)


def unpack_keys(rows: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_keys`` into the original keys and row bounds."""
    deltas, bounds = unpack(rows)
    prefix_sums = sizes_to_bounds(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )


def build_count_rows(
    block: pa.Table, addresses: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Encode a block's counts as ``COUNTS_SCHEMA`` rows. ``addresses`` must be distinct and sorted ascending."""
    partition_ids, bounds = get_partition_bounds(addresses)
    packed = {"gaps": pack_keys(addresses, bounds), "counts": pack(counts, bounds)}
    return pa.table(
        {
            "part": partition_ids,
            "block": pa.repeat(block["block"][0], len(partition_ids)),
        }
        | packed
    )


def totals_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Replace each count in place with the total for its key, and return ``counts``."""
    sort_order = np.argsort(keys)
    bounds = run_bounds(keys[sort_order])
    totals = np.diff(sizes_to_bounds(counts[sort_order])[bounds])
    counts[sort_order] = np.repeat(totals, np.diff(bounds))
    return counts


def _join_partition(counted: pa.Table) -> pa.Table:
    keys, bounds = unpack_keys(counted["gaps"])
    totals = totals_by_key(keys, unpack(counted["counts"])[0])
    return counted.select(["block", "part"]).append_column(
        "totals", pack(totals, bounds)
    )


def join_totals(layout: BlockLayout, counted: DataFrame) -> GroupedData:
    """Aggregate ``counted`` into a hash-partitioned count table and return each block's key totals, grouped by block."""
    totals_df = layout.grouped(counted, "part").applyInArrow(
        lambda rows: run_and_release_memory(_join_partition, rows), _TOTALS_SCHEMA
    )
    return layout.grouped(totals_df, "block")


def read_totals(block_totals: pa.Table) -> np.ndarray:
    """Decode one block's rows from ``join_totals`` into a total per distinct address, in ascending address order."""
    return unpack(block_totals.sort_by("part")["totals"])[0]
