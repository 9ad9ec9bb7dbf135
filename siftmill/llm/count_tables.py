"""Hash-partitioned count tables keyed by full 64-bit hashes, aggregated and joined in a single shuffle.

Each block of text emits one row per partition. The hashes in a row are sorted, so their three high bytes (``heads``)
delta-encode compactly. The five low bytes (``tails``) are random and are stored uncompressed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from siftmill.llm.blocks import (
    BlockLayout,
    pack,
    pack_keys,
    totals_by_key,
    unpack,
    unpack_keys,
)
from siftmill.llm.ragged import from_binary, run_bounds, to_binary

ENTRIES_SCHEMA = "part int, block int, heads binary, tails binary, counts binary"
_TOTALS_SCHEMA = "block int, part int, totals binary"
_TAIL_BYTES = 5
_TAIL_BITS = 8 * _TAIL_BYTES
MAX_PARTITIONS = 2 ** (64 - _TAIL_BITS)


def compress_rows(rows: pa.Array) -> pa.Array:
    """Compress each byte string as a Zstandard frame, whose entropy coding saves space the shuffle codec cannot."""
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, rows.to_pylist()), pa.binary()
    )


def decompress_rows(rows: pa.ChunkedArray) -> pa.Array:
    """Decompress the output of ``compress_rows`` into the original byte strings."""
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, rows.to_pylist()), pa.binary()
    )


def _get_tail_bytes(hashes: np.ndarray) -> np.ndarray:
    """Return a view of the low bytes of little-endian hashes."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, :_TAIL_BYTES]


def entries(
    block_id: pa.Scalar, hashes: np.ndarray, counts: np.ndarray, partitions: range
) -> pa.Table:
    """Encode a block's ``counts`` of distinct, ascending ``hashes`` as ``ENTRIES_SCHEMA`` rows across ``partitions``."""
    heads = hashes >> _TAIL_BITS
    partition_ids = (heads * len(partitions) // MAX_PARTITIONS).astype(
        np.int32
    ) + partitions.start
    bounds = run_bounds(partition_ids)
    packed = {
        "heads": compress_rows(pack_keys(heads, bounds)),
        "tails": to_binary(
            _get_tail_bytes(hashes.astype("<u8", copy=False)).ravel(),
            _TAIL_BYTES * bounds,
        ),
        "counts": compress_rows(pack(counts, bounds)),
    }
    return pa.table(
        {
            "part": partition_ids[bounds[:-1]],
            "block": pa.repeat(block_id, len(bounds) - 1),
        }
        | packed
    )


def _unpack_hashes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``ENTRIES_SCHEMA`` rows into their hashes and row bounds."""
    heads, bounds = unpack_keys(decompress_rows(rows["heads"]))
    hashes = (heads << _TAIL_BITS).astype("<u8")
    _get_tail_bytes(hashes)[:] = from_binary(rows["tails"])[0].reshape(-1, _TAIL_BYTES)
    return hashes, bounds


def join_partition(wanted: pa.Table, counted: pa.Table | None = None) -> pa.Table:
    """Within one partition, look up the total of each ``wanted`` hash in ``counted``, which defaults to ``wanted``."""
    hashes, bounds = _unpack_hashes(wanted)
    counts = unpack(
        decompress_rows((wanted if counted is None else counted)["counts"])
    )[0]
    if counted is not None:
        counts = np.concatenate([np.zeros(len(hashes), np.int64), counts])
        hashes = np.concatenate([hashes, _unpack_hashes(counted)[0]])
    totals = pack(totals_by_key(hashes, counts)[: bounds[-1]], bounds)
    return wanted.select(["block", "part"]).append_column(
        "totals", compress_rows(totals)
    )


def join_totals(
    layout: BlockLayout, wanted: DataFrame, counted: DataFrame | None = None
) -> GroupedData:
    """Aggregate ``counted`` into a count table, left-join ``wanted`` to it, and group the result by block.

    If ``counted`` is omitted, the count table is aggregated from ``wanted``.
    """
    partitions = layout.grouped(wanted, "part")
    if counted is None:
        totals_df = partitions.applyInArrow(
            lambda rows: join_partition(rows), _TOTALS_SCHEMA
        )
    else:
        totals_df = partitions.cogroup(layout.grouped(counted, "part")).applyInArrow(
            join_partition, _TOTALS_SCHEMA
        )
    return layout.grouped(totals_df, "block")


def read_totals(block_totals: pa.Table) -> np.ndarray:
    """Decode one block's rows from ``join_totals`` into a total per distinct hash, in ascending hash order."""
    return unpack(decompress_rows(block_totals.sort_by("part")["totals"]))[0]
