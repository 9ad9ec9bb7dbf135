"""Conversions between Arrow columns and NumPy arrays, for code that runs on executors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BATCH_SIZE = 2**15


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list. Null elements become NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(n_rows + 1) * n_cols, pa.int32()), pa.array(matrix.ravel())
    )


def pack_rows(rows: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each row into a binary column, which Spark transfers much faster than a list column."""
    offsets = np.arange(len(rows) + 1) * (rows.nbytes // max(len(rows), 1))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
        pa.binary()
    )


def unpack_rows(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a non-empty binary column without nulls into a flat array of ``dtype``."""
    packed = packed.cast(pa.large_binary())
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    _, offsets, data = packed.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [packed.offset, packed.offset + len(packed)]
    ]
    return np.frombuffer(data[start:end], dtype)


def sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and the sum of ``rows`` per key. Fastest with few duplicate keys."""
    unique_keys, first_indices, inverse = np.unique(
        keys, return_index=True, return_inverse=True
    )
    sums = rows[first_indices]
    dup_indices = np.flatnonzero(first_indices[inverse] != np.arange(len(keys)))
    width = rows[0].size
    np.add.at(
        sums.reshape(-1),
        (width * inverse[dup_indices, None] + np.arange(width)).ravel(),
        rows[dup_indices].ravel(),
    )
    return unique_keys, sums


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _to_object_array(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(object, copy=False)


def _hash_objects(objects: np.ndarray) -> np.ndarray:
    return np.fromiter(map(hash, objects), np.int64, len(objects))


@dataclass
class HashIndex:
    """A sorted hash index over distinct ``entries``, which each task builds on its first lookup and then caches.

    The entries stay in Arrow because Python objects would use several times as much memory.
    """

    entries: pa.Array

    def __getstate__(self) -> dict:
        """Exclude the cached index from pickling, because hashes differ between processes."""
        return {"entries": self.entries}

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.empty(len(self.entries), np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            hashes[start : start + _HASH_BATCH_SIZE] = _hash_objects(
                _to_object_array(self.entries.slice(start, _HASH_BATCH_SIZE))
            )
        sort_order = np.argsort(hashes)
        hashes.sort()
        return hashes, sort_order

    def find(self, values: pa.Array) -> np.ndarray:
        """Return the index of each value in ``entries``, or -1. Hash collisions are resolved by comparing values."""
        (hashes, sort_order), encoded = self._index, values.dictionary_encode(
            null_encoding="encode"
        )
        query_hashes = _hash_objects(
            query_values := _to_object_array(encoded.dictionary)
        )
        pending = np.argsort(query_hashes)
        indices = np.full(len(query_hashes), -1)
        slots = hashes.searchsorted(query_hashes[pending])
        while len(pending) and len(hashes):
            is_candidate = (slots < len(hashes)) & (
                hashes.take(slots, mode="clip") == query_hashes[pending]
            )
            pending = pending[is_candidate]
            slots = slots[is_candidate]
            is_match = (
                _to_object_array(self.entries.take(sort_order[slots]))
                == query_values[pending]
            )
            indices[pending[is_match]] = sort_order[slots[is_match]]
            pending = pending[~is_match]
            slots = slots[~is_match] + 1
        return indices[encoded.indices.to_numpy()]


def find_elements(
    lists: pa.Array, hash_index: HashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the entry index of each list element found in ``hash_index``."""
    indices = hash_index.find(lists.flatten())
    return (
        np.repeat(np.arange(len(lists)), list_lengths(lists))[indices >= 0],
        indices[indices >= 0],
    )


def unflatten_like(values: pa.Array, template: pa.Array) -> pa.ListArray:
    """Split flat ``values`` into lists with the same lengths and null mask as ``template``."""
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(list_lengths(template))]), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, values, mask=template.is_null())
