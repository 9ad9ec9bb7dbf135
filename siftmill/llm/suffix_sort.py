"""Sort suffixes with mergesort, using polynomial prefix hashes to compare each pair in logarithmic time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from siftmill.llm.ragged import run_bounds

# Hashes are computed modulo 2 ** 64, so any odd number works as the base.
HASH_BASE = 0x9E3779B97F4A7C15

Extension = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def modular_powers(base: int, n: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``n``, modulo 2 ** 64."""
    return np.multiply.accumulate(np.full(n, base, np.uint64))


def prefix_hashes(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of every prefix of ``data``, starting with the empty prefix."""
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data, powers[: len(data)], out=hashes[1:])
    return np.cumsum(hashes, out=hashes)


def mergesort(
    buckets: np.ndarray, less_than: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the indices that sort items by bucket, then by the vectorized comparator ``less_than``.

    Runs of 1, 2, 4, ... items are merged in all buckets at once. Binary search finds the insertion point in the left
    run for each item of the right run, and the left run's items fill the remaining positions.
    """
    order = np.argsort(buckets)
    bounds = run_bounds(buckets[order])
    sizes = np.diff(bounds)
    bucket_start = np.repeat(bounds[:-1], sizes)
    bucket_size = np.repeat(sizes, sizes)
    width, active = 1, np.flatnonzero(bucket_size > 1)
    while len(active):
        position = active - bucket_start[active]
        is_right = (position & width) > 0
        right = active[is_right]
        items = order[right]
        offset = position[is_right] % width
        low, high = right - offset - width, right - offset
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            is_less = less_than(items[pending], order[middle])
            high[pending[is_less]] = middle[is_less]
            low[pending[~is_less]] = middle[~is_less] + 1
        # The running maximum keeps target positions distinct even if comparisons are inconsistent.
        targets = np.maximum.accumulate(low) + offset
        is_free = np.ones(len(order), bool)
        is_free[targets] = False
        order[active[is_free[active]]] = order[active[~is_right]]
        order[targets] = items
        width *= 2
        active = active[bucket_size[active] > width]
    return order


class HashedText:
    """A byte array with precomputed prefix hashes for constant-time substring hashing."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE) -> None:
        self.data = np.append(data, np.uint8(0))
        self.powers = modular_powers(base, len(self.data))
        self.prefixes = prefix_hashes(data, self.powers)

    def hashed_extension(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length at offsets ``a`` and ``b``, up to ``limit``, by comparing hashes."""
        power_a, power_b = self.powers[a], self.powers[b]
        start_diff = self.prefixes[a] * power_b - self.prefixes[b] * power_a
        length = np.zeros_like(limit)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            probe = np.minimum(length + (1 << bit), limit)
            is_match = (
                self.prefixes[a + probe] * power_b - self.prefixes[b + probe] * power_a
                == start_diff
            )
            length += (probe - length) * is_match
        return length

    def exact_extension(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Like ``hashed_extension``, but compare bytes directly."""
        length = np.zeros_like(limit)
        active = np.flatnonzero(limit)
        step = 0
        while len(active):
            active = active[self.data[a[active] + step] == self.data[b[active] + step]]
            step += 1
            length[active] = step
            active = active[limit[active] > step]
        return length

    def suffix_array(
        self, starts: np.ndarray, sizes: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes at ``starts``, truncated to ``sizes``, within their buckets.

        Returns the sort order and each suffix's longest common prefix (LCP) length with its predecessor in the bucket.
        Adjacent suffixes are verified byte by byte. If a hash collision has left any out of order, the sort is rerun
        with exact byte comparisons.
        """

        def compare(
            i: np.ndarray, j: np.ndarray, lcp_fn: Extension
        ) -> tuple[np.ndarray, np.ndarray]:
            a = starts[i]
            b = starts[j]
            limit = np.minimum(sizes[i], sizes[j])
            lcp = lcp_fn(a, b, limit)
            has_smaller_byte = self.data[a + lcp] < self.data[b + lcp]
            return np.where(lcp < limit, has_smaller_byte, sizes[i] < sizes[j]), lcp

        def try_sort(lcp_fn: Extension) -> tuple[np.ndarray, np.ndarray] | None:
            order = mergesort(buckets, lambda i, j: compare(i, j, lcp_fn)[0])
            successors = np.flatnonzero(buckets[order[1:]] == buckets[order[:-1]]) + 1
            lcp = np.zeros(len(order), np.int64)
            out_of_order, lcp[successors] = compare(
                order[successors], order[successors - 1], self.exact_extension
            )
            return None if out_of_order.any() else (order, lcp)

        return try_sort(self.hashed_extension) or try_sort(self.exact_extension)

    def first_copies(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        buckets: np.ndarray,
        ranks: np.ndarray,
    ) -> np.ndarray:
        """Map each non-empty substring to the index of the identical substring in its bucket with the smallest rank."""
        order, lcp = self.suffix_array(starts, sizes, buckets)
        is_group_start = lcp < sizes[order]
        group_starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        has_min_rank = (
            ranks[order] == np.minimum.reduceat(ranks[order], group_starts)[group_ids]
        )
        canonical = np.empty_like(order)
        canonical[order] = np.minimum.reduceat(
            np.where(has_min_rank, order, len(order)), group_starts
        )[group_ids]
        return canonical
