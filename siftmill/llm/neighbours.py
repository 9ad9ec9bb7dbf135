"""Approximate cosine nearest neighbour search using query-aware LSH with collision counting (Huang et al., 2015).

The index holds one sorted array per random projection of the normalized vectors. A vector collides with a query in
each array where it falls within a window centred on the query's projection. Once it reaches the collision threshold,
its exact similarity is computed. Widening the windows (virtual rehashing) searches a larger radius with the same
index. Collision counts carry over between radii, so only entries that newly enter a window are read.

Rows are hash-partitioned by id into shards of bounded size, which also distributes duplicate vectors. Each shard
processes the queries in blocks, and the per-shard top-k results are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from siftmill.arrays import list_lengths, to_matrix
from siftmill.llm.rows import column
from siftmill.operators.ordering import top_rows

_RESULTS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CollisionSearch:
    """Settings for the collision-counting LSH search.

    Each window has a half-width of ``width`` times the radius. The radius starts at ``first_radius`` and grows by a
    factor of up to ``ratio`` until it covers the k nearest vectors found. ``recall`` is the probability that a vector
    exactly at the radius reaches the collision threshold; it is higher for closer vectors.
    """

    n_projections: int = 160
    width: float = 1.4
    first_radius: float = 0.5
    ratio: float = 1.25
    recall: float = 0.98
    seed: int = 0

    @property
    def threshold(self) -> int:
        """Minimum number of collisions for a vector to become a candidate."""
        collision_prob = math.erf(self.width / math.sqrt(2))
        stddev = math.sqrt(self.n_projections * collision_prob * (1 - collision_prob))
        return math.floor(
            NormalDist(self.n_projections * collision_prob, stddev).inv_cdf(
                1 - self.recall
            )
        )


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors scaled to near unit size, and their norms. Power-of-two scaling is exact and avoids overflow."""
    vectors = np.ldexp(
        vectors.astype(float), -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.einsum("id,id->i", vectors, vectors))


class CollisionIndex:
    """LSH index of sorted random projections for one shard."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: CollisionSearch
    ) -> None:
        self.ids = ids
        self.settings = settings
        self.threshold = settings.threshold
        self.vectors, self.norms = _rescale_vectors(vectors)
        self.directions = np.random.default_rng(settings.seed).normal(
            size=(settings.n_projections, vectors.shape[1])
        )
        self.reach = np.linalg.norm(self.directions, axis=1).max()
        # Shift the projections into disjoint ranges and concatenate them, so one binary search covers them all.
        self.shifts = 4 * self.reach * np.arange(settings.n_projections)
        projections = self.directions @ self.vectors.T
        sort_orders = np.empty(projections.shape, np.min_scalar_type(len(ids)))
        for projection, order, shift in zip(projections, sort_orders, self.shifts):
            projection /= self.norms
            order[:] = projection.argsort()
            projection[:] = projection[order] + shift
        self.sorted = projections.ravel()
        self.entries = sort_orders.ravel()

    def windows(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Return the start and end offsets into ``entries`` of the windows around a query's projections."""
        edges = centres + np.array([[-1], [1]]) * self.settings.width * radius
        return np.searchsorted(
            self.sorted, edges.clip(-1.5 * self.reach, 1.5 * self.reach) + self.shifts
        )

    def new_collisions(self, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Count each vector's collisions that fall in an ``outer`` window but not the matching ``inner`` one."""
        new_ranges = zip(
            np.append(outer[0], inner[1]).tolist(),
            np.append(inner[0], outer[1]).tolist(),
        )
        new_entries = [self.entries[start:end] for start, end in new_ranges]
        counts = np.zeros(len(self.ids), np.uint16)
        # Process the ranges in small batches that fit in the CPU cache.
        for start in range(0, len(new_entries), 16):
            np.add.at(
                counts,
                np.concatenate(new_entries[start : start + 16], dtype=np.intp),
                np.uint16(1),
            )
        return counts

    def search(
        self, query_id: int, query: np.ndarray, norm: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the ``k`` nearest vectors found, excluding ``query_id``."""
        centres = self.directions @ query / norm
        radius = self.settings.first_radius
        is_pending = self.ids != query_id
        ids = self.ids[:0]
        scores = np.zeros(0)
        windows = self.windows(centres, 0)
        counts = np.zeros(len(self.ids), np.uint16)
        while is_pending.any():
            counts += self.new_collisions(
                windows, windows := self.windows(centres, radius)
            )
            candidates = np.flatnonzero(is_pending & (counts >= self.threshold))
            is_pending[candidates] = False
            similarities = np.einsum("id,d->i", self.vectors[candidates], query) / (
                self.norms[candidates] * norm
            )
            ids, scores = _select_top_k(
                np.append(ids, self.ids[candidates]), np.append(scores, similarities), k
            )
            kth_distance = (
                math.sqrt(max(2 - 2 * scores[-1], 0)) if len(ids) == k else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * self.settings.ratio, kth_distance)
        return ids, scores


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    best_row_by_id = {}
    for row in np.lexsort([ids, -scores]):
        best_row_by_id.setdefault(ids[row], row)
        if len(best_row_by_id) == k:
            break
    rows = np.fromiter(best_row_by_id.values(), np.intp)
    return ids[rows], scores[rows]


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, settings: CollisionSearch
) -> pa.Table:
    """Run a block of queries against a shard, building one index per vector dimension."""

    def filter_by_dim(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
        table = table.filter(list_lengths(table["vector"]) == dim)
        return table["id"].to_numpy(), to_matrix(table["vector"].combine_chunks())

    results = [_RESULTS_SCHEMA.empty_table()]
    for dim in np.intersect1d(
        list_lengths(shard["vector"]), list_lengths(block["vector"])
    ):
        index, (query_ids, vectors) = CollisionIndex(
            *filter_by_dim(shard, dim), settings
        ), filter_by_dim(block, dim)
        ids, scores = zip(
            *(
                index.search(*query, k)
                for query in zip(query_ids, *_rescale_vectors(vectors))
            )
        )
        columns = [
            np.repeat(query_ids, list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        ]
        results.append(pa.table(columns, schema=_RESULTS_SCHEMA))
    return pa.concat_tables(results)


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        column(key).cast("bigint").alias("id"), column(vector).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors_df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    settings: CollisionSearch = CollisionSearch(),
    shard_rows: int = 20_000,
    block_queries: int = 20_000,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is cosine similarity, with ties broken by the smaller id. Rows with the query's own id are excluded.
    A query with fewer than ``k`` candidates returns all of them. Null ids, and vectors that are null, zero or contain
    a null or non-finite value, are dropped. Only vectors of the same dimension are compared. Duplicate ids are
    deduplicated, keeping the highest score. Other columns are ignored. The result is empty if either input is.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Count invalid rows too, so that sizing the shards and blocks does not scan the vector column.
    n_shards = max(math.ceil(df.count() / shard_rows), 1)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(queries.count() / block_queries), math.ceil(parallelism / n_shards)
    )
    n_partitions = min(
        4 * n_shards * n_blocks,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def group_by_shard_and_block(
        input_df: DataFrame, shard: Column, block: Column
    ) -> GroupedData:
        assigned_df = (
            _filter_valid_vectors(input_df, key, vector)
            .withColumn("shard", shard)
            .withColumn("block", block)
        )
        group_key = (col("shard").cast("bigint") * n_blocks + col("block")).alias(
            "meeting"
        )
        return (
            assigned_df.select("id", "vector", group_key)
            .repartition(n_partitions, "meeting")
            .groupBy("meeting")
        )

    def hash_bucket(n: int) -> Column:
        return pmod(xxhash64("id"), lit(n))

    def explode_buckets(n: int) -> Column:
        return explode(sequence(lit(0), lit(n - 1)))

    shards = group_by_shard_and_block(
        df, hash_bucket(n_shards), explode_buckets(n_blocks)
    )
    blocks = group_by_shard_and_block(
        queries, explode_buckets(n_shards), hash_bucket(n_blocks)
    )
    candidates_df = shards.cogroup(blocks).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, settings),
        "query_id bigint, vec_id bigint, score double",
    )
    deduplicated_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked_df = top_rows(
        deduplicated_df, [desc("score"), "vec_id"], k, ["query_id"], "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
