import math

import numpy as np
import pytest

from siftmill.llm.jobs import embedding_neighbours
from siftmill.llm.neighbours import CollisionIndex, CollisionSearch, nearest_neighbours
from tests.llm.corpora import create_documents_df, with_conflicting_columns
from tests.support import read_rows, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(result, vectors):
    """Return recall@5 using every 50th vector as a query, and assert that the cosine similarities are exact."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = collect_sorted_rows(result)
    queries = range(0, len(normalized), 50)
    assert [row[:2] for row in actual] == [
        (query, rank) for query in queries for rank in range(1, 6)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [normalized[row[0]] @ normalized[row[2]] for row in actual], abs=1e-14
    )
    true_pairs = {
        (query, neighbour)
        for query in queries
        for neighbour in np.argsort(-normalized @ normalized[query])[1:6]
    }
    return len(true_pairs & {(row[0], row[2]) for row in actual}) / len(true_pairs)


def test_collision_counts_match_definition_and_prune_most_vectors():
    vectors = np.random.default_rng(0).normal(size=(256, 32))
    settings = CollisionSearch()
    index = CollisionIndex(np.arange(256), vectors, settings)
    projected = (
        vectors @ index.directions.T / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    previous_windows = index.windows(projected[0], 0)
    counts = 0
    for radius in (0.1, 0.8, 50):
        windows = index.windows(projected[0], radius)
        previous_windows, counts = windows, counts + index.new_collisions(
            previous_windows, windows
        )
        expected = (np.abs(projected - projected[0]) <= settings.width * radius).sum(
            axis=1
        )
        assert counts.tolist() == expected.tolist()
        assert radius > 1 or (counts >= settings.threshold).mean() < 0.05


@pytest.mark.parametrize("cluster_pull", [0, 5])
def test_recall_across_shards_and_query_blocks(spark, cluster_pull):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(3000, 24))
        + cluster_pull * rng.normal(size=(20, 24))[rng.integers(20, size=3000)]
    )
    embeddings = create_documents_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result = nearest_neighbours(
        embeddings,
        embeddings.filter("vec_id % 50 = 0"),
        shard_rows=700,
        block_queries=25,
    )
    assert compute_recall(result, vectors) >= 0.95


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [0.0, 1e-300]),
        (2, [-1e300, 0.0]),
        (3, [3.0, 4.0]),
        (3, [4.0, 3.0]),
    ]
    rows += [(None, [1.0, 0.0]), (4, [1.0]), *enumerate(invalid_vectors, 10)]
    rows += [(vec_id, [1.0, 2.0, 2.0]) for vec_id in range(20, 90)]
    embeddings = with_conflicting_columns(
        create_documents_df(spark, rows, VECTOR_SCHEMA), "vector", "rank"
    )
    result = nearest_neighbours(
        embeddings,
        embeddings.filter("vec_id IN (0, 4, 22) OR vec_id BETWEEN 10 AND 19"),
        shard_rows=20,
    )
    expected_ties = [
        (22, rank, vec_id, 1.0) for rank, vec_id in enumerate([20, 21, 23, 24, 25], 1)
    ]
    assert collect_sorted_rows(result) == [
        (0, 1, 3, 0.8),
        (0, 2, 1, 0.0),
        (0, 3, 2, -1.0),
        *expected_ties,
    ]
    assert (
        nearest_neighbours(embeddings.limit(0), embeddings).count()
        == nearest_neighbours(embeddings, embeddings.limit(0)).count()
        == 0
    )


def test_job_recall(spark, large_data):
    rows = sorted(
        read_rows(f"{large_data}/embeddings.parquet"), key=lambda row: row["vec_id"]
    )
    assert (
        compute_recall(
            embedding_neighbours(spark, large_data),
            np.array([row["embedding"] for row in rows]),
        )
        >= 0.95
    )
