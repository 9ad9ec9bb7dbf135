import math
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from siftmill.llm import jobs
from siftmill.llm.cover_tree import BASE, CoverTree, project_to_unit_sphere
from siftmill.llm.negatives import NegativeMining
from siftmill.session import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import read_rows, collect_sorted_rows
from tests.test_executor_loss import simulate_executor_loss

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_negatives(rows, anchor_stride):
    quantized = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for anchor in (vec_id for vec_id in quantized if vec_id % anchor_stride == 0):
        label, query = quantized[anchor]
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, (_, vector) in quantized.items()
        }
        ranked = sorted(
            scores.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [vec_id for vec_id in ranked if quantized[vec_id][0] == label][
            :5
        ]:
            positive_score = scores[positive]
            negatives = [
                vec_id
                for vec_id in ranked
                if quantized[vec_id][0] != label
                and 30 * positive_score <= 100 * scores[vec_id] <= 90 * positive_score
            ]
            results += [
                (anchor, positive, rank, vec_id, positive_score, scores[vec_id])
                for rank, vec_id in enumerate(negatives[:10], 1)
            ]
    return sorted(results)


def make_clustered_vectors(n_rows, width=8, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 100, (40, width)) * rng.uniform(0.3, 1.5, (40, 1))
    return np.floor(
        centres[rng.integers(40, size=n_rows)] + rng.normal(0, 6, (n_rows, width))
    ).astype(np.int32)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    vectors = make_clustered_vectors(1500)
    vectors[::3] = vectors[0]
    tree, (points, _) = CoverTree.build(vectors, leaf_rows=4), project_to_unit_sphere(
        vectors
    )
    np.testing.assert_allclose(np.linalg.norm(points, axis=1), 1)
    children = [range(*bounds) for bounds in pairwise(tree.child_bounds)]

    def get_descendants(node):
        leaf_indices = tree.leaves[tree.leaf_bounds[node] : tree.leaf_bounds[node + 1]]
        return np.concatenate([leaf_indices, *map(get_descendants, children[node])])

    assert sorted(get_descendants(0)) == list(range(1500)) and len(tree.centres) > 100
    for node, (centre, radius) in enumerate(zip(tree.centres, tree.radii)):
        assert centre in (covered := get_descendants(node))
        assert np.linalg.norm(
            points[covered] - points[centre], axis=1
        ).max() == pytest.approx(radius, abs=1e-7)
        child_centres = points[tree.centres[children[node]]]
        distances = np.linalg.norm(child_centres[:, None] - child_centres, axis=2)[
            np.triu_indices(len(child_centres), 1)
        ]
        assert (tree.radii[children[node]] < radius).all() and (
            distances > 0.99 * radius / BASE
        ).all()


def test_tree_search_is_exact_and_prunes_most_clustered_rows():
    vectors = make_clustered_vectors(6000)
    queries = vectors[:60]
    products = queries.astype(np.int64) @ vectors.T
    low = products.max(axis=1) * 3 // 10
    high = products.max(axis=1) * 6 // 10
    result = CoverTree.build(vectors, 8).search(
        vectors, queries, low, high, 10, lambda query, row: row % 2 == 0
    )
    for query, scores in enumerate(products):
        in_range = [
            row for row in range(0, 6000, 2) if low[query] <= scores[row] <= high[query]
        ]
        assert (
            result.rows[result.queries == query].tolist()
            == sorted(in_range, key=lambda row: -scores[row])[:10]
        )
    assert (result.scores == products[result.queries, result.rows]).all()
    assert result.n_verified < 0.1 * products.size


@pytest.mark.parametrize(
    "mining",
    [NegativeMining(), NegativeMining(leaf_rows=2, shard_cells=500, block_queries=40)],
)
def test_mining_matches_brute_force_on_edge_cases(spark, many_slices, mining):
    vectors = (make_clustered_vectors(600, width=5) // 16 / 16).tolist()
    rows = [
        (vec_id, vectors[vec_id if vec_id % 3 else 0], vec_id % 4 if vec_id % 5 else 0)
        for vec_id in range(-100, 500)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 5,
        [0.3, -0.001],
        [1.0, None],
        [math.nan] * 5,
        [math.inf] * 5,
        [-math.inf],
        [0.2] * 7,
    ]
    rows += [(1000 + 10 * n, vector, 1) for n, vector in enumerate(edge_cases)]
    rows += [
        (2000, vectors[1], None),
        (None, vectors[1], 1),
        (2010, vectors[1], 77),
        rows[0],
        rows[0],
        rows[7],
    ]
    rows += [(2020, [1.0], 88), (2021, [-1.0], 88)]
    embeddings = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "vector", "shard", "is_anchor", "rank"
    )
    mined = mining.mine(embeddings, col("vec_id") % 10 == 0)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(mined) == brute_force_negatives(rows, 10)


def test_scores_beyond_double_precision_stay_exact(spark):
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, rng.uniform(1e6, 4e6, 3).tolist(), vec_id % 2) for vec_id in range(60)
    ]
    expected = brute_force_negatives(rows, 20)
    overflow_row = (61, [1e30, 0.0, 0.0], 0)
    mined = NegativeMining(leaf_rows=2).mine(
        create_local_df(spark, [*rows, overflow_row], SCHEMA), expr("vec_id % 20 = 0")
    )
    assert collect_sorted_rows(mined) == expected and expected[0][-1] > 2**56


def test_empty_input_or_no_anchors_returns_empty_result(spark):
    embeddings = create_local_df(
        spark, [(1, [1.0], 0), (2, [1.0], 0), (3, [0.5], 1)], SCHEMA
    )
    assert NegativeMining().mine(embeddings, lit(False)).collect() == []
    assert NegativeMining().mine(embeddings.limit(0), lit(True)).collect() == []


def test_job_matches_brute_force(spark, untidy_data):
    rows = [
        tuple(row.values()) for row in read_rows(f"{untidy_data}/embeddings.parquet")
    ]
    mined = jobs.hard_negatives(spark, untidy_data, anchors="vec_id % 25 = 0")
    assert [dtype for _, dtype in mined.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert collect_sorted_rows(mined) == brute_force_negatives(rows, 25)
