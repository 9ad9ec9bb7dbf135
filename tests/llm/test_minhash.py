import random
import re
from itertools import combinations

import numpy as np
import pytest

from siftmill.llm import jobs, sql
from siftmill.llm.hyperminhash import HyperMinHash
from siftmill.llm.minhash import MinHashDedup
from tests.llm.corpora import create_documents_df, random_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tests.test_executor_loss import simulate_executor_loss


def brute_force_clusters(rows, shingle_size=4):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), component[doc_id], doc_id == component[doc_id])
        for doc_id in shingles
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def sketch_pairs(sketch, n_common, n_exclusive, trials=300):
    """Return the registers of random set pairs with `n_common` shared and `n_exclusive` unshared elements per set."""
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (trials, n_common + 2 * n_exclusive), np.uint64
    )
    return (
        sketch.registers(map(sketch.minima, side))
        for side in (hashes[:, n_exclusive:], hashes[:, : n_common + n_exclusive])
    )


def test_register_encodes_leading_zeros_and_mantissa():
    sketch = HyperMinHash(bands=2, band_buckets=2, mantissa_bits=4)
    hashes = np.array(
        [0b0001_1011_1 << 55, 0b0100 << 60, (0b1_0001 << 59) + 1, 3], np.uint64
    )
    assert sketch.registers([sketch.minima(hashes)]).tolist() == [
        [4 << 4 | 0b1011, 1 << 4 | 0b0001, 0, 53 << 4]
    ]


@pytest.mark.parametrize(
    ("n_common", "n_own"), [(0, 3000), (2000, 1000), (4000, 500), (40, 5)]
)
def test_estimate_corrects_collision_bias_of_short_registers(n_common, n_own):
    sketch = HyperMinHash(mantissa_bits=1)
    true_jaccard = n_common / (n_common + 2 * n_own)
    left, right = sketch_pairs(sketch, n_common, n_own)
    size = n_common + n_own
    estimates = [
        sketch.estimate(a, b[None], size, np.array([size]))[0]
        for a, b in zip(left, right)
    ]
    assert np.mean(estimates) == pytest.approx(true_jaccard, abs=0.01)
    assert (left == right).mean() > true_jaccard + 0.02


@pytest.mark.parametrize("n_own", [1, 10, 1000])
def test_band_collision_rate_follows_jaccard_similarity_for_any_set_size(n_own):
    sketch = HyperMinHash()
    left, right = map(sketch.band_keys, sketch_pairs(sketch, 8 * n_own, n_own))
    assert (left == right).mean() == pytest.approx(0.8**5, abs=0.02) and (
        left == right
    ).any(axis=1).all()
    assert not (left[1:] == right[:-1]).any()


def edge_case_corpus():
    rng = random.Random(1)
    base_text = random_text(rng, 90)
    passage = random_text(rng, 60)
    chain_words = random_text(rng, 200).split()
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(90)]
    texts += [f"{passage} {random_text(rng, rng.randint(1, 40))}" for _ in range(70)]
    texts += [" ".join(chain_words[start : start + 75]) for start in range(0, 120, 8)]
    texts += [random_text(rng, rng.randint(1, 50)) for _ in range(40)]
    long_text = random_text(rng, 20_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        None,
        "",
        " \t\n",
        "A b",
        "a\x0bB ",
        "É",
        "é",
        "a\xa0b",
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "x y z w v u",
        "x y z w v u t",
        "n n n n",
        "n n n n n n",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize("block_shingles", [400_000, 2500])
def test_components_match_brute_force(spark, block_shingles):
    rows = edge_case_corpus()
    groups = MinHashDedup(shingle_words=4, block_shingles=block_shingles).groups(
        create_documents_df(spark, rows)
    )
    simulate_executor_loss(spark)
    assert collect_sorted_rows(groups) == brute_force_clusters(rows)


def test_salted_joins_give_the_same_components(spark, nothing_fits):
    rows = edge_case_corpus()[:120]
    assert collect_sorted_rows(
        MinHashDedup(block_shingles=4000).groups(create_documents_df(spark, rows))
    ) == brute_force_clusters(rows, 5)


def test_near_duplicates_and_shared_passage_scale_linearly(spark, monkeypatch):
    rng, tile_sizes = random.Random(2), []
    base_text = random_text(rng, 150)
    passage = random_text(rng, 60)
    rows = [
        (
            doc_id,
            (
                f"{passage} {random_text(rng, 25)}"
                if doc_id % 3
                else apply_random_edits(rng, base_text, 1)
            ),
        )
        for doc_id in range(3000)
    ]
    original_links = MinHashDedup._links

    def record_tile_sizes(self, tiles, nodes):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("crowd", "tile").count().collect()
        )
        return original_links(self, tiles, nodes)

    monkeypatch.setattr(MinHashDedup, "_links", record_tile_sizes)
    groups = MinHashDedup(block_shingles=30_000).groups(
        create_documents_df(spark, rows)
    )
    assert [row[2] for row in collect_sorted_rows(groups)] == [
        doc_id if doc_id % 3 else 0 for doc_id in range(3000)
    ]
    assert max(tile_sizes) < 200 and sum(tile_sizes) < 3 * len(rows)


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    rows = [
        (5, "one text"),
        (5, "one text"),
        (None, "ONE text"),
        (None, "alone"),
        (5, "another"),
        (2, "another"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "node", "size", "sketch", "kept"
    )
    expected = [
        (None, 1, None, True),
        (None, 1, 5, False),
        (2, 1, 2, True),
        (5, 1, 2, False),
        *[(5, 1, 5, True)] * 2,
    ]
    assert collect_sorted_rows(MinHashDedup().groups(docs)) == expected
    assert MinHashDedup().groups(docs.limit(0)).collect() == []


def test_job_matches_sql(spark, untidy_data):
    groups = jobs.similar_document_groups(spark, untidy_data)
    assert_same_rows(
        groups.toArrow(), run_sql(untidy_data, sql.SIMILAR_DOCUMENT_GROUPS)
    )
