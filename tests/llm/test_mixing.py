import random
from itertools import combinations

import numpy as np
import pytest

from siftmill.llm.domains import DomainClassifier
from siftmill.llm.jobs import LANGUAGE_WEIGHTS, domain_mixture_rates
from siftmill.llm.mixing import Mixture, fit_rates
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string"


def fit_mixture(spark, tokens, posteriors, shares, **options):
    memberships = create_documents_df(
        spark,
        zip(tokens.tolist(), posteriors.tolist()),
        "n_tokens bigint, posteriors array<double>",
    )
    descent, _, expected = fit_rates(memberships, np.array(shares), **options)
    return descent.replay(posteriors)[0], expected


def test_soft_memberships_meet_target_shares(spark):
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 500, 400)
    posteriors = rng.dirichlet([0.5, 0.2, 0.2], 400)
    rates, _ = fit_mixture(spark, tokens, posteriors, [0.2, 0.3, 0.5], tolerance=1e-3)
    assert rates.min() == 0
    assert (rates * tokens) @ posteriors / tokens.sum() == pytest.approx(
        [0.2, 0.3, 0.5], abs=2e-3
    )
    rates, _ = fit_mixture(
        spark, tokens, posteriors, [0.2, 0.3, 0.5], tolerance=1e-3, max_rate=4
    )
    assert rates.min() == 0 and rates.max() <= 4
    assert (rates * tokens) @ posteriors / (rates @ tokens) == pytest.approx(
        [0.2, 0.3, 0.5], abs=2e-3
    )


def test_rare_domain_is_upsampled_to_target_share(spark):
    tokens = np.full(100, 50)
    posteriors = np.repeat([[0.999, 0.001], [0.02, 0.98]], [98, 2], axis=0)
    rates, _ = fit_mixture(spark, tokens, posteriors, [0.8, 0.2])
    assert (rates * tokens) @ posteriors == pytest.approx([4000, 1000], abs=1)


def test_max_rate_lowers_token_budget_and_preserves_shares(spark, caplog):
    rates, expected = fit_mixture(
        spark, np.array([90, 10]), np.eye(2), [0.5, 0.5], max_rate=3
    )
    assert (rates.tolist(), expected.tolist()) == (
        pytest.approx([1 / 3, 3]),
        pytest.approx([30, 30]),
    )
    assert "expected to hold" not in caplog.text


def test_infeasible_targets_return_closest_mixture(spark, caplog):
    rates, expected = fit_mixture(
        spark, np.array([90, 10]), np.eye(2, 3), [0.5, 0.3, 0.2]
    )
    assert (rates.tolist(), expected.tolist()) == (
        pytest.approx([5 / 9, 3]),
        pytest.approx([50, 30, 0]),
    )
    assert "expected to hold" in caplog.text


def test_closest_mixture_matches_brute_force_nonnegative_least_squares(spark):
    rng = np.random.default_rng(3)
    tokens = rng.integers(50, 500, 8)
    posteriors = rng.dirichlet([1, 1, 1], 8)
    shares = np.array([0.02, 0.03, 0.95])
    scale = (tokens @ posteriors) ** -0.5
    matrix = (tokens[:, None] * posteriors * scale).T
    target = tokens.sum() * shares * scale
    subsets = (
        matrix[:, indices]
        for size in (1, 2, 3)
        for indices in combinations(range(8), size)
    )
    feasible = [
        columns @ rates
        for columns in subsets
        if (rates := np.linalg.lstsq(columns, target)[0]).min() >= 0
    ]
    closest = min(feasible, key=lambda totals: np.linalg.norm(totals - target)) / scale
    assert np.abs(closest / tokens.sum() - shares).max() > 0.05
    np.testing.assert_allclose(
        fit_mixture(spark, tokens, posteriors, shares)[1],
        closest,
        atol=1e-3 * tokens.sum(),
    )


def test_sample_meets_target_shares_and_handles_edge_cases(spark):
    rng = random.Random(0)
    domain_syllables = {"big": SYLLABLES[:7], "small": SYLLABLES[7:]}
    true_domains = rng.choices(list(domain_syllables), [4, 1], k=600)
    rows = [
        (
            doc_id,
            random_text(rng, 60, domain_syllables[domain]),
            domain if doc_id % 2 else None,
        )
        for doc_id, domain in enumerate(true_domains)
    ]
    edge_cases = [
        (600, None, "big"),
        (601, "", None),
        (None, rows[1][1], None),
        rows[2],
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + edge_cases, SCHEMA), "rate", "draw", "weight"
    )
    classifier = DomainClassifier.fit(docs, "lang", rows_per_domain=100)
    mixture = Mixture.fit(docs, classifier, {"big": 1, "small": 1, "absent": 5})
    assert mixture.expected_tokens == pytest.approx(
        {"big": 301 * 60, "small": 301 * 60}, rel=1e-3
    )

    sampled = collect_sorted_rows(
        mixture.sample(docs).select("doc_id", "copy_no", "draw")
    )
    assert np.mean(
        [
            true_domains[doc_id] == "small"
            for doc_id, *_ in sampled
            if doc_id in range(600)
        ]
    ) == pytest.approx(0.5, abs=0.04)
    assert sampled == collect_sorted_rows(
        mixture.sample(docs.repartition(3)).select("doc_id", "copy_no", "draw")
    )
    long_doc = create_documents_df(
        spark, [(0, random_text(rng, 100_000, domain_syllables["small"]), None)], SCHEMA
    )
    row = mixture.assign(long_doc).first()
    assert row.n_tokens == 100_000 and row.posteriors["small"] > 0.9


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "a b", None)],
        [(1, None, "en"), (2, "a", "en")],
        [(1, "", "en"), (2, "", "x")],
    ],
)
def test_sample_preserves_rows_of_degenerate_input(spark, rows):
    docs = create_documents_df(spark, rows, SCHEMA)
    sampled = Mixture.fit(
        docs, DomainClassifier.fit(docs, "lang"), LANGUAGE_WEIGHTS
    ).sample(docs)
    assert collect_sorted_rows(sampled.select(*docs.columns)) == rows


def test_job_matches_language_weights(spark, untidy_data):
    rows = domain_mixture_rates(spark, untidy_data).collect()
    total = sum(row.n_tokens for row in rows)
    assert rows[0].target_gap <= 1e-4
    for lang, weight in LANGUAGE_WEIGHTS.items():
        assert sum(
            r.rate * r.n_tokens * r.posteriors[lang] for r in rows
        ) / total == pytest.approx(weight, abs=1e-3)
        assert sum(
            r.rate * r.n_tokens for r in rows if r.lang == lang
        ) / total == pytest.approx(weight, abs=0.03)
