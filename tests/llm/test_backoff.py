import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from siftmill.llm import count_tables
from siftmill.llm.backoff import backoff_scores
from siftmill.llm.jobs import language_model_scores
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows


def tokenize(text):
    return [
        word
        for token in (text or "").lower().split()
        if (word := token.strip(string.punctuation))
    ]


def count_ngrams(text, order):
    words = tokenize(text)
    ends = range(1, len(words) + 1)
    return Counter(
        tuple(words[end - n : end]) for end in ends for n in range(min(order, end) + 1)
    )


def brute_force_scores(rows, corpus, order):
    totals = Counter()
    for _, text in rows if corpus is None else corpus:
        totals.update(count_ngrams(text, order))

    def score(ngram, excluded_counts):
        ngram_count, context_count = (
            totals[gram] - excluded_counts[gram] for gram in (ngram, ngram[:-1])
        )
        if ngram_count:
            return ngram_count / context_count
        return (
            0.4 * score(ngram[1:], excluded_counts)
            if len(ngram) > 1
            else 0.4 / max(context_count, 1)
        )

    for doc_id, text in rows:
        words, excluded_counts = tokenize(text), (
            count_ngrams(text, order) if corpus is None else Counter()
        )
        ngrams = [
            tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        ]
        log_score = sum(math.log(score(ngram, excluded_counts)) for ngram in ngrams)
        yield doc_id, len(words), sum(
            totals[ngram] == excluded_counts[ngram] for ngram in ngrams
        ), log_score


def assert_matches_brute_force(result, rows, corpus=None, order=3):
    actual = collect_sorted_rows(
        result.select("doc_id", "n_words", "n_backoffs", "log_score")
    )
    expected = sorted(
        brute_force_scores(rows, corpus, order),
        key=lambda row: (row[0] is not None, *row),
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


@pytest.fixture
def rows():
    rng = random.Random(0)
    regular = [
        (doc_id, random_text(rng, rng.randrange(60), SYLLABLES[:2]))
        for doc_id in range(80)
    ]
    edge_cases = [
        (90, None),
        (91, ""),
        (92, " ?! "),
        (93, "KA,  Lo!\nÉé"),
        (None, "ka"),
        (None, "new words"),
        regular[1],
    ]
    return regular + edge_cases


def test_scores_match_hand_computed_values(spark):
    corpus = create_documents_df(spark, [(1, "a b c"), (2, "a b d b c")])
    row = backoff_scores(create_documents_df(spark, [(7, "a b c b x")]), corpus).first()
    expected = 2 / 8 * 2 / 2 * 1 / 2 * (0.4 * 0.4 * 3 / 8) * (0.4 * 0.4 * 0.4 / 8)
    assert (row.n_words, row.n_backoffs) == (5, 2)
    assert (row.log_score, row.perplexity) == pytest.approx(
        (math.log(expected), expected ** (-1 / 5))
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_brute_force(spark, small_blocks, rows, order):
    assert_matches_brute_force(
        backoff_scores(
            with_conflicting_columns(create_documents_df(spark, rows)), order=order
        ),
        rows,
        order=order,
    )


@pytest.mark.parametrize("n_counted", [0, 30])
def test_scores_against_reference_corpus(spark, small_blocks, rows, n_counted):
    corpus = rows[:n_counted]
    assert_matches_brute_force(
        backoff_scores(
            create_documents_df(spark, rows), create_documents_df(spark, corpus)
        ),
        rows,
        corpus,
    )


def test_empty_and_very_long_texts(spark):
    assert backoff_scores(create_documents_df(spark, [])).count() == 0
    assert collect_sorted_rows(
        backoff_scores(create_documents_df(spark, [(1, None)]))
    ) == [(1, 0, 0.0, None, 0)]
    rng = random.Random(1)
    long_docs = [(1, random_text(rng, 80_000)), (2, random_text(rng, 500))]
    assert_matches_brute_force(
        backoff_scores(create_documents_df(spark, long_docs)), long_docs
    )


def test_hashes_differing_by_one_bit_are_counted_separately():
    hashes = np.sort(
        np.array([2**64 - 1 - 2**bit for bit in range(64)] + [2**64 - 1], np.uint64)
    )
    counts = np.arange(1, 66) ** 6
    blocks = pa.array([0, 1], pa.int32())
    entries = pa.concat_tables(
        count_tables.entries(block, hashes, counts, range(7, 8)) for block in blocks
    )
    assert (
        count_tables.read_totals(count_tables.join_partition(entries)[:1]).tolist()
        == (2 * counts).tolist()
    )


def test_job_matches_brute_force(spark, tiny_data):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_rows(f"{tiny_data}/documents.parquet")
    ]
    assert_matches_brute_force(language_model_scores(spark, tiny_data), docs)
