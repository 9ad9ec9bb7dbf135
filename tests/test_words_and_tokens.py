from collections import Counter

import pytest
from pyspark.sql.functions import col

from siftmill.functions.text import split_at_marks
from siftmill.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_KEY_SETTING
from siftmill.operators.tokens import lemmatize, mean_vectors
from siftmill.operators.vocabulary import Vocabulary, build_word_index
from siftmill.operators.words import (
    estimate_vocabulary_sizes,
    frequent_words,
    word_presence,
)
from siftmill.plans.news.jobs import approx_frequent_words
from siftmill.plans.tweets import sql
from siftmill.session import create_local_df
from tests.support import physical_plan, collect_sorted_rows, run_sql


@pytest.fixture(params=["broadcast", "join"])
def either_way(request, configure):
    if request.param == "join":
        configure(BROADCAST_LIMIT_SETTING, 0)
        configure(ROWS_PER_KEY_SETTING, 1)


def create_documents_df(spark, *token_lists):
    return create_local_df(
        spark, enumerate(token_lists), "id bigint, tokens array<string>"
    )


def create_vectors_df(spark, **vectors):
    return create_local_df(spark, vectors.items(), "token string, vector array<float>")


def test_lemmatize_applies_shortest_lemma_once(spark, either_way):
    entries = [
        *[("axes", "noun", "axis"), ("axes", "noun", "axe"), ("axes", "noun", "axe")],
        *[("axe", "noun", "ax"), ("ran", "verb", "run")],
    ]
    dictionary_df = create_local_df(
        spark, entries, "form string, word_class string, lemma string"
    )
    lemmas_df = lemmatize(
        create_documents_df(spark, ["ran", "axes", "axe", "axes"], [], None),
        "id",
        "tokens",
        dictionary_df,
    )
    assert collect_sorted_rows(lemmas_df) == [
        (0, ["ran", "axe", "ax", "axe"]),
        (1, []),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("count_unknown", "mean"), [(False, [2 / 3, 1 / 3]), (True, [1 / 2, 1 / 4])]
)
def test_mean_vectors(spark, either_way, count_unknown, mean):
    documents_df = create_documents_df(spark, ["a", "a", "b", "z"], ["z"], [], None)
    pooled_df = mean_vectors(
        documents_df,
        "id",
        "tokens",
        create_vectors_df(spark, a=[1, 0], b=[0, 1]),
        count_unknown,
    )
    assert collect_sorted_rows(pooled_df.drop("tokens")) == [
        (0, 3, mean),
        (1, 0, [0, 0]),
        (2, 0, [0, 0]),
        (3, 0, [0, 0]),
    ]


def test_small_vector_tables_avoid_shuffle_and_require_equal_dimensions(spark):
    documents_df = create_documents_df(spark, ["a"])
    assert "Exchange" not in physical_plan(
        mean_vectors(documents_df, "id", "tokens", create_vectors_df(spark, a=[1]))
    )
    assert mean_vectors(
        documents_df, "id", "tokens", create_vectors_df(spark), width=2
    ).first().vector == [0, 0]
    with pytest.raises(ValueError, match="same length"):
        mean_vectors(
            documents_df, "id", "tokens", create_vectors_df(spark, a=[1], b=[1, 2])
        )


def test_word_presence_ignores_words_outside_training_vocabulary(spark, either_way):
    documents_df = create_documents_df(
        spark, ["b", "a", "b"], ["c", "b", "a"], ["c"], []
    )
    presence_df = word_presence(documents_df, "id", "tokens", col("id") == 0)
    assert collect_sorted_rows(presence_df) == [
        (0, ["a", "b"], 2),
        (1, ["a", "b"], 2),
        (2, [], 2),
        (3, [], 2),
    ]


def test_word_ids_break_ties_by_first_appearance(spark):
    documents_df = create_local_df(
        spark, [(2**62, "d b"), (-(2**62), "b c/a")], "id bigint, text string"
    )
    index_df = build_word_index(
        documents_df, "id", "text", split_at_marks, size=4
    ).select("token_id", "token", "in_use")
    assert collect_sorted_rows(index_df) == [
        (1, "<OOV>", True),
        (2, "b", True),
        (3, "c", True),
        (4, "a", False),
        (5, "d", False),
    ]
    vocabulary = Vocabulary.fit(documents_df, "id", "text", split_at_marks, size=4)
    encoded_df = create_documents_df(spark, ["a", "b", "c", "z"]).select(
        vocabulary.encode(spark, "tokens", 5)
    )
    assert encoded_df.first()[0] == [1, 2, 3, 1, 0]


def test_frequent_word_estimates_are_within_error_bound(spark, untidy_data, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    texts = run_sql(untidy_data, "SELECT text FROM news WHERE text IS NOT NULL")[
        "text"
    ].to_pylist()
    exact_counts = Counter(" ".join(texts).split())
    total = exact_counts.total()
    estimates = approx_frequent_words(spark, untidy_data).collect()
    assert {word for word, n in exact_counts.items() if n >= total / 1000} <= {
        row.word for row in estimates
    }
    for word, estimate, n_total in estimates:
        assert n_total == total
        assert abs(exact_counts[word] - estimate) <= total / 2000 <= exact_counts[word]


def test_sketches_handle_empty_and_null_documents(spark):
    empty_documents_df = create_documents_df(spark, [], None)
    assert frequent_words(empty_documents_df, "tokens").count() == 0
    assert collect_sorted_rows(
        estimate_vocabulary_sizes(empty_documents_df, {"raw": col("tokens")})
    ) == [("raw", 0, 0)]
