import random
import re
from collections import Counter

import pytest

from siftmill.llm.jobs import language_model_counts, score_with_saved_language_model
from siftmill.llm.ngram_model import NgramModel
from siftmill.models import ngram_counts
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_backoff import assert_matches_brute_force, count_ngrams
from tests.support import (
    physical_plan,
    read_rows,
    collect_sorted_rows,
    shuffle_files,
    remaining_shuffle_files,
)

EDGE_CASE_ROWS = [
    (90, None),
    (91, ""),
    (92, " ?! "),
    (93, "KA,  Lo!\nÉé"),
    (None, "ka"),
    (None, "ka"),
    (None, "new words"),
]


@pytest.fixture
def rows():
    rng = random.Random(0)
    regular_rows = [
        (doc_id, random_text(rng, rng.randrange(60), SYLLABLES[:2]))
        for doc_id in range(60)
    ]
    return [*EDGE_CASE_ROWS, regular_rows[1], *regular_rows]


@pytest.mark.parametrize(("order", "is_large"), [(1, False), (4, True)])
def test_reloaded_model_scores_with_a_join(
    spark, request, tmp_path, rows, order, is_large
):
    if is_large:
        request.getfixturevalue("nothing_fits")
    corpus = rows[:30]
    NgramModel.fit(create_documents_df(spark, corpus), order=order).save(
        spark, str(tmp_path)
    )
    model = NgramModel.load(spark, str(tmp_path))
    counts = sum((count_ngrams(text, order) for _, text in corpus), Counter())
    assert dict(collect_sorted_rows(model.table.select("ngram", "count"))) == {
        " ".join(g): n for g, n in counts.items() if g
    }

    scored = model.score(
        with_conflicting_columns(
            create_documents_df(spark, rows), "words", "doc", "count"
        )
    )
    assert_matches_brute_force(scored, rows, corpus, order)
    assert "Join" in physical_plan(scored) and not re.search(
        "Python|Arrow|Cartesian", physical_plan(scored)
    )


def test_handles_empty_input_and_very_long_text(spark):
    model = NgramModel.fit(create_documents_df(spark, []))
    doc_rows = [(1, random_text(random.Random(1), 80_000)), *EDGE_CASE_ROWS]
    assert model.score(create_documents_df(spark, [])).count() == 0
    assert_matches_brute_force(
        model.score(create_documents_df(spark, doc_rows)), doc_rows, []
    )


def test_scoring_job_uses_saved_counts(spark, tiny_data, tmp_path):
    corpus = [
        (row["doc_id"], row["text"])
        for row in read_rows(f"{tiny_data}/documents.parquet")
    ]
    language_model_counts(spark, tiny_data, str(tmp_path))
    assert_matches_brute_force(
        score_with_saved_language_model(spark, tiny_data, model=str(tmp_path)),
        corpus,
        corpus,
    )


def test_multi_pass_counting_is_exact_and_cleans_up_shuffle_files(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(ngram_counts, "_MIN_PASS_WORDS", 700)
    assert_matches_brute_force(
        NgramModel.fit(create_documents_df(spark, rows)).score(
            create_documents_df(spark, rows)
        ),
        rows,
        rows,
    )

    monkeypatch.undo()
    files_before = shuffle_files(spark)
    NgramModel.fit(
        spark.range(1).selectExpr(
            "array_join(transform(sequence(1, 60000), n -> hash(n) % 99), ' ') text"
        )
    )
    assert not remaining_shuffle_files(spark, files_before, min_bytes=20_000)
