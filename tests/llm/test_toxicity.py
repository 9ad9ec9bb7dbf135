"""The insults and their obfuscated spellings in this file are synthetic test data."""

import math
import random
import re
from collections import Counter
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from siftmill.llm.deobfuscation import (
    Deobfuscator,
    count_character_ngrams,
    build_lattice,
)
from siftmill.llm.jobs import toxicity_scores
from siftmill.llm.toxicity import ToxicityModel
from siftmill.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_KEY_SETTING
from tests.llm.corpora import (
    create_documents_df,
    held_out_predictions,
    random_text,
    with_conflicting_columns,
)
from tests.support import f1_score, physical_plan, collect_sorted_rows

INSULTS = ["idiot", "stupid", "loser", "worthless"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            f"{random_text(rng, 30)} a good book {rng.choice(INSULTS) * (doc_id % 5 == 0)}",
        )
        for doc_id in range(400)
    ]
    # A cluster of near-duplicates must not make its benign words look toxic.
    rows += [
        (400 + 5 * i, f"idiot rare words seen nowhere else than in these copies {i}")
        for i in range(60)
    ]
    rows += [(1001, None), (1002, ""), (None, "loser"), rows[0]]
    labels = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows if doc_id is not None
    ] + [(3, None), (None, 1)]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "toxic", "term")
    return ToxicityModel.fit(
        docs,
        with_conflicting_columns(
            create_documents_df(spark, labels, LABELS_SCHEMA), "text"
        ),
    )


def test_character_ngrams_are_counted_within_words(spark):
    counts = count_character_ngrams(
        create_documents_df(spark, [(1, "Ab, ab b 4b"), (2, None)])
    )
    seen_twice = dict.fromkeys([" a", " ab", " ab ", "a", "ab", "ab "], 2)
    assert counts == seen_twice | {" ": 3, " b": 1, " b ": 1, "b": 3, "b ": 3}


@pytest.mark.parametrize(
    ("disguised", "restored"),
    [
        ("1d10t", "idiot"),
        ("$TUP!D!", "stupid"),
        ("w0rth1e$$", "worthless"),
        ("$t*p*d", "stupid"),
        ("st*pid l0ser", "stupid loser"),
        ("stuuuuupid looser", "stupid loser"),
        ("a i d i o t", "a idiot"),
        ("(L.O.S.E.R.)", "loser"),
        ("l 0 0 s 3 r", "loser"),
        ("A good book, 2024!", "a good book 2024"),
        ("", ""),
    ],
)
def test_restores_obfuscated_text(model, disguised, restored):
    assert Deobfuscator(model.ngrams.value).restore(
        pa.array([disguised])
    ).to_pylist() == [restored]


@pytest.mark.parametrize(
    "chunk", ["1d10t", "g00d1", "l**s", "kaa11o", "b!$5", "$t*p*d", "*d**t"]
)
def test_decode_finds_highest_scoring_path(model, chunk):
    decoder = Deobfuscator(model.ngrams.value)

    def score_path(path):
        context, total = " ", 0.0
        for candidate, channel_score in path:
            context, lm_score = decoder.advance(context, candidate)
            total += channel_score + lm_score
        return total

    assert decoder.decode(chunk) == "".join(
        candidate
        for candidate, _ in max(product(*build_lattice(chunk)), key=score_path)
    )


def test_decode_matches_brute_force_on_random_lattices(model):
    decoder = Deobfuscator(model.ngrams.value)
    rng = random.Random(5)

    @cache
    def compute_lm_score(text):
        words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text)]
        return sum(
            math.log(decoder.probability(w[max(i - 4, 0) : i + 1]))
            for w in words
            for i in range(1, len(w))
        )

    for chunk in (
        "".join(rng.choices("**1!$0sttpdlç", k=rng.randint(1, 7))) for _ in range(150)
    ):
        best_scores = {}
        for path in product(*build_lattice(chunk)):
            text = "".join(candidate for candidate, _ in path)
            best_scores[text] = max(
                best_scores.get(text, -math.inf),
                compute_lm_score(text)
                + sum(channel_score for _, channel_score in path),
            )
        assert best_scores[decoder.decode(chunk)] == pytest.approx(
            max(best_scores.values())
        )


def test_score_is_noisy_or_of_restored_words_and_stems(spark, model):
    texts = [
        "1d10t idiot",
        "worthlessly $tupid",
        "a good book",
        "",
        "x1" * 20_000 + "*" * 2000 + ",l0ser",
    ]
    rows = model.with_restored(
        model.with_scores(create_documents_df(spark, enumerate(texts)))
    ).collect()
    for row in rows:
        terms = {
            term
            for word in row.restored.split()
            for term in (word, word[:5] + "-" * (len(word) > 5))
        }
        non_toxic_prob = math.prod(
            math.exp(-model.hazards.get(term, 0)) for term in terms
        )
        assert row.score == pytest.approx(
            1 - math.exp(-model.base_hazard) * non_toxic_prob
        )
    assert [row.score > 0.5 for row in rows] == [True, True, False, False, True]


def test_drop_toxic_keeps_only_clean_rows(spark, model):
    long_text = random_text(random.Random(1), 100_000)
    toxic = ["you 1d10t", "s t u p i d", "loooooser", f"{long_text} worthle$$"]
    clean = [None, "", "a good book", "a good book", "seen nowhere", long_text]
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(clean + toxic))
    )
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df.select("doc_id", "text")) == list(
        enumerate(clean)
    )
    assert (
        model.with_restored(docs.filter("doc_id = 6")).first().restored == "you idiot"
    )


def test_doubled_letter_is_collapsed_even_if_spelling_occurs_in_corpus(spark):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            f"{random_text(rng, 20)} a good book {rng.choice(INSULTS) * (doc_id % 3 == 0)}",
        )
        for doc_id in range(600)
    ]
    labels = create_documents_df(
        spark, [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    docs = create_documents_df(
        spark,
        [*rows, *enumerate(["a good book", "stuupid", "idioot", "(losser)"], 600)],
    )
    filtered_df = ToxicityModel.fit(docs, labels).drop_toxic(
        docs.filter("doc_id >= 600")
    )
    assert collect_sorted_rows(filtered_df) == [(600, "a good book")]


def test_large_model_does_not_prune_rare_ngrams(spark):
    rng = random.Random(3)
    letters = [chr(code) for code in range(0x4E00, 0x5E00)]
    rows = [
        (doc_id, " ".join("".join(rng.choices(letters, k=20)) for _ in range(500)))
        for doc_id in range(10)
    ]
    counts = count_character_ngrams(create_documents_df(spark, rows))
    assert len(counts) > 300_000 and all(
        word[:5] in counts for _, text in rows for word in text.split()
    )


def test_fit_assigns_hazard_to_every_candidate_term_in_long_toxic_text(spark):
    words = ["".join(letters) for letters in product("bcdfghk", "aeiou", "lmnprst")]
    docs = create_documents_df(
        spark, [(doc_id, f"{' '.join(words)} {doc_id}") for doc_id in range(3)]
    )
    assert ToxicityModel.fit(
        docs, docs.selectExpr("doc_id", "1 AS toxic")
    ).hazards.keys() == set(words)


def test_model_too_large_to_broadcast_gives_same_scores(spark, configure):
    spellings = [*INSULTS, *INSULTS, "1d10t", "s t u p i d", "loooser", "w*rthle$$"]
    rng = random.Random(4)
    rows = [
        (
            doc_id,
            f"{random_text(rng, 5)} a good book, {rng.choice(spellings) * (doc_id % 2)}",
        )
        for doc_id in range(100)
    ]
    rows += [
        *[(101, "a v1ral l0ser")] * 50,
        (102, f"{random_text(rng, 20_000)} b00k"),
        rows[1],
        (100, None),
        (None, ""),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "digest"
    ).coalesce(1)
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    expected = collect_sorted_rows(
        ToxicityModel.fit(docs, labels).with_scores(docs).select("doc_id", "score")
    )
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure(ROWS_PER_KEY_SETTING, 20)
    distributed_model = ToxicityModel.fit(docs, labels)
    assert isinstance(distributed_model.ngrams, DataFrame)
    scored_df = distributed_model.with_scores(docs).select("doc_id", "score")
    assert collect_sorted_rows(
        scored_df
    ) == expected and "BatchEvalPython" not in physical_plan(scored_df)
    assert distributed_model.with_scores(docs.limit(0)).collect() == []


def test_scores_are_zero_without_training_examples(spark):
    untrained_model = ToxicityModel.fit(
        create_documents_df(spark, []), create_documents_df(spark, [], LABELS_SCHEMA)
    )
    scored_df = untrained_model.with_scores(
        create_documents_df(spark, [(1, "1d10t"), (2, None)])
    )
    assert collect_sorted_rows(scored_df.select("score")) == [(0.0,), (0.0,)]
    assert untrained_model.drop_toxic(create_documents_df(spark, [])).count() == 0


def test_job_finds_held_out_toxic_documents(spark, large_data):
    assert (
        f1_score(
            *held_out_predictions(
                toxicity_scores(spark, large_data), large_data, "toxic"
            )
        )
        > 0.9
    )


def test_literal_word_fast_path_matches_full_decoding():
    rng, counts = random.Random(3), Counter()
    for _ in range(300):
        word = f" {''.join(rng.choices(['ab', 'ca', 'bé', 'cc', 'a'], k=rng.randint(1, 4)))} "
        counts.update(
            {
                word[start : start + size]: 40
                for start in range(len(word) - 1)
                for size in range(1, 6)
            }
        )
    decoder = Deobfuscator(counts)
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 14))) for _ in range(5000)}
    assert {word: decoder.restore_chunk(word) for word in words} == {
        w: decoder.decode(w).strip() for w in words
    }
    doubled_once = [word for word in words if sum(map(str.__eq__, word, word[1:])) == 1]
    assert {decoder.reads_literally(word) for word in doubled_once} == {True, False}


def test_fit_deduplicates_labelled_texts(spark):
    rows = [(1, "you clown"), (2, "what a clown"), (3, "you there"), (4, "one moron")]
    label_rows = [(1, 1), (2, 1), (3, 0), (4, 1)]
    duplicate_rows = [rows[3], rows[2], (5, rows[0][1]), (None, rows[3][1])]
    duplicate_labels = [label_rows[1], (5, 1), (None, 1)]
    baseline_model, model_with_duplicates = (
        ToxicityModel.fit(
            create_documents_df(spark, texts),
            create_documents_df(spark, labels, "doc_id bigint, toxic int"),
        )
        for texts, labels in [
            (rows, label_rows),
            (rows + duplicate_rows, label_rows + duplicate_labels),
        ]
    )
    assert "moron" not in model_with_duplicates.hazards
    assert (model_with_duplicates.hazards, model_with_duplicates.base_hazard) == (
        baseline_model.hazards,
        baseline_model.base_hazard,
    )
