import os
import random
from collections import Counter

import pytest
import tokenizers

from siftmill.llm.jobs import token_totals
from siftmill.llm.token_counts import Tokenizer
from siftmill.llm.token_ledger import TokenLedger, count_document_tokens
from siftmill.sources import files
from tests.llm.corpora import create_documents_df, random_text, with_conflicting_columns
from tests.support import read_rows, collect_sorted_rows

COUNTS_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_totals(entries):
    n_docs, n_tokens = Counter(), Counter()
    for _, *group, count in entries:
        n_docs[tuple(group)] += 1
        n_tokens[tuple(group)] += count or 0
    return {(*group, n_docs[group], n_tokens[group]) for group in n_docs}


def test_all_tokenizer_formats_count_without_truncation(spark):
    names = ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
    loaded_tokenizers = [Tokenizer.load(spark, vocabulary(name)) for name in names]
    texts = [
        None,
        "",
        "Hello world",
        "<|endoftext|>",
        random_text(random.Random(0), 50_000),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)),
        "source",
        "lang",
        "counts",
        "n_tokens",
    )
    counts = {
        (row.tokenizer, row.doc_id): row.n_tokens
        for row in count_document_tokens(docs, loaded_tokenizers).collect()
    }
    tiktoken_counts, hf_counts, sentencepiece_counts = (
        [counts[tokenizer.version, doc_id] for doc_id in range(5)]
        for tokenizer in loaded_tokenizers
    )
    assert (
        tiktoken_counts == hf_counts
        and tiktoken_counts[:4] == [0, 0, 2, 7]
        and tiktoken_counts[4] > 50_000
    )
    assert sentencepiece_counts[:3] == [0, 0, 2] and sentencepiece_counts[4] > 50_000


def test_long_whitespace_runs_are_counted_exactly(spark):
    texts = [
        " " * 1_100_000 + "word",
        "it's" + "\n \xa0" * 40_000 + "\x1c end" + "\n" * 100_001,
    ]
    token_count = Tokenizer.load(spark, vocabulary("byte_bpe_50k.tiktoken")).count()
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary("byte_bpe_50k.json")
    )
    expected = [
        len(reference_tokenizer.encode(text, add_special_tokens=False))
        for text in texts
    ]
    assert collect_sorted_rows(
        create_documents_df(spark, enumerate(texts)).select("doc_id", token_count)
    ) == list(enumerate(expected))


@pytest.mark.parametrize("snapshot_every", [1, 16])
def test_totals_reflect_random_upserts_and_deletes(spark, tmp_path, snapshot_every):
    rng, ledger, state = (
        random.Random(0),
        TokenLedger(spark, str(tmp_path), snapshot_every),
        {},
    )
    assert ledger.totals().count() == 0
    for batch in range(4):
        keys = rng.sample(
            [(doc_id, version) for doc_id in range(12) for version in "ab"], 10
        )
        rows = [
            (doc_id, *rng.choices(["x", None], k=2), version, rng.choice([None, 5, 9]))
            for doc_id, version in keys
        ]
        deleted_ids = rng.sample(range(14), 4)
        state = {
            key: row for key, row in state.items() if key[0] not in deleted_ids
        } | dict(zip(keys, rows))
        counts = with_conflicting_columns(
            create_documents_df(spark, rows + rows[:2], COUNTS_SCHEMA), "sign"
        )
        assert ledger.commit(
            str(batch),
            counts,
            create_documents_df(
                spark, zip([*deleted_ids, deleted_ids[0], None]), "doc_id bigint"
            ),
        )
        assert set(collect_sorted_rows(ledger.totals())) == expected_totals(
            state.values()
        )


def test_history_before_snapshot_is_not_reread(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path), snapshot_every=2)
    for batch in range(3):
        rows = [(1, "x", "en", "a", batch), (None, "x", "en", "a", 10)]
        ledger.commit(str(batch), create_documents_df(spark, rows, COUNTS_SCHEMA))
    [snapshot_path] = tmp_path.glob("batches/*/standing")
    assert collect_sorted_rows(spark.read.parquet(str(snapshot_path))) == [
        (None, "x", "en", "a", 10, 3),
        (1, "x", "en", "a", 2, 1),
    ]

    # Corrupt the history covered by the snapshot so that any attempt to read it fails.
    for history_path in [
        *sorted(tmp_path.glob("commits/*.json"))[:2],
        *tmp_path.glob("batches/*/entries/*.parquet"),
    ]:
        history_path.write_text("spoilt")
    reopened = TokenLedger(spark, str(tmp_path))
    updates = create_documents_df(spark, [(1, "y", "en", "a", 7)], COUNTS_SCHEMA)
    assert not reopened.commit("0", updates) and reopened.commit("3", updates)
    assert reopened.batches() == ["0", "1", "2", "3"]
    assert collect_sorted_rows(reopened.totals()) == [
        ("x", "en", "a", 3, 30),
        ("y", "en", "a", 1, 7),
    ]


def test_batch_commits_exactly_once_despite_replays_crashes_and_concurrent_writers(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    first_batch = create_documents_df(
        spark,
        [
            (1, "x", "en", "a", 3),
            (1, "x", "en", "a", 7),
            *[(None, "x", "en", "a", 1)] * 2,
        ],
        COUNTS_SCHEMA,
    )
    assert ledger.commit("nothing", first_batch.limit(0)) and ledger.commit(
        "first", first_batch
    )
    assert not TokenLedger(spark, str(tmp_path)).commit("first", first_batch)
    second_batch = create_documents_df(spark, [(1, "x", "en", "a", 20)], COUNTS_SCHEMA)

    def fail_before_commit(*_):
        raise OSError("lost before the commit")

    monkeypatch.setattr(files, "claim", fail_before_commit)
    with pytest.raises(OSError):
        ledger.commit("second", second_batch)
    assert collect_sorted_rows(ledger.totals()) == [("x", "en", "a", 3, 9)]

    def claim_after_concurrent_commit(*args):
        monkeypatch.undo()
        ledger.commit(
            "rival",
            create_documents_df(spark, [(2, "x", "en", "a", 100)], COUNTS_SCHEMA),
        )
        return files.claim(*args)

    monkeypatch.setattr(files, "claim", claim_after_concurrent_commit)
    assert ledger.commit("second", second_batch)
    assert ledger.batches() == ["nothing", "first", "rival", "second"]
    assert collect_sorted_rows(ledger.totals()) == [("x", "en", "a", 4, 122)]


def test_job_matches_a_direct_count(spark, untidy_data):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary("byte_bpe_50k.json")
    )
    rows = read_rows(f"{untidy_data}/documents.parquet")
    entries = [
        (
            row["doc_id"],
            row["source"],
            row["lang"],
            len(reference_tokenizer.encode(row["text"] or "")),
        )
        for row in rows
    ]
    totals = token_totals(
        spark, untidy_data, batch="all", vocabularies=["byte_bpe_50k.tiktoken"]
    )
    assert set(collect_sorted_rows(totals.drop("tokenizer"))) == expected_totals(
        entries
    )
