import hashlib
import random
import tracemalloc
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftmill.llm import repeats
from siftmill.llm.blocks import pack, unpack
from siftmill.llm.jobs import repeated_passage_removal
from siftmill.llm.repeats import remove_repeats
from siftmill.llm.suffix_sort import HASH_BASE, HashedText
from tests.llm.corpora import create_documents_df, random_text, with_conflicting_columns
from tests.support import physical_plan, read_rows, collect_sorted_rows


def brute_force_deduplicate(rows, min_bytes):
    """Yield the document ID, size in bytes, retained bytes and removed spans for each row."""
    texts = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for _, rank, text in sorted(texts, key=lambda entry: entry[1]):
        for start in range(len(text) - min_bytes + 1):
            first_seen_rank.setdefault(text[start : start + min_bytes], rank)
    for doc_id, rank, text in texts:
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - min_bytes + 1):
            if first_seen_rank[text[start : start + min_bytes]] < rank:
                removed[start : start + min_bytes] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        spans = [
            (start, end - start)
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        yield doc_id, len(text), np.frombuffer(text, np.uint8)[
            ~removed
        ].tobytes(), spans


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    result = remove_repeats(
        create_documents_df(spark, rows), min_bytes=min_bytes, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, bytes(row.kept), list(map(tuple, row.removed_spans)))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_deduplicate(rows, min_bytes), key=repr
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.data())
def test_packed_integers_round_trip(values, data):
    bounds = np.array(
        [0, *sorted(data.draw(st.lists(st.integers(0, len(values))))), len(values)]
    )
    unpacked, unpacked_bounds = unpack(pack(np.array(values, np.int64), bounds))
    assert (unpacked.tolist(), unpacked_bounds.tolist()) == (values, bounds.tolist())


# With hash base 1, all anagrams collide.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
@settings(deadline=None, database=None)
@given(st.text("ab\0", max_size=70).map(str.encode))
def test_suffix_array_is_correct_despite_hash_collisions(base, text):
    starts = np.arange(len(text))
    hashed = HashedText(np.frombuffer(text, np.uint8), base)
    order, lcp_lengths = hashed.suffix_array(
        starts, len(text) - starts, np.zeros_like(starts)
    )
    suffixes = sorted(text[start:] for start in starts)
    assert [text[start:] for start in order] == suffixes
    assert lcp_lengths[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


def test_hashed_longest_common_extension_matches_exact():
    rng = np.random.default_rng(0)
    text = HashedText((rng.random(5000) < 0.02).astype(np.uint8))
    a, b = rng.integers(5000, size=(2, 2000))
    limit = 5000 - np.maximum(a, b)
    assert (
        text.hashed_extension(a, b, limit) == text.exact_extension(a, b, limit)
    ).all()


@pytest.mark.parametrize(
    ("length", "crowd"), [(2, 10**6), (9, 10**6), (9, 3), (50, 10**6), (50, 2)]
)
def test_matches_brute_force(spark, small_blocks, length, crowd):
    rng = random.Random(length)
    passages = [random_text(rng, size) for size in (3, 8, 9, 10, 30)] + [
        "é" * 40,
        "ab" * 90,
        "x" * 200,
    ]

    def sample_fragment():
        passage = rng.choice(passages)
        return rng.choice(
            [
                passage,
                passage[rng.randrange(8) : rng.randrange(60, 200)],
                random_text(rng, 5),
            ]
        )

    rows = [
        (doc_id - 20, "".join(sample_fragment() for _ in range(rng.randrange(6))))
        for doc_id in rng.sample(range(900), 120)
    ]
    edge_cases = [
        (1000, None),
        (1001, ""),
        rows[3],
        rows[3],
        (rows[4][0], rows[5][1]),
        (None, rows[6][1]),
        (None, "y" * 99),
    ]
    assert_matches_brute_force(
        spark, rows + edge_cases + edge_cases[-1:], length, crowd=crowd
    )


def test_removes_50_byte_repeats_and_keeps_49_byte_repeats(spark):
    passage = random_text(random.Random(1), 30)
    rows = [
        (1, passage),
        (2, f"<{passage[:49]}>"),
        (3, f"<{passage[60:110]}>"),
        (4, passage[:30]),
        (5, passage[30:60]),
    ]
    retained_bytes = dict(
        remove_repeats(create_documents_df(spark, rows))
        .select("doc_id", "kept")
        .collect()
    )
    assert retained_bytes == {doc_id: text.encode() for doc_id, text in rows} | {
        3: b"<>"
    }


def test_very_long_texts(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 60_000)
    assert_matches_brute_force(
        spark,
        [
            (1, long_text),
            (2, f"{random_text(rng, 50_000)} {long_text[-200:]}"),
            (3, "a" * 600_000),
            (4, "a" * 70),
        ],
        50,
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    shared = random_text(random.Random(3), 20)
    docs = create_documents_df(spark, [(1, f"é{shared}é"), (2, f"xĩ{shared}èy")])
    assert remove_repeats(docs).filter("doc_id = 2").first().kept == b"x\xc4\xa8y"
    assert (
        remove_repeats(docs, whole_characters=True).filter("doc_id = 2").first().kept
        == b"xy"
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, "z" * 60), (2, "z" * 55)]), "kept"
    )
    result = remove_repeats(docs).select("doc_id", "kept", "row", "block")
    assert collect_sorted_rows(result) == [
        (1, b"z" * 60, "untouched", "untouched"),
        (2, b"", "untouched", "untouched"),
    ]


def test_job_matches_brute_force_and_shuffles_the_texts_once(spark, untidy_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(f"{untidy_data}/documents.parquet")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, retained_bytes, spans in brute_force_deduplicate(rows, 50)
    ]
    result = repeated_passage_removal(spark, untidy_data)
    assert collect_sorted_rows(result) == sorted(expected)
    assert physical_plan(result).partition("Initial Plan")[0].count("FileScan") == 1


def test_chunked_anchor_selection_limits_memory_without_changing_results(monkeypatch):
    text = random.Random(0).randbytes(2**22) + b"ab" * 5000
    block = pa.table({"id": [1], "text": [text], "block": [0]})
    finder = repeats._RepeatFinder(50, 4, 100, False)
    tracemalloc.start()
    try:
        segments = finder._stretches(block)[1]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 9 * len(text)
    for chunk_bytes in (1001, len(text)):
        monkeypatch.setattr(repeats, "_ANCHORED_BYTES", chunk_bytes)
        assert np.array_equal(finder._stretches(block)[1], segments)
