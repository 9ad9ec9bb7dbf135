import hashlib
import io
import random
import re

import pytest
import zstandard
from pyspark.sql.functions import col, expr, lit

from siftmill.llm import jobs, sql
from siftmill.llm.frames import (
    encode_frames,
    split_frames,
    streamed_sha256,
    decode_frames,
)
from siftmill.llm.infilling import Infilling
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows, run_sql


def reference_example(doc_id, text, seed=1):
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    h = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted(value % (len(text) + 1) for value in h[:2])
    prefix = "<P>" + text[:a]
    middle = "<M>" + text[a:b]
    suffix = "<S>" + text[b:]
    form, output = (
        ("spm", suffix + prefix + middle)
        if h[3] % 100 < 20
        else ("psm", prefix + suffix + middle)
    )
    return len(text), form, a, b - a, output


@pytest.mark.parametrize("frame_chars", [1, 4, 8192])
def test_examples_match_reference_and_round_trip(spark, frame_chars):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices("ab <>PS\n\0é́語😀", k=doc_id % 23)))
        for doc_id in range(-20, 400)
    ]
    rows += [
        (1000, None),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (2**63 - 1, "xé😀 " * 9000),
        (8, "a<M>b"),
    ]
    infilling = Infilling(frame_chars=frame_chars)
    examples = infilling.transform(
        infilling.pack(
            create_documents_df(spark, rows).withColumn("original", col("text"))
        )
    )
    output = col("output")
    text_columns = (
        decode_frames(output),
        decode_frames(infilling.restored(output, col("form"))),
        streamed_sha256(output),
    )
    results = examples.select(
        "doc_id", "original", "n", "form", "prefix_chars", "middle_chars", *text_columns
    ).collect()
    assert len(results) == len(rows) and {row.form for row in results} == {
        "plain",
        "psm",
        "spm",
    }
    for doc_id, original, *example, restored, digest in results:
        assert tuple(example) == reference_example(doc_id, original or "")
        assert (
            restored == (original or "")
            and digest == hashlib.sha256(example[-1].encode()).hexdigest()
        )


def test_split_decompresses_only_frames_containing_a_split_point(spark):
    frames = create_documents_df(spark, [(1, "abcdefghijklmnop")]).select(
        encode_frames(col("text"), 4).alias("frames")
    )
    # All frames but the second are corrupted on purpose.
    corrupted = expr(
        "transform(frames, f -> IF(f.start = 4, f, struct(f.start, f.stop, X'00' AS data)))"
    )
    split_points = map(lit, [0, 5, 7, None, 12, 16])
    (result_frames,) = (
        frames.select(corrupted.alias("frames"))
        .select(split_frames(col("frames"), *split_points))
        .first()
    )
    assert [frame.stop for frame in result_frames] == [4, 5, 7, 8, 12, 16]
    assert [zstandard.decompress(frame.data) for frame in result_frames[1:4]] == [
        b"e",
        b"fg",
        b"h",
    ]


def test_output_is_valid_zstandard_stream_and_needs_no_shuffle(spark):
    infilling = Infilling(
        rate_pct=100,
        prefix_mark="<|p|>",
        suffix_mark="<|s|>",
        middle_mark="<|m|>",
        frame_chars=3,
    )
    examples = infilling.transform(
        infilling.pack(create_documents_df(spark, [(1, "a text with <P> in it")]))
    )
    assert "Exchange" not in physical_plan(examples)
    row = examples.withColumn("text", decode_frames(col("output"))).first()
    stream = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(b"".join(row.output)), read_across_frames=True
    )
    assert (
        row.form != "plain"
        and "<|m|>" in row.text
        and stream.read().decode() == row.text
    )


def test_handles_conflicting_columns_invalid_utf8_and_empty_input(spark):
    infilling = Infilling()
    docs = spark.sql("SELECT 3L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    docs = with_conflicting_columns(docs, "cuts", "draws", "n", "frames", "output")
    examples = infilling.transform(infilling.pack(docs))
    row = examples.first()
    assert {row[name] for name in [*CONFLICTING_COLUMNS, "cuts", "draws"]} == {
        "untouched"
    } and row.n == 3
    assert len(set(examples.columns)) == len(examples.columns)
    assert infilling.transform(infilling.pack(docs.limit(0))).collect() == []
    with pytest.raises(ValueError, match="sentinel"):
        Infilling(prefix_mark="<M")


def test_job_matches_sql_and_frames_are_reusable_with_another_seed(
    spark, untidy_data, tmp_path
):
    digests = jobs.fill_in_middle_digests(spark, untidy_data, tmp_path)
    assert_same_rows(
        digests.toArrow(), run_sql(untidy_data, sql.FILL_IN_MIDDLE_DIGESTS)
    )
    reseeded = jobs.fill_in_middle_texts(
        spark, "", frames=f"{tmp_path}/frames", infilling=Infilling(seed=2)
    )
    originals = collect_sorted_rows(
        spark.read.parquet(f"{untidy_data}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (doc_id, reference_example(doc_id, text or "", seed=2)[-1])
        for doc_id, text in originals
    ]
    assert collect_sorted_rows(reseeded.select("doc_id", "text")) == expected
