import csv
import io
from random import Random

import pytest
from pyspark.sql.functions import lit

from siftmill.plans.intake.jobs import document_label_join, tweet_csv_ingest
from siftmill.plans.news.jobs import news_csv_load
from siftmill.plans.tweets.corpus import parse_tweet_files
from siftmill.session import create_local_df
from siftmill.sources import exports, files, schemas
from siftmill.sources.csv_files import format_float_columns
from siftmill.sources.inputs import Locations, read_input
from siftmill.sources.outputs import JobOutput
from tests.support import read_rows, collect_sorted_rows, run_sql

# Fragments used to generate synthetic edge-case text for CSV parsing.
SPECIAL_CHARACTERS = [
    '"',
    '""',
    ",",
    "\n",
    "\\",
    " ",
    "\t",
    "a",
    "é",
    "😀",
    "\x00",
    "#",
]
SPECIAL_CHARACTERS += ["\ufeff", "\uffff", "\x85", "\u2028", "null"]


def edge_case_texts(count):
    rng = Random(0)
    return [
        "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randrange(1, 6)))
        for _ in range(count)
    ]


def parse_csv_content(spark, content):
    parsed_df = parse_tweet_files(
        create_local_df(spark, [(content,)], "content string")
    )
    return [
        tuple(row)
        for row in parsed_df.sort("record_no")
        .select("status", "id", "label", "tweet")
        .collect()
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_parsing_preserves_special_characters(spark, quoting):
    rows = [
        (tweet_id, tweet_id % 2, text)
        for tweet_id, text in enumerate(edge_case_texts(3000))
    ]
    content = io.StringIO()
    csv.writer(content, quoting=quoting).writerows([("id", "label", "tweet"), *rows])
    assert parse_csv_content(spark, content.getvalue()) == [
        ("good", *row) for row in rows
    ]


def test_record_validation(spark):
    # Synthetic records; the invalid ones are intentionally malformed.
    valid = {
        '007,,""': (7, None, None),
        '"9223372036854775807","1", x ': (2**63 - 1, 1, " x "),
        "1,0,": (1, 0, None),
    }
    invalid = [
        "id,label,tweet",
        "1,0",
        "1,0,a,b",
        "1,0,a,",
        "-1,0,a",
        " 1,0,a",
        "9223372036854775808,0,a",
        "١,0,a",
    ]
    invalid += [
        ",0,a",
        "1,2,a",
        "1,01,a",
        "1,1 ,a",
        '"1\n",0,a',
        "1.0,0,a",
        " ",
        '""',
        ",,",
    ]
    content = "\ufeffid,label,tweet\r\n" + "\r\n\n".join([*valid, *invalid])
    expected = [("good", *fields) for fields in valid.values()] + [
        ("bad", None, None, None)
    ] * len(invalid)
    assert parse_csv_content(spark, content) == expected
    assert parse_csv_content(spark, "id,label,tweet") == []


def test_parses_very_long_record(spark):
    assert parse_csv_content(spark, 'header\n1,0,"' + 'a""\n' * 200_000 + '"') == [
        ("good", 1, 0, 'a"\n' * 200_000)
    ]


def test_directory_ingest_quarantines_malformed_records(spark, tmp_path):
    (tmp_path / "tweet_files").mkdir()
    (tmp_path / "tweet_files/may 1+2.csv").write_text(
        'id,label,tweet\n1,0,"two\nlines"\nx,0,broken\n'
    )
    tweet_csv_ingest(spark, tmp_path, tmp_path / "out")
    assert [row["tweet"] for row in read_rows(tmp_path / "out/tweets")] == [
        "two\nlines"
    ]
    assert read_rows(tmp_path / "out/quarantine") == [
        {"file_name": "may 1+2.csv", "record_no": 2, "raw": "x,0,broken"}
    ]
    assert collect_sorted_rows(read_input(spark, tmp_path / "out", schemas.TWEETS)) == [
        (1, 0, "two\nlines")
    ]


def test_edge_case_articles_round_trip_through_csv(spark):
    texts = [*edge_case_texts(3000), "word " * 300_000, None]
    rows = [
        (article_id, ("train", "val")[article_id % 2], text, " real")
        for article_id, text in enumerate(texts)
    ]
    create_local_df(spark, rows, schemas.NEWS.schema).createOrReplaceTempView(
        "awkward_news"
    )
    assert (
        collect_sorted_rows(
            news_csv_load(spark, Locations(named={"news": "table:awkward_news"}))
        )
        == rows
    )


def test_surrogate_keys_are_assigned_in_file_order(spark, tmp_path):
    (tmp_path / "food_manifest").mkdir()
    (tmp_path / "food_manifest/train.csv").write_bytes(
        b"ImageId,ClassName\r\nz.png,soup\r\na.png,pie\r\n"
    )
    (tmp_path / "food_manifest/test.csv").write_text("ImageId\nm.png\n")
    assert collect_sorted_rows(read_input(spark, tmp_path, schemas.FOOD_MANIFEST)) == [
        *(
            (1, "train", "z.png", "soup"),
            (2, "train", "a.png", "pie"),
            (3, "test", "m.png", None),
        )
    ]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "tweets.csv").write_text("tweet,extra,id,label\nhello,x,5,1.0\n")
    (tmp_path / "policies.csv").write_text("id,target,age,kind_cat\n1,0,2.5,3\n")
    assert collect_sorted_rows(read_input(spark, tmp_path, schemas.TWEETS)) == [
        (5, 1, "hello")
    ]
    assert collect_sorted_rows(read_input(spark, tmp_path, schemas.POLICIES)) == [
        (1, 0, 2.5, 3)
    ]
    with pytest.raises(FileNotFoundError, match="news"):
        read_input(spark, tmp_path, schemas.NEWS)


def test_schema_validation_reports_all_errors(spark):
    with pytest.raises(
        schemas.SchemaError, match="id is string, not bigint; tweet is missing"
    ):
        schemas.TWEETS.conform(create_local_df(spark, [], "id string, label smallint"))
    with pytest.raises(schemas.SchemaError, match="note is not numeric"):
        schemas.POLICIES.conform(
            create_local_df(spark, [], "id int, target int, note string")
        )


def test_floats_are_formatted_in_plain_decimal_notation(spark):
    df = create_local_df(
        spark, [(2.0,), (-0.25,), (1e20,), (float("nan"),), (None,)], "x double"
    )
    assert [row.x for row in format_float_columns(df).collect()] == [
        "2",
        "-0.25",
        "1" + "0" * 20,
        None,
        None,
    ]


def test_job_output_rejects_directory_with_unrelated_content(spark, tmp_path):
    JobOutput(spark, "first", tmp_path / "results")
    JobOutput(spark, "first", tmp_path / "results")
    for job_name, output_dir in (("second", tmp_path / "results"), ("first", tmp_path)):
        with pytest.raises(FileExistsError):
            JobOutput(spark, job_name, output_dir)


def test_label_part_files_concatenate_in_order_per_group(spark, tmp_path, many_slices):
    labels_df = (
        spark.range(1000)
        .repartition(5)
        .selectExpr("id", "IF(id % 10 = 0, 2, 1) AS run", "STRING(id) AS label")
    )
    exports.write_label_files(
        JobOutput(spark, "job", tmp_path), "labels", labels_df, "id", ["run"]
    )
    part_files = sorted((tmp_path / "labels/run=1").glob("part-*"))
    expected_lines = [str(row_id) for row_id in range(1000) if row_id % 10]
    assert len(part_files) > 3
    assert "".join(path.read_text() for path in part_files).splitlines() == [
        "label",
        *expected_lines,
    ]
    reloaded_df = (
        exports.read_label_files(spark, str(tmp_path / "labels"), "run")
        .filter("run = 1")
        .drop("run")
    )
    assert collect_sorted_rows(reloaded_df) == list(enumerate(expected_lines, 1))


def test_rerun_overwrites_merged_file(spark, tmp_path, many_slices):
    output = JobOutput(spark, "job", tmp_path)
    for row_count in (50, 0, 1_500_000):
        exports.write_label_files(
            output, "pieces", spark.range(row_count).withColumn("label", lit("x")), "id"
        )
        exports.merge_part_files(output, "pieces", "labels.csv")
        assert (tmp_path / "labels.csv").read_text() == "label\n" + "x\n" * row_count


def test_embedding_files_are_aligned_and_overwritten(spark, tmp_path):
    output = JobOutput(spark, "job", tmp_path)
    exports.write_embeddings(output, ["a", "b", "c"], [[0.0, 0.0]] * 3)
    exports.write_embeddings(output, ["é", '"'], [[1.5, -2], [1e-9, 0]])
    assert (tmp_path / "meta.tsv").read_text() == 'é\n"\n'
    assert collect_sorted_rows(exports.read_embeddings(spark, output.folder)) == [
        (1, "é", [1.5, -2]),
        (2, '"', [1e-9, 0]),
    ]
    with pytest.raises(ValueError, match="line breaks"):
        exports.write_embeddings(output, ["a\nb"], [[0.0]])


def test_document_label_join_partitions_by_label_and_writes_report(
    spark, tiny_data, tmp_path
):
    matched_count = document_label_join(spark, tiny_data, tmp_path).count()
    report = files.read_json(spark, str(tmp_path / "match_report.json"))
    assert sorted(path.name for path in tmp_path.glob("documents/label=*")) == [
        "label=0",
        "label=1",
    ]
    assert report["n_matched"] == matched_count
    assert (
        report["n_unmatched_rows"]
        == run_sql(tiny_data, "FROM documents").num_rows - matched_count
    )
