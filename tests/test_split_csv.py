import csv
import io

import pytest
from pyspark.sql.types import DoubleType, LongType

from siftmill.plans.news.jobs import news_single_file_read, read_article_file
from siftmill.session import create_local_df
from siftmill.sources import schemas
from siftmill.sources.csv_files import read_csv
from siftmill.sources.inputs import Locations, read_input
from siftmill.sources.split_csv import SPLIT_SIZE_SETTING, read_split_csv
from tests.support import collect_sorted_rows
from tests.test_sources import edge_case_texts

# Synthetic articles that resemble CSV records, headers and field boundaries.
AMBIGUOUS_CSV_VALUES = [
    'a\ntext,label\n"b","real"\n',
    "\n\n\n",
    '","',
    '"\n"',
    "\n,\n",
    'ends with a quote"',
    "😀" * 40,
]


@pytest.fixture(autouse=True)
def few_tasks(configure):
    """Pack many small splits into each task and use arbitrary Arrow batch boundaries."""
    configure("spark.sql.files.maxPartitionNum", 6)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)


def csv_text(rows, **dialect):
    content = io.StringIO()
    csv.writer(content, **dialect).writerows(rows)
    return content.getvalue()


@pytest.mark.parametrize(
    ("portion_bytes", "ending"), [(1, "\n"), (7, "\r\n"), (200, "\n"), (10**6, "\r\n")]
)
def test_rows_are_independent_of_split_boundaries(
    spark, tmp_path, portion_bytes, ending
):
    rows = [
        (text, ("real", None)[len(text) % 2])
        for text in edge_case_texts(60) + AMBIGUOUS_CSV_VALUES
    ] + [(None, None)] * 2
    (path := tmp_path / "my news.csv").write_bytes(
        csv_text([("text", "label"), *rows], lineterminator=ending).encode()
    )
    records_df = read_split_csv(spark, str(path), portion_bytes=portion_bytes)
    assert collect_sorted_rows(records_df) == [
        (record_no, *row) for record_no, row in enumerate(rows, 1)
    ]


def test_parallel_read_of_single_file_matches_multiline_mode(spark, tmp_path):
    rows = [
        (f"{key}.0", key / 4, f'line one\n\n"line {key}", two') for key in range(3000)
    ]
    (path := tmp_path / "typed.csv").write_text(
        "﻿" + csv_text([("key", "a.b", "text"), *rows]).rstrip()
    )
    types = {"key": LongType(), "a.b": DoubleType()}
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    split_df = read_split_csv(spark, str(path), types, portion_bytes=10_000)
    multiline_df = read_csv(spark, str(path), types)
    assert split_df.dtypes[1:] == multiline_df.dtypes and collect_sorted_rows(
        split_df.drop("record_no")
    ) == collect_sorted_rows(multiline_df)
    assert multiline_df.rdd.getNumPartitions() == 1 and len(split_df.inputFiles()) > 3
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


def test_directory_read_numbers_records_in_filename_order_and_skips_headers_and_blank_lines(
    spark, tmp_path
):
    for name, content in {
        "b.csv": "x,y\n",
        "c.csv": '\nx,y\n\n\r\n3,""\n\n',
        "a.csv": 'x,y\n1,"\r\n"\n2,b',
    }.items():
        (tmp_path / name).write_bytes(content.encode())
    expected = [(1, "1", "\r\n"), (2, "2", "b"), (3, "3", None)]
    assert (
        collect_sorted_rows(read_split_csv(spark, str(tmp_path), portion_bytes=3))
        == expected
    )
    assert read_split_csv(spark, f"{tmp_path}/b.csv").collect() == []


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ('x,y\n1,"open\n', "never closed"),
        ("x,y\n1,2\n1,2,3\n", "record 8 of"),
        ("x,z\n1,2\n", "have the header"),
    ],
)
def test_read_fails_on_malformed_file(spark, tmp_path, content, problem):
    (tmp_path / "a.csv").write_text("x,y\n" + "1,2\n" * 6)
    (tmp_path / "b.csv").write_text(content)
    with pytest.raises(Exception, match=problem):
        read_split_csv(spark, str(tmp_path), portion_bytes=5).collect()


def test_read_input_splits_files_larger_than_split_size(spark, tmp_path, configure):
    (tmp_path / "news").mkdir()
    for subset, row_count in {"train": 40, "val": 1, "test": 20}.items():
        rows = [(f'{subset}\n"{i}"', "fake") for i in range(row_count)]
        (tmp_path / f"news/{subset}.csv").write_text(
            csv_text([("text", "label"), *rows])
        )
    (tmp_path / "tweets.csv").write_text(
        csv_text([("id", "label", "tweet"), *((n, 1, "a\nb") for n in range(50))])
    )
    expected = [
        collect_sorted_rows(read_input(spark, tmp_path, source))
        for source in (schemas.NEWS, schemas.TWEETS)
    ]
    configure(SPLIT_SIZE_SETTING, 100)
    assert all(
        name.endswith(".parquet")
        for name in read_input(spark, tmp_path, schemas.TWEETS).inputFiles()
    )
    assert [
        collect_sorted_rows(read_input(spark, tmp_path, source))
        for source in (schemas.NEWS, schemas.TWEETS)
    ] == expected


def test_articles_round_trip_through_single_csv_file(spark, tmp_path, many_slices):
    texts = [
        None,
        "",
        *AMBIGUOUS_CSV_VALUES,
        *edge_case_texts(500),
        "a long line\n" * 30_000,
        "word " * 100_000,
    ]
    rows = [(7 * i - 20, "val", text, text and " real") for i, text in enumerate(texts)]
    create_local_df(spark, rows[::-1], schemas.NEWS.schema).createOrReplaceTempView(
        "deceptive_news"
    )
    articles_df = news_single_file_read(
        spark,
        Locations(named={"news": "table:deceptive_news"}),
        tmp_path,
        portion_bytes=5000,
    )
    expected = [
        (record_no, text or None, label or None)
        for record_no, (_, _, text, label) in enumerate(rows, 1)
    ]
    assert (
        collect_sorted_rows(articles_df)
        == collect_sorted_rows(
            read_article_file(spark, "", path=f"{tmp_path}/articles.csv")
        )
        == expected
    )
    expected_csv = csv_text(
        [row[1:] for row in expected], quoting=csv.QUOTE_NOTNULL, lineterminator="\n"
    )
    assert (
        tmp_path / "articles.csv"
    ).read_bytes().decode() == "text,label\n" + expected_csv
