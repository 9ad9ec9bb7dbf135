"""Validate, profile and join inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from siftmill.functions.labels import is_binary
from siftmill.operators.joins import attach_labels, match_counts
from siftmill.operators.profile import null_profile
from siftmill.plans.tweets.corpus import parse_tweet_files
from siftmill.session import run_in_parallel, materialize
from siftmill.sources.inputs import DataLocation, read_input
from siftmill.sources.outputs import JobOutput
from siftmill.sources.schemas import (
    DOCUMENT_LABELS,
    DOCUMENTS,
    FOOD_MANIFEST,
    NEWS,
    TWEET_FILES,
    TWEETS,
)


def input_null_profile(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report the shape and per-column null counts of the tweet, news and photo tables.

    Empty and blank strings do not count as null. Run this before training to see how many rows will be excluded.
    """
    profiles = (
        null_profile(read_input(spark, data, source)).select(
            lit(source.name).alias("table_name"), "*"
        )
        for source in (TWEETS, NEWS, FOOD_MANIFEST)
    )
    return reduce(lambda left, right: left.union(right), profiles)


def tweet_csv_ingest(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Parse raw tweet exports and return every record with its status, ``good`` or ``bad``.

    Valid records are written to ``tweets``. Invalid ones go to ``quarantine`` with their file name, record number
    and raw text, so one malformed line never fails the whole file.
    """
    out = JobOutput(spark, "tweet_csv_ingest", output)
    records = materialize(
        parse_tweet_files(read_input(spark, data, TWEET_FILES).drop("exported_at"))
    )
    is_valid = col("status") == "good"
    out.tables(
        tweets=records.filter(is_valid).select(
            "file_name", "record_no", "id", "label", "tweet"
        ),
        quarantine=records.filter(~is_valid).select("file_name", "record_no", "raw"),
    )
    return records.select("file_name", "status", "id", "label", "tweet")


def document_label_join(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Join documents to their 0/1 labels from a separate table on ``doc_id``.

    The result is written to ``documents``, partitioned by label. ``match_report`` counts the documents
    without a valid label and the valid labels without a document.
    """
    out = JobOutput(spark, "document_label_join", output)
    documents = read_input(spark, data, DOCUMENTS)
    labels = (
        read_input(spark, data, DOCUMENT_LABELS)
        .toDF("doc_id", "label")
        .filter(is_binary(col("label")))
    )
    labelled_df, _ = run_in_parallel(
        spark,
        lambda: out.table(
            "documents",
            attach_labels(documents, labels, "doc_id"),
            partition_by=["label"],
        ),
        lambda: out.document(
            "match_report", match_counts(documents, labels, "doc_id").first().asDict()
        ),
    )
    return labelled_df
