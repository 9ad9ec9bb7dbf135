"""Streaming jobs that incrementally update tweet tables.

Each job processes the available data and returns its output table. Rerunning with the same ``output`` resumes
from the checkpoint. With a trigger interval such as ``every="1 minute"``, the job keeps running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from siftmill.operators.words import word_counts
from siftmill.plans.tweets.corpus import is_trainable, parse_tweet_files
from siftmill.session import cached, run_in_parallel
from siftmill.sources.inputs import DataLocation, read_cleaner, read_input
from siftmill.sources.outputs import JobOutput
from siftmill.sources.schemas import TWEET_FILES, TWEETS
from siftmill.streaming.arrivals import open_stream
from siftmill.streaming.dedupe import deduplicate_stream
from siftmill.streaming.keyed_table import KeyedTable
from siftmill.streaming.runner import append_to_table, run_stream, upsert_to_table

# Names and types of the columns that determine the latest version of a tweet, in order of precedence.
VERSION_COLUMNS = {
    "exported_at": "timestamp",
    "file_name": "string",
    "record_no": "int",
}


def stream_tweet_dedupe(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate incoming tweets by label and text, and append them to the ``tweets`` table."""
    job_output = JobOutput(spark, "stream_tweet_dedupe", output)
    return append_to_table(
        deduplicate_stream(
            open_stream(spark, data, TWEETS, job_output), ["label", "tweet"]
        ),
        job_output,
        "tweets",
        every,
    )


def stream_class_word_counts(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain running counts of cleaned words per label in the ``counts`` table."""
    job_output = JobOutput(spark, "stream_class_word_counts", output)
    tweets = open_stream(spark, data, TWEETS, job_output).filter(is_trainable())
    counts = word_counts(tweets, read_cleaner(spark, data).words("tweet"), by=["label"])
    return upsert_to_table(
        counts,
        job_output,
        KeyedTable(job_output, "counts", counts.schema, ["label", "word"]),
        every,
    )


def stream_tweet_file_upsert(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming CSV exports into a copy of the tweet table, keyed by ``id``.

    The most recently exported record for each id is kept, regardless of arrival order. Ties are broken by greatest
    file name, then highest record number. ``file_name`` is each row's source file. Invalid records go to ``quarantine``.
    """
    job_output = JobOutput(spark, "stream_tweet_file_upsert", output)
    null_version_columns = {
        name: lit(None).cast(data_type) for name, data_type in VERSION_COLUMNS.items()
    }
    initial_df = read_input(spark, data, TWEETS).withColumns(null_version_columns)
    table = KeyedTable(
        job_output, "tweets", initial_df.schema, ["id"], list(VERSION_COLUMNS)
    )
    exports, _ = run_in_parallel(
        spark,
        lambda: open_stream(spark, data, TWEET_FILES, job_output),
        lambda: table.start_from(initial_df),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as records:
            is_valid = col("status") == "good"
            table.upsert(records.filter(is_valid), batch_id)
            job_output.table(
                f"quarantine/batch={batch_id}",
                records.filter(~is_valid).select("file_name", "record_no", "raw"),
            )

    run_stream(
        parse_tweet_files(exports).writeStream.foreachBatch(upsert_batch),
        job_output,
        every,
    )
    return table.read().select("id", "label", "tweet", "file_name")
