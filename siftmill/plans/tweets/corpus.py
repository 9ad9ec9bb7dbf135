"""Shared input helpers for the tweet jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from siftmill.functions.labels import is_binary
from siftmill.functions.text import TextCleaner
from siftmill.operators.tokens import lemmatize
from siftmill.session import repartition_small_scan
from siftmill.sources.csv_files import parse_records
from siftmill.sources.inputs import DataLocation, read_input
from siftmill.sources.schemas import LEMMAS, TWEETS

# Category names for labels 0 and 1. Downstream consumers of the predictions depend on this exact spelling.
CATEGORIES = ("POSITIVE", "NEGETIVE")
FIELD_FORMATS = {"id": "[0-9]+", "label": "[01]?"}


def read_tweets(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read all tweets, repartitioning small inputs to parallelize text processing."""
    return repartition_small_scan(read_input(spark, data, TWEETS), "id")


def read_texts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the tweets with non-null text."""
    return read_tweets(spark, data).filter(col("tweet").isNotNull())


def is_trainable() -> Column:
    """Return a predicate for tweets with a non-null id, non-null text and a 0/1 label."""
    return isnotnull("id") & isnotnull("tweet") & is_binary(col("label"))


def with_lemmas(
    tweets: DataFrame, data: DataLocation, cleaner: TextCleaner
) -> DataFrame:
    """Add a ``lemmas`` column containing the tokens of the cleaned text, with nouns lemmatized."""
    tokenized_df = tweets.withColumn("lemmas", cleaner.tokens("tweet"))
    return lemmatize(
        tokenized_df, "id", "lemmas", read_input(tweets.sparkSession, data, LEMMAS)
    )


def parse_tweet_files(files: DataFrame) -> DataFrame:
    """Parse tweet exports. A valid record has a digits-only id that fits in 64 bits, and a 0, 1 or empty label."""
    return parse_records(files, TWEETS.schema, FIELD_FORMATS)
