"""Build the word index of a corpus and encode texts as sequences of token ids.

Id 0 is reserved for padding and id 1 for out-of-vocabulary (OOV) words. Words are assigned ids from 2 in
descending order of frequency, with ties broken by first occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    posexplode,
    split,
    struct,
)

from siftmill.functions.sequences import SEQUENCE_LENGTH, pad_sequence
from siftmill.functions.text import Splitter
from siftmill.operators.ordering import add_row_number
from siftmill.operators.tokens import map_tokens
from siftmill.session import create_local_df

UNKNOWN_TOKEN = "<OOV>"
UNKNOWN_ID = 1
VOCABULARY_SIZE = 1000


def _token_counts(
    df: DataFrame, key: str, text_col: str, splitter: Splitter
) -> tuple[DataFrame, list[Column]]:
    """Return each token's count and first occurrence, along with the sort order used to rank tokens.

    Raw space-delimited chunks are aggregated first, so each distinct chunk is cleaned only once.
    """
    # Pack key and position into one decimal: min() on a decimal uses a hash aggregate, while a struct needs a sort.
    texts = df.select(
        text_col, (col(key).cast("decimal(19,0)") * (1 << 31)).alias("start")
    )
    occurrences = texts.select(
        "start", posexplode(split(text_col, " ")).alias("position", "chunk")
    )
    chunks = occurrences.groupBy("chunk").agg(
        count("*").alias("n"), F.min(col("start") + col("position")).alias("first_seen")
    )
    tokens = chunks.select(
        "n", "first_seen", posexplode(splitter("chunk")).alias("position", "token")
    )
    first_seen = F.min(struct("first_seen", "position")).alias("first_seen")
    return tokens.groupBy("token").agg(F.sum("n").alias("n"), first_seen), [
        desc("n"),
        asc("first_seen"),
    ]


def build_word_index(
    df: DataFrame,
    key: str,
    text_col: str,
    splitter: Splitter,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Return every distinct token with its ``token_id`` and count ``n``. ``in_use`` flags the ids below ``size``.

    The integer column ``key`` defines the row order.
    """
    counts, order = _token_counts(df, key, text_col, splitter)
    words = add_row_number(counts, order, "rank").select(
        "token", (col("rank") + UNKNOWN_ID).alias("token_id"), "n"
    )
    unknown = create_local_df(
        df.sparkSession,
        [(UNKNOWN_TOKEN, UNKNOWN_ID, 0)],
        "token string, token_id bigint, n bigint",
    )
    return unknown.union(words).withColumn("in_use", col("token_id") < size)


@dataclass(frozen=True)
class Vocabulary:
    """The word index truncated to a model's fixed vocabulary size, with tokens in id order starting at 1."""

    tokens: Sequence[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        text_col: str,
        splitter: Splitter,
        size: int = VOCABULARY_SIZE,
    ) -> Vocabulary:
        """Fit a vocabulary with ids below ``size``, using a top-k query to avoid ranking rare words."""
        if size <= UNKNOWN_ID:
            raise ValueError(
                "a vocabulary needs room for the padding id and the unknown id"
            )
        counts, order = _token_counts(df, key, text_col, splitter)
        top_rows = counts.sort(*order).limit(size - UNKNOWN_ID - 1).collect()
        return cls([UNKNOWN_TOKEN, *(row.token for row in top_rows)])

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame of ``token_id`` and ``token``."""
        return create_local_df(
            spark, enumerate(self.tokens, UNKNOWN_ID), "token_id int, token string"
        )

    def vectors(self, embeddings: DataFrame) -> list[list[float]]:
        """Look up each token's embedding in a ``(token, vector)`` table of any size. Missing tokens get zeros."""
        vocab_df = broadcast(self.table(embeddings.sparkSession))
        vector_by_token = dict(
            embeddings.join(vocab_df, "token").select("token", "vector").collect()
        )
        sample_vector = (
            next(iter(vector_by_token.values()), None)
            or embeddings.select("vector").first().vector
        )
        return [
            vector_by_token.get(token, [0.0] * len(sample_vector))
            for token in self.tokens
        ]

    def encode(
        self, spark: SparkSession, tokens: Column | str, length: int = SEQUENCE_LENGTH
    ) -> Column:
        """Encode the ``tokens`` array as token ids, truncated or padded to ``length``."""
        ids = pa.array(range(UNKNOWN_ID, UNKNOWN_ID + len(self.tokens)), pa.int32())
        lookup_table = pa.table(
            {"token": pa.array(self.tokens, pa.string()), "id": ids}
        )
        return pad_sequence(
            map_tokens(spark, F.slice(tokens, 1, length), lookup_table, UNKNOWN_ID),
            length,
        )
