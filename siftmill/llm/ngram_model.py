"""A stupid-backoff n-gram model stored as a table that can be fitted once, inspected, saved and joined to later crawls.

Every suffix of an observed n-gram has also been observed. A word's log score is therefore the out-of-vocabulary score
plus a gain for each observed n-gram ending at that word, so scoring a document takes one join of its exploded n-grams
to the table and one sum.

This shuffles one row per n-gram. To score a corpus only once, ``backoff.backoff_scores`` shuffles far less data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    expr,
    inline,
    isnull,
    lit,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
)

from siftmill.llm.rows import document_key
from siftmill.models.ngram_counts import NgramCounting, read_ngrams, tokenize_words
from siftmill.operators.joins import salted_join
from siftmill.session import new_temp_path, materialize_as_parquet
from siftmill.sources import files


def _explode_ngrams(df: DataFrame, order: int, *passthrough_cols: str) -> DataFrame:
    """Explode ``words`` into ``ngram``, its length ``n``, and ``is_longest`` (no longer one ends at the same word)."""

    def build_ngrams(n: int) -> Column:
        def ngram_at(_: Column, index: Column) -> Column:
            ngram = array_join(F.slice("words", index + 1, n), " ")
            is_longest = (index == 0) | lit(n == order)
            return struct(
                ngram.alias("ngram"), lit(n).alias("n"), is_longest.alias("is_longest")
            )

        return transform(F.slice("words", n, array_size("words")), ngram_at)

    return df.select(
        *passthrough_cols,
        inline(concat(*(build_ngrams(n) for n in range(1, order + 1)))),
    )


@dataclass(frozen=True)
class NgramModel:
    """Language model over n-grams of up to ``order`` words, fitted on a corpus of ``n_words`` words.

    ``table`` has one row per ``ngram`` with its length ``n``, its ``count`` and its ``gain``: the log ratio of its
    relative frequency to that of its suffix without the first word. Unigrams use a count of one as the baseline.
    """

    table: DataFrame
    order: int
    n_words: int

    @classmethod
    def fit(cls, corpus: DataFrame, text: str = "text", order: int = 3) -> NgramModel:
        """Count n-grams in all rows, including duplicates. Tokenizes like ``backoff_scores``; nulls have no words."""
        spark = corpus.sparkSession
        NgramCounting(corpus, text, order).save(
            spark, path := new_temp_path(spark, "ngrams")
        )
        return cls.load(spark, path)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory at ``path``, with the table hash-partitioned by n-gram."""
        self.table.repartition("ngram").sortWithinPartitions("ngram").write.parquet(
            f"{path}/ngrams"
        )
        files.write_json(
            spark, f"{path}/model.json", {"order": self.order, "n_words": self.n_words}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        """Load a model written by ``save``."""
        return cls(
            read_ngrams(spark, path), **files.read_json(spark, f"{path}/model.json")
        )

    def score(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        backoff: float = 0.4,
    ) -> DataFrame:
        """Score ``docs`` against this model's corpus, in the same output format as ``backoff_scores``.

        Null texts and texts without words get a log score of 0 and a null perplexity. Ids may be null or duplicated.
        """
        if not 0 < backoff <= 1:
            raise ValueError("backoff must be above 0 and at most 1")
        tokens_df = docs.select(
            document_key(key, text).alias("doc"), tokenize_words(text).alias("words")
        )
        aggs = count("*").alias("n_uses"), count_if("is_longest").alias("n_longest")
        counts_df = materialize_as_parquet(
            _explode_ngrams(tokens_df, self.order, "doc")
            .groupBy("doc", "ngram")
            .agg(*aggs)
        )
        joined_df = salted_join(
            counts_df, self.table.select("ngram", "gain"), "ngram", ["doc"]
        )
        totals_df = joined_df.groupBy("doc").agg(
            F.sum("n_longest").alias("n_words"),
            F.sum(col("n_uses") * coalesce("gain", lit(math.log(backoff)))).alias(
                "gains"
            ),
            F.sum(when(isnull("gain"), col("n_longest"))).alias("n_backoffs"),
        )
        # Duplicate rows were aggregated together. They match in every column, so salt the join by source partition id.
        ids_df = materialize_as_parquet(
            tokens_df.select("doc", spark_partition_id().alias("origin"))
        )
        totals_df = (
            ids_df.groupBy("doc").count().join(totals_df, "doc", "left").fillna(0)
        )
        n_words, n_backoffs = (
            expr(f"{name} DIV count").alias(name) for name in ("n_words", "n_backoffs")
        )
        log_score = (
            col("gains") / col("count") - n_words * math.log(max(self.n_words, 1))
        ).alias("log_score")
        perplexity = exp(-try_divide(log_score, n_words)).alias("perplexity")
        scored_df = salted_join(ids_df, totals_df, "doc", ["origin"])
        return scored_df.select(
            col("doc.id").alias(key), n_words, log_score, perplexity, n_backoffs
        )
