"""Count the n-grams in a corpus and save them as a stupid-backoff language model."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat_ws,
    greatest,
    inline,
    lit,
    log,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    split,
    substring_index,
    transform,
    xxhash64,
)

from siftmill.functions.literals import quoted
from siftmill.operators.joins import salted_join
from siftmill.session import short_lived_shuffles, materialize_as_parquet
from siftmill.sources import files

_WORD_PATTERN = r"[^\x09-\x0d\x1c-\x1f\x85\p{Z}]+"
_COLUMNS = ["ngram", "n", "count", "gain"]
# Parquet v2 delta-encodes each sorted string against the previous one.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": 32 * 2**20,
}
_MIN_PASS_WORDS = 2_000_000
_MAX_PASSES = 8


def tokenize_words(text: str) -> Column:
    """Split a text column into lowercase words and strip surrounding punctuation. Null gives an empty array."""
    valid_text = make_valid_utf8(coalesce(col(quoted(text)).cast("string"), lit("")))
    raw_tokens = regexp_extract_all(lower(valid_text), lit(_WORD_PATTERN), 0)
    return array_remove(
        transform(raw_tokens, lambda word: btrim(word, lit(string.punctuation))), ""
    )


def read_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Read a saved model's table: one row per ``ngram`` with its order ``n``, ``count`` and ``gain``."""
    return spark.read.parquet(f"{folder}/ngrams").select(*_COLUMNS)


def _count_pass_ngrams(
    texts: DataFrame, n: int, number: int, n_passes: int
) -> DataFrame:
    """Count the n-grams in pass ``number``, assigned by hashing their inner words (the first word for bigrams)."""
    words = texts.select(split("words", " ").alias("words"))
    word_cols = [f"word_{offset}" for offset in range(n)]
    n_ngrams = greatest(array_size("words") - (n - 1), lit(0))
    shifted = (F.slice("words", offset + 1, n_ngrams) for offset in range(n))
    ngrams = words.select(inline(arrays_zip(*shifted)).alias(*word_cols))
    pass_ngrams = ngrams.filter(
        _in_pass(concat_ws(" ", *(word_cols[1:-1] or word_cols[:1])), number, n_passes)
    )
    return pass_ngrams.groupBy(concat_ws(" ", *word_cols).alias("ngram")).count()


def _in_pass(words: Column, number: int, n_passes: int) -> Column:
    return pmod(xxhash64(words), lit(n_passes)) == number


def _join_lower_order_stats(
    counts: DataFrame, lower_order: DataFrame, n: int, number: int, n_passes: int
) -> DataFrame:
    """Join one pass's n-grams to the ``lower_order`` (n-1)-grams to add ``ending_share`` and ``context_count``."""
    suffix_prob = (col("count") / col("context_count")).alias("ending_share")
    for join_key, direction, extra_cols in (
        ("ending", -1, [suffix_prob]),
        ("context", 1, []),
    ):
        inner_words = substring_index("ngram", " ", direction * (2 - n))
        filtered = (
            lower_order.filter(_in_pass(inner_words, number, n_passes))
            if n > 2
            else lower_order
        )
        lookup = filtered.select(
            col("ngram").alias(join_key),
            col("count").alias(f"{join_key}_count"),
            *extra_cols,
        )
        keyed = counts.withColumn(
            join_key, substring_index("ngram", " ", direction * (n - 1))
        )
        # Force a sort-merge join: the files compress so well that Spark might underestimate the table and broadcast it.
        counts = salted_join(
            keyed, lookup.hint("merge"), join_key, ["ngram"], bound=f"{join_key}_count"
        )
    return counts


@dataclass(frozen=True)
class NgramCounting:
    """A lazily computed language model. ``save`` writes the counts directly to its folder, avoiding a second copy.

    The n-grams are many times larger than the corpus, so each order is counted in several passes over the words.
    Only one pass's shuffle files are on disk at a time.
    """

    corpus: DataFrame
    text: str = "text"
    order: int = 3

    def __post_init__(self) -> None:
        if self.order < 1:
            raise ValueError("order must be at least 1")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new ``folder``."""
        path = f"{folder}/ngrams"

        def write_ngrams(df: DataFrame, n: int) -> None:
            gain = log(col("count") / col("context_count") / col("ending_share"))
            table = df.withColumns({"n": lit(n), "gain": gain}).select(
                *_COLUMNS, "context_count"
            )
            writer = table.sortWithinPartitions("ngram").write.options(**_WRITE_OPTIONS)
            with short_lived_shuffles(spark):
                writer.parquet(path, "error" if n == 1 else "append")

        texts = materialize_as_parquet(
            self.corpus.select(
                array_join(tokenize_words(self.text), " ").alias("words")
            )
        ).filter("words <> ''")
        unigrams = materialize_as_parquet(_count_pass_ngrams(texts, 1, 0, 1))
        n_words = unigrams.agg(F.sum("count")).first()[0] or 0
        total = max(n_words, 1)
        write_ngrams(
            unigrams.withColumns(
                {
                    "context_count": lit(total).cast("bigint"),
                    "ending_share": lit(1 / total),
                }
            ),
            1,
        )
        n_passes = min(math.ceil(total / _MIN_PASS_WORDS), _MAX_PASSES)
        for n in range(2, self.order + 1):
            lower_order = spark.read.parquet(path).filter(col("n") == n - 1)
            for pass_index in range(n_passes):
                write_ngrams(
                    _join_lower_order_stats(
                        _count_pass_ngrams(texts, n, pass_index, n_passes),
                        lower_order,
                        n,
                        pass_index,
                        n_passes,
                    ),
                    n,
                )
        files.write_json(
            spark, f"{folder}/model.json", {"order": self.order, "n_words": n_words}
        )
