"""Corpus word statistics: exact counts, word cloud weights, sketch-based estimates and presence features."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from siftmill.functions.text import Splitter
from siftmill.operators.joins import lookup_join
from siftmill.operators.ordering import top_rows
from siftmill.session import materialize

_SKETCH_BITS = 14


def word_counts(
    df: DataFrame, words: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each ``word`` in the ``words`` array, overall or per group. Supports streaming."""
    return (
        df.select(*by, explode(words).alias("word"))
        .groupBy(*by, "word")
        .agg(count("*").alias("n"))
    )


def cleaned_word_counts(
    df: DataFrame, text_col: str, splitter: Splitter, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``word_counts`` of ``splitter(text_col)``, optimized for an expensive splitter.

    Raw space-delimited chunks are counted first, so each distinct chunk is cleaned only once.
    """
    chunk_counts = word_counts(df, split(text_col, " "), by)
    words = chunk_counts.select(*by, "n", explode(splitter("word")).alias("word"))
    return words.groupBy(*by, "word").agg(F.sum("n").alias("n"))


def top_words(counts: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` words by count, with their rank (``place``) and ``weight`` (``n`` / maximum count)."""
    top_df = top_rows(counts, [desc("n"), "word"], k, by)
    weight = col("n") / F.max("n").over(Window.partitionBy(*by))
    return top_df.select(*by, "word", "place", "n", weight.alias("weight"))


def estimate_vocabulary_sizes(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Return the exact ``n_words`` and a ``distinct_estimate`` for each ``stage`` (a named array of words).

    The estimate comes from a HyperLogLog sketch with a standard error below 1%. The table is scanned once and no
    words are shuffled; each task emits one small sketch per stage.
    """
    arrays = df.select(posexplode(array(*stages.values())).alias("position", "words"))
    occurrences = arrays.select("position", explode("words").alias("word"))
    stage_stats = []
    for position, stage in enumerate(stages):
        word_hash = when(col("position") == position, xxhash64("word"))
        estimate = hll_sketch_estimate(hll_sketch_agg(word_hash, _SKETCH_BITS)).alias(
            "distinct_estimate"
        )
        stage_stats.append(
            struct(
                lit(stage).alias("stage"), count(word_hash).alias("n_words"), estimate
            )
        )
    return occurrences.agg(array(*stage_stats).alias("lines")).select(inline("lines"))


def frequent_words(df: DataFrame, words: Column | str, one_in: int = 1000) -> DataFrame:
    """Find words with a relative frequency of at least ``1 / one_in`` in a single pass with bounded memory.

    Each task keeps a Misra-Gries summary of ``2 * one_in`` counters. Summed across tasks, ``n_estimate``
    underestimates a word's count by less than half the threshold, so no word at the threshold is missed and none
    below half of it is reported. ``n_total`` is the exact total number of occurrences.
    """
    capacity = 2 * one_in
    schema = pa.schema({"word": pa.string(), "n": pa.int64()})

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = schema.empty_table()
        partition_total = 0
        for batch in batches:
            occurrences = batch.column(0).flatten()
            partition_total += len(occurrences)
            batch_counts = pa.table(
                pc.value_counts(occurrences).flatten(), schema=schema
            )
            merged = (
                pa.concat_tables([counters, batch_counts])
                .group_by("word", use_threads=False)
                .aggregate([("n", "sum")])
            )
            counts = merged["n_sum"].to_numpy()
            if len(counts) > capacity:
                counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
            counters = pa.table([merged["word"], counts], schema=schema).filter(
                counts > 0
            )
        yield from counters.to_batches()
        yield pa.record_batch([[None], [partition_total]], schema=schema)

    # Each task emits a sentinel row with a null word that holds its total word count.
    summaries = df.select(words).mapInArrow(
        summarize_partition, "word string, n bigint"
    )
    estimates = materialize(
        summaries.groupBy("word").agg(F.sum("n").alias("n_estimate"))
    )
    total = sum(
        row.n_estimate for row in estimates.filter(col("word").isNull()).collect()
    )
    heavy_hitters = estimates.filter(
        col("word").isNotNull() & (col("n_estimate") * capacity >= total)
    )
    return heavy_hitters.withColumn("n_total", lit(total).cast("bigint"))


def word_presence(
    df: DataFrame, key: str, words: Column | str, is_training: Column
) -> DataFrame:
    """Build sparse binary bag-of-words features over the full vocabulary of the training rows.

    Returns ``key``; ``present``, the row's distinct in-vocabulary words in code point order; and ``n_features``,
    the vocabulary size. Training rows contain no out-of-vocabulary words, so only the other rows need the join.
    """
    present = sort_array(array_distinct(words)).alias("present")
    word_sets = materialize(
        df.select(key, present, coalesce(is_training, lit(False)).alias("training"))
    )
    train_df = word_sets.filter("training").drop("training")
    holdout_df = word_sets.filter("NOT training")
    vocabulary = materialize(
        train_df.select(explode("present").alias("word")).distinct()
    )

    occurrences = holdout_df.select(key, explode_outer("present").alias("word"))
    joined = lookup_join(
        occurrences, vocabulary.withColumn("known", lit(1)), "word", [key]
    )
    known_words = sort_array(collect_list(when(col("known") == 1, col("word"))))
    filtered = joined.groupBy(key).agg(known_words.alias("present"))
    return train_df.unionByName(filtered).withColumn(
        "n_features", lit(vocabulary.count()).cast("bigint")
    )
