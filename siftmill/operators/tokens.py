"""Map tokens to IDs, lemmas and word vectors using lookup tables.

Tables within the broadcast limit are broadcast and probed batch by batch, which avoids shuffling the corpus.
For larger tables, tokens are exploded and joined, with frequent tokens salted. Both strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

from siftmill.arrays import (
    HashIndex,
    find_elements,
    list_lengths,
    unflatten_like,
    to_list_array,
)
from siftmill.operators.joins import fits_broadcast, salted_join


def map_tokens(
    spark: SparkSession,
    tokens: Column,
    dictionary: pa.Table,
    default: int | str | None = None,
) -> Column:
    """Replace each element of the ``tokens`` array with its value from a small ``(token, value)`` dictionary.

    Out-of-vocabulary tokens map to ``default``, or are left unchanged if it is None.
    """
    broadcast_dict = spark.sparkContext.broadcast(
        [column.combine_chunks() for column in dictionary.columns]
    )

    @arrow_udf(ArrayType(from_arrow_type(dictionary.schema.types[1])))
    def lookup_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_index = HashIndex(broadcast_dict.value[0])
        values = broadcast_dict.value[1]
        for batch in batches:
            indices = token_index.find(flat_tokens := batch.flatten())
            mapped = values.take(pa.array(indices, mask=indices < 0))
            yield unflatten_like(
                pc.coalesce(
                    mapped,
                    flat_tokens if default is None else pa.scalar(default, values.type),
                ),
                batch,
            )

    return lookup_tokens(tokens)


def replace_tokens(
    df: DataFrame, key: str, column: str, replacements: DataFrame
) -> DataFrame:
    """Replace tokens in array ``column`` using a ``(token, replacement)`` table of any size with unique tokens."""
    replacements = replacements.toDF("_token", "_replacement")
    if fits_broadcast(replacements):
        return df.withColumn(
            column, map_tokens(df.sparkSession, col(column), replacements.toArrow())
        )
    exploded_df = df.select(key, posexplode(column).alias("_position", "_token"))
    joined_df = salted_join(exploded_df, replacements, "_token", [key, "_position"])
    token_struct = struct(
        "_position", coalesce("_replacement", "_token").alias("token")
    )
    replaced_df = joined_df.groupBy(key).agg(
        sort_array(collect_list(token_struct)).getField("token").alias("_replaced")
    )
    return (
        df.join(replaced_df, key, "left")
        .withColumn(column, coalesce("_replaced", column))
        .select(*df.columns)
    )


def lemmatize(
    df: DataFrame, key: str, column: str, lemmas: DataFrame, word_class: str = "noun"
) -> DataFrame:
    """Replace each token in ``column`` with its lemma, non-recursively, using a ``(form, word_class, lemma)`` table.

    If a form has several lemmas, the shortest is used, with ties broken by code point order.
    """
    shortest_lemma = F.min(struct(length("lemma"), "lemma")).getField("lemma")
    lookup_df = (
        lemmas.where(col("word_class") == word_class)
        .groupBy("form")
        .agg(shortest_lemma.alias("lemma"))
    )
    return replace_tokens(df, key, column, lookup_df.where(col("form") != col("lemma")))


def mean_vectors(
    df: DataFrame,
    key: str,
    column: str,
    vectors: DataFrame,
    count_unknown: bool = False,
    width: int | None = None,
) -> DataFrame:
    """Mean-pool the tokens in ``column`` using a ``(token, vector)`` table, adding ``n_known`` and ``vector``.

    ``n_known`` counts in-vocabulary tokens. Unknown tokens are skipped, or treated as zero vectors if ``count_unknown``
    is set. Rows with no known tokens get a zero vector. ``width`` is only required if the table may be empty.
    """
    vectors = vectors.select("token", "vector")
    if fits_broadcast(vectors):
        table = vectors.toArrow()
        width = _common_width(
            width, *pc.min_max(pc.list_value_length(table["vector"])).as_py().values()
        )
        pooled = _mean_pool_by_broadcast(
            df.sparkSession, col(column), table, width, count_unknown
        )
        return df.withColumn("_pooled", pooled).select(*df.columns, "_pooled.*")

    width = _common_width(
        width, *vectors.agg(F.min(size("vector")), F.max(size("vector"))).first()
    )
    exploded_df = df.select(key, posexplode(column).alias("_position", "token"))
    matched_df = salted_join(exploded_df, vectors, "token", [key, "_position"], "inner")
    sums = matched_df.groupBy(key).agg(
        count("*").cast("int").alias("n_known"),
        vector_to_array(Summarizer.sum(array_to_vector("vector"))).alias("_sum"),
    )
    divisor = size(column) if count_unknown else col("n_known")
    mean = coalesce(
        transform("_sum", lambda total: total / divisor), array_repeat(lit(0.0), width)
    )
    return df.join(sums, key, "left").select(
        *df.columns, coalesce("n_known", lit(0)).alias("n_known"), mean.alias("vector")
    )


def _common_width(*widths: int | None) -> int:
    distinct_widths = set(widths) - {None}
    if len(distinct_widths) != 1:
        raise ValueError(
            f"vectors must all have the same length, but found the lengths {sorted(distinct_widths)}"
        )
    return distinct_widths.pop()


def _mean_pool_by_broadcast(
    spark: SparkSession,
    tokens: Column,
    vectors: pa.Table,
    width: int,
    count_unknown: bool,
) -> Column:
    vocabulary, embeddings = (column.combine_chunks() for column in vectors.columns)
    transposed_embeddings = np.ascontiguousarray(
        embeddings.flatten().to_numpy().reshape(-1, width).T
    )
    broadcast_vectors = spark.sparkContext.broadcast(
        (vocabulary, transposed_embeddings)
    )

    @arrow_udf("n_known int, vector array<double>")
    def mean_pool(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_index = HashIndex(broadcast_vectors.value[0])
        by_dimension = broadcast_vectors.value[1]
        for batch in batches:
            row_indices, token_ids = find_elements(batch, token_index)
            n_known = np.bincount(row_indices, minlength=len(batch))
            # Sum one dimension at a time so memory scales with the token count alone, even for long texts.
            sums = np.stack(
                [
                    np.bincount(row_indices, values[token_ids], len(batch))
                    for values in by_dimension
                ]
            )
            means = (
                sums / np.maximum(list_lengths(batch) if count_unknown else n_known, 1)
            ).T
            yield pa.StructArray.from_arrays(
                [pa.array(n_known, pa.int32()), to_list_array(means)],
                ["n_known", "vector"],
            )

    return mean_pool(tokens)
