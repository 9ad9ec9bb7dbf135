"""Row deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, min_by

from siftmill.operators.joins import fits_broadcast
from siftmill.operators.ordering import top_rows
from siftmill.session import materialize


def keep_first(
    df: DataFrame, key: str, subset: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on ``subset``, keeping the row with the smallest ``key`` and adding the group size as ``n_copies``.

    ``subset`` defaults to all columns except ``key``, and nulls compare equal. Partial aggregation merges duplicates
    before the shuffle, so even a text that makes up a third of the table shuffles only one row per task.
    """
    subset = [name for name in df.columns if name != key] if subset is None else subset
    passthrough_aggs = [
        min_by(name, key).alias(name)
        for name in df.columns
        if name != key and name not in subset
    ]
    deduped = df.groupBy(*subset).agg(
        F.min(key).alias(key), count("*").alias("n_copies"), *passthrough_aggs
    )
    return deduped.select(*df.columns, "n_copies")


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, assuming that rows with the same key are identical.

    Comparing only the key is much cheaper than ``distinct`` on a wide table and allows column pruning. Each task
    drops its local duplicates before the shuffle.
    """
    return top_rows(df, [key], 1, by=[key], name="_copy").drop("_copy")


def drop_copies_in_place(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate like ``drop_copies``, optimized for a wide table that is cheap to rescan.

    A key-only scan finds the duplicate keys, and only their rows are sorted and shuffled. Falls back to
    ``drop_copies`` on the whole table if there are too many duplicate keys to broadcast.
    """
    duplicate_keys = materialize(
        df.groupBy(col(key).alias("_repeated"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if not fits_broadcast(duplicate_keys):
        return drop_copies(df, key)
    is_duplicate = col(key).eqNullSafe(col("_repeated"))
    unique_df, duplicates_df = (
        df.join(broadcast(duplicate_keys), is_duplicate, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(drop_copies(duplicates_df, key))
