"""Deduplicate a stream without a watermark, so duplicates are dropped however late they arrive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, to_json, unhex


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_idx = np.unique(
            batch["_digest"].dictionary_encode().indices, return_index=True
        )
        yield batch.take(first_idx)


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row for each distinct combination of ``key_cols``, treating nulls as equal.

    The state store holds a SHA-256 digest of each key instead of its values. Spark would send every row of a
    hot key, such as a viral text, to the same task, so each Arrow batch is deduplicated before the shuffle to
    reduce skew.
    """
    digest = unhex(sha2(to_json(struct(*key_cols)), 256))
    keyed = stream.withColumn("_digest", digest)
    return (
        keyed.mapInArrow(_deduplicate_within_batches, keyed.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
