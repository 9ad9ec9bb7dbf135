"""Detect near-duplicate documents with SimHash, using a meet-in-the-middle search over Hamming balls."""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    struct,
    when,
)

from siftmill.functions.literals import array_literal
from siftmill.llm.components import connected_components
from siftmill.llm.rows import (
    broadcast_if_small,
    bytes_or_empty,
    document_key,
    expand_row_struct,
    to_row_struct,
)
from siftmill.operators.joins import salted_join
from siftmill.session import materialize, small_batches

SEED = 42
# At this distance a fingerprint already has 43,745 variants.
MAX_DISTANCE = 6
_SHINGLE_BATCH_SIZE = 2**15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(digests) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on ASCII whitespace, and
    only A to Z are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle, and a text with
    no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(bytes_or_empty(text))


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges ``(a, b)`` connecting all distinct ``fingerprint`` values within ``max_distance`` bits.

    Each fingerprint is exploded into its variants within ``ceil(max_distance / 2)`` bits, so any two near-duplicates
    share a variant. The fingerprints sharing a variant (at most one Hamming ball) are all near-duplicates of any
    fingerprint within ``floor(max_distance / 2)`` bits of that variant. Linking them to one such hub gives the same
    connected components as linking every near-duplicate pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    bits = [*(1 << position for position in range(63)), -(1 << 63)]
    flip_masks = [
        sum(subset)
        for n in range((max_distance + 1) // 2 + 1)
        for subset in combinations(bits, n)
    ]
    fingerprint_col = col("fingerprint")
    variants = fingerprints.select(
        fingerprint_col, explode(array_literal(flip_masks, "bigint")).alias("flip")
    )
    variants = variants.select(
        fingerprint_col, fingerprint_col.bitwiseXOR(col("flip")).alias("variant")
    )
    is_hub_candidate = (
        bit_count(fingerprint_col.bitwiseXOR(col("variant"))) <= max_distance // 2
    )
    hub = F.min(when(is_hub_candidate, fingerprint_col)).over(
        Window.partitionBy("variant")
    )
    pairs = (
        variants.select(fingerprint_col.alias("a"), hub.alias("b"))
        .filter(col("a") != col("b"))
        .distinct()
    )
    return pairs.filter(bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance)


def _group_near_duplicates(
    docs: DataFrame, key: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` and ``fingerprint``, with the ``first`` document and ``size`` of its group."""
    columns = document_key(key, text).alias("document"), fingerprint(
        text, shingle_words
    ).alias("fingerprint")
    with small_batches(docs.sparkSession):
        fingerprints = materialize(docs.select(*columns))
    nulls_last = struct(col("document.id").isNull(), "document")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(nulls_last).alias("first"), count("*").alias("size")
    )
    # Repartition explicitly: the input is small here, but each row is about to explode into many variants.
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = find_near_duplicate_edges(
        fingerprints.select("fingerprint").distinct().repartition(n_tasks), max_distance
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    members = materialize(members)
    groups = members.groupBy("root").agg(
        F.min("first")["document"].alias("first"), F.sum("size").alias("size")
    )
    lookup = salted_join(
        members.select("fingerprint", "root"), groups, "root", ["fingerprint"], "inner"
    ).drop("root")
    return salted_join(fingerprints, lookup, "fingerprint", ["document"], "inner")


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id`` and ``component_size`` for each row of ``docs``.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits. Each connected component is
    identified by its smallest id, which is null only if all its ids are null. Null and blank texts share fingerprint
    0, and identical rows are treated like any other duplicates. Other columns are ignored.
    """
    return _group_near_duplicates(docs, key, text, shingle_words, max_distance).select(
        col("document.id").alias(key),
        "fingerprint",
        col("first.id").alias("component_id"),
        col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the smallest id and preserving all columns."""
    grouped = _group_near_duplicates(
        docs, key, text, shingle_words, max_distance
    ).filter("size > 1")
    flags = materialize(
        grouped.select(
            "document", (col("document") == col("first")).alias("stays")
        ).distinct()
    )
    rows = docs.select(to_row_struct(docs), document_key(key, text).alias("document"))
    flagged = rows.join(broadcast_if_small(flags), "document", "left")
    return expand_row_struct(
        flagged.filter("stays IS NULL").union(
            flagged.filter("stays").dropDuplicates(["document"])
        )
    )
