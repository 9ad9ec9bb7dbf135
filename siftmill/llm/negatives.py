"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Vectors are quantized so that scores are exact integers. They are hash-partitioned into shards of bounded size, and
each shard is indexed once with a cover tree. Query blocks are searched against every tree, first for positives and
then for negatives, and only each query's top-k results per shard are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bool_or,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from siftmill.arrays import to_matrix
from siftmill.llm.cover_tree import CoverTree
from siftmill.llm.rows import column
from siftmill.models.shards import shard_count
from siftmill.operators.ordering import top_rows
from siftmill.session import materialize

_TREES_SCHEMA = (
    "shard bigint, ids array<bigint>, labels array<string>, vectors array<int>, centres array<bigint>, "
    "radii array<double>, child_bounds array<bigint>, leaf_bounds array<bigint>, leaves array<bigint>"
)
# Exclusive bound on scores, since every vector's squared norm is below it.
_SCORE_LIMIT = 2**62
_MIN_SHARD_CELLS = 2**18
_TASKS_PER_PARTITION = 8


@dataclass(frozen=True)
class NegativeMining:
    """Finds each anchor's top ``positives`` and, for each positive, the top ``negatives`` within a score range.

    The range is ``low_pct`` to ``high_pct`` percent of the positive's score. Each component ``x`` is quantized to
    ``floor(scale * x)``. A shard holds at most about ``shard_cells`` components, and a block about ``block_queries``
    queries; neither setting affects the result.
    """

    positives: int = 5
    negatives: int = 10
    low_pct: int = 30
    high_pct: int = 90
    scale: int = 256
    leaf_rows: int = 32
    shard_cells: int = 2**21
    block_queries: int = 8192

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_pct <= self.high_pct <= 100
        ):
            raise ValueError(
                "ask for a positive and a negative at least, and for a window within 0 to 100 percent"
            )

    def mine(
        self,
        df: DataFrame,
        is_anchor: Column,
        key: str = "vec_id",
        vector: str = "embedding",
        label: str = "label",
    ) -> DataFrame:
        """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

        Scores are inner products with the anchor, ranked descending with ties broken by the smaller integer id.
        Positives are other rows with the anchor's label. Anchors with no positives, and positives with no negatives
        in range, produce no rows.

        A row is dropped if its id, label or vector is null, if a component is null or non-finite, or if its squared
        norm would not fit in 62 bits. Rows are deduplicated by id, keeping the smallest label and then vector. Shorter
        vectors are zero-padded. Other columns are ignored, and empty input produces an empty result.
        """
        quantized = materialize(self._quantized(df, is_anchor, key, vector, label))
        n_rows, n_anchors, dim = quantized.agg(
            count("*"), count_if("is_anchor"), F.max(size("vector"))
        ).first()
        dim = max(dim or 0, 1)
        quantized = quantized.withColumn(
            "vector", concat("vector", array_repeat(lit(0), dim - size("vector")))
        )
        n_shards = shard_count(n_rows * dim, _MIN_SHARD_CELLS, self.shard_cells)
        trees = materialize(self._trees(quantized.drop("is_anchor"), n_shards))
        anchors = quantized.filter("is_anchor").drop("is_anchor")

        unbounded_cols = {
            "positive_id": col("id"),
            "low": lit(-_SCORE_LIMIT),
            "high": lit(_SCORE_LIMIT),
        }
        positive_hits = self._search(
            trees,
            n_shards,
            anchors.withColumns(unbounded_cols),
            n_anchors,
            self.positives,
            True,
        )
        positives = materialize(
            positive_hits.selectExpr(
                "id", "found AS positive_id", "score AS positive_score"
            )
        )

        # Only nonnegative scores have a valid range, and for those, integer division rounds down.
        score_sql = "CAST(positive_score AS DECIMAL(30))"
        low = expr(f"({score_sql} * {self.low_pct} + 99) DIV 100")
        high = expr(f"{score_sql} * {self.high_pct} DIV 100")
        range_queries = anchors.join(
            positives.filter("positive_score >= 0"), "id"
        ).withColumns({"low": low, "high": high})
        negative_hits = self._search(
            trees,
            n_shards,
            range_queries,
            n_anchors * self.positives,
            self.negatives,
            False,
        )
        triplets = negative_hits.join(positives, ["id", "positive_id"])
        renames = {"id": "anchor_id", "found": "negative_id", "score": "negative_score"}
        return triplets.select(
            "id", "positive_id", "rank", "found", "positive_score", "score"
        ).withColumnsRenamed(renames)

    def _quantized(
        self, df: DataFrame, is_anchor: Column, key: str, vector: str, label: str
    ) -> DataFrame:
        """Return valid rows, deduplicated by id, as ``id``, ``label``, the quantized ``vector`` and ``is_anchor``."""
        scaled = transform(column(vector), lambda x: x.cast("double") * self.scale)
        scaled_df = df.select(
            column(key).cast("bigint"),
            column(label).cast("string"),
            scaled,
            is_anchor.eqNullSafe(True),
        )
        scaled_df = scaled_df.toDF("id", "label", "vector", "is_anchor").dropna(
            subset=["id", "label"]
        )
        # Null, NaN and infinity propagate through this sum, so those rows fail the filter below.
        squared_norm_bound = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
        )
        content = struct(
            "label", transform("vector", lambda x: floor(x).cast("int")).alias("vector")
        )
        by_id = scaled_df.filter(squared_norm_bound < _SCORE_LIMIT).groupBy("id")
        deduplicated = by_id.agg(
            F.min(content).alias("content"), bool_or("is_anchor").alias("is_anchor")
        )
        return deduplicated.select("id", "content.*", "is_anchor")

    def _trees(self, df: DataFrame, n_shards: int) -> DataFrame:
        """Return one row per shard, containing its records sorted by id and their cover tree index."""

        def build_index(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("id")
            ids, labels, vectors = (
                shard[name].combine_chunks() for name in ("id", "label", "vector")
            )
            tree = CoverTree.build(to_matrix(vectors), self.leaf_rows)
            arrays = {
                "ids": ids,
                "labels": labels,
                "vectors": vectors.flatten(),
                **tree._asdict(),
            }
            list_cols = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in arrays.items()
            }
            return pa.table({"shard": shard["shard"][:1], **list_cols})

        sharded = df.withColumn("shard", pmod(xxhash64("id"), lit(n_shards)))
        return (
            sharded.repartition(2 * n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(build_index, _TREES_SCHEMA)
        )

    def _search(
        self,
        trees: DataFrame,
        n_shards: int,
        queries: DataFrame,
        n_queries: int,
        k: int,
        same_label: bool,
    ) -> DataFrame:
        """Return the top ``k`` other rows scoring between ``low`` and ``high`` for each ``(id, positive_id)`` query."""

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            query_keys = block.select(["id", "positive_id"])
            if not (len(shard) and len(block)):
                return pa.table(
                    dict.fromkeys(
                        [*query_keys.column_names, "found", "score"],
                        np.zeros(0, np.int64),
                    )
                )
            arrays = {
                name: shard[name][0].values
                for name in ("ids", "labels", "vectors", *CoverTree._fields)
            }
            tree = CoverTree(*(arrays[name].to_numpy() for name in CoverTree._fields))
            ids = arrays["ids"].to_numpy()
            query_ids = block["id"].to_numpy()
            label_codes = (
                pa.concat_arrays([arrays["labels"], *block["label"].chunks])
                .dictionary_encode()
                .indices
            )
            labels, query_labels = np.split(label_codes.to_numpy(), [len(ids)])
            matches = tree.search(
                arrays["vectors"].to_numpy().reshape(len(ids), -1),
                to_matrix(block["vector"].combine_chunks()),
                block["low"].to_numpy(),
                block["high"].to_numpy(),
                k,
                lambda query, row: ((query_labels[query] == labels[row]) == same_label)
                & (query_ids[query] != ids[row]),
            )
            hits = query_keys.take(matches.queries).append_column(
                "found", [ids[matches.rows]]
            )
            return hits.append_column("score", [matches.scores])

        n_blocks = max(math.ceil(n_queries / self.block_queries), 1)
        max_tasks = _TASKS_PER_PARTITION * int(
            trees.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

        def replicate(df: DataFrame, replica_col: str, n_replicas: int) -> DataFrame:
            replicated = df.withColumn(
                replica_col,
                explode(sequence(lit(0).cast("bigint"), lit(n_replicas - 1))),
            )
            return replicated.repartition(
                min(2 * n_shards * n_blocks, max_tasks), "shard", "block"
            )

        blocks = queries.withColumn(
            "block", pmod(xxhash64("id", "positive_id"), lit(n_blocks))
        )
        shards = replicate(trees, "block", n_blocks)
        blocks = replicate(blocks, "shard", n_shards)
        cogrouped = shards.groupBy("shard", "block").cogroup(
            blocks.groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(
            search_shard, "id bigint, positive_id bigint, found bigint, score bigint"
        )
        return top_rows(
            hits, [desc("score"), "found"], k, by=["id", "positive_id"], name="rank"
        )
