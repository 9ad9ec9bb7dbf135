"""Near-duplicate detection by Jaccard similarity of word shingles, using HyperMinHash sketches.

Documents with identical shingle sets collapse into one node. Nodes that match in an LSH band share a bucket, and
overlapping buckets are merged (the ``crowd`` column), so each text is shuffled about once rather than once per band.
Candidate pairs exist only within a task, which processes a bounded tile of a merged bucket and emits fewer edges
than it has nodes.

A merged bucket too large for one tile is split into slightly overlapping blocks, which connects any number of near
duplicates at linear cost. If multiple components remain, each pair of blocks that could share an edge is compared
in its own tile. Bucket size is never capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from siftmill.arrays import to_list_array
from siftmill.llm.components import connected_components
from siftmill.llm.hyperminhash import HyperMinHash
from siftmill.llm.ragged import from_binary
from siftmill.llm.rows import broadcast_if_small, bytes_or_empty, document_key
from siftmill.operators.joins import lookup_join, salted_join
from siftmill.session import materialize_as_parquet

# One in this many nodes is also assigned to a second block of its merged bucket.
_OVERLAP = 16


def shingle_set(text: bytes, shingle_words: int) -> set[bytes]:
    """Return the distinct ASCII-lowercased word shingles. Short text yields one shingle; blank text yields none."""
    words = text.lower().split()
    return set(
        map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
    )


def _hash_shingles(shingles: set[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, shingles), np.uint64, len(shingles)
    )


@dataclass(frozen=True)
class MinHashDedup:
    """Groups texts whose ``shingle_words``-word shingles have at least ``min_similarity_pct`` percent Jaccard similarity.

    Pairs that match in an LSH band are verified on their exact shingle sets, unless the estimated similarity is more
    than ``margin`` standard errors below the threshold. A block holds about ``block_shingles`` shingles and registers.
    """

    shingle_words: int = 5
    min_similarity_pct: int = 80
    sketch: HyperMinHash = HyperMinHash()
    margin: float = 5.5
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_similarity_pct <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 0 and at most 100 percent"
            )

    def groups(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

        ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
        ``kept`` flags the rows with that id, so duplicate rows get the same flag. Null or blank text has no shingles
        and forms its own component. Texts are never truncated, and other columns are ignored.
        """
        sketched = docs.select(
            document_key(key, text).alias("document"),
            self._sketch(text).alias("sketch"),
        )
        sketches = materialize_as_parquet(sketched.select("document", "sketch.*"))
        nulls_last = struct(col("document.id").isNull().alias("is_null"), "document")
        agg_exprs = [
            F.min(nulls_last).alias("first"),
            *(first(name).alias(name) for name in ("size", "registers")),
        ]
        deduplicated = sketches.filter("size > 0").groupBy("digest").agg(*agg_exprs)
        node_sketches = materialize_as_parquet(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )

        texts = docs.select(
            document_key(key, text).alias("document"),
            bytes_or_empty(text).alias("text"),
        )
        node_roots = materialize_as_parquet(
            _with_root(
                node_sketches.select("digest", "node", "first"),
                self._roots(node_sketches, texts),
            )
        )
        component_ids = node_roots.groupBy("root").agg(
            F.min("first.document.id").alias("component_id")
        )
        digest_components = salted_join(
            node_roots.select("digest", "root"),
            component_ids,
            "root",
            ["digest"],
            "inner",
        )
        doc_components = salted_join(
            sketches.drop("registers"), digest_components, "digest", ["document"]
        )
        component_id = coalesce("component_id", "document.id")
        return doc_components.select(
            col("document.id").alias(key),
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("document.id")).alias("kept"),
        )

    def _sketch(self, text: str) -> Column:
        """Return a struct with the ``size``, 128-bit ``digest`` and sketch ``registers`` of the text's shingle set."""

        @arrow_udf("size bigint, digest binary, registers binary")
        def compute_sketches(texts: pa.Array) -> pa.Array:
            sizes, digests, minima = [], [], []
            for value in texts:
                hashes = np.sort(
                    _hash_shingles(shingle_set(value.as_py(), self.shingle_words))
                )
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes))
                minima.append(self.sketch.minima(hashes))
            registers = [row.tobytes() for row in self.sketch.registers(minima)]
            columns = [
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(registers, pa.binary()),
            ]
            return pa.StructArray.from_arrays(columns, ["size", "digest", "registers"])

        return compute_sketches(bytes_or_empty(text))

    def _unpack(self, registers: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return from_binary(registers)[0].view("<u2").reshape(-1, self.sketch.buckets)

    def _roots(self, node_sketches: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``(node, root)`` for every connected node except the smallest in each component."""
        weights = node_sketches.select(
            "node", (col("size") + self.sketch.buckets).alias("weight")
        )
        members = materialize_as_parquet(
            self._crowds(node_sketches).join(weights, "node")
        )
        candidates = node_sketches.join(members, "node", "semi")
        candidate_keys = broadcast_if_small(
            materialize_as_parquet(candidates.select("node", "first.document"))
        )
        candidate_texts = (
            texts.join(candidate_keys, "document")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        nodes = materialize_as_parquet(
            candidate_texts.join(
                node_sketches.select("node", "size", "registers"), "node"
            )
        )

        block_counts = materialize_as_parquet(
            members.groupBy("crowd").agg(
                self._blocks_for(col("weight")).alias("blocks")
            )
        )
        members = salted_join(members, block_counts, "crowd", ["node"], "inner")
        primary, secondary = (
            pmod(xxhash64("node", lit(seed)), col("blocks")) for seed in (0, 1)
        )
        block_ids = array_distinct(
            array(
                primary,
                when(xxhash64("node") % _OVERLAP == 0, secondary).otherwise(primary),
            )
        )
        tiles = members.select(
            "crowd", explode(block_ids).alias("tile"), "node", col("node").alias("root")
        )
        roots = connected_components(self._links(tiles, nodes))

        unresolved = materialize_as_parquet(
            _filter_multi_component_buckets(
                materialize_as_parquet(
                    _with_root(members.filter("blocks > 1").drop("blocks"), roots)
                )
            )
        )
        if unresolved.isEmpty():
            return roots
        merge_candidates = _filter_multi_component_buckets(
            materialize_as_parquet(
                unresolved.join(self._could_link(unresolved, nodes), "node", "semi")
            )
        )
        return connected_components(
            self._links(
                self._block_pairs(materialize_as_parquet(merge_candidates)), nodes
            ).union(roots)
        )

    def _blocks_for(self, weight: Column) -> Column:
        return ceil(F.sum(weight) / self.block_shingles)

    def _crowds(self, node_sketches: DataFrame) -> DataFrame:
        """Return distinct ``(crowd, node)`` rows such that any two nodes matching in a band share a merged bucket."""

        @arrow_udf("array<bigint>")
        def compute_band_keys(registers: pa.Array) -> pa.Array:
            return to_list_array(self.sketch.band_keys(self._unpack(registers)))

        node_buckets = node_sketches.select(
            "node", explode(compute_band_keys("registers")).alias("bucket")
        )
        leaders = (
            node_buckets.groupBy("bucket")
            .agg(F.min("node").alias("leader"), count("*").alias("n"))
            .filter("n > 1")
        )
        joined = lookup_join(
            node_buckets,
            materialize_as_parquet(leaders.drop("n")),
            "bucket",
            ["node"],
            "inner",
        )
        members = materialize_as_parquet(joined.select("leader", "node").distinct())
        # Key each bucket by the smallest node its leader collides with, so most buckets of the same duplicates merge.
        merged_buckets = (
            members.groupBy("node").agg(F.min("leader")).toDF("leader", "crowd")
        )
        return (
            salted_join(members, merged_buckets, "leader", ["node"], "inner")
            .select("crowd", "node")
            .distinct()
        )

    def _could_link(self, members: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the nodes that share enough shingles with other components to possibly meet the threshold.

        This exact bound prunes the many texts that share a bucket only because they quote the same passage.
        """

        @arrow_udf("array<bigint>")
        def compute_shingle_hashes(texts: pa.Array) -> pa.Array:
            shingle_sets = (
                shingle_set(value.as_py(), self.shingle_words) for value in texts
            )
            return pa.array(
                [_hash_shingles(shingles).view(np.int64) for shingles in shingle_sets],
                pa.list_(pa.int64()),
            )

        texts = nodes.join(
            broadcast_if_small(members.select("node", "root").distinct()), "node"
        )
        shingles = texts.select(
            "node",
            "root",
            "size",
            explode(compute_shingle_hashes("text")).alias("shingle"),
        )
        shingle_flags = shingles.groupBy("shingle").agg(
            (F.min("root") < F.max("root")).alias("is_shared")
        )
        shared = lookup_join(
            shingles,
            materialize_as_parquet(shingle_flags.filter("is_shared").select("shingle")),
            "shingle",
            ["node"],
            "inner",
        )
        return (
            shared.groupBy("node", "size")
            .count()
            .filter(f"100 * count >= {self.min_similarity_pct} * size")
        )

    def _block_pairs(self, members: DataFrame) -> DataFrame:
        """Build two-block tiles covering all node pairs in a merged bucket, except those within its largest component."""
        component_weights = members.groupBy("crowd", "root").agg(
            F.sum("weight").alias("weight")
        )
        largest = F.max(struct("weight", "root"))
        block_counts = component_weights.groupBy("crowd").agg(
            largest["root"].alias("main"),
            ceil(largest["weight"] / self.block_shingles).alias("inner"),
            ceil((F.sum("weight") - largest["weight"]) / self.block_shingles).alias(
                "outer"
            ),
        )
        n_inner, n_outer, block, other_block = map(
            col, ("inner", "outer", "block", "other")
        )
        in_largest = col("root") == col("main")
        node_hash = xxhash64("node")
        assignments = salted_join(
            members, block_counts, "crowd", ["node"], "inner"
        ).select(
            "crowd",
            "node",
            "root",
            when(in_largest, pmod(node_hash, n_inner))
            .otherwise(n_inner + pmod(node_hash, n_outer))
            .alias("block"),
            explode(
                sequence(when(in_largest, n_inner).otherwise(0), n_inner + n_outer - 1)
            ).alias("other"),
        )
        tile_id = shiftleft(least(block, other_block), 32) + greatest(
            block, other_block
        )
        return assignments.filter(block != other_block).select(
            "crowd", tile_id.alias("tile"), "node", "root"
        )

    def _links(self, tiles: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return verified edges ``(a, b)`` between the roots of nodes that share a tile."""

        def find_edges(tile: pa.Table) -> pa.Table:
            a, b = np.array(list(self._spanning_links(tile)), np.int64).reshape(-1, 2).T
            return pa.table({"a": a, "b": b})

        return (
            tiles.join(nodes, "node")
            .groupBy("crowd", "tile")
            .applyInArrow(find_edges, "a bigint, b bigint")
        )

    def _spanning_links(self, tile: pa.Table) -> Iterator[tuple[int, int]]:
        """Yield a tile's edges that pass the band, estimate and exact Jaccard checks, skipping already connected pairs."""
        registers = self._unpack(tile["registers"])
        roots = tile["root"].to_numpy().copy()
        band_keys = self.sketch.band_keys(registers)
        sizes = tile["size"].to_numpy()
        texts = tile["text"]
        threshold = self.min_similarity_pct / 100
        get_shingles = cache(
            lambda row: shingle_set(texts[row].as_py(), self.shingle_words)
        )
        for row in range(1, len(tile)):
            candidates = np.flatnonzero(roots[:row] != roots[row])
            candidates = candidates[
                (band_keys[candidates] == band_keys[row]).any(axis=1)
            ]
            estimates, n_used = self.sketch.estimate(
                registers[row], registers[candidates], sizes[row], sizes[candidates]
            )
            is_close = estimates >= threshold - self.margin * np.sqrt(
                threshold * (1 - threshold) / n_used
            )
            pending = candidates[is_close][np.argsort(estimates[is_close])].tolist()
            while pending:
                shingles, other_shingles = get_shingles(row), get_shingles(
                    other := pending.pop()
                )
                n_common = len(shingles & other_shingles)
                if 100 * n_common >= self.min_similarity_pct * (
                    len(shingles) + len(other_shingles) - n_common
                ):
                    yield roots[row], roots[other]
                    roots[roots == max(roots[row], roots[other])] = min(
                        roots[row], roots[other]
                    )
                    pending = np.compress(
                        roots[pending] != roots[row], pending
                    ).tolist()


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of merged buckets that contain more than one component."""
    buckets = members.groupBy("crowd").agg(
        (F.min("root") < F.max("root")).alias("is_mixed")
    )
    return salted_join(
        members, buckets.filter("is_mixed").select("crowd"), "crowd", ["node"], "inner"
    )
