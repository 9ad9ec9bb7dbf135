"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) by joining against its count tables.

Documents are exploded into n-grams of every order, and the n-grams of each order are joined to that order's
hash-partitioned count table. The joined counts are shuffled back to their documents, where the per-word log
scores are summed. Counts are not pruned, and nothing is broadcast or collected.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, exp, try_divide
from pyspark.sql.types import StructType

from siftmill.llm import count_tables
from siftmill.llm.blocks import BlockLayout
from siftmill.llm.ragged import run_bounds, mix_hashes
from siftmill.llm.rows import column, text_or_empty


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Return the id, ``n_words``, ``log_score`` (natural log), ``perplexity`` and ``n_backoffs`` per row of ``docs``.

    A word's score is count(context, word) / count(context), using its longest context of up to ``order - 1`` words.
    If that n-gram is unseen, the score is ``backoff`` times the score with a context one word shorter; ``n_backoffs``
    counts these words. An out-of-vocabulary word gets a pseudo-count of ``backoff``. Words are split on whitespace,
    lowercased and stripped of leading and trailing ASCII punctuation.

    Counts come from ``corpus``. If it is omitted, each document is scored leave-one-out against all *other* rows of
    ``docs``, since its own n-grams would inflate its score; duplicate rows still inflate each other's scores. N-grams
    are identified by their full 64-bit hashes. To persist the counts as a table, use ``ngram_model.NgramModel``.

    Text that is null or has no words gets a log score of 0 and a null perplexity. Ids may be null or duplicated.
    Other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    input_dfs = [docs] if corpus is None else [docs, corpus]
    input_dfs = [
        df.select(column(key).alias("id"), text_or_empty(text).alias("text"))
        for df in input_dfs
    ]
    layout = BlockLayout.of(*input_dfs)
    compressed_text = arrow_udf(
        lambda texts: count_tables.compress_rows(texts), "binary"
    )(col("text").cast("binary"))
    input_dfs = [df.withColumn("text", compressed_text) for df in input_dfs]
    model = _BackoffModel(
        order,
        backoff,
        min(layout.n_blocks, count_tables.MAX_PARTITIONS),
        corpus is None,
    )
    grouped_inputs = map(layout.blocks, input_dfs)
    ngram_dfs = [
        blocks.applyInArrow(
            lambda block: model.count(block), count_tables.ENTRIES_SCHEMA
        )
        for blocks in grouped_inputs
    ]
    cogrouped = layout.blocks(input_dfs[0]).cogroup(
        count_tables.join_totals(layout, *ngram_dfs)
    )
    score_fields = StructType.fromDDL(
        "n_words bigint, log_score double, n_backoffs bigint"
    )
    schema = StructType([input_dfs[0].schema["id"], *score_fields])
    scored_df = cogrouped.applyInArrow(
        lambda block, totals: model.score(block, totals), schema
    )
    perplexity = exp(-try_divide("log_score", "n_words")).alias("perplexity")
    return scored_df.select(
        col("id").alias(key), "n_words", "log_score", perplexity, "n_backoffs"
    )


def _hash_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and the row index of every word in the compressed ``texts``."""
    token_lists = pc.utf8_split_whitespace(
        count_tables.decompress_rows(texts).cast(pa.string())
    )
    encoded = token_lists.flatten().dictionary_encode()
    normalized = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), string.punctuation)
    hashes = map(
        xxhash.xxh3_64_intdigest,
        normalized.cast(pa.binary()).to_numpy(zero_copy_only=False),
    )
    indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(normalized).to_numpy() > 0)[indices]
    return (
        np.fromiter(hashes, np.uint64)[indices[is_word]],
        pc.list_parent_indices(token_lists).to_numpy()[is_word],
    )


@dataclass(frozen=True)
class _BackoffModel:
    order: int
    backoff: float
    parts_per_order: int
    leave_own_out: bool

    def count(self, block: pa.Table) -> pa.Table:
        word_hashes, row_indices = _hash_words(block["text"])
        block_id = block["block"][0]
        # The order-0 table contains only the empty n-gram, whose count is the total number of words.
        tables = [
            count_tables.entries(
                block_id, np.zeros(1, np.uint64), np.array([len(word_hashes)]), range(1)
            )
        ]
        for n, (_, hashes) in enumerate(self._ngrams(word_hashes, row_indices), 1):
            partitions = range(n * self.parts_per_order, (n + 1) * self.parts_per_order)
            tables.append(
                count_tables.entries(
                    block_id, *np.unique(hashes, return_counts=True), partitions
                )
            )
        return pa.concat_tables(tables)

    def score(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        word_hashes, row_indices = _hash_words(block["text"])
        n_words = np.bincount(row_indices, minlength=len(block))
        orders = totals["part"].to_numpy() // self.parts_per_order
        # Count of the n-gram ending at each word, initialized with the count of the empty n-gram.
        counts = np.repeat(
            count_tables.read_totals(totals.filter(orders == 0))
            - n_words * self.leave_own_out,
            n_words,
        )
        scores = 1 / np.maximum(counts, 1)
        backed_off = np.zeros(len(word_hashes), bool)
        for n, (has_ngram, hashes) in enumerate(
            self._ngrams(word_hashes, row_indices), 1
        ):
            context_counts = np.roll(counts, min(n - 1, 1))
            counts[has_ngram] = self._counts(
                hashes,
                row_indices[has_ngram],
                count_tables.read_totals(totals.filter(orders == n)),
            )
            np.copyto(backed_off, counts == 0, where=has_ngram)
            np.multiply(scores, self.backoff, out=scores, where=has_ngram)
            scores = np.where(
                has_ngram & ~backed_off, counts / np.maximum(context_counts, 1), scores
            )
        log_scores = np.bincount(row_indices, np.log(scores), len(block)).astype(float)
        n_backoffs = np.bincount(row_indices[backed_off], minlength=len(block))
        return pa.table(
            {
                "id": block["id"],
                "n_words": n_words,
                "log_score": log_scores,
                "n_backoffs": n_backoffs,
            }
        )

    def _ngrams(
        self, word_hashes: np.ndarray, row_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield a mask of the words that end an n-gram within their document, and the n-gram hashes."""
        hashes = word_hashes
        for n in range(1, self.order + 1):
            has_ngram = np.zeros(len(word_hashes), bool)
            has_ngram[n - 1 :] = (
                row_indices[n - 1 :] == row_indices[: max(len(row_indices) - n + 1, 0)]
            )
            if n > 1:
                hashes = mix_hashes(np.roll(hashes, 1)) + word_hashes
            yield has_ngram, hashes[has_ngram]

    def _counts(
        self, hashes: np.ndarray, row_indices: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        """Look up the total count for each hash, excluding occurrences in the same row if ``leave_own_out`` is set."""
        sort_order = np.argsort(hashes)
        entry_indices = np.zeros(len(sort_order), np.int64)
        entry_indices[run_bounds(hashes[sort_order])[1:-1]] = 1
        sorted_counts = totals[np.cumsum(entry_indices, out=entry_indices)]
        if self.leave_own_out:
            sort_order = np.sort(entry_indices << 32 | sort_order) & (2**32 - 1)
            same_row_counts = np.diff(
                run_bounds(entry_indices, row_indices[sort_order])
            )
            sorted_counts -= np.repeat(same_row_counts, same_row_counts)
        counts = np.empty_like(sorted_counts)
        counts[sort_order] = sorted_counts
        return counts
