"""Detect benchmark passages in training documents using spaced-seed hashing, which tolerates word substitutions.

A mask such as ``1110100111`` hashes the words at its 1 positions and ignores those at its 0 positions. Documents and
benchmark items are joined on these hashes. Each hit gives a candidate alignment between a document and an item,
which is then verified word by word. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    collect_set,
    count_distinct,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from siftmill.llm.rows import (
    broadcast_if_small,
    column,
    document_key,
    expand_row_struct,
    text_or_empty,
    to_row_struct,
)
from siftmill.operators.joins import lookup_join
from siftmill.session import materialize

MIN_ITEM_WORDS = 7


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for detecting overlaps: ``window`` aligned words with at most ``substitutions`` mismatches.

    The masks must be lossless: for any set of substituted positions, some mask placement must avoid all of them.
    Items shorter than the window must align in full, with the substitution limit scaled by length and rounded down.
    """

    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in self.offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {substituted}"
                )

    @staticmethod
    def offsets(mask: str) -> list[int]:
        return [offset for offset, bit in enumerate(mask) if bit == "1"]

    def masks_for(self, window: int) -> tuple[str, ...]:
        """Return masks that detect every overlap of ``window`` words.

        A shorter window is split into two more blocks than its substitution limit, so at least two match exactly.
        """
        if window == self.window:
            return self.masks
        n_blocks = window * self.substitutions // self.window + 2
        blocks = [position * n_blocks // window for position in range(window)]
        pairs = combinations(range(n_blocks), 2)
        return tuple(
            "".join("01"[block in pair] for block in blocks).strip("0")
            for pair in pairs
        )

    def windows_by_mask(self, windows: Sequence[int]) -> dict[str, list[int]]:
        """Map each mask required by the full window or by ``windows`` to the window sizes that use it."""
        mask_windows = {}
        for window in sorted({self.window, *windows}):
            for mask in self.masks_for(window):
                mask_windows.setdefault(mask, []).append(window)
        return mask_windows

    def explode(self, df: DataFrame, masks: Mapping[str, Column]) -> DataFrame:
        """Explode the ``words`` column into one ``(place, seed)`` row per mask and position where the mask fits.

        ``masks`` maps each mask to a condition selecting the rows it applies to.
        """
        other_columns = [name for name in df.columns if name != "words"]
        position = col("place")
        seeds = [
            when(
                condition & (position + len(mask) <= array_size("words")),
                xxhash64(
                    lit(mask_id),
                    *(get("words", position + offset) for offset in self.offsets(mask)),
                ),
            )
            for mask_id, (mask, condition) in enumerate(masks.items())
        ]
        exploded = df.withColumn(
            "place", F.explode(sequence(lit(0), array_size("words")))
        )
        return exploded.select(
            *other_columns, position, F.explode(array(*seeds)).alias("seed")
        ).dropna(subset="seed")


def _hash_words(text: str) -> Column:
    words = regexp_extract_all(
        lower(text_or_empty(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return transform(words, lambda word: xxhash64(word)).alias("words")


def _prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining ``expr`` into every downstream filter and lambda that references it."""
    return F.explode(array(expr))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    seeds: SpacedSeeds = SpacedSeeds(),
) -> DataFrame:
    """Return one row per alignment between a ``document`` and a benchmark ``item`` that contains an overlap.

    ``doc_start`` and ``item_start`` are zero-based word offsets. ``n_words`` spans the alignment's first overlap
    through its last, and ``n_matched`` counts the matching words in that span. Words are lowercased runs of letters
    and digits. Items shorter than the window must occur in full: by default, with no substitutions for up to 6 words
    and at most one for 7 to 12 words.
    """
    items = benchmark.select(
        document_key(item_key, item_text).alias("item"), _hash_words(item_text)
    )
    items = materialize(items.distinct())
    texts = docs.select(
        document_key(key, text).alias("document"), column(text).alias("text")
    )
    sized_items = items.withColumn("item_size", array_size("words"))
    window = least("item_size", lit(seeds.window))
    mask_windows = seeds.windows_by_mask(
        [size for (size,) in sized_items.select(window).distinct().collect() if size]
    )
    item_seeds = seeds.explode(
        sized_items,
        {mask: window.isin(windows) for mask, windows in mask_windows.items()},
    )
    item_seeds = item_seeds.withColumnRenamed("place", "item_place")
    doc_seeds = seeds.explode(
        texts.select("document", _hash_words("text")),
        dict.fromkeys(mask_windows, lit(True)),
    )
    hits = lookup_join(doc_seeds, item_seeds, "seed", ["document", "place"], "inner")
    alignment = struct(
        "item", "item_size", (col("place") - col("item_place")).alias("shift")
    )
    candidates = materialize(
        hits.groupBy("document").agg(collect_set(alignment).alias("alignments"))
    )

    doc_offset = greatest("shift", lit(0))
    item_offset = greatest(-col("shift"), lit(0))
    aligned = (
        texts.join(broadcast_if_small(candidates), "document")
        .select("document", "alignments", _hash_words("text"))
        .select("document", "words", inline("alignments"))
        .withColumn(
            "passage", F.slice("words", doc_offset + 1, col("item_size") - item_offset)
        )
        .drop("words")
    )
    passage = col("passage")
    matches = col("matches")
    start_indices = col("firsts")
    min_matches = window - floor(window * seeds.substitutions / seeds.window).cast(
        "int"
    )
    match_positions = transform(
        passage, lambda word, i: when(word == get("words", item_offset + i), i)
    )
    # Indices of the matches that start a window containing at least min_matches matches.
    overlap_starts = transform(
        matches,
        lambda pos, i: when(get(matches, i + min_matches - 1) - pos < window, i),
    )
    verified = (
        lookup_join(aligned, items, "item", ["document", "shift"], "inner")
        .filter(array_size(passage) >= window)
        .withColumn("matches", _prevent_inlining(array_compact(match_positions)))
        .withColumn("firsts", _prevent_inlining(array_compact(overlap_starts)))
        .filter(array_size(start_indices) > 0)
    )
    first_match = array_min(start_indices)
    last_match = array_max(start_indices) + min_matches - 1
    return verified.select(
        "document",
        "item",
        (doc_offset + matches[first_match]).alias("doc_start"),
        (item_offset + matches[first_match]).alias("item_start"),
        (matches[last_match] - matches[first_match] + 1).alias("n_words"),
        (last_match - first_match + 1).alias("n_matched"),
        "item_size",
    ).distinct()


def _join_overlap_stats(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str,
    text: str,
    min_item_words: int = MIN_ITEM_WORDS,
    **options,
) -> DataFrame:
    is_long = col("item_size") >= min_item_words
    stats = (
        find_overlaps(docs, benchmark, key, text, **options)
        .groupBy("document")
        .agg(
            count_distinct(when(is_long, col("item"))).alias("items"),
            F.max(when(is_long, col("n_matched"))).alias("most"),
            count_distinct(when(~is_long, col("item"))).alias("short"),
        )
    )
    keyed = docs.select(to_row_struct(docs), document_key(key, text).alias("document"))
    return keyed.join(
        broadcast_if_small(materialize(stats)), "document", "left"
    ).fillna(0, ["items", "most", "short"])


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (overlapping items) and ``n_matched_words`` (in the best alignment).

    Items with fewer than ``min_item_words`` words may be common phrases, so they do not mark a document as
    contaminated and are counted separately in ``n_short_items``.

    Null or empty documents and items never match, so an empty benchmark flags no documents. Duplicate items are
    counted once, and every copy of a duplicate document is flagged. Remaining ``options`` are passed to
    ``find_overlaps``.
    """
    new_columns = {
        "contaminated": col("items") > 0,
        "n_items": col("items"),
        "n_matched_words": col("most"),
    }
    return expand_row_struct(
        _join_overlap_stats(docs, benchmark, key, text, **options),
        new_columns | {"n_short_items": col("short")},
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    return expand_row_struct(
        _join_overlap_stats(docs, benchmark, key, text, **options).filter("items = 0")
    )
