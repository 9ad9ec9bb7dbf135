"""Exact substring deduplication across documents, using a partitioned suffix array.

A *window* is a suffix truncated to ``min_bytes``. Its *anchor* is its minimizer: the smallest hash among its
substrings of half that length, so equal windows have equal anchors. Consecutive windows usually share an anchor
and are grouped into a *segment* (a "stretch" in method names).

1. Count anchors across the corpus. A segment whose anchor occurs once cannot be a duplicate and is not shuffled.
2. Each block of documents sorts and deduplicates its remaining segments, then shuffles them by anchor. To avoid
   skew, segments with a hot anchor are split into single windows, which are partitioned by their own hashes.
3. Each partition sorts the suffixes at its segment starts to find whole-segment duplicates, then all suffixes of
   the remaining segments. Equal windows become adjacent and are marked as duplicates in all but the first document.
4. These results (*verdicts*) are shuffled back to the blocks, which remove the duplicate spans from their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from siftmill.llm import blocks
from siftmill.llm.blocks import BlockLayout, hashes_to_addresses, pack, unpack
from siftmill.llm.ragged import (
    sizes_to_bounds,
    from_binary,
    concat_ranges,
    run_bounds,
    mix_hashes,
    to_binary,
)
from siftmill.llm.rows import bytes_or_empty, column, expand_row_struct
from siftmill.llm.suffix_sort import (
    HASH_BASE,
    HashedText,
    modular_powers,
    prefix_hashes,
)
from siftmill.memory import run_and_release_memory

# A verdict covers ``counts`` windows beginning at ``starts``. They are duplicates, unless ``leaders`` points to other
# windows in the same document, in which case they inherit the duplicate status of those windows.
_VERDICTS_SCHEMA = "block int, starts binary, counts binary, leaders binary"
_SHUFFLE_SCHEMA = f"part int, {_VERDICTS_SCHEMA}, gaps binary, docs binary, text binary"
_DEDUPLICATED_SCHEMA = "kept binary, n_bytes bigint, removed_spans array<struct<start: bigint, length: bigint>>"
_REPEAT_SENTINEL = -1
_SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("doc", "i8"),
        ("block", "i4"),
        ("start", "i8"),
        ("count", "i8"),
        ("at", "i8"),
    ]
)
_HASH_BATCH_BYTES = 2**15
_ANCHORED_BYTES = 2**18
_SORT_BATCH_SEGMENTS = 2**13


def remove_repeats(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_bytes: int = 50,
    whole_characters: bool = False,
    crowd: int = 20_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    The text column is replaced by ``kept`` (the remaining bytes), ``n_bytes`` (the original size) and
    ``removed_spans`` (start and length of each maximal removed span). Substrings are matched against the original
    input and never cross document boundaries. With ``whole_characters``, a character is removed if any of its bytes
    is, so that ``kept`` is valid UTF-8. ``crowd`` is the skew threshold: the maximum number of segments per anchor
    before it is treated as a hot key. It does not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Text is not deduplicated
    within a document or between rows with the same id. Null ids sort last. Other columns pass through.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    input_df = docs.select(
        coalesce(column(key).cast("bigint"), lit(2**63 - 1)).alias("id"),
        bytes_or_empty(text).alias("text"),
        struct(*(column(name) for name in docs.columns if name != text)).alias("row"),
    )
    layout = BlockLayout.of(input_df)
    finder = _RepeatFinder(min_bytes, layout.n_blocks, crowd, whole_characters)
    anchor_counts_df = layout.blocks(input_df).applyInArrow(
        lambda block: run_and_release_memory(finder.count_anchors, block),
        blocks.COUNTS_SCHEMA,
    )
    blocks_with_totals = layout.blocks(input_df).cogroup(
        blocks.join_totals(layout, anchor_counts_df)
    )
    segments_df = blocks_with_totals.applyInArrow(
        lambda block, totals: run_and_release_memory(
            finder.send_stretches, block, totals
        ),
        _SHUFFLE_SCHEMA,
    )
    verdicts_df = layout.grouped(segments_df, "part").applyInArrow(
        lambda part: run_and_release_memory(finder.judge_stretches, part),
        _VERDICTS_SCHEMA,
    )
    blocks_with_verdicts = layout.blocks(input_df).cogroup(
        layout.grouped(verdicts_df, "block")
    )
    added_fields = StructType.fromDDL(_DEDUPLICATED_SCHEMA)
    schema = StructType([input_df.schema["row"], *added_fields])
    deduplicated_df = blocks_with_verdicts.applyInArrow(
        lambda block, verdicts: run_and_release_memory(finder.cut, block, verdicts),
        schema,
    )
    return expand_row_struct(
        deduplicated_df, {name: col(name) for name in added_fields.names}
    )


@dataclass(frozen=True)
class _RepeatFinder:
    length: int
    n_parts: int
    crowd: int
    whole_characters: bool

    def count_anchors(self, block: pa.Table) -> pa.Table:
        return blocks.build_count_rows(
            block, *np.unique(self._stretches(block)[1]["anchor"], return_counts=True)
        )

    def send_stretches(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        data, segments = self._stretches(block)
        segments = segments[np.argsort(segments["anchor"])]
        anchor_counts = np.repeat(
            blocks.read_totals(totals), np.diff(run_bounds(segments["anchor"]))
        )
        regular, regular_verdicts = self._distinct(
            data, segments[(anchor_counts > 1) & (anchor_counts <= self.crowd)]
        )
        skewed, skewed_verdicts = self._distinct(
            data, segments[anchor_counts > max(self.crowd, 1)]
        )
        del segments, anchor_counts
        windows, window_verdicts = self._distinct(data, self._as_windows(data, skewed))

        outgoing = np.concatenate([regular, windows])
        del regular, windows
        outgoing = outgoing[np.argsort(outgoing["anchor"])]
        partition_ids, bounds = blocks.get_partition_bounds(outgoing["anchor"])
        text, offsets = self._gather(data, outgoing)
        packed = {
            "part": partition_ids,
            "block": outgoing["block"][bounds[:-1]],
            "starts": pack(outgoing["start"], bounds),
            "counts": pack(outgoing["count"], bounds),
            "gaps": blocks.pack_keys(outgoing["anchor"], bounds),
            "docs": pack(outgoing["doc"], bounds),
            "text": to_binary(text, offsets[bounds]),
        }
        # Pass the block-local verdicts through the shuffle to avoid recomputing them.
        local_verdicts = pa.concat_tables(
            [regular_verdicts, skewed_verdicts, window_verdicts]
        )
        local_verdicts = local_verdicts.add_column(0, "part", local_verdicts["block"])
        return pa.concat_tables(
            [local_verdicts, pa.table(packed)], promote_options="default"
        )

    def judge_stretches(self, part: pa.Table) -> pa.Table:
        verdicts = [
            part.filter(part["text"].is_null()).select(
                ["block", "starts", "counts", "leaders"]
            )
        ]
        part = part.filter(part["text"].is_valid())
        data, (anchors, bounds) = from_binary(part["text"])[0], blocks.unpack_keys(
            part["gaps"]
        )
        segments = np.empty(len(anchors), _SEGMENT_DTYPE)
        segments["anchor"], segments["block"] = anchors, np.repeat(
            part["block"].to_numpy(), np.diff(bounds)
        )
        for field in ("doc", "start", "count"):
            segments[field] = unpack(part[f"{field}s"])[0]
        segments["at"] = sizes_to_bounds(segments["count"] + self.length - 1)[:-1]

        duplicates = [segments[:0]]
        for batch, text, offsets, leaders in self._sorted_batches(data, segments):
            batch["at"] = offsets[:-1]
            is_duplicate = batch["doc"] > batch["doc"][leaders]
            duplicates += [
                batch[is_duplicate],
                self._repeated_windows(text, batch[~is_duplicate]),
            ]
        duplicates = np.concatenate(duplicates)
        return pa.concat_tables(
            [
                *verdicts,
                _build_verdict_rows(
                    duplicates, np.full(len(duplicates), _REPEAT_SENTINEL)
                ),
            ]
        )

    def cut(self, block: pa.Table, verdicts: pa.Table) -> pa.Table:
        block = _sort_block(block)
        data, bounds = from_binary(block["text"])
        edges = np.flatnonzero(
            np.diff(
                _build_repeat_mask(verdicts, len(data)), prepend=False, append=False
            )
        )
        starts = edges[::2]
        ends = edges[1::2] + self.length - 1
        rows = np.searchsorted(bounds, starts, "right") - 1
        if self.whole_characters:
            is_continuation_byte = np.append(data >> 6 == 0b10, False)
            is_continuation_byte[bounds] = False
            for _ in range(3):
                starts = starts - is_continuation_byte[starts]
                ends = ends + is_continuation_byte[ends]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_boundary[:-1]]
        rows = rows[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]

        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        span_bounds = np.searchsorted(rows, np.arange(len(bounds)))
        spans = pa.StructArray.from_arrays(
            [starts - bounds[rows], ends - starts], ["start", "length"]
        )
        return pa.table(
            {
                "row": block["row"],
                "kept": to_binary(
                    retained_bytes, bounds - sizes_to_bounds(ends - starts)[span_bounds]
                ),
                "n_bytes": np.diff(bounds),
                "removed_spans": pa.ListArray.from_arrays(
                    pa.array(span_bounds, pa.int32()), spans
                ),
            }
        )

    def _stretches(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's bytes and the segments that cover each of its windows exactly once."""
        block = _sort_block(block)
        data, bounds = from_binary(block["text"])
        seed = self.length // 2
        run_starts, anchors = _anchor_runs(data, seed, self.length)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[run_starts] = True
        window_ends = np.maximum(bounds[1:] - self.length + 1, bounds[:-1])
        is_boundary[bounds] = is_boundary[window_ends] = True
        # Periodic text produces long runs of one anchor, so split them at the maximum segment length of other text.
        edges = np.flatnonzero(is_boundary)
        max_windows = self.length - seed + 1
        n_splits = (np.diff(edges) - 1) // max_windows
        is_boundary[
            np.repeat(edges[:-1], n_splits) + max_windows * concat_ranges(1, n_splits)
        ] = True

        edges = np.flatnonzero(is_boundary)
        rows = np.searchsorted(bounds, edges[:-1], "right") - 1
        in_bounds = edges[:-1] < window_ends[rows]
        starts = edges[:-1][in_bounds]
        anchors = hashes_to_addresses(
            mix_hashes(anchors[np.searchsorted(run_starts, starts, "right") - 1]),
            self.n_parts,
        )
        del run_starts, is_boundary, n_splits
        segments = np.empty(len(starts), _SEGMENT_DTYPE)
        segments["anchor"] = anchors
        segments["doc"], segments["block"] = (
            block["id"].to_numpy()[rows[in_bounds]],
            block["block"][0].as_py(),
        )
        segments["start"], segments["count"], segments["at"] = (
            starts,
            np.diff(edges)[in_bounds],
            starts,
        )
        return data, segments

    def _gather(
        self, data: np.ndarray, segments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the segments and their offsets."""
        sizes = segments["count"] + self.length - 1
        bounds = sizes_to_bounds(sizes)
        segment_bytes = np.empty(bounds[-1], np.uint8)
        for start in range(0, len(sizes), 1024):
            chunk = data[
                concat_ranges(
                    segments["at"][start : start + 1024], sizes[start : start + 1024]
                )
            ]
            segment_bytes[bounds[start] : bounds[start] + len(chunk)] = chunk
        return segment_bytes, bounds

    def _sorted_batches(
        self, data: np.ndarray, segments: np.ndarray
    ) -> Iterator[tuple[np.ndarray, HashedText, np.ndarray, np.ndarray]]:
        """Sort segments in batches of anchors. Yield each with its bytes, offsets and first-occurrence indices."""
        segments = segments[np.argsort(segments["anchor"])]
        anchors = np.ascontiguousarray(segments["anchor"])
        batch_starts = np.unique(
            np.searchsorted(anchors, anchors[::_SORT_BATCH_SEGMENTS])
        )
        for start, end in pairwise([*batch_starts, len(segments)]):
            batch = segments[start:end]
            segment_bytes, offsets = self._gather(data, batch)
            text = HashedText(segment_bytes)
            leaders = text.first_copies(
                offsets[:-1], np.diff(offsets), anchors[start:end], batch["doc"]
            )
            yield batch, text, offsets, leaders

    def _distinct(
        self, data: np.ndarray, segments: np.ndarray
    ) -> tuple[np.ndarray, pa.Table]:
        """Deduplicate a block's segments, returning the first occurrences and the verdicts for the duplicates."""
        unique = [segments[:0]]
        duplicates = [segments[:0]]
        leader_starts = [np.zeros(0, np.int64)]
        for batch, _, _, leaders in self._sorted_batches(data, segments):
            is_duplicate = leaders != np.arange(len(batch))
            unique.append(batch[~is_duplicate])
            duplicates.append(batch[is_duplicate])
            leader_starts.append(
                np.where(
                    batch["doc"] > batch["doc"][leaders],
                    _REPEAT_SENTINEL,
                    batch["start"][leaders],
                )[is_duplicate]
            )
        return np.concatenate(unique), _build_verdict_rows(
            np.concatenate(duplicates), np.concatenate(leader_starts)
        )

    def _as_windows(self, data: np.ndarray, segments: np.ndarray) -> np.ndarray:
        """Split segments into single windows, using the hash of each full window as its anchor."""
        segment_bytes, offsets = self._gather(data, segments)
        hashes = _compute_minimizers(segment_bytes, self.length, self.length)[
            concat_ranges(offsets[:-1], segments["count"])
        ]
        windows = _to_single_window_segments(
            np.repeat(segments, segments["count"]), concat_ranges(0, segments["count"])
        )
        windows["anchor"] = hashes_to_addresses(mix_hashes(hashes), self.n_parts)
        return windows

    def _repeated_windows(self, text: HashedText, segments: np.ndarray) -> np.ndarray:
        """Suffix-sort ``segments`` (already grouped by anchor) and return the windows found in an earlier document."""
        bounds = run_bounds(segments["anchor"])
        min_doc, max_doc = (
            ufunc.reduceat(segments["doc"], bounds[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        segments = segments[np.repeat(min_doc < max_doc, np.diff(bounds))]
        segment_idx = np.repeat(np.arange(len(segments)), segments["count"])
        offsets = concat_ranges(0, segments["count"])
        starts = segments["at"][segment_idx] + offsets
        docs = segments["doc"][segment_idx]
        # Bucket by prefix, since suffixes with different leading bytes need no comparison.
        prefixes = np.zeros((len(starts), 8), np.uint8)
        prefixes[:, : self.length] = sliding_window_view(
            text.data, min(self.length, 8)
        )[starts]
        buckets = (
            mix_hashes(prefixes.view(np.uint64).ravel())
            + segments["anchor"][segment_idx]
        )
        leaders = text.first_copies(
            starts, np.full(len(starts), self.length), buckets, docs
        )
        is_duplicate = docs > docs[leaders]
        return _to_single_window_segments(
            segments[segment_idx[is_duplicate]], offsets[is_duplicate]
        )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that byte offsets are the same on every read, regardless of row order after a shuffle."""
    return block.sort_by([("id", "ascending"), ("text", "ascending")])


def _compute_minimizers(data: np.ndarray, seed: int, length: int) -> np.ndarray:
    """Return, for each window of ``length`` bytes, the minimum hash over its substrings of ``seed`` bytes."""
    minimizers = np.empty(max(len(data) - length + 1, 0), np.uint64)
    powers, inverses = (
        modular_powers(base, _HASH_BATCH_BYTES + length)
        for base in (HASH_BASE, pow(HASH_BASE, -1, 2**64))
    )
    inverses *= np.uint64(HASH_BASE)
    for start in range(0, len(minimizers), _HASH_BATCH_BYTES):
        prefixes = prefix_hashes(
            data[start : start + _HASH_BATCH_BYTES + length - 1], powers
        )
        hashes = (prefixes[seed:] - prefixes[:-seed]) * inverses[: len(prefixes) - seed]
        width = 1
        while step := min(width, length - seed + 1 - width):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        minimizers[start : start + len(hashes)] = hashes
    return minimizers


def _anchor_runs(
    data: np.ndarray, seed: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode the output of ``_compute_minimizers``, returning each run's start offset and hash.

    Works in chunks, because materializing all minimizers would take 8 times the memory of the text.
    """
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, len(data) - length + 1, _ANCHORED_BYTES):
        # Chunks overlap by one window, so a chunk boundary does not by itself start a new run.
        hashes = _compute_minimizers(
            data[offset : offset + _ANCHORED_BYTES + length], seed, length
        )
        run_starts = run_bounds(hashes)[1 if offset else 0 : -1]
        starts.append(offset + run_starts)
        anchors.append(hashes[run_starts])
    return np.concatenate(starts), np.concatenate(anchors)


def _to_single_window_segments(segments: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    segments["start"] += offsets
    segments["at"] += offsets
    segments["count"] = 1
    return segments


def _build_verdict_rows(segments: np.ndarray, leaders: np.ndarray) -> pa.Table:
    order = np.argsort(segments["block"])
    block_ids = segments["block"][order]
    bounds = run_bounds(block_ids)
    columns = {
        "starts": segments["start"],
        "counts": segments["count"],
        "leaders": leaders - _REPEAT_SENTINEL,
    }
    return pa.table(
        {"block": block_ids[bounds[:-1]]}
        | {name: pack(c[order], bounds) for name, c in columns.items()}
    )


def _build_repeat_mask(verdicts: pa.Table, size: int) -> np.ndarray:
    """Return a boolean mask of the positions in a block where a duplicate window starts."""
    starts, counts, leaders = (
        unpack(verdicts[name])[0] for name in ("starts", "counts", "leaders")
    )
    leaders += _REPEAT_SENTINEL
    has_leader = leaders != _REPEAT_SENTINEL
    mask = np.zeros(size, bool)
    mask[concat_ranges(starts[~has_leader], counts[~has_leader])] = True
    targets = concat_ranges(starts[has_leader], counts[has_leader])
    sources = concat_ranges(leaders[has_leader], counts[has_leader])
    # Propagate twice: a segment may reference another segment whose windows in turn reference other windows.
    for _ in range(2):
        mask[targets] = mask[sources]
    return mask
