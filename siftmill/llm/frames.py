"""Texts stored as independent Zstandard frames, which can be cut and reordered without unpacking all of them.

A framed text is an array of ``(start, stop, data)``: the code points before and up to the end of a frame, and the
frame itself. Any sequence of ``data`` values, joined, is a Zstandard stream that the usual tools read.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import pairwise
from operator import or_

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    lit,
    sort_array,
    try_element_at,
)

FRAME_CHARS = 8192
_FRAMED = "array<struct<start: bigint, stop: bigint, data: binary>>"
_LAYOUT = pa.list_(
    pa.struct({"start": pa.int64(), "stop": pa.int64(), "data": pa.binary()})
)


def _frames(
    compressor: zstandard.ZstdCompressor, text: str, bounds: list[int]
) -> list[tuple[int, int, bytes]]:
    """A frame between each two ``bounds``, of which the first tells where ``text`` starts."""
    origin = bounds[0]
    return [
        (a, b, compressor.compress(text[a - origin : b - origin].encode()))
        for a, b in pairwise(bounds)
    ]


def single_frame(text: str) -> Column:
    """A constant text as the ``data`` of one frame."""
    return lit(zstandard.compress(text.encode()))


def framed(text: Column, frame_chars: int = FRAME_CHARS) -> Column:
    """A non-null text in frames of ``frame_chars`` code points. The empty text has no frame."""
    if frame_chars < 1:
        raise ValueError("a frame holds at least one character")

    @arrow_udf(_FRAMED)
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        values = (cell.as_py() for cell in texts)
        return pa.array(
            [
                _frames(compressor, v, [*range(0, len(v), frame_chars), len(v)])
                for v in values
            ],
            _LAYOUT,
        )

    return compress(text)


def framed_length(frames: Column) -> Column:
    """The number of code points of a framed text."""
    return coalesce(try_element_at(frames["stop"], lit(-1)), lit(0))


def split_frames(frames: Column, *cuts: Column) -> Column:
    """The same text with a frame boundary at each of the ``cuts`` that is not null.

    The counts tell which frames a cut falls into. Only those leave the JVM, to be unpacked and packed as pieces.
    """

    def is_cut(frame: Column) -> Column:
        return reduce(
            or_, ((frame["start"] < cut) & (cut < frame["stop"]) for cut in cuts)
        ).eqNullSafe(True)

    @arrow_udf(_FRAMED)
    def split(chosen: pa.Array, places: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        unpack = zstandard.ZstdDecompressor().decompress

        def pieces(at: list[int], start: int, stop: int, data: bytes) -> list[tuple]:
            inside = sorted(
                {cut for cut in at if cut is not None and start < cut < stop}
            )
            return _frames(compressor, unpack(data).decode(), [start, *inside, stop])

        rows = (
            (some.as_py(), at.as_py()) for some, at in zip(chosen, places, strict=True)
        )
        return pa.array(
            [
                [piece for frame in some for piece in pieces(at, **frame)]
                for some, at in rows
            ],
            _LAYOUT,
        )

    untouched = F.filter(frames, lambda frame: ~is_cut(frame))
    return sort_array(concat(untouched, split(F.filter(frames, is_cut), array(*cuts))))


def frames_between(frames: Column, start: Column, stop: Column) -> Column:
    """The ``data`` of the frames from one boundary to another."""
    return F.filter(
        frames, lambda frame: (frame["start"] >= start) & (frame["stop"] <= stop)
    )["data"]


def streamed_sha256(data: Column) -> Column:
    """The SHA-256, in hex, of the text in an array of frames. One frame is unpacked at a time."""

    @arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        unpack = zstandard.ZstdDecompressor().decompress
        digests = []
        for row in rows:
            state = hashlib.sha256()
            for frame in row.as_py():
                state.update(unpack(frame))
            digests.append(state.hexdigest())
        return pa.array(digests, pa.string())

    return digest(data)


def unframed(data: Column) -> Column:
    """The text in an array of frames."""

    @arrow_udf("string")
    def decompress(rows: pa.Array) -> pa.Array:
        unpack = zstandard.ZstdDecompressor().decompress
        return pa.array(
            [b"".join(map(unpack, row.as_py())) for row in rows], pa.string()
        )

    return decompress(data)
