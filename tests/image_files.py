"""Encode synthetic pixel data as PNG and BMP files."""

import struct
import zlib

import numpy as np


def encode_png(
    samples: np.ndarray,
    colour_type: int,
    filters=(0,),
    palette: np.ndarray | None = None,
) -> bytes:
    """Encode a (height, width, channels) byte array as a PNG, cycling through ``filters`` row by row."""
    height, width, _ = samples.shape
    padded = np.pad(samples.astype(int), [(1, 0), (1, 0), (0, 0)])
    neighbours = left, above, upper_left = np.stack(
        [padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]]
    )
    paeth = np.choose(
        np.abs(left + above - upper_left - neighbours).argmin(axis=0), neighbours
    )
    predictions = [0 * left, left, above, (left + above) // 2, paeth]
    row_filters = [filters[row % len(filters)] for row in range(height)]
    rows = (
        bytes([f, *(samples[row] - predictions[f][row]).ravel() % 256])
        for row, f in enumerate(row_filters)
    )
    return assemble_png(
        b"".join(rows), (width, height, 8, colour_type, 0, 0, 0), palette
    )


def encode_interlaced_png(rgb: np.ndarray) -> bytes:
    # (start row, start column, row step, column step) for each Adam7 pass.
    passes = [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ]
    rows = (
        b"\0" + row.tobytes()
        for top, left, y_step, x_step in passes
        for row in rgb[top::y_step, left::x_step]
    )
    return assemble_png(b"".join(rows), (rgb.shape[1], rgb.shape[0], 8, 2, 0, 0, 1))


def assemble_png(
    rows: bytes, header: tuple[int, ...], palette: np.ndarray | None = None
) -> bytes:
    compressed = zlib.compress(rows)
    chunks = [b"IHDR" + struct.pack(">IIBBBBB", *header)]
    chunks += [] if palette is None else [b"PLTE" + palette.tobytes()]
    chunks += [b"IDAT" + compressed[:9], b"IDAT" + compressed[9:], b"IEND"]
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def encode_bmp(rgb: np.ndarray, top_down: bool = False) -> bytes:
    height, width, _ = rgb.shape
    body = b"".join(
        row[:, ::-1].tobytes() + bytes(width % 4)
        for row in (rgb if top_down else rgb[::-1])
    )
    info_header = (40, width, -height if top_down else height, 1, 24, 0, len(body))
    return (
        struct.pack("<2sI4xIIiiHHII16x", b"BM", 54 + len(body), 54, *info_header) + body
    )
