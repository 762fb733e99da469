"""Decode PNG files of any size to greyscale, a few megabytes at a time.

Scanline filters make every byte depend on its left and upper neighbours, so strips of the same shape are batched
and unfiltered together, one anti-diagonal per vectorized step. Small images fit in one strip; large ones span many.
"""

import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# From the PNG specification: samples per pixel and allowed bit depths of each colour type, and
# (first row, first column, row step, column step) of the passes of each interlace method.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
_INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}
_PALETTE_COLOUR_TYPE = 3

# RGB-to-luma weights, scaled by 1000.
_LUMA_WEIGHTS = np.array([299, 587, 114], dtype=np.int32)

# Decoding needs about ten times this much memory, unless a single row exceeds this size.
STRIP_BYTES = 8 * 1024**2

# Upper bound on the DEFLATE compression ratio. A header that implies a higher ratio is invalid.
_MAX_COMPRESSION_RATIO = 1032

Canvas = TypeVar("Canvas")


class _Strip(NamedTuple):
    """Consecutive scanlines of one interlace pass, shaped (row, pixel, byte). Row 0 is the unfiltered previous row."""

    shape: tuple[int, int]
    place: tuple[slice, slice]
    depth: int
    palette: np.ndarray | None
    filters: np.ndarray
    rows: np.ndarray


def decode_grey(
    contents: Sequence[bytes | None],
    canvas_factory: Callable[[tuple[int, int]], Canvas] = partial(
        np.empty, dtype=np.uint8
    ),
    strip_bytes: int = STRIP_BYTES,
) -> list[Canvas | None]:
    """Decode each file to greyscale, returning None for any that is not a complete, valid PNG.

    Pixels are written slice by slice to `canvas_factory(shape)`, which defaults to a full-size uint8 array.
    """
    canvases = {}
    corrupt_indices = set()
    strips_by_shape = defaultdict(list)

    def flush_strips() -> None:
        while strips_by_shape:
            indices, strips = zip(*strips_by_shape.popitem()[1])
            filters = np.stack([strip.filters for strip in strips])
            rows = np.stack([strip.rows for strip in strips])
            for index, strip, unfiltered in zip(
                indices, strips, _unfilter(filters, rows) if filters.any() else rows
            ):
                strip.rows[:] = unfiltered
                if index not in canvases:
                    canvases[index] = canvas_factory(strip.shape)
                try:
                    canvases[index][strip.place] = _to_grey(strip)
                except IndexError:
                    corrupt_indices.add(index)

    buffered_bytes = 0
    for index, content in enumerate(contents):
        try:
            for strip in _decompress_strips(content or b"", strip_bytes):
                strips_by_shape[strip.rows.shape].append((index, strip))
                buffered_bytes += strip.rows.nbytes * max(1, 8 // strip.depth)
                # Every non-final strip of a pass is large enough to trigger a flush, so it is unfiltered
                # before the next strip needs its last row.
                if buffered_bytes >= strip_bytes:
                    flush_strips()
                    buffered_bytes = 0
        except (KeyError, ValueError, struct.error, zlib.error):
            corrupt_indices.add(index)
    flush_strips()
    return [
        None if index in corrupt_indices else canvases[index]
        for index in range(len(contents))
    ]


def _parse_chunks(content: bytes) -> dict[bytes, bytes]:
    """Return the payloads by chunk type, or an empty dict if the file is malformed or any CRC through IEND fails."""
    if not content.startswith(SIGNATURE) or content[12:16] != b"IHDR":
        return {}
    payloads = defaultdict(list)
    start = len(SIGNATURE)
    while start + 12 <= len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        if content[end : end + 4] != struct.pack(
            ">I", zlib.crc32(content[start + 4 : end])
        ):
            break
        if chunk_type == b"IEND":
            return {name: b"".join(parts) for name, parts in payloads.items()}
        payloads[chunk_type].append(content[start + 8 : end])
        start = end + 4
    return {}


def _decompress_strips(content: bytes, strip_bytes: int) -> Iterator[_Strip]:
    """Yield an image's decompressed strips, raising as soon as invalid data is found."""
    chunks = _parse_chunks(content)
    width, height, depth, colour_type, compression, filter_method, interlace = (
        struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    )
    bits_per_pixel = depth * _CHANNELS[colour_type]
    compressed = chunks[b"IDAT"]
    is_valid_size = (
        0
        < width * height * bits_per_pixel
        <= 8 * _MAX_COMPRESSION_RATIO * len(compressed)
    )
    if (
        depth not in _DEPTHS[colour_type]
        or compression
        or filter_method
        or not is_valid_size
    ):
        raise ValueError("impossible header")
    palette = (
        _luma(np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3))
        if colour_type == _PALETTE_COLOUR_TYPE
        else None
    )

    decompressor = zlib.decompressobj()
    for top, left, row_step, column_step in _INTERLACE_PASSES[interlace]:
        row_bytes = (len(range(left, width, column_step)) * bits_per_pixel + 7) // 8
        if not row_bytes:
            continue
        previous_row = bytes(row_bytes)
        strip_height = row_step * (strip_bytes // (row_bytes * max(1, 8 // depth)) + 1)
        for start_row in range(top, height, strip_height):
            n_rows = len(
                range(start_row, min(start_row + strip_height, height), row_step)
            )
            decompressed = bytearray(
                b"\0"
                + previous_row
                + decompressor.decompress(compressed, n_rows * (1 + row_bytes))
            )
            scanlines = np.frombuffer(decompressed, np.uint8).reshape(
                1 + n_rows, 1 + row_bytes
            )
            compressed = decompressor.unconsumed_tail
            region = np.s_[
                start_row : start_row + strip_height : row_step, left::column_step
            ]
            if scanlines[:, 0].max() > 4:
                raise ValueError("unknown row filter")
            rows = scanlines[:, 1:].reshape(1 + n_rows, -1, max(1, bits_per_pixel // 8))
            yield _Strip((height, width), region, depth, palette, scanlines[:, 0], rows)
            previous_row = rows[-1].tobytes()
    if decompressor.decompress(compressed, 1) or not decompressor.eof:
        raise ValueError("the data does not end with the last row")


def _unfilter(filters: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters for a batch shaped (strip, row, pixel, byte)."""
    _, height, width, _ = rows.shape
    padded = (
        np.pad(rows, ((0, 0), (1, 0), (1, 0), (0, 0)))
        .transpose(1, 2, 3, 0)
        .astype(np.int16, order="C")
    )
    filter_types = filters.T[:, None, :]
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left = padded[y + 1, x]
        up = padded[y, x + 1]
        up_left = padded[y, x]
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        filter_type = filter_types[y]
        predicted = (
            left * (filter_type == 1)
            + up * (filter_type == 2)
            + (left + up) // 2 * (filter_type == 3)
            + paeth * (filter_type == 4)
        )
        padded[y + 1, x + 1] = (padded[y + 1, x + 1] + predicted) & 0xFF
    return padded[1:, 1:].astype(np.uint8).transpose(3, 0, 1, 2)


def _luma(colours: np.ndarray) -> np.ndarray:
    return ((colours[..., :3] @ _LUMA_WEIGHTS + 500) // 1000).astype(np.uint8)


def _to_grey(strip: _Strip) -> np.ndarray:
    """Convert an unfiltered strip to greyscale, raising IndexError if a palette index is out of range."""
    rows = strip.rows[1:]
    max_value = 2 ** min(strip.depth, 8) - 1
    if strip.depth < 8:
        unpacked = (
            rows >> np.arange(8 - strip.depth, -1, -strip.depth, dtype=np.uint8)
        ) & max_value
        samples = unpacked.reshape(len(rows), -1, 1)[
            :, : len(range(strip.shape[1])[strip.place[1]])
        ]
    else:
        samples = rows[:, :, :: strip.depth // 8]
    if strip.palette is not None:
        return strip.palette[samples[:, :, 0]]
    return (
        _luma(samples)
        if samples.shape[2] >= 3
        else samples[:, :, 0] * (255 // max_value)
    )
