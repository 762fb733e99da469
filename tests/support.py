"""Helpers shared by the tests."""

import io
import math
import os
import struct
import zlib
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wardflow.imaging.png import SIGNATURE
from wardflow.sources.tables import TABLE_SCHEMAS, table_path
from wardflow.storage.warehouse import Warehouse

# (first row, first column, row step, column step) of the seven passes of an interlaced PNG.
ADAM7 = [
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
]


def get_sample_folder(name: str) -> str:
    """Return the path of a sample table folder under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = table_path(folder, name)
        connection.read_parquet(
            f"{path}/*.parquet" if Path(path).is_dir() else path
        ).create_view(name)
    return connection


def read_table_rows(folder: str, name: str) -> list[dict]:
    """Read a Parquet table from `folder` as a list of dicts, without Spark."""
    return pq.read_table(table_path(folder, name)).to_pylist()


def rows_of(frame: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as plain dicts."""
    return frame.toArrow().to_pylist()


def collect_by_key(frame: DataFrame, key: str) -> dict:
    """Collect a DataFrame's rows into a dict indexed by the `key` column, whose values must be unique."""
    rows = rows_of(frame)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_skip_reasons(warehouse: Warehouse) -> dict[str, str]:
    """Map each item skipped by a job to the reason it was skipped."""
    return dict(warehouse.notices.read().select("item", "reason").collect())


def executed_plan(frame: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        frame.explain()
    return buffer.getvalue()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names and equal rows in any order, with floats compared to nine decimals."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, table.to_pylist()))
        for table in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}; {len(missing)} missing: {missing[:2]}"


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value + math.pi * 1e-12, 9)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def encode_png_chunk(chunk_type: bytes, payload: bytes) -> bytes:
    """Encode a PNG chunk as length, type, payload and CRC."""
    return (
        struct.pack(">I", len(payload))
        + chunk_type
        + payload
        + struct.pack(">I", zlib.crc32(chunk_type + payload))
    )


def encode_png(
    samples: np.ndarray,
    filters: tuple[int, ...] = (0,),
    depth: int = 8,
    palette: np.ndarray | None = None,
    interlaced: bool = False,
) -> bytes:
    """Encode samples shaped (row, column[, channel]) as a PNG, byte by byte, cycling through the row `filters`."""
    samples = np.atleast_3d(samples)
    height, width, channels = samples.shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    passes = (
        [
            samples[top::row_step, left::col_step]
            for top, left, row_step, col_step in ADAM7
        ]
        if interlaced
        else [samples]
    )
    compressed = zlib.compress(
        b"".join(
            _apply_row_filters(subimage, filters, depth)
            for subimage in passes
            if subimage.size
        )
    )
    return b"".join(
        [
            SIGNATURE,
            encode_png_chunk(
                b"IHDR",
                struct.pack(
                    ">IIBBBBB", width, height, depth, colour_type, 0, 0, interlaced
                ),
            ),
            (
                b""
                if palette is None
                else encode_png_chunk(b"PLTE", palette.astype(np.uint8).tobytes())
            ),
            encode_png_chunk(b"IDAT", compressed[:10]),
            encode_png_chunk(b"IDAT", compressed[10:]),
            encode_png_chunk(b"IEND", b""),
        ]
    )


def _apply_row_filters(
    samples: np.ndarray, filters: tuple[int, ...], depth: int
) -> bytes:
    bytes_per_pixel = max(1, samples.shape[2] * depth // 8)
    bits = (
        samples.reshape(len(samples), -1, 1).astype(int) >> np.arange(depth)[::-1]
    ) & 1
    scanlines = np.pad(
        np.packbits(bits.reshape(len(samples), -1), axis=1),
        ((1, 0), (bytes_per_pixel, 0)),
    ).tolist()
    out = bytearray()
    for row_index, (prev_line, line) in enumerate(zip(scanlines, scanlines[1:])):
        filter_type = filters[row_index % len(filters)]
        out.append(filter_type)
        for x in range(bytes_per_pixel, len(line)):
            left, up, upper_left = (
                line[x - bytes_per_pixel],
                prev_line[x],
                prev_line[x - bytes_per_pixel],
            )
            paeth = min(
                (left, up, upper_left),
                key=lambda neighbour: abs(left + up - upper_left - neighbour),
            )
            out.append(
                (line[x] - [0, left, up, (left + up) // 2, paeth, 0][filter_type]) % 256
            )
    return bytes(out)
