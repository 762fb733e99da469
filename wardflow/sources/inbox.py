"""Read delivered CSV files, represented as rows of `drop_id`, `file_name`, `arrived_at` and `content`.

A drop is one delivery, normally a patients.csv and its admissions.csv. Column order varies by sender, so columns
are resolved by name from each file's header. A large file may be split into several rows, indexed by an additional
`part` column. Every part starts with the header.
"""

import codecs
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    array_size,
    ceil,
    col,
    explode,
    format_string,
    get,
    greatest,
    lit,
    sequence,
    shiftleft,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from wardflow.functions.basics import evaluate_once, map_lookup, array_or_empty
from wardflow.functions.csv_text import csv_fields, split_csv_lines
from wardflow.schemas import LONG, REQUIRED_COLUMNS, TEXT, TIME
from wardflow.storage.folder import Folder

LINES_PER_BLOCK = 2_000
PART_BYTES = 16 * 1024**2

FILE_KEY = ["drop_id", "file_name"]
BLOCK_KEY = [*FILE_KEY, "block"]
BLOCK_FIELDS = {
    "drop_id": LONG,
    "file_name": TEXT,
    "block": LONG,
    "arrived_at": TIME,
    "problem": TEXT,
    "records": ArrayType(ArrayType(TEXT)),
}


def is_export_file() -> Column:
    """Return whether `file_name` exactly matches one of the two export file names."""
    return col("file_name").isin(*REQUIRED_COLUMNS)


def read_in_parts(
    listed: DataFrame, folder: Folder, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read the `content` of listed export files in line-aligned `part`s, so no task loads an entire large file.

    Non-export files are not opened and get empty content.
    """
    size = when(
        substring_index("path", "/", -1).isin(*REQUIRED_COLUMNS), col("size")
    ).otherwise(0)
    last_part = greatest(ceil(size / part_bytes) - 1, lit(0))
    part = explode(sequence(lit(0), last_part))
    parts = listed.select("path", "modified_at", size.alias("size"), part.alias("part"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, row in enumerate(batch.to_pylist()):
                content = b""
                if row["size"] and folder.exists(row["path"]):
                    with folder.reading(row["path"]) as stream:
                        content = _read_split_with_header(
                            stream,
                            row["part"] * part_bytes,
                            (row["part"] + 1) * part_bytes,
                        )
                yield batch.slice(index, 1).append_column(
                    "content", pa.array([content])
                )

    num_partitions = listed.sparkSession.sparkContext.defaultParallelism
    schema = parts.withColumn("content", lit(None).cast("binary")).schema
    return (
        parts.repartition(num_partitions, "path", "part")
        .mapInArrow(read_partition, schema)
        .drop("size")
    )


def inspect_headers(files: DataFrame) -> DataFrame:
    """Add each file's `status`, `missing_columns`, `extra_columns` and number of `data_rows`.

    A required column counts as missing unless it appears exactly once in the header. Non-export files are 'ignored'.
    """
    return (
        _split_header_and_lines(files)
        .withColumns(
            {
                "status": when(~is_export_file(), "ignored")
                .when(F.size("missing_columns") == 0, "ok")
                .otherwise("missing columns"),
                "extra_columns": F.filter(
                    "header",
                    lambda name: (name != "")
                    & ~array_contains(_required_columns(), name),
                ),
                "data_rows": when(
                    is_export_file(), greatest(F.size("lines") - 1, lit(0))
                ).cast("long"),
            }
        )
        .drop("lines", "header")
    )


def header_error() -> Column:
    """Return the error message for an inspected file's header, or null if there is no error."""
    missing = array_join("missing_columns", ", ")
    return when(missing != "", format_string("%s lacks %s", "file_name", missing))


def parse_blocks(files: DataFrame) -> DataFrame:
    """Parse files into BLOCK_FIELDS in one pass. Each record holds one line's values in required-column order.

    Every file has a block 0, which reports any header error in `problem`. Non-export files and files with a header
    error have no records. Empty fields become null, short lines are padded with nulls, and extra fields are dropped.
    Blocks are repartitioned before parsing so a single large file is parsed in parallel. Files that appear more than
    once are deduplicated.
    """
    part = col("part") if "part" in files.columns else lit(0)
    lines = when(F.size("missing_columns") == 0, col("lines"))
    block_starts = sequence(
        lit(2), greatest(array_size(lines), lit(2)), lit(LINES_PER_BLOCK)
    )
    blocks = (
        _split_header_and_lines(files)
        .withColumn("start", explode(block_starts))
        .select(
            *FILE_KEY,
            (shiftleft(part.cast("long"), 32) + col("start") - 2).alias("block"),
            "arrived_at",
            header_error().alias("problem"),
            transform(
                _required_columns(),
                lambda name: (array_position("header", name) - 1).cast("int"),
            ).alias("places"),
            F.slice(lines, "start", LINES_PER_BLOCK).alias("lines"),
        )
    )

    def select_required_fields(fields: Column) -> Column:
        return transform(
            "places", lambda index: when(get(fields, index) != "", get(fields, index))
        )

    records = transform(transform("lines", csv_fields), select_required_fields)
    deduplicated = blocks.repartition(*BLOCK_KEY).dropDuplicates(BLOCK_KEY)
    return deduplicated.withColumn("records", evaluate_once(records)).select(
        *BLOCK_FIELDS
    )


def select_file_metadata(blocks: DataFrame) -> DataFrame:
    """Return one metadata row per file, without its records."""
    return blocks.filter(col("block") == 0).drop("block", "records")


def explode_records(blocks: DataFrame, file_name: str) -> DataFrame:
    """Explode the records of files named `file_name` into rows of string columns with their `drop_id`."""
    records = blocks.filter(col("file_name") == file_name).select(
        "drop_id", explode("records").alias("values")
    )
    return records.select(
        "drop_id",
        *[
            col("values")[i].alias(name)
            for i, name in enumerate(REQUIRED_COLUMNS[file_name])
        ],
    )


def read_rows(files: DataFrame, file_name: str) -> DataFrame:
    """Parse all files named `file_name` that have a valid header into rows of string columns with their `drop_id`."""
    return explode_records(
        parse_blocks(files.filter(col("file_name") == file_name)), file_name
    )


def _required_columns() -> Column:
    return map_lookup(
        col("file_name"),
        {file_name: list(columns) for file_name, columns in REQUIRED_COLUMNS.items()},
    )


def _split_header_and_lines(files: DataFrame) -> DataFrame:
    """Add `lines`, `header` and `missing_columns`, all null for non-export files."""
    header = col("header")
    return (
        files.withColumn(
            "lines",
            evaluate_once(
                when(is_export_file(), split_csv_lines(col("content").cast("string")))
            ),
        )
        .withColumn(
            "header",
            evaluate_once(
                when(is_export_file(), array_or_empty(csv_fields(get("lines", 0))))
            ),
        )
        .withColumn(
            "missing_columns",
            F.filter(
                _required_columns(),
                lambda name: F.size(F.filter(header, lambda field: field == name)) != 1,
            ),
        )
    )


def _read_split_with_header(stream: io.BufferedReader, start: int, end: int) -> bytes:
    """Return the file's header followed by the data lines that begin in the byte range [`start`, `end`)."""
    header = stream.readline().removeprefix(codecs.BOM_UTF8)
    while header.lstrip(b" ") in (b"\n", b"\r\n"):
        header = stream.readline()
    if start > stream.tell():
        stream.seek(start - 1)
        stream.readline()
    lines = stream.read(max(end - stream.tell(), 0))
    return (
        header
        + lines
        + (stream.readline() if lines and not lines.endswith(b"\n") else b"")
    )
