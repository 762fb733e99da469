"""Read and write individually named files on the executors, which Spark's built-in writers do not support.

Writes are idempotent, so tasks are safe to retry: each overwrites a whole file with content derived only from the rows.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardflow.storage.folder import Folder, resolve_executor_folder

_MAX_FILENAME_BYTES = 255
_CHUNK_BYTES = 16 * 1024**2


def put_files(df: DataFrame, folder_uri: str, name_column: str) -> DataFrame:
    """Write each row's `content` to the file named in `name_column`, skipping null names, and return the other columns.

    If the file system rejects a name, a fallback name is used and recorded in the added `stored_as` column, which is
    otherwise null. Files are written lazily, when the result is evaluated. Their contents are never shuffled.
    """
    folder = resolve_executor_folder(df.sparkSession, folder_uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = zip(batch[name_column].to_pylist(), batch["content"])
            stored_as = [
                (
                    None
                    if name is None
                    else _write_with_fallback_name(folder, name, content.as_py())
                )
                for name, content in files
            ]
            yield batch.drop_columns("content").append_column(
                "stored_as", pa.array(stored_as, pa.string())
            )

    return df.mapInArrow(
        write_partition,
        df.drop("content").withColumn("stored_as", lit(None).cast("string")).schema,
    )


def get_files(df: DataFrame, folder_uri: str, name_column: str) -> DataFrame:
    """Add the `content` of the file named in `name_column`, or null if the file does not exist."""
    folder = resolve_executor_folder(df.sparkSession, folder_uri)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch[name_column].to_pylist(), 1):
                contents.append(_read_if_present(folder, name))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _CHUNK_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return df.mapInArrow(
        read_partition, df.withColumn("content", lit(None).cast("binary")).schema
    )


def write_text_files(
    df: DataFrame, folder_uri: str, order_by: Sequence[str], separator: str = "\n"
) -> None:
    """Write text files from rows of `file_name`, `section` and `text`.

    Rows within a section are sorted by `order_by` and joined with `separator`; each section ends with a newline.
    Each file is written by one task, but rows stream through a sort that spills to disk, so file size is not
    limited by memory.
    """
    folder = resolve_executor_folder(df.sparkSession, folder_uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        chunks = (
            chunk
            for batch in batches
            for chunk in _concat_section_texts(batch, separator)
        )
        for file_name, file_chunks in groupby(chunks, itemgetter(0)):
            with folder.writing(file_name) as stream:
                for _, section in groupby(file_chunks, itemgetter(1)):
                    for index, (_, _, text) in enumerate(section):
                        stream.write(separator.encode() if index else b"")
                        stream.write(text)
                    stream.write(b"\n")

    sorted_df = df.repartition("file_name").sortWithinPartitions(
        "file_name", "section", *order_by
    )
    for_each_partition(
        sorted_df.select("file_name", "section", col("text").cast("string")),
        write_partition,
    )


def for_each_partition(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Apply `func` to each partition like `DataFrame.foreachPartition`, passing the rows as Arrow batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(batches)
        return iter(())

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into slices of at most `max_rows`, for operations with much larger output than input."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def _concat_section_texts(
    batch: pa.RecordBatch, separator: str
) -> Iterator[tuple[str, object, pa.Buffer]]:
    """Yield (file name, section, joined text) for each group of consecutive rows with the same file and section."""
    names, sections, texts = batch.columns
    is_boundary = pc.or_(
        pc.not_equal(names[1:], names[:-1]), pc.not_equal(sections[1:], sections[:-1])
    )
    offsets = [
        0,
        *(np.flatnonzero(is_boundary.to_numpy(zero_copy_only=False)) + 1).tolist(),
        len(batch),
    ]
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, texts.cast(pa.string())), separator
    )
    for start, text in zip(offsets, joined):
        yield names[start].as_py(), sections[start].as_py(), text.as_buffer()


def _is_portable_filename(name: str) -> bool:
    return "\0" not in name and len(name.encode()) <= _MAX_FILENAME_BYTES


def _write_with_fallback_name(folder: Folder, name: str, content: bytes) -> str | None:
    try:
        folder.write(name, content)
        return None
    except (OSError, pa.ArrowInvalid):
        if _is_portable_filename(name):
            raise
    fallback_name = f"renamed/{hashlib.sha256(name.encode()).hexdigest()}"
    folder.write(fallback_name, content)
    return fallback_name


def _read_if_present(folder: Folder, name: str | None) -> bytes | None:
    try:
        return None if name is None else folder.read(name)
    except FileNotFoundError:
        return None
