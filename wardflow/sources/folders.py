"""Read a folder of files as rows of `path` (relative to the folder), `modified_at` and `content`.

Spark's built-in file sources silently skip empty and hidden files, so tasks list and read the files directly.
Listing and opening many small files is slow, so a folder can also be packed: stored as the same rows at a location
ending in `.parquet`. Packed folders are only read through Spark, so they can be on any file system it supports.
"""

import math
from collections.abc import Iterator
from datetime import UTC
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from wardflow.schemas import IMAGE_FILE, LONG, TEXT, TIME, build_struct
from wardflow.session import checkpointed
from wardflow.storage.files import get_files
from wardflow.storage.folder import Folder, resolve_executor_folder
from wardflow.storage.tables import create_literal_df

PACKED_SUFFIX = ".parquet"

# During listing, subfolders are represented as rows with a null size.
FILE_METADATA = build_struct(path=TEXT, modified_at=TIME, size=LONG)

_BYTES_PER_TASK = 64 * 1024**2
_FILE_OPEN_COST_BYTES = 256 * 1024
_LISTING_BATCH_SIZE = 10_000


def require_folder(spark: SparkSession, location: str) -> Folder:
    """Return the folder or file at `location`; raise FileNotFoundError if it does not exist."""
    folder = resolve_executor_folder(spark, location)
    if not folder.exists():
        raise FileNotFoundError(f"no file or folder at {location}")
    return folder


def is_packed(location: str) -> bool:
    """Return whether `location` refers to a folder packed as Parquet."""
    return location.rstrip("/").endswith(PACKED_SUFFIX)


def read_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read a folder (recursively), a packed folder or a single file; raise FileNotFoundError if it is missing."""
    if is_packed(location):
        return _read_packed(spark, location)
    folder = require_folder(spark, location)
    if not folder.is_file():
        return with_contents(checkpointed(list_files(spark, folder)), folder)
    parent, _, name = folder.uri.rpartition("/")
    return with_contents(
        create_literal_df(
            spark, [_to_file_metadata(name, folder.describe(""))], FILE_METADATA
        ),
        Folder(parent),
    )


def read_paths(spark: SparkSession, location: str) -> DataFrame:
    """Return the `path` of each file in a regular or packed folder without reading its content."""
    if is_packed(location):
        return _read_packed(spark, location).select("path")
    return list_files(spark, require_folder(spark, location)).select("path")


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return `path`, `modified_at` and `size` for all files under a regular folder, listing subfolders in parallel."""
    schema = to_arrow_schema(FILE_METADATA)

    def expand_subfolders(entries: DataFrame, recursive: bool) -> DataFrame:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(batch["size"].is_valid())
                for subfolder in (
                    batch["path"].filter(batch["size"].is_null()).to_pylist()
                ):
                    rows = (
                        _to_file_metadata(*entry)
                        for entry in folder.entries(subfolder, recursive)
                    )
                    while chunk := list(islice(rows, _LISTING_BATCH_SIZE)):
                        yield pa.RecordBatch.from_pylist(chunk, schema)

        return entries.mapInArrow(list_partition, FILE_METADATA)

    root_entries = expand_subfolders(
        create_literal_df(spark, [{"path": ""}], FILE_METADATA), recursive=False
    )
    all_entries = expand_subfolders(
        root_entries.repartition(spark.sparkContext.defaultParallelism, "path"),
        recursive=True,
    )
    return all_entries.where(col("size").isNotNull())


def with_contents(listed: DataFrame, folder: Folder) -> DataFrame:
    """Read the files in a checkpointed listing, repartitioning to balance the bytes read per task."""
    cost_bytes = (
        listed.select(F.sum(col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 1
    )
    repartitioned = listed.select("path", "modified_at").repartition(
        math.ceil(cost_bytes / _BYTES_PER_TASK), "path"
    )
    return get_files(repartitioned, folder.uri, "path")


def ensure_min_partitions(files: DataFrame) -> DataFrame:
    """Ensure a scan has at least one partition per core before expensive per-file processing."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(parallelism, "path")
        if files.rdd.getNumPartitions() < parallelism
        else files
    )


def _read_packed(spark: SparkSession, location: str) -> DataFrame:
    try:
        return spark.read.schema(IMAGE_FILE).parquet(location)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no file or folder at {location}") from error


def _to_file_metadata(path: str, entry: fs.FileInfo) -> dict:
    if not entry.is_file:
        return {"path": path}
    return {
        "path": path,
        "modified_at": entry.mtime.astimezone(UTC).replace(tzinfo=None),
        "size": entry.size,
    }
