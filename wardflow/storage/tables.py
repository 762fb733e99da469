"""Parquet tables with atomic commits and idempotent tagged writes.

Each write goes to a new folder and becomes visible only once a commit marker references it. Data files are immutable,
so a job can read the table it is writing to, and a DataFrame remains a snapshot of the table at read time.
Jobs that update the same table should run serially: a conflicting write fails rather than cause a lost update.

Small commits are compacted periodically. Each compaction starts a new commit log folder, so the number of
data files to read and markers to list does not grow with the table's history.
"""

import hashlib
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, substring_index
from pyspark.sql.types import StructType

from wardflow.storage.folder import StagingFolder, Folder

log = logging.getLogger(__name__)

MAX_CHANGES = 64

_CURRENT_LOG = "current"
_NO_TAG = "-"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits to a keyed table between this job's read and write."""


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small, single-partition DataFrame that needs no Python worker."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    columns = {name: [row.get(name) for row in rows] for name in schema.names}
    return spark.createDataFrame(pa.table(columns), schema).coalesce(1)


@dataclass
class Commit:
    """The result of a write. `counts` holds the row count under `rows`, plus any metrics the caller requested."""

    spark: SparkSession
    location: str | None
    schema: StructType
    counts: dict[str, int]

    @cached_property
    def rows(self) -> DataFrame:
        """The committed rows, read back from storage, including any extra columns outside the table schema."""
        if self.location is None:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.location)


class _CommitMarker(NamedTuple):
    """The dot-separated parts of a commit marker's file name. Folder names start with the commit number.

    The file contains the commit's metrics or, if `n_rows` is empty, the location of external data.
    """

    folder: str
    n_rows: str
    tag: str

    @property
    def number(self) -> str:
        return self.folder.partition("-")[0]


Version = list[_CommitMarker]


class _Table:
    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: StructType,
        max_changes: int = MAX_CHANGES,
    ):
        self.spark = spark
        self.uri = uri
        self.schema = schema
        self.max_changes = max_changes
        self._logs = Folder(f"{uri}/_commits")

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._logs.create()

    def adopt(self, location: str) -> None:
        """Initialize a new table from external Parquet data, which is never copied or modified."""
        if self._markers():
            raise ValueError(f"{self.uri} already holds data")
        self._log().write(
            ".".join(_CommitMarker(self._next_number(), "", _NO_TAG)), location
        )

    def has_commit(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return self.counts_of(tag) is not None

    def counts_of(self, tag: str) -> dict[str, int] | None:
        """Return the metrics of the commit with this tag, or None if there is no such commit."""
        for marker in self._markers():
            if marker.tag == _hash_tag(tag):
                return json.loads(self._log().read(".".join(marker)))
        archive_path = f"tags/{_hash_tag(tag)}"
        return (
            json.loads(self._logs.read(archive_path))
            if self._logs.exists(archive_path)
            else None
        )

    def compact(self) -> None:
        """Compact all commits into one, so that a read is a plain scan of a few files."""
        if len(markers := self._markers()) > 1:
            self._merge(markers, 0)

    def _log(self) -> Folder:
        name = (
            self._logs.read(_CURRENT_LOG).decode()
            if self._logs.exists(_CURRENT_LOG)
            else "first"
        )
        return Folder(f"{self._logs.uri}/{name}")

    def _markers(self) -> list[_CommitMarker]:
        return [
            _CommitMarker(*name.split("."))
            for name in self._log().names()
            if not name.startswith(".")
        ]

    def _next_number(self) -> str:
        return f"{max((int(marker.number) + 1 for marker in self._markers()), default=0):010d}"

    def _scan(self, markers: Sequence[_CommitMarker]) -> DataFrame:
        if not markers:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._location, markers)
        )

    def _merged_rows(self, markers: Sequence[_CommitMarker]) -> DataFrame:
        return self._scan(markers)

    def _location(self, marker: _CommitMarker) -> str:
        return (
            f"{self.uri}/{marker.folder}"
            if marker.n_rows
            else self._log().read(".".join(marker)).decode()
        )

    def _commit(
        self,
        df: DataFrame,
        tag: str | None,
        metrics: Mapping[str, Column] | None,
        based_on: Version | None = None,
    ) -> Commit:
        df = self._conformed(df)
        empty_commit = Commit(
            self.spark, None, df.schema, dict.fromkeys(["rows", *(metrics or {})], 0)
        )
        if tag and self.has_commit(tag):
            return empty_commit
        staging, counts = self._write(df, self._next_number(), metrics or {}, based_on)
        if not counts["rows"]:
            staging.discard()
            return empty_commit
        marker_name = ".".join(
            _CommitMarker(staging.name, str(counts["rows"]), _hash_tag(tag))
        )
        last_log_uri = None
        # A concurrent compaction may switch to a new commit log at any time.
        while last_log_uri != (current_log := self._log()).uri:
            current_log.write(marker_name, json.dumps(counts))
            last_log_uri = current_log.uri
        if len(markers := self._markers()) > self.max_changes:
            self._merge(markers, _find_compaction_start(markers))
        return Commit(self.spark, staging.uri, df.schema, counts)

    def _write(
        self,
        df: DataFrame,
        commit_number: str,
        metrics: Mapping[str, Column],
        based_on: Version | None,
    ) -> tuple[StagingFolder, dict[str, int]]:
        # Observe metrics in the write stage, where Spark counts each partition once regardless of task retries.
        observation = Observation()
        staging = StagingFolder(self.uri, commit_number)
        metric_exprs = [
            expr.alias(name) for name, expr in {"rows": count("*"), **metrics}.items()
        ]
        df.observe(observation, *metric_exprs).write.parquet(
            staging.uri, compression="zstd"
        )
        if observation.get["rows"] and based_on not in (None, self._markers()):
            staging.discard()
            raise ConcurrentWriteError(
                f"{self.uri} was changed by another job; run this one again"
            )
        return staging, observation.get

    def _merge(self, markers: list[_CommitMarker], start: int) -> None:
        """Compact the commits from index `start` onward into one. Takes effect when the new log becomes current."""
        try:
            staging, counts = self._write(
                self._merged_rows(markers[start:]), markers[-1].number, {}, markers
            )
        except ConcurrentWriteError:
            log.info(
                "%s is being written to; its merge is left to a later write", self.uri
            )
            return
        old_log = self._log()
        new_log = Folder(f"{self._logs.uri}/{staging.name}")
        for index, marker in enumerate(markers):
            name = ".".join(marker)
            if index < start:
                new_log.write(name, old_log.read(name))
            elif marker.tag != _NO_TAG:
                self._logs.write(f"tags/{marker.tag}", old_log.read(name))
        new_log.write(
            ".".join(_CommitMarker(staging.name, str(counts["rows"]), _NO_TAG)),
            json.dumps(counts),
        )
        self._logs.write(_CURRENT_LOG, staging.name)
        # Copy any markers that another job committed while the new log was being built.
        for name in set(old_log.names()) - set(map(".".join, markers)):
            if not name.startswith("."):
                new_log.write(name, old_log.read(name))

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Cast columns to the table schema, adding any that are missing from `df` as nulls."""
        input_types = dict(df.dtypes)
        return df.withColumns(
            {
                field.name: (
                    col(field.name) if field.name in input_types else lit(None)
                ).cast(field.dataType)
                for field in self.schema
                if input_types.get(field.name) != field.dataType.simpleString()
            }
        )


class AppendTable(_Table):
    """An append-only table."""

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._scan(self._markers())

    def append(
        self,
        df: DataFrame,
        tag: str | None = None,
        metrics: Mapping[str, Column] | None = None,
    ) -> Commit:
        """Append rows. This is a no-op if `df` is empty or `tag` has already been committed."""
        return self._commit(df, tag, metrics)


class KeyedTable(_Table):
    """A merge-on-read table with one row per key. Write cost scales with the changed rows, not the table size."""

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: StructType,
        key: Sequence[str],
        max_changes: int = MAX_CHANGES,
    ):
        super().__init__(spark, uri, schema, max_changes)
        self.key = list(key)
        self._version_read: Version | None = None

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.read_with_version()[0]

    def select(self, *columns: Column) -> DataFrame:
        """Return the key and `columns` of the latest rows, projected at scan time to reduce shuffle size."""
        return self._overlaid(self._markers(), [*self.key, *columns])

    def read_with_version(self) -> tuple[DataFrame, Version]:
        """Return the current snapshot and its version, to pass as `based_on` when upserting rows derived from it."""
        self._version_read = version = self._markers()
        return self._overlaid(version), version

    def upsert(
        self,
        df: DataFrame,
        tag: str | None = None,
        metrics: Mapping[str, Column] | None = None,
        based_on: Version | None = None,
    ) -> Commit:
        """Insert or replace whole rows. Keys must be unique and non-null.

        This is a no-op if `df` is empty or `tag` has already been committed. The write fails if the table has
        changed since version `based_on`, which defaults to the version last read through this instance.
        """
        last_read_version, self._version_read = self._version_read, None
        return self._commit(
            df, tag, metrics, last_read_version if based_on is None else based_on
        )

    def _overlaid(
        self, markers: Sequence[_CommitMarker], columns: Sequence[Column | str] = ("*",)
    ) -> DataFrame:
        base_df = self._scan(markers[:1]).select(*columns)
        delta_markers = markers[1:]
        if not delta_markers:
            return base_df
        delta_df = self._scan(delta_markers)
        unchanged_df = base_df.join(delta_df.select(*self.key), self.key, "left_anti")
        changed_df = (
            self._last_written(delta_df, columns)
            if len(delta_markers) > 1
            else delta_df.select(*columns)
        )
        return changed_df.unionByName(unchanged_df)

    def _last_written(
        self, delta_df: DataFrame, columns: Sequence[Column | str]
    ) -> DataFrame:
        """Deduplicate by key, keeping the row from the latest commit.

        A key has at most one row per commit, so a window is safe. It shuffles only the columns used downstream.
        """
        commit_number = substring_index(
            substring_index("_metadata.file_path", "/", -2), "-", 1
        ).cast("long")
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_write"))
        )
        ranked_df = delta_df.select(*columns, commit_number.alias("_write")).withColumn(
            "_place", row_number
        )
        return ranked_df.filter(col("_place") == 1).drop("_write", "_place")

    def _merged_rows(self, markers: Sequence[_CommitMarker]) -> DataFrame:
        """Return the merged rows sorted by key, so that lookups can skip files."""
        return self._overlaid(markers).orderBy(*self.key)


def _hash_tag(tag: str | None) -> str:
    return hashlib.sha256(tag.encode()).hexdigest()[:32] if tag else _NO_TAG


def _find_compaction_start(markers: Sequence[_CommitMarker]) -> int:
    """Return the index to compact from, extending back only over commits no larger than all later ones combined."""
    start = len(markers) - 1
    n_later_rows = int(markers[-1].n_rows)
    while start and markers[start - 1].n_rows:
        if start < len(markers) - 1 and int(markers[start - 1].n_rows) > n_later_rows:
            break
        start, n_later_rows = start - 1, n_later_rows + int(markers[start - 1].n_rows)
    return start
