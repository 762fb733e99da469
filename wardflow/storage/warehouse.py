"""The hospital data warehouse, stored under a single root folder."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wardflow import schemas
from wardflow.functions.dates import timestamp_literal, utc_now
from wardflow.storage.folder import StagingFolder, resolve_executor_folder
from wardflow.storage.tables import AppendTable, Commit, KeyedTable

log = logging.getLogger(__name__)

# Spark sizes scan tasks by bytes and file count, so highly compressible data needs small files to limit task size.
_SCRATCH_ROWS_PER_FILE = 100_000


class Warehouse:
    """The tables and object store that jobs read and write.

    patients  one nested document per patient
    runs      the audit record of each load
    quality   the data quality summary of each successful load
    rejects   quarantined rows with their raw data
    catalog   one entry per stored radiograph
    notices   files, calls and keys that a job skipped, with the reason
    objects   radiograph binaries, one file per object key
    """

    def __init__(
        self, spark: SparkSession, root: str, clock: Callable[[], datetime] = utc_now
    ):
        self.root = resolve_executor_folder(spark, root).uri
        self.spark = spark
        self.clock = clock
        self.patients = self.keyed_table(
            "patients", schemas.PATIENT_DOCUMENT, ["external_id"]
        )
        self.runs = self.keyed_table("runs", schemas.RUN, ["run_id"])
        self.quality = self.append_table("quality", schemas.QUALITY_SNAPSHOT)
        self.rejects = self.append_table("rejects", schemas.REJECT)
        self.catalog = self.keyed_table(
            "catalog", schemas.CATALOG_ENTRY, ["object_key"]
        )
        self.notices = self.append_table("notices", schemas.NOTICE)
        self.objects = f"{self.root}/objects"

    def keyed_table(
        self, name: str, schema: StructType, key: Sequence[str]
    ) -> KeyedTable:
        """Return the keyed table with the given name."""
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, key)

    def append_table(self, name: str, schema: StructType) -> AppendTable:
        """Return the append-only table with the given name."""
        return AppendTable(self.spark, f"{self.root}/{name}", schema)

    @property
    def tables(self) -> tuple[KeyedTable | AppendTable, ...]:
        """The core warehouse tables."""
        return (
            self.patients,
            self.runs,
            self.quality,
            self.rejects,
            self.catalog,
            self.notices,
        )

    def create_tables(self) -> None:
        """Create any core tables that do not exist."""
        for table in self.tables:
            table.create()

    @contextmanager
    def scratch_tables(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that materializes a DataFrame as temporary Parquet files.

        The files are much smaller than `checkpointed` output and are deleted when the context exits.
        """
        scratch_folder = StagingFolder(self.root, "scratch")

        def materialize(df: DataFrame) -> DataFrame:
            location = StagingFolder(scratch_folder.uri, "table").uri
            df.write.option("maxRecordsPerFile", _SCRATCH_ROWS_PER_FILE).parquet(
                location, compression="zstd"
            )
            return self.spark.read.schema(df.schema).parquet(location)

        scratch_folder.create()
        try:
            yield materialize
        finally:
            scratch_folder.discard()

    def now(self) -> Column:
        """Return the clock's current time as a literal that is stable across task retries."""
        return timestamp_literal(self.clock())

    def note(
        self,
        job_name: str,
        df: DataFrame,
        item: Column,
        reason: Column | str,
        tag: str | None = None,
    ) -> Commit:
        """Record a notice that the job skipped each row of `df`, identified by `item`.

        Reruns do not create duplicate notices. A stream's `tag` guarantees this without reading the existing ones.
        """
        notices_df = df.select(
            lit(job_name).alias("job"),
            item.alias("item"),
            lit(reason).alias("reason"),
            self.now().alias("noted_at"),
        )
        if tag is None:
            notices_df = notices_df.join(
                self.notices.read().filter(col("job") == job_name),
                ["item", "reason"],
                "left_anti",
            )
        commit = self.notices.append(notices_df, tag and f"{job_name}-{tag}")
        if commit.counts["rows"]:
            log.info(
                "%s passed over %d items; see %s",
                job_name,
                commit.counts["rows"],
                self.notices.uri,
            )
        return commit
