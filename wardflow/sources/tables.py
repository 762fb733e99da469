"""Read a table folder: a snapshot of the hospital's inputs and history, with one `<name>.parquet` per table.

This library's named queries take a table folder as `sf_dir`.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow import schemas
from wardflow.session import new_scratch_path
from wardflow.storage.warehouse import Warehouse

# Named queries use fixed times instead of the wall clock so their results are reproducible. They report as of
# the last day covered by the tables and timestamp their writes with the following midnight.
REPORTING_DAY = date(2026, 2, 28)
WRITE_TIME = datetime(2026, 3, 1)

# Limits the data processed per micro-batch and replayed after a failure. Remaining data goes to later batches.
BATCH_BYTES = 64 * 1024**3

TABLE_SCHEMAS = {
    "patient_rows": schemas.PATIENT_ROW,
    "admission_rows": schemas.ADMISSION_ROW,
    "inbox_files": schemas.INBOX_FILE,
    "patient_docs": schemas.PATIENT_DOCUMENT,
    "image_files": schemas.IMAGE_FILE,
    "dataset_files": schemas.DATASET_FILE,
    "triage_requests": schemas.TRIAGE_REQUEST,
    "etl_runs": schemas.RUN,
    "run_finishes": schemas.RUN_FINISH,
    "quality_snapshots": schemas.QUALITY_SNAPSHOT,
    "rejected_records": schemas.REJECT,
    "xray_scores": schemas.SCORE,
}


def table_path(sf_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or folder."""
    return f"{sf_dir}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(sf_dir, name))


def stream_table(
    spark: SparkSession, sf_dir: str, name: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Read a table as a stream, processing existing files first and then new files as they arrive."""
    # The file stream source only accepts a single file if its path is a glob pattern.
    return stream_parquet(
        spark, f"{sf_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name], batch_bytes
    )


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read Parquet files as a stream. If `batch_bytes` is None, each micro-batch reads all available files."""
    # By default, file streams skip files more than a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(location)


def scratch_warehouse(
    spark: SparkSession, patients_from: str | None = None
) -> Warehouse:
    """Create a scratch warehouse so a named query can write without modifying the table folder.

    If `patients_from` is given, the patient store is seeded with that table folder's `patient_docs`.
    """
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), clock=lambda: WRITE_TIME
    )
    if patients_from is not None:
        warehouse.patients.adopt(table_path(patients_from, "patient_docs"))
    return warehouse
