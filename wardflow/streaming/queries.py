"""Named queries that stream all available data from the tables in `sf_dir` and return the written results."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.documents import admission_count
from wardflow.plans.export.screening import Export
from wardflow.plans.operations.activity import Activity
from wardflow.plans.operations.queries import ACTIVITY_TABLES
from wardflow.sources.tables import read_table, scratch_warehouse, stream_table
from wardflow.streaming import counts, file_pairs, flat_inbox, images, inbox


def stream_inbox_etl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all complete inbox drops into an empty warehouse and return each patient document's load lineage."""
    warehouse = scratch_warehouse(spark)
    inbox.watch_inbox(
        warehouse, stream_table(spark, sf_dir, "inbox_files")
    ).awaitTermination()
    return warehouse.patients.read().select(
        "external_id",
        "deliveries.n_loads",
        "created_at",
        "updated_at",
        "deliveries.last_drop_id",
        admission_count().alias("n_admissions"),
    )


def stream_flat_inbox(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Treat the inbox as a single flat folder, load each pair in arrival order, and return each file's outcome."""
    warehouse = scratch_warehouse(spark)
    # The source rows are unordered, so they must all be in one batch to be processed in arrival order.
    files_df = stream_table(spark, sf_dir, "inbox_files", batch_bytes=None)
    flat_inbox.watch_flat_inbox(warehouse, files_df).awaitTermination()
    return flat_inbox.read_file_outcomes(warehouse)


def stream_file_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the state of each drop: complete, or still waiting for a file."""
    warehouse = scratch_warehouse(spark)
    file_pairs.track_pairs(
        warehouse, stream_table(spark, sf_dir, "inbox_files")
    ).awaitTermination()
    return file_pairs.drop_states(warehouse).read()


def stream_daily_admissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily counts of accepted admissions per department."""
    warehouse = scratch_warehouse(spark)
    export = Export(
        read_table(spark, sf_dir, "patient_rows"),
        stream_table(spark, sf_dir, "admission_rows"),
    )
    counts.count_admissions(warehouse, export).awaitTermination()
    return counts.daily_admissions(warehouse).read()


def stream_triage_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly counts of walk-in forms by triage level."""
    warehouse = scratch_warehouse(spark)
    counts.count_triage_levels(
        warehouse, stream_table(spark, sf_dir, "triage_requests")
    ).awaitTermination()
    return counts.hourly_triage(warehouse).read()


def stream_alerts_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly counts of alerts by severity."""
    warehouse = scratch_warehouse(spark)
    activity = Activity.of(
        *[stream_table(spark, sf_dir, name) for name in ACTIVITY_TABLES]
    )
    counts.count_alerts(warehouse, activity).awaitTermination()
    return counts.hourly_alerts(warehouse).read()


def stream_image_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the radiographs into the warehouse and return a per-patient summary of arrivals."""
    warehouse = scratch_warehouse(spark, patients_from=sf_dir)
    images.ingest_images(
        warehouse, stream_table(spark, sf_dir, "image_files")
    ).awaitTermination()
    return images.count_arrivals_by_patient(warehouse)
