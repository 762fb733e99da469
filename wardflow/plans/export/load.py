"""Load an export into the patient store, quarantine its rejects, and write the quality summary and audit record."""

import logging
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from wardflow import schemas
from wardflow.operators.documents import totals_from_lengths, list_lengths
from wardflow.operators.paging import row_count
from wardflow.plans.audit.quality import COUNTS_SCHEMA, METRIC_COLUMNS, record_quality
from wardflow.plans.audit.quarantine import quarantine
from wardflow.plans.audit.runs import Run, audited_run
from wardflow.plans.export.screening import Export, with_age
from wardflow.plans.patients.writes import kept_fields, merge_documents
from wardflow.sources.csv_files import read_csv
from wardflow.sources.tables import read_table
from wardflow.storage.tables import create_literal_df
from wardflow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def read_export(
    spark: SparkSession, patients_csv: str, admissions_csv: str, multiline: bool = False
) -> Export:
    """Read an export's two CSV files and record their names. Raises if a file or a required column is missing."""
    return Export(
        read_csv(spark, patients_csv, schemas.PATIENT_COLUMNS, multiline),
        read_csv(spark, admissions_csv, schemas.ADMISSION_COLUMNS, multiline),
        patients_name=PurePosixPath(patients_csv).name,
        admissions_name=PurePosixPath(admissions_csv).name,
    )


def read_export_tables(spark: SparkSession, sf_dir: str) -> Export:
    """Read an export from the `patient_rows` and `admission_rows` tables in `sf_dir`."""
    return Export(
        read_table(spark, sf_dir, "patient_rows"),
        read_table(spark, sf_dir, "admission_rows"),
    )


def load_export(
    warehouse: Warehouse,
    patients_csv: str,
    admissions_csv: str,
    trigger: str = "manual",
    run_id: str | None = None,
    *,
    age_day: date | None = None,
    multiline: bool = False,
) -> Run:
    """Load an export and return its audit record. Ages are computed as of `age_day`, which defaults to the run date.

    On error, the run is marked as failed and the exception is re-raised. Retries are idempotent: documents are
    upserted by key, and the rejects and quality summary are appended only once per run id.
    Each file is parsed once, and all counts are collected during the writes.
    """
    with audited_run(
        warehouse, trigger, run_id
    ) as run, warehouse.scratch_tables() as persist:
        export = read_export(
            warehouse.spark, patients_csv, admissions_csv, multiline
        ).parsed_once(persist)
        preserved_fields, version = kept_fields(warehouse)
        documents, rejects = export.documents_and_rejects(preserved_fields, persist)
        merge_counts = merge_documents(
            warehouse, with_age(documents, age_day or run.started_at.date()), version
        ).counts
        tag = f"load-{run.run_id}"
        reject_counts = (
            warehouse.rejects.counts_of(tag)
            or quarantine(warehouse, rejects, lit(run.run_id), tag).counts
        )

        counts = [
            {
                "dimension": "patients",
                "valid": merge_counts["rows"],
                "rejected": reject_counts["patients"],
            },
            {
                "dimension": "admissions",
                "valid": merge_counts["admissions"],
                "rejected": reject_counts["admissions"],
            },
        ]
        record_quality(
            warehouse,
            create_literal_df(warehouse.spark, counts, COUNTS_SCHEMA),
            lit(run.run_id),
            tag,
        )
        run.records_processed = merge_counts["rows"] + merge_counts["admissions"]
        run.records_rejected = reject_counts["rows"]
    log.info(
        "run %s processed %d records and rejected %d",
        run.run_id,
        run.records_processed,
        run.records_rejected,
    )
    return run


def get_load_summary(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return a load's stored quality metrics per dimension, joined with the status and counts of its audit record."""
    run_filter = col("run_id") == run_id
    summary = (
        warehouse.quality.read()
        .filter(run_filter)
        .join(warehouse.runs.read().filter(run_filter), "run_id")
    )
    return summary.select(
        "dimension", *METRIC_COLUMNS, "status", "records_processed", "records_rejected"
    )


def get_load_status(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return one row with a run's status and the current warehouse record counts. Check this before a restart."""
    run = warehouse.runs.read().filter(col("run_id") == run_id)
    return run.withColumn(
        "store", totals_from_lengths(warehouse.patients.select(*list_lengths()))
    ).select(
        "status",
        isnotnull("error_message").alias("has_error"),
        "records_processed",
        "records_rejected",
        col("store.patients_total").alias("patients_stored"),
        col("store.admissions_total").alias("admissions_stored"),
        row_count(warehouse.rejects.read()).alias("rejects_stored"),
        row_count(warehouse.quality.read()).alias("summaries_stored"),
    )
