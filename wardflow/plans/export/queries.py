"""Named queries over the export and inbox tables in a data directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, lit

from wardflow.functions.basics import array_size_or_zero
from wardflow.plans.export import deliveries, profile, sketches
from wardflow.plans.export.load import read_export_tables
from wardflow.plans.export.screening import REASON_COLUMN, with_age, with_category
from wardflow.schemas import (
    ADMISSIONS_FILE,
    PATIENT_COLUMNS,
    PATIENTS_FILE,
    REQUIRED_COLUMNS,
)
from wardflow.sources import inbox
from wardflow.sources.tables import REPORTING_DAY, read_table, scratch_warehouse


def validate_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every raw patient row with the first validation rule it fails, or null if it is valid."""
    return read_export_tables(spark, sf_dir).patients.tagged


def validate_admissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every raw admission row with the first validation rule it fails, or null if it is valid."""
    return read_export_tables(spark, sf_dir).admissions.tagged


def clean_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per valid patient, with the name trimmed."""
    return read_export_tables(spark, sf_dir).clean_patients()


def clean_admissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate valid admissions by patient, date and trimmed department."""
    return read_export_tables(spark, sf_dir).clean_admissions()


def enrich_patient_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the age as of the reporting day for each distinct id and birth date among valid patient rows."""
    birth_dates = (
        read_export_tables(spark, sf_dir)
        .patients.passing.select("external_id", "birth_date")
        .distinct()
    )
    return with_age(birth_dates, REPORTING_DAY)


def enrich_diagnosis_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the diagnosis category of each valid admission row."""
    admissions = read_export_tables(spark, sf_dir).admissions.passing
    return with_category(
        admissions.select("patient_external_id", "admission_date", "diagnosis_code")
    )


def orphan_admissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return well-formed admissions that have no valid patient in the same export."""
    return profile.explain_orphans(read_export_tables(spark, sf_dir))


def build_patient_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one nested document per valid patient, with the age and all accepted admissions."""
    return with_age(
        read_export_tables(spark, sf_dir).documents(), REPORTING_DAY
    ).select(
        *PATIENT_COLUMNS,
        "age",
        "admissions",
        array_size_or_zero("admissions").alias("n_admissions"),
        array_min("admissions.admission_date").alias("first_admission"),
        array_max("admissions.admission_date").alias("last_admission"),
    )


def reject_reason_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rejects by source file and reason, to help prioritise upstream fixes."""
    return profile.reason_counts(read_export_tables(spark, sf_dir))


def export_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the export's quality summary without loading it."""
    return profile.preview_quality(read_export_tables(spark, sf_dir))


def merge_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the documents a load would insert, update or leave unchanged, and their admissions before and after."""
    return profile.preview_merge(
        read_export_tables(spark, sf_dir), read_table(spark, sf_dir, "patient_docs")
    )


def duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find business keys that occur more than once, as exact duplicates or as conflicting rows."""
    return profile.repeated_keys(read_export_tables(spark, sf_dir))


def admissions_by_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count accepted admissions per department, ranked by descending count."""
    return profile.department_counts(read_export_tables(spark, sf_dir))


def admissions_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count accepted admissions per calendar month."""
    return profile.month_counts(read_export_tables(spark, sf_dir))


def approx_distinct_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct patients per department, by month and overall."""
    return sketches.estimate_distinct_patients(
        read_export_tables(spark, sf_dir).trimmed_admissions()
    )


def approx_stay_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 length of stay per department."""
    return sketches.estimate_stay_percentiles(
        read_export_tables(spark, sf_dir).trimmed_admissions()
    )


def approx_frequent_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy-hitter patient ids in the export before their documents grow too large."""
    return sketches.find_frequent_patients(read_table(spark, sf_dir, "admission_rows"))


def check_file_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the header validation result and row count of every delivered file, without loading it."""
    inspected = inbox.inspect_headers(read_table(spark, sf_dir, "inbox_files"))
    return inspected.select(
        "drop_id",
        "file_name",
        "status",
        "missing_columns",
        "extra_columns",
        "data_rows",
    )


def read_patient_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the rows of all delivered patient files with their `drop_id`, matching columns by header name."""
    return _read_delivered_rows(spark, sf_dir, PATIENTS_FILE)


def read_admission_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the rows of all delivered admission files with their `drop_id`, matching columns by header name."""
    return _read_delivered_rows(spark, sf_dir, ADMISSIONS_FILE)


def inbox_quality_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the quality summary of every complete drop in the inbox history."""
    return deliveries.backfill_quality(read_table(spark, sf_dir, "inbox_files"))


def _read_delivered_rows(spark: SparkSession, sf_dir: str, file_name: str) -> DataFrame:
    rows = deliveries.read_delivered_rows(
        scratch_warehouse(spark), read_table(spark, sf_dir, "inbox_files"), file_name
    )
    return rows.select(
        "drop_id", lit(file_name).alias("source_file"), *REQUIRED_COLUMNS[file_name]
    )
