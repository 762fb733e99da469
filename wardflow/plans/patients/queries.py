"""Named queries over the patient store in a table directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.documents import admission_count, radiograph_count
from wardflow.plans.export.load import read_export_tables
from wardflow.plans.export.screening import with_age
from wardflow.plans.patients import browse, case_mix
from wardflow.schemas import PERSONAL_COLUMNS
from wardflow.sources.tables import REPORTING_DAY, read_table, scratch_warehouse
from wardflow.storage.tables import Commit

UNIDENTIFIED_PATIENT = "HOSP-000000"


def patient_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the placeholder document for unidentified patients into patient, admission and radiograph rows."""
    return browse.flatten_patient(
        read_table(spark, sf_dir, "patient_docs"), UNIDENTIFIED_PATIENT
    )


def page_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the third page of patients sorted by ID, at 50 per page."""
    return browse.patients_page(
        read_table(spark, sf_dir, "patient_docs"), limit=50, offset=100
    )


def page_admissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all admissions with row and page numbers, for a full export."""
    return browse.paginate_admissions(read_table(spark, sf_dir, "patient_docs"))


def admissions_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of stored admissions by diagnosis category."""
    return case_mix.category_mix(read_table(spark, sf_dir, "patient_docs"))


def admissions_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count admissions and distinct patients by department and category, with subtotals and a grand total."""
    return case_mix.department_rollup(read_table(spark, sf_dir, "patient_docs"))


def case_mix_by_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of admission diagnosis categories by patient age band and gender."""
    return case_mix.mix_by_age(read_table(spark, sf_dir, "patient_docs"), REPORTING_DAY)


def radiograph_vs_diagnosis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare stored predictions with the diagnosis of the patient's latest admission as of the prediction date."""
    return case_mix.predictions_by_diagnosis(read_table(spark, sf_dir, "patient_docs"))
