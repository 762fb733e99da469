"""Named queries over the triage requests in a table folder."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans.triage import assessment, intake
from wardflow.sources.tables import read_table, scratch_warehouse


def validate_triage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's validation result, listing any missing or implausible fields."""
    return _read_assessed_requests(spark, sf_dir).select(
        "request_id", "is_valid", "failed_fields"
    )


def triage_evaluate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the triage level, score and matched rules for each valid request."""
    return (
        _read_assessed_requests(spark, sf_dir)
        .filter("is_valid")
        .select("request_id", *assessment.TRIAGE_RESULT_COLUMNS)
    )


def triage_rule_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rule catalogue with how often each rule determines a triage level."""
    return assessment.count_rule_hits(_read_assessed_requests(spark, sf_dir)).drop(
        "description"
    )


def triage_by_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count triaged walk-ins by day, shift and level for staff planning."""
    return assessment.shift_counts(_read_assessed_requests(spark, sf_dir))


def triage_intake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register walk-ins in the patient store and return each request's outcome."""
    warehouse = scratch_warehouse(spark, patients_from=sf_dir)
    return intake.register_walk_ins(
        warehouse, read_table(spark, sf_dir, "triage_requests")
    )


def _read_assessed_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return assessment.assess_requests(read_table(spark, sf_dir, "triage_requests"))
