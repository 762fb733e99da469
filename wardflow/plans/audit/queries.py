"""Named queries over the audit tables in a table folder."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans.audit import quality, runs
from wardflow.schemas import RUN_METRIC_FIELDS
from wardflow.sources.tables import read_table, scratch_warehouse, table_path


def finish_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the finish calls to the audit table and return the updated table with each run's call count."""
    warehouse = scratch_warehouse(spark)
    warehouse.runs.adopt(table_path(sf_dir, "etl_runs"))
    closed_runs = runs.close_runs(
        warehouse, read_table(spark, sf_dir, "run_finishes")
    ).rows
    return (
        warehouse.runs.read()
        .join(closed_runs.select("run_id", "n_calls"), "run_id", "left")
        .fillna(0, ["n_calls"])
    )


def latest_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most recently started run."""
    latest = runs.get_latest_run(read_table(spark, sf_dir, "etl_runs"))
    return latest.select(
        "run_id",
        "trigger_type",
        "status",
        "started_at",
        "finished_at",
        *RUN_METRIC_FIELDS
    )


def page_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first page of non-test runs, newest first, with error messages for failed runs."""
    return runs.get_runs_page(read_table(spark, sf_dir, "etl_runs"))


def latest_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most recently recorded quality summary, with all its dimensions."""
    return quality.get_latest_run_snapshots(
        read_table(spark, sf_dir, "quality_snapshots")
    )


def relevant_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest snapshot per dimension, excluding small test loads."""
    return quality.get_latest_non_test_snapshots(
        read_table(spark, sf_dir, "quality_snapshots")
    )


def daily_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last quality snapshot of each day per dimension."""
    return quality.get_end_of_day_snapshots(
        read_table(spark, sf_dir, "quality_snapshots")
    )


def quality_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full rejection rate history per dimension, with row and page numbers assigned newest first."""
    return quality.get_rejection_rate_history(
        read_table(spark, sf_dir, "quality_snapshots")
    )
