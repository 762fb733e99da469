"""Named queries over the operational history in a table directory."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans.operations import alerts, overview
from wardflow.plans.operations.activity import Activity
from wardflow.plans.operations.daily_report import DailyReports
from wardflow.session import new_scratch_path
from wardflow.sources.tables import REPORTING_DAY, read_table

ACTIVITY_TABLES = ("etl_runs", "quality_snapshots", "patient_docs")
RECENT_FROM = datetime.combine(REPORTING_DAY, time.min)


def active_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts from the last 24 hours, most urgent first."""
    return alerts.rank_alerts(_activity(spark, sf_dir).since(RECENT_FROM))


def alerts_humanized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full alert history formatted as cards for ward staff."""
    return alerts.build_alert_cards(_activity(spark, sf_dir))


def operations_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dashboard summary: store totals, plus runs and alerts from the last 24 hours."""
    return overview.build_overview(
        _activity(spark, sf_dir).since(RECENT_FROM),
        read_table(spark, sf_dir, "patient_docs"),
    )


def activity_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a single timeline of the run, quality snapshot and triage events that the daily reports aggregate."""
    return _activity(spark, sf_dir).timeline()


def daily_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a JSON report for every day with activity and return the daily metrics."""
    reports = DailyReports(
        _activity(spark, sf_dir), read_table(spark, sf_dir, "patient_docs")
    )
    reports.write_json(new_scratch_path(spark, "reports"))
    return reports.figures()


def daily_report_markdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a Markdown report for every day with activity and return the lines of the alert sections."""
    reports = DailyReports(
        _activity(spark, sf_dir), read_table(spark, sf_dir, "patient_docs")
    )
    return reports.write_markdown(new_scratch_path(spark, "reports"))


def _activity(spark: SparkSession, sf_dir: str) -> Activity:
    return Activity.of(*[read_table(spark, sf_dir, name) for name in ACTIVITY_TABLES])
