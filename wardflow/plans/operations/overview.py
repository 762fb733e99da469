"""Summary metrics for the operations dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    sort_array,
    struct,
)

from wardflow.functions.dates import descending_time_key
from wardflow.operators.documents import store_totals
from wardflow.operators.paging import row_count
from wardflow.plans.audit.quality import RATE_THRESHOLD
from wardflow.plans.operations.activity import Activity
from wardflow.plans.operations.alerts import SEVERE_TRIAGE, SEVERITIES, derive_alerts

MAX_CRITICAL_SHOWN = 3


def build_overview(
    recent_activity: Activity, documents: DataFrame, threshold: float = RATE_THRESHOLD
) -> DataFrame:
    """Return one row with store totals, recent run count, alert counts by severity and the latest critical patients."""
    alerts = derive_alerts(recent_activity, threshold)
    latest_critical_ids = (
        alerts.filter(col("severity") == SEVERE_TRIAGE.severity)
        .select(
            struct(descending_time_key(col("created_at")), "source_id").alias("entry")
        )
        .orderBy("entry")
        .limit(MAX_CRITICAL_SHOWN)
        .select(sort_array(collect_list("entry"))["source_id"])
    )
    alert_counts = alerts.agg(
        *[
            count_if(col("severity") == severity).alias(severity)
            for severity in SEVERITIES
        ],
        count("*").alias("alerts_total"),
    )
    summary_cols = {
        "store": store_totals(documents),
        "runs_last_24h": row_count(recent_activity.runs),
    }
    return alert_counts.withColumns(summary_cols).select(
        "store.*",
        "runs_last_24h",
        *alert_counts.columns,
        latest_critical_ids.scalar().alias("top_critical"),
        greatest(col(SEVERE_TRIAGE.severity) - MAX_CRITICAL_SHOWN, lit(0)).alias(
            "more_critical"
        ),
    )
