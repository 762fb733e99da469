"""Streaming aggregations: daily admissions, hourly triage levels and hourly alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    count_if,
    lit,
    localtimestamp,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.dates import truncate_to_hour
from wardflow.functions.triage_rules import LEVELS, level_counts
from wardflow.functions.validation import ORPHAN_REASON
from wardflow.operators.joins import flag_members
from wardflow.plans.audit.quality import RATE_THRESHOLD
from wardflow.plans.audit.quarantine import quarantine
from wardflow.plans.export.screening import (
    REASON_COLUMN,
    Export,
    to_reject_records,
    with_category,
)
from wardflow.plans.operations.activity import Activity
from wardflow.plans.operations.alerts import derive_alerts
from wardflow.plans.triage.assessment import assess_requests
from wardflow.plans.triage.intake import forms_to_rejects, with_arrival_time
from wardflow.schemas import (
    ADMISSION_KEY,
    ADMISSIONS_FILE,
    LONG,
    TEXT,
    TIME,
    build_struct,
)
from wardflow.session import checkpointed
from wardflow.storage.tables import KeyedTable
from wardflow.storage.warehouse import Warehouse
from wardflow.streaming.batches import increment_counts, start_stream


def daily_admissions(warehouse: Warehouse) -> KeyedTable:
    """Return the table of accepted admission counts by date and department."""
    schema = build_struct(admission_date=TEXT, department=TEXT, n_admissions=LONG)
    return warehouse.keyed_table(
        "daily_admissions", schema, ["admission_date", "department"]
    )


def hourly_triage(warehouse: Warehouse) -> KeyedTable:
    """Return the table of hourly walk-in form counts by triage level, with invalid forms counted separately."""
    schema = build_struct(
        hour_start=TIME, **dict.fromkeys([*LEVELS, "invalid", "total"], LONG)
    )
    return warehouse.keyed_table("hourly_triage", schema, ["hour_start"])


def hourly_alerts(warehouse: Warehouse) -> KeyedTable:
    """Return the table of alert counts by hour and severity."""
    schema = build_struct(
        hour_start=TIME, severity=TEXT, n_alerts=LONG, last_alert_at=TIME
    )
    return warehouse.keyed_table("hourly_alerts", schema, ["hour_start", "severity"])


def count_admissions(
    warehouse: Warehouse, export: Export, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate an export's streaming admissions, count the accepted ones, and quarantine the rest.

    State is keyed by patient, date and department, so a placeholder patient's rows do not cause partition skew.
    """
    patient_ids_df = checkpointed(export.patient_ids)
    deduplicated_df = export.trimmed_admissions().dropDuplicates(list(ADMISSION_KEY))
    admissions_df = deduplicated_df.unionByName(
        export.admissions.rejected, allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        batch_df = checkpointed(flag_members(batch_df, patient_ids_df, "known"))
        is_valid = col(REASON_COLUMN).isNull()
        invalid_df = batch_df.filter(~is_valid).drop("known")
        orphans_df = (
            batch_df.filter(is_valid & ~col("known"))
            .drop("known")
            .withColumn(REASON_COLUMN, lit(ORPHAN_REASON))
        )
        rejects_df = to_reject_records(invalid_df, ADMISSIONS_FILE).union(
            to_reject_records(with_category(orphans_df), ADMISSIONS_FILE)
        )
        quarantine(warehouse, rejects_df, lit(tag), tag)

        table = daily_admissions(warehouse)
        accepted_df = batch_df.filter(is_valid & col("known"))
        increment_counts(
            table,
            accepted_df.groupBy(*table.key).agg(count("*").alias("n_admissions")),
            tag,
        )

    return start_stream(
        warehouse, "daily_admissions", admissions_df, write_batch, trigger_interval
    )


def count_triage_levels(
    warehouse: Warehouse, requests_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stream walk-in forms, counting each request once in the hour it was received and quarantining invalid ones."""

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        forms_df = checkpointed(batch_df)
        is_valid = col("is_valid")
        quarantine(
            warehouse, forms_to_rejects(forms_df.filter(~is_valid)), lit(tag), tag
        )
        increments_df = forms_df.groupBy(
            truncate_to_hour(col("received_at")).alias("hour_start")
        ).agg(
            *level_counts(when(is_valid, col("level"))),
            count_if(~is_valid).alias("invalid"),
            count("*").alias("total"),
        )
        increment_counts(hourly_triage(warehouse), increments_df, tag)

    # In a streaming query this resolves to the micro-batch timestamp, which is stable across replays.
    batch_time = convert_timezone(None, lit("UTC"), localtimestamp())
    return start_stream(
        warehouse,
        "hourly_triage",
        assess_requests(with_arrival_time(requests_df, batch_time)),
        write_batch,
        trigger_interval,
    )


def count_alerts(
    warehouse: Warehouse,
    activity: Activity,
    threshold: float = RATE_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Derive alerts from streams of runs, snapshots and triaged patients, and count them by hour and severity."""
    counts_df = (
        derive_alerts(activity, threshold)
        .groupBy(truncate_to_hour(col("created_at")).alias("hour_start"), "severity")
        .agg(count("*").alias("n_alerts"), F.max("created_at").alias("last_alert_at"))
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        hourly_alerts(warehouse).upsert(checkpointed(batch_df), tag)

    return start_stream(
        warehouse, "hourly_alerts", counts_df, write_batch, trigger_interval, "update"
    )
