"""Operational alerts. They are derived from the activity on each call and never persisted."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    transform,
    translate,
    when,
)

from wardflow.functions.basics import (
    format_decimal,
    has_text,
    map_lookup,
    array_or_empty,
)
from wardflow.functions.dates import format_timestamp, descending_time_key
from wardflow.functions.triage_rules import RULES, SEVERE
from wardflow.operators.ordering import with_position
from wardflow.plans.audit.quality import RATE_THRESHOLD, exceeds_rejection_threshold
from wardflow.plans.audit.runs import FAILED, NO_ERROR
from wardflow.plans.operations.activity import Activity


class AlertKind(NamedTuple):
    """The identifiers of an alert kind and its display labels for staff-facing cards."""

    type: str
    severity: str
    source: str
    type_label: str
    severity_label: str


# Ordered from most to least urgent.
ALERT_KINDS = SEVERE_TRIAGE, FAILED_RUN, POOR_QUALITY = (
    AlertKind(
        "triage_severe", "critical", "patients.triage", "Triaje grave", "Critica"
    ),
    AlertKind(
        "pipeline_failed", "high", "pipeline_runs", "Pipeline ETL fallido", "Alta"
    ),
    AlertKind(
        "data_quality_low",
        "medium",
        "data_quality_summary",
        "Calidad de datos baja",
        "Media",
    ),
)
SEVERITIES = tuple(kind.severity for kind in ALERT_KINDS)


def derive_alerts(activity: Activity, threshold: float = RATE_THRESHOLD) -> DataFrame:
    """Return one alert per patient triaged as severe, failed run, and snapshot with a rejection rate above `threshold`.

    `detail` is the technical message and `body` the plain-language one. `urgency` is 0 for the most urgent kind, and
    `serial` distinguishes alerts from a quality summary that was written more than once.
    """
    return (
        _severe_triage_alerts(activity.triaged)
        .unionByName(_failed_run_alerts(activity.runs))
        .unionByName(
            _poor_quality_alerts(activity.snapshots, threshold),
            allowMissingColumns=True,
        )
    )


def rank_alerts(
    activity: Activity, threshold: float = RATE_THRESHOLD, severity: str | None = None
) -> DataFrame:
    """Rank alerts by urgency and then newest first, optionally filtered by `severity`."""
    alerts = derive_alerts(activity, threshold)
    if severity is not None:
        if severity not in SEVERITIES:
            raise ValueError(
                f"severity must be one of {', '.join(SEVERITIES)}, got {severity!r}"
            )
        alerts = alerts.filter(col("severity") == severity)
    output_columns = ["type", "severity", "source_id", "created_at", "title", "detail"]
    sort_keys = [
        "urgency",
        descending_time_key(col("created_at")),
        "source_id",
        "serial",
    ]
    return with_position(
        alerts.select(*output_columns, "urgency", "serial"), sort_keys
    ).select("position", *output_columns)


def build_alert_cards(
    activity: Activity, threshold: float = RATE_THRESHOLD
) -> DataFrame:
    """Format alerts as plain-language cards for ward staff."""
    shown_at = format_timestamp(col("created_at")).alias("shown_at")
    alerts = derive_alerts(activity, threshold)
    return alerts.select(
        "source_id", shown_at, "type_label", "severity_label", "dataset", "body"
    )


def _severe_triage_alerts(triaged: DataFrame) -> DataFrame:
    descriptions = {rule.rule_id: rule.description for rule in RULES}
    reasons = array_or_empty("reasons")
    reasons_text = array_join(
        transform(
            reasons,
            lambda rule_id: coalesce(
                map_lookup(rule_id, descriptions), translate(rule_id, "_[]", " ")
            ),
        ),
        "; ",
    )
    return _alerts(
        triaged.filter(col("level") == SEVERE),
        SEVERE_TRIAGE,
        source_id=col("external_id"),
        created_at=col("triaged_at"),
        title=lit("Paciente triajeado como GRAVE"),
        detail=format_string(
            "reglas: %s; paciente: %s",
            array_join(reasons, ", "),
            coalesce("name", lit("?")),
        ),
        body=format_string(
            "Paciente en estado grave: %s.",
            when(reasons_text != "", reasons_text).otherwise("sin motivos registrados"),
        ),
    )


def _failed_run_alerts(runs: DataFrame) -> DataFrame:
    error = col("error_message")
    return _alerts(
        runs.filter(col("status") == FAILED),
        FAILED_RUN,
        source_id=col("run_id"),
        created_at=col("started_at"),
        title=format_string("Run del pipeline fallido (%s)", "trigger_type"),
        detail=when(error != "", error).otherwise(NO_ERROR),
        body=concat(
            lit("La carga de datos ha fallado: "),
            when(has_text(error), error).otherwise(NO_ERROR),
        ),
    )


def _poor_quality_alerts(snapshots: DataFrame, threshold: float) -> DataFrame:
    rate = col("rejection_rate")
    return _alerts(
        snapshots.filter(exceeds_rejection_threshold(threshold)),
        POOR_QUALITY,
        source_id=concat_ws(":", "run_id", "dimension"),
        created_at=col("recorded_at"),
        title=concat(lit("Calidad de datos baja en "), "dimension"),
        detail=format_string(
            f"tasa %s sobre el umbral {threshold:.2f}; %d rechazados de %d",
            format_decimal(rate, 4),
            "rejected",
            "total",
        ),
        body=format_string(
            f"En %s se rechazaron %d de %d registros (%s%%), mas que el umbral del {threshold * 100:.1f}%%.",
            "dimension",
            "rejected",
            "total",
            format_decimal(rate * 100, 1),
        ),
        dataset=col("dimension"),
        serial=col("snapshot_id"),
    )


def _alerts(events: DataFrame, kind: AlertKind, **fields: Column) -> DataFrame:
    columns = {**kind._asdict(), "urgency": ALERT_KINDS.index(kind), **fields}
    return events.select(*[lit(value).alias(name) for name, value in columns.items()])
