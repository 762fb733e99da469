"""Build the daily operations report as a metrics DataFrame, JSON or Markdown.

Reports contain no generation timestamps, so reruns produce byte-identical output. Alerts and quality lines
stay in DataFrames until they are written, so a high-volume day is never collected into memory.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    format_string,
    length,
    lit,
    map_from_arrays,
    min_by,
    struct,
    substr,
    to_date,
    to_json,
    when,
)

from wardflow.functions.basics import format_decimal, to_json_object, map_lookup
from wardflow.functions.dates import descending_time_key
from wardflow.functions.triage_rules import LEVELS, SEVERE, level_counts
from wardflow.operators.documents import store_totals
from wardflow.operators.ordering import with_position
from wardflow.plans.audit.quality import (
    METRIC_COLUMNS,
    RATE_THRESHOLD,
    get_end_of_day_snapshots,
    exceeds_rejection_threshold,
    latest_value,
)
from wardflow.plans.audit.runs import FAILED
from wardflow.plans.operations.activity import Activity
from wardflow.plans.operations.alerts import SEVERITIES, derive_alerts
from wardflow.schemas import DIMENSIONS, RUN
from wardflow.session import checkpointed
from wardflow.storage.files import write_text_files

# Report sections in output order. Template text surrounds the quality and alert lists.
_OPENING, _QUALITY, _MIDDLE, _ALERTS, _CLOSING = range(5)

# Markdown report templates.
_HEADER_TEMPLATE = """\
# Informe diario - %s

## Pipeline

- Runs del dia: %d
- Runs fallidos: %d
- Ultimo run: %s

## Calidad de datos
"""
_BODY_TEMPLATE = """
## Conteos

- admissions_total: %d
- patients_total: %d
- radiographies_total: %d

## Triaje

- Total triajes del dia: %d
- grave: %d
- medio: %d
- leve: %d

## Alertas
"""
_LAST_RUN_TEMPLATE = "`%s` (status=%s, trigger=%s)"
_QUALITY_LINE_TEMPLATE = "- %s: total=%d valid=%d rejected=%d rate=%s"
_ALERT_LINE_TEMPLATE = "- [%s] %s (%s#%s)"
_NO_RUN = "sin actividad en el dia"
_NO_QUALITY = "- Sin snapshots de calidad en el dia"
_NO_ALERTS = "- Sin alertas en el dia"


class DailyReports:
    """Reports for every day with activity, or for a single `day` (with zero counts if it had no activity)."""

    def __init__(
        self,
        activity: Activity,
        documents: DataFrame,
        day: date | None = None,
        threshold: float = RATE_THRESHOLD,
    ):
        self._activity = activity if day is None else activity.on(day)
        self._threshold = threshold
        daily_metrics = _compute_daily_metrics(self._activity, threshold, day)
        self._days = checkpointed(
            daily_metrics.withColumn("store", store_totals(documents))
        )

    def figures(self) -> DataFrame:
        """Return one row per day with run, triage and alert counts, end-of-day rejection rates and store totals."""
        return self._days.select(
            "day",
            "runs_in_day",
            "failed_in_day",
            col("last_run.run_id").alias("last_run_id"),
            "patients_rate",
            "admissions_rate",
            *LEVELS,
            "triage_total",
            "n_alerts",
            "store.*",
        )

    def write_json(self, output_dir: str) -> None:
        """Write one `<yyyy-MM-dd>.json` per day. Alerts are sorted most urgent first, then newest first."""
        header_json = to_json_object(
            col("day").alias("date"),
            lit(self._threshold).alias("threshold"),
            struct(
                col("last_run").alias("last_run_of_day"), "runs_in_day", "failed_in_day"
            ).alias("pipeline"),
            col("store").alias("counts"),
            struct(*LEVELS, col("triage_total").alias("in_day_total")).alias("triage"),
        )
        opening = format_string('{%s,\n"quality":{', _strip_json_braces(header_json))
        sections = {_OPENING: opening, _MIDDLE: '},"alerts":[', _CLOSING: "]}"}
        quality_json = _strip_json_braces(
            to_json(create_map("dimension", struct(*METRIC_COLUMNS)))
        )
        alert_json = to_json_object(
            "type", "severity", "title", "detail", "source", "source_id", "created_at"
        )
        sort_key = struct(
            "urgency", descending_time_key(col("created_at")), "source_id", "serial"
        )
        self._write(
            output_dir,
            ".json",
            ",\n",
            sections,
            quality_json,
            self._alerts().withColumns({"text": alert_json, "place": sort_key}),
        )

    def write_markdown(self, output_dir: str) -> DataFrame:
        """Write one `<yyyy-MM-dd>.md` per day and return the numbered lines of the alert sections.

        Alerts are sorted most urgent first, then oldest first.
        """
        run_summary = format_string(
            _LAST_RUN_TEMPLATE,
            "last_run.run_id",
            "last_run.status",
            "last_run.trigger_type",
        )
        last_run = when(col("runs_in_day") > 0, run_summary).otherwise(_NO_RUN)
        store_cols = [
            "store.admissions_total",
            "store.patients_total",
            "store.radiographies_total",
        ]
        sections = {
            _OPENING: format_string(
                _HEADER_TEMPLATE, _day_text(), "runs_in_day", "failed_in_day", last_run
            ),
            _QUALITY: when(col("n_snapshots") == 0, _NO_QUALITY),
            _MIDDLE: format_string(
                _BODY_TEMPLATE, *store_cols, "triage_total", *LEVELS
            ),
        }
        rate = format_decimal(col("rejection_rate"), 4)
        quality_line = format_string(
            _QUALITY_LINE_TEMPLATE, "dimension", "total", "valid", "rejected", rate
        )
        lines = checkpointed(self._alert_lines())
        self._write(
            output_dir,
            ".md",
            "\n",
            sections,
            quality_line,
            lines.withColumnsRenamed({"line": "text", "line_no": "place"}),
        )
        return lines

    def _alerts(self) -> DataFrame:
        return derive_alerts(self._activity, self._threshold).withColumn(
            "day", to_date("created_at")
        )

    def _alert_lines(self) -> DataFrame:
        sort_cols = ["urgency", "created_at", "source_id", "serial"]
        severity = map_lookup(
            col("severity"), {name: name.upper() for name in SEVERITIES}
        )
        line = format_string(
            _ALERT_LINE_TEMPLATE, severity, "title", "source", "source_id"
        )
        lines = self._alerts().select("day", *sort_cols, line.alias("line"))
        no_alert_lines = self._days.filter(col("n_alerts") == 0).select(
            "day", lit(1), lit(_NO_ALERTS)
        )
        numbered_lines = with_position(lines, sort_cols, within=["day"], name="line_no")
        return numbered_lines.select("day", "line_no", "line").union(no_alert_lines)

    def _write(
        self,
        output_dir: str,
        suffix: str,
        separator: str,
        sections: dict[int, Column | str],
        quality_text: Column,
        alerts: DataFrame,
    ) -> None:
        """Write each day's template `sections`, one `quality_text` per dimension, and `alerts` sorted by `place`."""
        section_map = map_from_arrays(
            lit(list(sections)), array(*map(lit, sections.values()))
        )
        section_dfs = [
            self._days.select(
                "day", explode(section_map).alias("section", "text")
            ).dropna(),
            get_end_of_day_snapshots(self._activity.snapshots).select(
                "day",
                lit(_QUALITY).alias("section"),
                quality_text.alias("text"),
                "dimension",
            ),
            alerts.select("day", lit(_ALERTS).alias("section"), "text", "place"),
        ]
        report_rows = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            section_dfs,
        )
        output_rows = report_rows.withColumn(
            "file_name", concat(_day_text(), lit(suffix))
        )
        write_text_files(output_rows, output_dir, ["dimension", "place"], separator)


def _compute_daily_metrics(
    activity: Activity, threshold: float, day: date | None
) -> DataFrame:
    latest_first_key = struct(descending_time_key(col("started_at")), "run_id")
    run_metrics = activity.runs.groupBy(to_date("started_at").alias("day")).agg(
        count("*").alias("runs_in_day"),
        count_if(col("status") == FAILED).alias("failed_in_day"),
        min_by(struct(*RUN.names), latest_first_key).alias("last_run"),
    )
    quality_metrics = activity.snapshots.groupBy(
        to_date("recorded_at").alias("day")
    ).agg(
        count("*").alias("n_snapshots"),
        count_if(exceeds_rejection_threshold(threshold)).alias("n_poor"),
        *[
            latest_value(col("rejection_rate"), col("dimension") == dimension).alias(
                f"{dimension}_rate"
            )
            for dimension in DIMENSIONS.values()
        ],
    )
    triage_metrics = activity.triaged.groupBy(to_date("triaged_at").alias("day")).agg(
        *level_counts(col("level")),
        count_if(col("level").isin(*LEVELS)).alias("triage_total"),
    )
    daily_metrics = run_metrics.join(quality_metrics, "day", "full").join(
        triage_metrics, "day", "full"
    )
    if day is not None:
        requested_day = daily_metrics.sparkSession.range(1).select(
            explode(lit([day])).alias("day")
        )
        daily_metrics = requested_day.join(daily_metrics, "day", "left")
    count_cols = [
        "runs_in_day",
        "failed_in_day",
        "n_snapshots",
        "n_poor",
        *LEVELS,
        "triage_total",
    ]
    return daily_metrics.fillna(0, count_cols).withColumn(
        "n_alerts", col("failed_in_day") + col("n_poor") + col(SEVERE)
    )


def _day_text() -> Column:
    return col("day").cast("string")


def _strip_json_braces(json_col: Column) -> Column:
    """Strip the outer braces from a JSON object string."""
    return substr(json_col, lit(2), length(json_col) - 2)
