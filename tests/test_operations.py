"""Tests for alerts, report files and pagination, using parameters that the named queries do not cover."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from tests.support import assert_same_rows, collect_by_key, connect_duckdb, rows_of
from wardflow.functions.dates import parse_day
from wardflow.plans.audit.quality import get_history_page
from wardflow.plans.audit.runs import get_runs_page
from wardflow.plans.operations.activity import Activity
from wardflow.plans.operations.alerts import rank_alerts
from wardflow.plans.operations.daily_report import DailyReports
from wardflow.plans.operations.queries import ACTIVITY_TABLES
from wardflow.plans.patients.browse import admissions_page
from wardflow.schemas import PATIENT_DOCUMENT, QUALITY_SNAPSHOT, RUN
from wardflow.sources.tables import read_table
from wardflow.sql_statements import expand_placeholders

MIDNIGHT = datetime(2026, 5, 20)

EXPECTED_REPORT = """\
# Informe diario - 2026-05-20

## Pipeline

- Runs del dia: 2
- Runs fallidos: 2
- Ultimo run: `late` (status=failed, trigger=manual)

## Calidad de datos

- admissions: total=10 valid=7 rejected=3 rate=0.3000
- patients: total=10 valid=9 rejected=1 rate=0.1000

## Conteos

- admissions_total: 2
- patients_total: 1
- radiographies_total: 0

## Triaje

- Total triajes del dia: 1
- grave: 1
- medio: 0
- leve: 0

## Alertas

- [CRITICAL] Paciente triajeado como GRAVE (patients.triage#TRIAGE-20260520-0001)
- [HIGH] Run del pipeline fallido (manual) (pipeline_runs#early)
- [HIGH] Run del pipeline fallido (manual) (pipeline_runs#late)
- [MEDIUM] Calidad de datos baja en admissions (data_quality_summary#early:admissions)
"""


@pytest.fixture
def documents(frame):
    triage = {"level": "grave", "reasons": ["spo2_lt_92"], "triaged_at": MIDNIGHT}
    return frame(
        [
            {
                "external_id": "TRIAGE-20260520-0001",
                "admissions": [{}, {}],
                "triage": triage,
            }
        ],
        PATIENT_DOCUMENT,
    )


@pytest.fixture
def activity(frame, documents):
    start_times = {
        "early": MIDNIGHT,
        "late": MIDNIGHT + timedelta(days=1, microseconds=-1),
        "next": MIDNIGHT + timedelta(1),
    }
    failed_run_fields = {"trigger_type": "manual", "status": "failed"}
    runs = [
        {"run_id": run_id, "started_at": start, **failed_run_fields}
        for run_id, start in start_times.items()
    ]
    snapshots = [
        dict(
            zip(
                QUALITY_SNAPSHOT.names,
                [
                    rejected,
                    "early",
                    dimension,
                    10,
                    10 - rejected,
                    rejected,
                    rate,
                    MIDNIGHT,
                ],
            )
        )
        for dimension, rejected, rate in [("patients", 1, 0.1), ("admissions", 3, 0.3)]
    ]
    return Activity.of(frame(runs, RUN), frame(snapshots, QUALITY_SNAPSHOT), documents)


def test_markdown_report_is_idempotent(activity, documents, tmp_path):
    for _ in range(2):
        DailyReports(activity, documents, MIDNIGHT.date()).write_markdown(str(tmp_path))
        assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
            "2026-05-20.md": EXPECTED_REPORT.encode()
        }


def test_day_without_activity_reports_zero_counts(activity, documents, tmp_path):
    reports = DailyReports(activity, documents, date(2020, 1, 1), threshold=0.5)
    reports.write_json(str(tmp_path))
    reports.write_markdown(str(tmp_path))

    assert json.loads((tmp_path / "2020-01-01.json").read_text()) == {
        "date": "2020-01-01",
        "threshold": 0.5,
        "pipeline": {"last_run_of_day": None, "runs_in_day": 0, "failed_in_day": 0},
        "counts": {
            "patients_total": 1,
            "admissions_total": 2,
            "radiographies_total": 0,
        },
        "triage": {"grave": 0, "medio": 0, "leve": 0, "in_day_total": 0},
        "quality": {},
        "alerts": [],
    }
    placeholders = [
        line
        for line in (tmp_path / "2020-01-01.md").read_text().splitlines()
        if "en el dia" in line
    ]
    assert placeholders == [
        "- Ultimo run: sin actividad en el dia",
        "- Sin snapshots de calidad en el dia",
        "- Sin alertas en el dia",
    ]


def test_json_reports_match_daily_metrics(spark, awkward_dir, tmp_path):
    tables = [read_table(spark, awkward_dir, name) for name in ACTIVITY_TABLES]
    reports = DailyReports(Activity.of(*tables), tables[-1])
    reports.write_json(str(tmp_path))

    metrics_by_day = collect_by_key(reports.figures(), "day")
    assert {file.stem for file in tmp_path.iterdir()} == set(map(str, metrics_by_day))
    for day, row in metrics_by_day.items():
        report = json.loads((tmp_path / f"{day}.json").read_bytes())
        severities = [alert["severity"] for alert in report["alerts"]]
        assert len(severities) == row["n_alerts"] and severities == sorted(severities)
        assert (report["pipeline"]["last_run_of_day"] or {}).get("run_id") == row[
            "last_run_id"
        ]
        assert ("patients" in report["quality"]) == (row["patients_rate"] is not None)


def test_alerts_are_filtered_by_start_time_threshold_and_severity(activity):
    def get_source_ids(selected_activity, **options):
        return [
            row.source_id
            for row in rank_alerts(selected_activity, **options)
            .orderBy("position")
            .collect()
        ]

    just_after_midnight = datetime(
        2026, 5, 20, 2, 0, 1, tzinfo=timezone(timedelta(hours=2))
    )
    assert get_source_ids(activity.since(just_after_midnight)) == ["next", "late"]
    assert get_source_ids(activity, threshold=0.05, severity="medium") == [
        "early:admissions",
        "early:patients",
    ]
    with pytest.raises(ValueError):
        rank_alerts(activity, severity="urgent")


@pytest.mark.parametrize(
    "text", ["2026-5-20", "20260520", "2026-02-30", "2026-05-20\n", "today"]
)
def test_malformed_dates_are_rejected(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_pages_match_slices_of_full_results(spark, awkward_dir):
    def query_expected_page(sql_prefix):
        return (
            connect_duckdb(awkward_dir)
            .sql(expand_placeholders(f"{sql_prefix} position BETWEEN 31 AND 37"))
            .to_arrow_table()
        )

    admissions_df = admissions_page(
        read_table(spark, awkward_dir, "patient_docs"), limit=7, offset=30
    )
    assert_same_rows(
        admissions_df.toArrow(),
        query_expected_page("SELECT * EXCLUDE (page) FROM ${page_admissions} WHERE"),
    )

    history_df = get_history_page(
        read_table(spark, awkward_dir, "quality_snapshots"),
        "patients",
        limit=7,
        offset=30,
    )
    columns = ["position", "snapshot_id", "history_total"]
    expected = query_expected_page(
        "FROM ${quality_history} WHERE dimension = 'patients' AND"
    )
    assert_same_rows(history_df.select(columns).toArrow(), expected.select(columns))


def test_last_runs_page_with_test_runs_included(spark, awkward_dir):
    page = rows_of(
        get_runs_page(
            read_table(spark, awkward_dir, "etl_runs"), page=3, show_tests=True
        )
    )
    assert [row["position"] for row in page] == list(range(41, 51))
    assert {(row["visible"], row["hidden"], row["last_page"]) for row in page} == {
        (50, 0, 3)
    }
