"""Tests for loading CSV exports and bootstrapping the warehouse. All patient data is synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest

from tests.samples import ADMISSIONS_CSV, PATIENTS_CSV
from tests.support import collect_by_key, encode_png, executed_plan, rows_of
from wardflow.functions.clinical import age_on
from wardflow.plans.audit.runs import open_run
from wardflow.plans.export.bootstrap import bootstrap
from wardflow.plans.export.load import load_export, read_export
from wardflow.plans.patients.browse import summarise_patient_records
from wardflow.schemas import ADMISSION_COLUMNS, PATIENT_COLUMNS, PATIENT_DOCUMENT


@pytest.fixture
def raw(tmp_path):
    folder = tmp_path / "raw"
    (folder / "images").mkdir(parents=True)
    (folder / "patients.csv").write_bytes(PATIENTS_CSV.encode())
    (folder / "admissions.csv").write_bytes(ADMISSIONS_CSV.encode())
    for name in (
        "HOSP-000001_b.png",
        "HOSP-000001_a.PNG",
        "HOSP-000009_a.png",
        "scan.png",
    ):
        (folder / "images" / name).write_bytes(encode_png(np.zeros((2, 2))))
    return folder


def get_csv_paths(raw_dir):
    return str(raw_dir / "patients.csv"), str(raw_dir / "admissions.csv")


def test_load_writes_documents_rejects_summary_and_audit_record(warehouse, raw):
    (raw / "march.csv").write_bytes(PATIENTS_CSV.encode())
    run = load_export(warehouse, str(raw / "march.csv"), str(raw / "admissions.csv"))

    ana, ben = (
        document
        for _, document in sorted(
            collect_by_key(warehouse.patients.read(), "external_id").items()
        )
    )
    assert (ana["name"], ana["age"], ben["age"], ben["admissions"]) == (
        'Ana "A", Test',
        45,
        None,
        [],
    )
    assert [
        (admission["department"], admission["diagnosis_category"])
        for admission in ana["admissions"]
    ] == [("UCI", "COVID-19")]

    rejects = collect_by_key(warehouse.rejects.read(), "rejection_reason")
    assert rejects.keys() == {
        "invalid birth_date",
        "invalid status",
        "orphan patient_external_id",
    }
    assert {reject["run_id"] for reject in rejects.values()} == {run.run_id}
    assert json.loads(rejects["invalid birth_date"]["raw_data"]) == {
        **dict(
            zip(PATIENT_COLUMNS, ["HOSP-000003", "Cy Test", "12/05/1980", None, None])
        ),
        "_source_file": "march.csv",
    }
    summary = {
        row.dimension: (row.total, row.valid, row.rejected)
        for row in warehouse.quality.read().collect()
    }
    assert summary == {"patients": (3, 2, 1), "admissions": (3, 1, 2)}
    assert rows_of(warehouse.runs.read()) == [vars(run)]
    assert (
        run.trigger_type,
        run.status,
        run.records_processed,
        run.records_rejected,
    ) == ("manual", "success", 3, 3)


def test_load_replaces_admissions_and_preserves_radiographs_and_triage(
    warehouse, frame, raw
):
    created_at = datetime(2020, 1, 1)
    existing_fields = {
        "admissions": [{"department": "Old"}],
        "radiographies": [{"object_key": "kept"}],
        "triage": {"level": "leve"},
        "created_at": created_at,
        "updated_at": created_at,
    }
    warehouse.patients.upsert(
        frame(
            [{"external_id": f"HOSP-00000{n}", **existing_fields} for n in (2, 3)],
            PATIENT_DOCUMENT,
        )
    )
    before = collect_by_key(warehouse.patients.read(), "external_id")
    load_export(warehouse, *get_csv_paths(raw))
    after = collect_by_key(warehouse.patients.read(), "external_id")

    assert after["HOSP-000003"] == before["HOSP-000003"]
    updates = {
        "name": "Ben Test",
        "birth_date": "2001-02-30",
        "gender": "M",
        "blood_type": "O-",
        "admissions": [],
    }
    assert after["HOSP-000002"] == {
        **before["HOSP-000002"],
        **updates,
        "updated_at": warehouse.clock(),
    }


def test_partially_failed_load_is_recorded_and_can_be_retried(
    warehouse, raw, monkeypatch
):
    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.rejects, "append", fail)
        load_export(warehouse, *get_csv_paths(raw))
    documents = collect_by_key(warehouse.patients.read(), "external_id")
    assert len(documents) == 2 and warehouse.quality.read().count() == 0

    load_export(warehouse, *get_csv_paths(raw))
    runs = collect_by_key(warehouse.runs.read(), "status")
    assert collect_by_key(warehouse.patients.read(), "external_id") == documents
    assert (runs["failed"]["error_message"], runs["failed"]["records_processed"]) == (
        "OSError: disk full",
        0,
    )
    assert (
        runs["success"]["error_message"] is None
        and warehouse.rejects.read().count() == 3
    )


def test_retry_with_same_run_id_writes_rejects_and_summary_once(
    warehouse, raw, monkeypatch
):
    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.quality, "append", fail)
        load_export(warehouse, *get_csv_paths(raw), run_id="nightly")
    for _ in range(2):
        load_export(warehouse, *get_csv_paths(raw), run_id="nightly")

    (run,) = warehouse.runs.read().collect()
    assert (run.status, run.records_rejected, run.error_message) == ("success", 3, None)
    assert (warehouse.rejects.read().count(), warehouse.quality.read().count()) == (
        3,
        2,
    )


def test_load_parses_each_file_once(spark, raw, checkpoint_plans):
    results = (
        read_export(spark, *get_csv_paths(raw)).parsed_once().documents_and_rejects()
    )
    assert (
        "".join([*checkpoint_plans, *map(executed_plan, results)]).count("FileScan csv")
        == 2
    )


@pytest.mark.parametrize(
    "content, error, mention",
    [
        (None, FileNotFoundError, "other.csv"),
    ],
)
def test_unreadable_file_marks_existing_run_as_failed(
    warehouse, raw, content, error, mention
):
    if content is not None:
        (raw / "other.csv").write_text(content)
    existing_run = open_run(warehouse, "scheduler")
    with pytest.raises(error, match=mention):
        load_export(
            warehouse,
            str(raw / "other.csv"),
            get_csv_paths(raw)[1],
            run_id=existing_run.run_id,
        )
    (run,) = warehouse.runs.read().collect()
    assert (run.run_id, run.trigger_type, run.status) == (
        existing_run.run_id,
        "scheduler",
        "failed",
    )
    assert run.error_message.startswith(f"{error.__name__}: ")


def test_empty_export_writes_only_zero_count_summary(warehouse, raw):
    (raw / "patients.csv").write_text(",".join(PATIENT_COLUMNS))
    (raw / "admissions.csv").write_text(",".join(ADMISSION_COLUMNS))
    assert load_export(warehouse, *get_csv_paths(raw)).status == "success"
    assert [
        (row.total, row.rejection_rate) for row in warehouse.quality.read().collect()
    ] == [(0, 0.0), (0, 0.0)]
    assert (
        warehouse.patients.read().inputFiles()
        == warehouse.rejects.read().inputFiles()
        == []
    )


def test_bootstrap_is_idempotent(warehouse, raw):
    def snapshot_warehouse():
        mtimes = {
            file: file.stat().st_mtime_ns
            for file in Path(warehouse.root).rglob("*")
            if file.is_file()
        }
        return (
            collect_by_key(warehouse.patients.read(), "external_id"),
            collect_by_key(warehouse.catalog.read(), "object_key"),
            mtimes,
        )

    cold_start = bootstrap(warehouse, str(raw))
    initial_snapshot = snapshot_warehouse()
    warehouse.clock = lambda: datetime(2030, 1, 1)
    warm_start = bootstrap(warehouse, str(raw))

    keys = ["HOSP-000001/HOSP-000001_a.PNG", "HOSP-000001/HOSP-000001_b.png"]
    assert sorted(summarise_patient_records(warehouse.patients.read()).collect()) == [
        ("HOSP-000001", 1, 2, keys, 2 * (raw / "images/scan.png").stat().st_size),
        ("HOSP-000002", 0, 0, [], 0),
    ]
    count_columns = ["images", "attached", "orphans", "added", "radiographies_total"]
    assert [
        result.summary.select(count_columns).first()
        for result in (cold_start, warm_start)
    ] == [(3, 2, 1, 2, 2), (3, 2, 1, 0, 2)]
    assert (
        cold_start.run.trigger_type,
        warm_start.run,
        warehouse.runs.read().count(),
    ) == ("bootstrap", None, 1)
    assert (
        snapshot_warehouse() == initial_snapshot
        and warehouse.notices.read().count() == 2
    )


def test_bootstrap_requires_all_raw_inputs(warehouse, tmp_path):
    (tmp_path / "patients.csv").write_text(PATIENTS_CSV)
    with pytest.raises(FileNotFoundError, match="admissions.csv, images"):
        bootstrap(warehouse, str(tmp_path))


@pytest.mark.parametrize(
    "birth_date, day, age",
    [
        ("1980-05-12", date(2026, 5, 11), 45),
        ("1980-05-12", date(2026, 5, 12), 46),
        ("2004-02-29", date(2025, 2, 28), 21),
        ("2004-02-29", date(2024, 2, 28), 19),
        (None, date(2026, 1, 1), None),
    ],
)
def test_age_counts_completed_years(frame, birth_date, day, age):
    patients_df = frame([{"born": birth_date}], "born string")
    assert patients_df.select(age_on(patients_df.born, day)).first()[0] == age
