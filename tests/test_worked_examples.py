"""Tests for named queries on a small dataset with hand-calculated expected rows. All records are synthetic."""

import json
from datetime import date, datetime

import pytest

from tests.awkward_tables import write_table_folder
from tests.samples import make_triage_form
from wardflow.imaging.png import SIGNATURE
from wardflow.named_queries import named_queries
from wardflow.plans.radiographs.browse import radiographs_page
from wardflow.schemas import ADMISSION_KEY
from wardflow.sources.tables import read_table

A, B, C, D = (f"HOSP-00000{n}" for n in range(4))
DEMO = "HOSP-DEMO-1"
WALK_IN = "TRIAGE-20250301-0001"
EARLY = datetime(2025, 3, 1, 8)
LATE = datetime(2025, 3, 1, 20)
NEXT_DAY = datetime(2025, 3, 2, 8)
ORPHAN_REASON = "orphan patient_external_id"


def patient(external_id, name="Ana Test", gender="F"):
    return {
        "external_id": external_id,
        "name": name,
        "birth_date": "1980-01-01",
        "gender": gender,
        "blood_type": "A+",
    }


def make_admission(external_id, day, department, code=None, status="admitted"):
    return {
        **dict(zip(ADMISSION_KEY, (external_id, day, department))),
        "diagnosis_code": code,
        "status": status,
    }


def key(external_id, suffix):
    return f"{external_id}/{external_id}_{suffix}.png"


def probabilities(*values):
    return dict(
        zip(("p_normal", "p_pneumonia", "p_covid"), values),
        model_version="m",
        predicted_at=EARLY,
    )


def snapshot(snapshot_id, run_id, dimension, total, rejected, recorded_at):
    metrics = {
        "total": total,
        "valid": total - rejected,
        "rejected": rejected,
        "rejection_rate": rejected / total,
    }
    return {
        "snapshot_id": snapshot_id,
        "run_id": run_id,
        "dimension": dimension,
        **metrics,
        "recorded_at": recorded_at,
    }


def make_orphan_reject(raw_data, created_at=EARLY):
    payload = raw_data if isinstance(raw_data, str) else json.dumps(raw_data)
    reject = {
        "run_id": "r1",
        "source_file": "admissions.csv",
        "rejection_reason": ORPHAN_REASON,
    }
    return {**reject, "raw_data": payload, "created_at": created_at}


PREDICTION_CASES = [
    ("COVID-19", 0.1, 0.1, 0.8),
    ("COVID-19", 0.5, 0.1, 0.4),
    ("Normal", 0.5, 0.1, 0.4),
    ("Pneumonia", 0.2, 0.5, 0.3),
]
LEGACY_CLASSIFICATION = {"predicted_class": "Normal", **probabilities(0.5, 0.1, 0.4)}

TABLES = {
    "patient_rows": [
        patient(A),
        patient(A, " Ana Test "),
        patient(B),
        patient(B, "Other"),
        patient(C, gender="f"),
    ],
    "admission_rows": [
        make_admission(A, "2025-01-05", "UCI"),
        make_admission(A, "2025-01-05", " UCI "),
        make_admission(A, "2025-02-30", "Ward"),
        make_admission(B, "2025-01-06", "UCI"),
        make_admission(B, "2025-03-01", "ICU"),
        make_admission(C, "2025-01-05", "UCI"),
        make_admission(C, "2025-01-05", "UCI"),
        make_admission(D, "2025-01-05", "UCI"),
        *[make_admission(A, "2025-01-07", "UCI", status="gone")] * 2,
    ],
    "patient_docs": [
        {
            **patient(A),
            "admissions": [
                make_admission(A, "2025-03-02", "UCI", "U07.1"),
                make_admission(A, "2025-03-01", "UCI", "J18.9", "discharged"),
                make_admission(A, "2025-01-01", "UCI", "J12"),
            ],
            "radiographies": [
                {
                    "object_key": key(A, "a"),
                    "file_size_bytes": 1024,
                    "ingested_at": "2025-03-01T10:00:00+02:00",
                    "classification": LEGACY_CLASSIFICATION,
                },
                {"object_key": f"legacy/{A}_b.png", "file_size_bytes": 1023},
            ],
        },
        {
            "external_id": DEMO,
            "radiographies": [{"object_key": f"{DEMO}/x.png", "file_size_bytes": 5000}],
        },
        {
            "external_id": WALK_IN,
            "admissions": [make_admission(WALK_IN, "2025-03-01", "Ward", "J13")],
            "triage": {
                "level": "grave",
                "reasons": ["sbp_lt_90", "new_rule"],
                "triaged_at": EARLY,
            },
        },
    ],
    "image_files": [
        {"path": path, "modified_at": modified_at, "content": SIGNATURE + bytes(n)}
        for path, modified_at, n in [
            (f"{A}_b.png", LATE, 2),
            (f"{A}_a.png", EARLY, 1),
            (f"{B}_c.png", EARLY, 0),
        ]
    ],
    "triage_requests": [
        *[
            make_triage_form(n, received_at=EARLY.replace(hour=hour))
            for n, hour in enumerate([6, 7, 14, 15, 23])
        ],
        *[make_triage_form(5, received_at=EARLY, systolic_bp=80)] * 2,
        make_triage_form(6, received_at=EARLY, gender=None),
    ],
    "etl_runs": [
        {"run_id": "r1", "started_at": LATE, "status": "failed", "error_message": " "}
    ],
    "quality_snapshots": [
        snapshot(1, "r1", "admissions", 200, 5, EARLY),
        snapshot(3, "r2", "admissions", 100, 10, LATE),
        snapshot(2, "r3", "admissions", 50, 10, LATE),
        snapshot(4, "r3", "patients", 101, 0, EARLY),
    ],
    "rejected_records": [
        make_orphan_reject(make_admission(A, "2025-01-01", "UCI")),
        make_orphan_reject(make_admission(A, "2025-01-01", "Ward"), NEXT_DAY),
        make_orphan_reject(make_admission(A, "2025-01-01", "Ward"), LATE),
        make_orphan_reject(make_admission(D, "2025-01-01", "UCI")),
        make_orphan_reject('{"patient_external_id": "cut off'),
    ],
    "xray_scores": [
        {
            "score_id": 10 * n + m,
            "object_key": f"{n}{m}",
            "split": split,
            "true_class": label,
            **probabilities(*values),
        }
        for n, split in enumerate(["val", "test"])
        for m, (label, *values) in enumerate(PREDICTION_CASES)
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_table_folder(tmp_path_factory.mktemp("worked"), TABLES)


def normalize_rows(rows):
    return sorted(
        str([round(value, 9) if isinstance(value, float) else value for value in row])
        for row in rows
    )


def test_radiographs_page_is_sorted_by_object_key(spark, folder):
    page_df = radiographs_page(
        read_table(spark, folder, "patient_docs"), limit=5, offset=1
    )
    assert page_df.select("position", "patient_external_id", "total").collect() == [
        (2, DEMO, 3),
        (3, A, 3),
    ]


def test_quality_preview_includes_both_dimensions_when_one_file_is_empty(
    spark, tmp_path
):
    preview_df = named_queries()["export_quality"](
        spark, write_table_folder(tmp_path, {"patient_rows": [patient(A)]})
    )
    assert sorted(preview_df.collect()) == [
        ("admissions", 0, 0, 0, 0.0, False),
        ("patients", 1, 1, 0, 0.0, False),
    ]
