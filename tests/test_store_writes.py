"""Tests for the data written and reported by jobs that update stored records. All records are synthetic."""

from datetime import datetime

import numpy as np
import pytest

from tests.support import collect_by_key, encode_png, get_skip_reasons
from wardflow.plans.audit.runs import close_runs, open_run
from wardflow.plans.radiographs.attach import attach_images, match_images_to_patients
from wardflow.plans.radiographs.classifications import (
    apply_live_scores,
    find_classification,
)
from wardflow.plans.radiographs.ingest import ingest_folder, read_stored_images
from wardflow.schemas import PATIENT_DOCUMENT, PATIENT_ROW, RUN_FINISH, SCORE
from wardflow.storage.tables import ConcurrentWriteError
from wardflow.storage.warehouse import Warehouse

PAST_TIMESTAMP = datetime(2020, 1, 1)
ANA = "HOSP-000001"
BEN = "HOSP-000002"
NEW = "HOSP-000003"
SAMPLE_PNG = encode_png(np.zeros((2, 2)))


def key(patient_id, suffix):
    return f"{patient_id}/{patient_id}_{suffix}.png"


@pytest.fixture
def before(warehouse, frame):
    documents = [
        {
            "external_id": patient_id,
            "name": "Stored Name",
            "gender": "F",
            "radiographies": [
                {
                    "object_key": key(patient_id, "z"),
                    "classification": {"predicted_class": "Normal"},
                },
                {"object_key": key(patient_id, "b")},
            ],
            "created_at": PAST_TIMESTAMP,
            "updated_at": PAST_TIMESTAMP,
        }
        for patient_id in (ANA, BEN)
    ]
    warehouse.patients.upsert(frame(documents, PATIENT_DOCUMENT))
    return read_patients_by_id(warehouse)


def read_patients_by_id(warehouse):
    return collect_by_key(warehouse.patients.read(), "external_id")


def test_ingested_images_are_stored_unchanged_and_attached_once(
    warehouse, tmp_path, before
):
    folder = tmp_path / "x rays"
    (folder / "sub").mkdir(parents=True)
    files = {
        f"{ANA}_c.png": SAMPLE_PNG,
        f"{ANA}_a 1%.png": SAMPLE_PNG[:20],
        f"{BEN}_b.png": SAMPLE_PNG,
        f"{NEW}_a.png": SAMPLE_PNG,
        f"{ANA}_fake.png": b"made-up text",
        f"sub/{ANA}_d.png": SAMPLE_PNG,
    }
    for name, content in files.items():
        (folder / name).write_bytes(content)

    for n_added in (2, 0):
        matched_df = match_images_to_patients(
            warehouse, ingest_folder(warehouse, str(folder))
        )
        assert attach_images(warehouse, matched_df).counts["added"] == n_added

    after = read_patients_by_id(warehouse)
    existing = after[ANA]["radiographies"][:2]
    added = after[ANA]["radiographies"][2:]
    assert existing == before[ANA]["radiographies"]
    assert (after[ANA]["updated_at"], after[BEN]) == (warehouse.clock(), before[BEN])
    assert [
        (entry["object_key"], entry["ingested_at"], entry["classification"])
        for entry in added
    ] == [
        (key(ANA, suffix), "2026-04-21T12:00:00+00:00", None)
        for suffix in ("a 1%", "c")
    ]
    objects = dict(read_stored_images(warehouse, f"{ANA}/").collect())
    assert objects == {key(ANA, "c"): SAMPLE_PNG, key(ANA, "a 1%"): SAMPLE_PNG[:20]}
    assert get_skip_reasons(warehouse) == {
        f"{ANA}_fake.png": "bad signature",
        f"sub/{ANA}_d.png": "in subfolder",
        key(NEW, "a"): "no such patient",
    }


def test_concurrent_jobs_attach_image_only_once(spark, warehouse, tmp_path, before):
    file = tmp_path / f"{ANA}_c.png"
    file.write_bytes(SAMPLE_PNG)
    images_df = ingest_folder(warehouse, str(file))
    other_warehouse = Warehouse(spark, warehouse.root)
    stale_df = match_images_to_patients(warehouse, images_df)
    attach_images(other_warehouse, match_images_to_patients(other_warehouse, images_df))
    after = read_patients_by_id(warehouse)

    with pytest.raises(ConcurrentWriteError):
        attach_images(warehouse, stale_df)
    assert (
        read_patients_by_id(warehouse) == after
        and len(after[ANA]["radiographies"]) == 3
    )


def test_ingest_accepts_single_file_and_raises_if_missing(warehouse, tmp_path):
    file = tmp_path / f"{ANA}_a.png"
    with pytest.raises(FileNotFoundError):
        ingest_folder(warehouse, str(file))
    file.write_bytes(SAMPLE_PNG)
    ingest_folder(warehouse, str(file))
    catalog_df = warehouse.catalog.read().select("object_key", "ingested_at")
    assert catalog_df.collect() == [(key(ANA, "a"), warehouse.clock())]


def test_score_updates_only_matching_radiograph(warehouse, frame, before):
    prediction = {
        "p_normal": 0.4,
        "p_pneumonia": 0.25,
        "p_covid": 0.35,
        "predicted_at": PAST_TIMESTAMP,
        "model_version": "m",
    }
    scores = [
        {"score_id": 1, "object_key": object_key, **prediction}
        for object_key in (key(ANA, "b"), "unowned")
    ]
    apply_live_scores(warehouse, frame(scores, SCORE))

    prediction |= {
        "predicted_class": "COVID-19",
        "decision_rule": "covid_threshold_0.35",
    }
    before[ANA]["radiographies"][1]["classification"] = prediction
    assert read_patients_by_id(warehouse) == {
        ANA: {**before[ANA], "updated_at": warehouse.clock()},
        BEN: before[BEN],
    }
    assert get_skip_reasons(warehouse) == {"unowned": "no owner"}


def test_find_classification_by_key_defaults_to_legacy_rule(warehouse, before):
    patients_df = warehouse.patients.read()
    result_df = find_classification(patients_df, key(BEN, "z")).select(
        "external_id", "predicted_class", "decision_rule"
    )
    assert result_df.collect() == [(BEN, "Normal", "legacy_argmax")]
    assert find_classification(patients_df, key(BEN, "b")).count() == 0


def test_close_runs_is_idempotent_and_reports_unknown_runs(warehouse, frame):
    open_run(warehouse, "manual", "known")
    finish_events = [
        {
            "call_id": 2,
            "run_id": "known",
            "finished_at": PAST_TIMESTAMP,
            "status": "success",
            "records_processed": 0,
        },
        {
            "call_id": 1,
            "run_id": "known",
            "finished_at": PAST_TIMESTAMP,
            "status": "failed",
            "error_message": "made-up",
        },
        {
            "call_id": 3,
            "run_id": "unknown",
            "finished_at": PAST_TIMESTAMP,
            "status": "success",
        },
    ]
    for _ in range(2):
        close_runs(warehouse, frame(finish_events, RUN_FINISH))
        runs_df = warehouse.runs.read().select(
            "run_id", "status", "finished_at", "error_message"
        )
        assert runs_df.collect() == [("known", "success", PAST_TIMESTAMP, "made-up")]
    assert get_skip_reasons(warehouse) == {"call 3 for unknown": "unknown run"}
