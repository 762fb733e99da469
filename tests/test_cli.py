"""End-to-end tests for the CLI. All patient data is synthetic."""

import json

import pytest

from tests.samples import ADMISSIONS_CSV, PATIENTS_CSV, make_triage_form
from tests.support import get_sample_folder, read_table_rows
from wardflow.cli import main


@pytest.fixture
def wardflow(spark, tmp_path, capsys):
    def run(*args):
        main(["--warehouse", str(tmp_path / "warehouse"), *map(str, args)])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


def write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def test_raw_files_to_reports_end_to_end(wardflow, tmp_path):
    write(tmp_path / "inbox/1/patients.csv", PATIENTS_CSV)
    wardflow("watch-inbox", tmp_path / "inbox")
    assert wardflow("list", "patients") == []
    admissions_path = write(tmp_path / "inbox/1/admissions.csv", ADMISSIONS_CSV)
    wardflow("watch-inbox", tmp_path / "inbox")
    assert [row["department"] for row in wardflow("list", "admissions")] == ["UCI"]

    summary = wardflow("load", tmp_path / "inbox/1/patients.csv", admissions_path)
    assert {row["dimension"]: row["valid"] for row in summary} == {
        "patients": 2,
        "admissions": 1,
    }
    (latest_run,) = wardflow("status")
    (status,) = wardflow("status", "--run-id", latest_run["run_id"])
    assert (status["status"], status["patients_stored"], status["rejects_stored"]) == (
        "success",
        2,
        6,
    )
    wardflow("compact")
    assert [row["trigger_type"] for row in wardflow("runs")] == ["manual", "watcher"]
    assert (
        len(wardflow("quality"))
        == len(wardflow("quality", "--dimension", "patients"))
        == 2
    )

    forms_path = write(
        tmp_path / "forms.json",
        json.dumps(
            make_triage_form(1, systolic_bp=70),
            default=lambda timestamp: timestamp.isoformat(),
        ),
    )
    assert [row["external_id"] for row in wardflow("triage", forms_path)] == [
        "TRIAGE-20250228-0001"
    ]
    assert wardflow("patient", "TRIAGE-20250228-0001")[0]["triage"]["reasons"] == [
        "sbp_lt_90"
    ]
    assert [row["severity"] for row in wardflow("alerts", "--since", "2025-01-01")] == [
        "critical"
    ] + ["medium"] * 4
    assert [
        (row["critical"], row["runs_last_24h"]) for row in wardflow("overview")
    ] == [(0, 2)]
    assert [row["kind"] for row in wardflow("timeline", "--date", "2025-02-28")] == [
        "triage"
    ]

    assert (
        wardflow("report", tmp_path / "reports", "--date", "2025-02-28")[0]["grave"]
        == 1
    )
    assert sorted(file.name for file in (tmp_path / "reports").iterdir()) == [
        "2025-02-28.json",
        "2025-02-28.md",
    ]


def test_image_classification_end_to_end(wardflow, tmp_path):
    for file in read_table_rows(get_sample_folder("sf0.001"), "dataset_files"):
        write(tmp_path / "dataset" / file["path"], file["content"])
    image_bytes = min((tmp_path / "dataset/Normal/images").glob("*.png")).read_bytes()
    raw_files = {
        "patients.csv": PATIENTS_CSV,
        "admissions.csv": ADMISSIONS_CSV,
        "images/HOSP-000001_a.png": image_bytes,
    }
    for name, content in raw_files.items():
        write(tmp_path / "raw" / name, content)

    assert wardflow("bootstrap", tmp_path / "raw")[0]["added"] == 1
    assert wardflow(
        "ingest-images", write(tmp_path / "HOSP-000002_a.png", image_bytes)
    )[0]["is_new"]
    wardflow(
        "watch-images",
        write(tmp_path / "landing/HOSP-000002_b.png", image_bytes).parent,
    )

    history = wardflow(
        "train",
        tmp_path / "dataset",
        tmp_path / "model",
        "--max-epochs",
        2,
        "--weight-mode",
        "none",
    )
    assert [row["epoch"] for row in history] == [0, 1]
    assert len(wardflow("reevaluate", tmp_path / "dataset", tmp_path / "model")) == 6
    first, second = wardflow("classify", tmp_path / "model", "--prefix", "HOSP-000002/")
    assert (
        first["p_covid"]
        == second["p_covid"]
        == wardflow("classification", first["object_key"])[0]["p_covid"]
    )
    assert [
        row["predicted_class"] is None for row in wardflow("list", "radiographs")
    ] == [True, False, False]
    assert [
        row["outcome"] for row in wardflow("classify-keys", tmp_path / "model")
    ] == ["classified"]
    assert [
        row["outcome"]
        for row in wardflow("classify-keys", tmp_path / "model", "unknown")
    ] == ["not found"]
    assert wardflow("notices")[-1]["item"] == "unknown"
    (health,) = wardflow("model-health", tmp_path / "model")
    diagnostics = wardflow("diagnose", tmp_path / "dataset", tmp_path / "model")
    assert (
        health["report_status"] == "ok"
        and [row["label"] for row in diagnostics] == health["classes"]
    )


def test_large_result_is_not_truncated(wardflow):
    folder = get_sample_folder("sf0.001")
    assert (
        len(wardflow("query", "validate_admissions", folder))
        == len(read_table_rows(folder, "admission_rows"))
        > 1_001
    )


def test_named_query_can_be_written_as_parquet(wardflow, spark, tmp_path):
    assert "triage_rule_hits" in [row["name"] for row in wardflow("queries")]
    assert (
        wardflow(
            "--output",
            tmp_path / "hits",
            "query",
            "triage_rule_hits",
            get_sample_folder("sf0.001"),
        )
        == []
    )
    assert (
        spark.read.parquet(str(tmp_path / "hits")).count()
        == len(wardflow("triage-rules"))
        == 11
    )


def test_malformed_date_is_rejected(wardflow, tmp_path):
    with pytest.raises(SystemExit):
        wardflow("report", tmp_path, "--date", "20/05/2026")
