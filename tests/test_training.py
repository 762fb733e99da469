"""Tests for model training and the jobs that use a saved model."""

import json
import shutil
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    collect_by_key,
    get_skip_reasons,
    rows_of,
    get_sample_folder,
    read_table_rows,
)
from wardflow.functions.decisions import CLASSES, PROBABILITY_COLUMNS
from wardflow.plans.radiographs.ingest import ingest_files
from wardflow.plans.training import diagnosis, fitting, jobs, queries
from wardflow.plans.training.classifier import (
    METADATA_FILE,
    WEIGHTS_FILE,
    ModelNotAvailableError,
    load_model,
)
from wardflow.schemas import IMAGE_FILE, PATIENT_DOCUMENT
from wardflow.sources.tables import read_table, scratch_warehouse
from wardflow.storage.folder import Folder


@pytest.fixture(scope="module")
def files(spark):
    return read_table(spark, get_sample_folder("sf0.1"), "dataset_files")


@pytest.fixture(scope="module")
def trained(spark, files, tmp_path_factory):
    warehouse = scratch_warehouse(spark)
    model_dir = tmp_path_factory.mktemp("model")
    return (
        model_dir,
        rows_of(jobs.train_model(warehouse, files, str(model_dir))),
        get_skip_reasons(warehouse),
    )


def replay_early_stopping(history):
    """Assert that the training history ends exactly where early stopping requires and return the best epoch's row."""
    best = history[0]
    for row in history[1:]:
        assert row["epoch"] - best["epoch"] <= 5
        best = row if row["val_loss"] < best["val_loss"] - 0.001 else best
    assert [row["epoch"] for row in history] == list(range(min(best["epoch"] + 6, 35)))
    assert [row for row in history if row["kept"]] == [best]
    return best


def test_model_meets_accuracy_and_per_class_recall_on_test_split(trained):
    model_dir, scored, _ = trained
    test_counts = Counter(
        (row["label"], row["predicted_class"])
        for row in scored
        if row["split"] == "test"
    )
    matrix = np.array(
        [
            [test_counts[actual, predicted] for predicted in CLASSES]
            for actual in CLASSES
        ]
    )

    assert matrix.sum() > 300 and matrix.trace() / matrix.sum() > 0.9
    assert (matrix.diagonal() / matrix.sum(axis=1)).min() > 0.8
    assert (
        json.loads((model_dir / "metrics.json").read_text())["confusion_matrix"]
        == matrix.tolist()
    )
    assert all(
        sum(row[name] for name in PROBABILITY_COLUMNS) == pytest.approx(1)
        for row in scored
    )


def test_every_discovered_image_is_scored_or_skipped_with_reason(spark, trained):
    _, scored, skip_reasons = trained
    discovered = collect_by_key(
        queries.dataset_discover(spark, get_sample_folder("sf0.1")), "path"
    )
    assert sorted([*skip_reasons, *[row["path"] for row in scored]]) == sorted(
        discovered
    )
    assert set(skip_reasons.values()) == {"empty", "undecodable", "too small"}


def test_logged_losses_match_saved_model(spark, trained):
    model_dir, scored, _ = trained
    history = rows_of(fitting.read_log(spark, Folder(str(model_dir))))
    best = replay_early_stopping(history)
    class_sizes = Counter(row["label"] for row in scored if row["split"] == "train")

    for split, column, exponent in [("train", "loss", -0.5), ("val", "val_loss", 0)]:
        rows = [row for row in scored if row["split"] == split]
        losses = [
            -np.log(row[PROBABILITY_COLUMNS[CLASSES.index(row["label"])]])
            for row in rows
        ]
        weights = [class_sizes[row["label"]] ** exponent for row in rows]
        assert best[column] == pytest.approx(np.average(losses, weights=weights))
    assert history[-1]["loss"] < history[0]["loss"]
    training_metadata = load_model(Folder(str(model_dir)))[1]["training"]
    assert (training_metadata["epochs_run"], training_metadata["kept_epoch"]) == (
        len(history),
        best["epoch"],
    )
    assert (training_metadata["n_shards"], training_metadata["validated_on"]) == (
        8,
        "val",
    )


def test_missing_validation_split_warns_and_falls_back_to_train(
    spark, warehouse, tmp_path, caplog
):
    images_df = jobs.prepare_dataset(
        warehouse,
        read_table(spark, get_sample_folder("sf0.001"), "dataset_files"),
        seed=7,
    )
    fitting.fit(
        images_df.filter("split = 'train'"),
        Folder(str(tmp_path)),
        fitting.TrainingSettings(max_epochs=1),
    )
    assert (
        fitting.summarise_log(fitting.read_log(spark, Folder(str(tmp_path))))
        .first()
        .validated_on
        == "train"
    )
    assert "no validation picture" in caplog.text


def test_training_is_independent_of_test_images_and_partitioning(
    spark, warehouse, tmp_path, monkeypatch
):
    images_df = jobs.prepare_dataset(
        warehouse,
        read_table(spark, get_sample_folder("sf0.01"), "dataset_files"),
        seed=7,
    )
    masked_thumbnail = when(col("split") != "test", col("thumbnail"))
    settings = fitting.TrainingSettings(seed=7, max_epochs=2, weight_mode="balanced")
    baseline_model, variant_model = (
        fitting.fit(df, Folder(str(tmp_path)), settings)
        for df in (
            images_df,
            images_df.withColumn("thumbnail", masked_thumbnail).repartition(3),
        )
    )
    assert baseline_model.version == variant_model.version
    assert fitting.read_log(spark, Folder(str(tmp_path))).count() == 2
    monkeypatch.setattr(fitting, "PARTS_PER_SUM", 2)
    assert np.allclose(
        fitting.fit(images_df, Folder(str(tmp_path)), settings).weights,
        baseline_model.weights,
    )


def test_reevaluation_reproduces_report_without_modifying_model(
    warehouse, files, trained, tmp_path
):
    def read_contents(folder):
        return {file.name: file.read_bytes() for file in folder.iterdir()}

    model_dir = Path(
        shutil.copytree(
            trained[0], tmp_path / "model", ignore=shutil.ignore_patterns("report.md")
        )
    )
    jobs.reevaluate_model(warehouse, files.repartition(5), str(model_dir))
    assert read_contents(model_dir) == read_contents(trained[0])


def test_classify_images_persists_same_probabilities_as_training(
    warehouse, frame, trained
):
    model_dir, scored, _ = trained
    reference_row = scored[0]
    contents = {
        file["path"]: file["content"]
        for file in read_table_rows(get_sample_folder("sf0.1"), "dataset_files")
    }
    image_bytes = contents[reference_row["path"]]
    radiographs = [{"object_key": key} for key in ("owned", "broken", "other")]
    warehouse.patients.upsert(
        frame(
            [{"external_id": "HOSP-000001", "radiographies": radiographs}],
            PATIENT_DOCUMENT,
        )
    )
    images = {"owned": image_bytes, "stray": image_bytes, "broken": image_bytes[:50]}
    images_df = frame(
        [{"object_key": k, "content": c} for k, c in images.items()],
        "object_key string, content binary",
    )

    results = collect_by_key(
        jobs.classify_images(warehouse, images_df, str(model_dir)), "object_key"
    )

    prediction = {
        name: reference_row[name] for name in (*PROBABILITY_COLUMNS, "predicted_class")
    }
    prediction["decision_rule"] = "covid_threshold_0.35"
    assert results["owned"] == {
        "object_key": "owned",
        "outcome": "classified",
        **prediction,
    }
    assert results["stray"] == {
        "object_key": "stray",
        "outcome": "no owner",
        **dict.fromkeys(prediction),
    }
    assert get_skip_reasons(warehouse) == {
        "stray": "no owner",
        "broken": "invalid image",
    }
    metadata = {
        "predicted_at": warehouse.clock(),
        "model_version": load_model(Folder(str(model_dir)))[0].version,
    }
    (document,) = rows_of(warehouse.patients.read())
    assert [entry["classification"] for entry in document["radiographies"]] == [
        {**prediction, **metadata},
        None,
        None,
    ]


def test_classify_keys_handles_backlog_and_explicit_keys(
    warehouse, frame, files, trained
):
    model_dir, scored, _ = trained
    image_bytes = files.filter(col("path") == scored[0]["path"]).first().content
    valid_key, corrupt_key, orphan_key, missing_key = (
        f"HOSP-000001/HOSP-000001_{name}.png" for name in "abcd"
    )
    images = {
        valid_key: image_bytes,
        corrupt_key: image_bytes[:50],
        orphan_key: image_bytes,
    }
    ingest_files(
        warehouse,
        frame(
            [{"path": k.split("/")[1], "content": c} for k, c in images.items()],
            IMAGE_FILE,
        ),
    )
    legacy_key = valid_key.replace("HOSP-000001/", "legacy/")
    radiographs = [
        {"object_key": key}
        for key in (
            valid_key,
            valid_key,
            corrupt_key,
            missing_key,
            legacy_key,
            "",
            None,
        )
    ]
    warehouse.patients.upsert(
        frame(
            [{"external_id": "HOSP-000001", "radiographies": radiographs}],
            PATIENT_DOCUMENT,
        )
    )

    def classify(keys_df=None):
        results_df = jobs.classify_keys(warehouse, str(model_dir), keys_df)
        return {
            row.object_key: (row.outcome, row.p_covid) for row in results_df.collect()
        }

    failures = {
        corrupt_key: ("invalid image", None),
        missing_key: ("not found", None),
        legacy_key: ("not found", None),
    }
    assert classify() == {valid_key: ("classified", scored[0]["p_covid"]), **failures}
    assert classify() == failures
    explicit_keys_df = frame(
        [{"object_key": key} for key in (orphan_key, "../outside")], "object_key string"
    )
    assert classify(explicit_keys_df) == {
        orphan_key: ("no owner", None),
        "../outside": ("not found", None),
    }
    assert warehouse.notices.read().count() == 5


def test_diagnosis_reads_saved_report_and_distinguishes_missing_from_corrupt(
    spark, files, trained, tmp_path, caplog
):
    model_dir = Path(shutil.copytree(trained[0], tmp_path / "model"))
    sizes = Counter((row["label"], row["split"]) for row in trained[1])
    report = json.loads((model_dir / "metrics.json").read_text())
    report["per_class"]["Pneumonia"]["recall"] = 0.0
    (model_dir / "metrics.json").write_text(json.dumps(report))

    diagnostics = diagnosis.diagnose_model(files, str(model_dir)).collect()
    for index, (label, row) in enumerate(zip(CLASSES, diagnostics, strict=True)):
        assert row[:5] == (
            label,
            index,
            sizes[label, "train"],
            sizes[label, "val"],
            sizes[label, "test"],
        )
        assert all(
            row[name] == report["per_class"][label][name]
            for name in ("precision", "recall")
        )
        assert (row.macro_f1, row.degenerate, row.flat_inputs) == (
            report["macro_f1"],
            True,
            False,
        )
    assert "recall of Pneumonia is zero" in caplog.text
    assert (
        not diagnosis.check_trained_model_health(spark, str(trained[0]))
        .first()
        .degenerate
    )

    no_metrics_dir = Path(
        shutil.copytree(
            model_dir, tmp_path / "bare", ignore=shutil.ignore_patterns("metrics.json")
        )
    )
    (model_dir / "metrics.json").write_text('{"made-up damage')
    for folder, status in [(no_metrics_dir, "missing"), (model_dir, "corrupt")]:
        with pytest.raises(diagnosis.ReportNotAvailableError, match=f"is {status}"):
            diagnosis.diagnose_model(files, str(folder))


@pytest.mark.parametrize("present", [WEIGHTS_FILE, METADATA_FILE])
def test_load_model_requires_weights_and_metadata(trained, tmp_path, present):
    shutil.copy(trained[0] / present, tmp_path)
    with pytest.raises(ModelNotAvailableError):
        load_model(Folder(str(tmp_path)))


@pytest.mark.parametrize(
    "wrong", [{"weight_mode": "cubic"}, {"max_epochs": 0}, {"n_shards": 0}]
)
def test_invalid_training_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        fitting.TrainingSettings(**wrong)


def test_training_fails_on_empty_dataset(spark, empty_dir):
    with pytest.raises(ValueError, match="no usable training picture"):
        queries.train_classifier(spark, empty_dir)


def test_training_log_query_handles_edge_case_images(spark, awkward_dir):
    assert np.isfinite(
        replay_early_stopping(rows_of(queries.training_log(spark, awkward_dir)))[
            "val_loss"
        ]
    )


def test_reevaluation_query_handles_edge_case_images(spark, awkward_dir):
    rows = queries.regenerate_evaluation(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        product(["argmax", "covid_threshold_0.35"], CLASSES)
    )
    assert all(
        0 < row.support == row.as_normal + row.as_pneumonia + row.as_covid
        for row in rows
    )


def test_classification_query_handles_edge_case_images(spark, awkward_dir):
    rows = queries.classify_radiographs(spark, awkward_dir).collect()
    outcomes = {(row.outcome, row.predicted_class is not None) for row in rows}
    assert outcomes == {
        ("classified", True),
        ("no owner", False),
        ("invalid image", False),
    }
