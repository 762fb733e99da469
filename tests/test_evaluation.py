import json
import math

import numpy as np
import pytest

from tests.support import collect_by_key, rows_of, get_sample_folder
from wardflow.functions.decisions import CLASSES, PROBABILITY_COLUMNS
from wardflow.plans.evaluation import metrics, queries, reports
from wardflow.plans.evaluation.calibration import calibrate
from wardflow.plans.evaluation.thresholds import is_eligible
from wardflow.schemas import SCORE
from wardflow.sources.tables import read_table


def make_prediction(true_index, probabilities, model="m", split="val"):
    return dict(
        zip(PROBABILITY_COLUMNS, probabilities),
        model_version=model,
        split=split,
        true_class=CLASSES[true_index],
    )


def predictions_from_confusion_matrix(matrix, model="m"):
    return [
        make_prediction(true_index, np.eye(3)[predicted_index].tolist(), model)
        for (true_index, predicted_index), count in np.ndenumerate(matrix)
        for _ in range(count)
    ]


def test_threshold_is_inclusive_and_ties_break_by_class_order(frame):
    expected = {
        (0.50, 0.14, 0.36): ("COVID-19", "Normal", True),
        (0.40, 0.25, 0.35): ("COVID-19", "Normal", True),
        (0.33, 0.33, 0.34): ("Normal", "COVID-19", True),
        (0.20, 0.40, 0.40): ("COVID-19", "Pneumonia", True),
        (0.40, 0.40, 0.20): ("Normal", "Normal", False),
        (math.nan, 0.5, 0.5): (None, None, None),
        (50.0, 20.0, 30.0): (None, None, None),
    }
    scores_df = frame(
        [
            {**make_prediction(0, probabilities), "score_id": score_id}
            for score_id, probabilities in enumerate(expected)
        ],
        SCORE,
    )
    predictions_df = (
        metrics.with_predicted_classes(scores_df)
        .orderBy("score_id")
        .select("rule_class", "argmax_class", "differs")
    )
    assert predictions_df.collect() == list(expected.values())


def test_metrics_for_known_confusion_matrix(frame):
    matrix = [[907, 17, 95], [7, 125, 3], [59, 6, 296]]
    (row,) = rows_of(
        metrics.evaluate(
            frame(predictions_from_confusion_matrix(matrix), SCORE),
            metrics.production_rule(),
            [],
        )
    )
    assert (row["accuracy"], row["macro_f1"]) == pytest.approx(
        (0.8765676568, 0.8593802522)
    )
    assert row["per_class"][2]["recall"] == 296 / 361


def test_macro_f1_excludes_absent_class(frame):
    matrix = [[3, 1, 0], [0, 2, 0], [0, 0, 0]]
    (row,) = rows_of(
        metrics.evaluate(
            frame(predictions_from_confusion_matrix(matrix), SCORE),
            metrics.production_rule(),
            [],
        )
    )
    assert row["matrix"] == matrix
    assert (row["accuracy"], row["macro_f1"]) == pytest.approx(
        (5 / 6, (6 / 7 + 4 / 5) / 2)
    )
    assert [entry["precision"] for entry in row["per_class"]] == pytest.approx(
        [1, 2 / 3, 0]
    )


@pytest.mark.parametrize(
    "candidate, eligible",
    [
        ([[31, 65, 4], [0, 100, 0], [0, 0, 90]], True),
        ([[30, 65, 5], [0, 100, 0], [0, 0, 90]], False),
        ([[35, 65, 0], [0, 71, 29], [0, 0, 90]], True),
        ([[35, 65, 0], [0, 70, 30], [0, 0, 90]], False),
        ([[35, 65, 0], [0, 100, 0], [80, 0, 10]], False),
    ],
)
def test_threshold_eligibility_bounds_are_exclusive(candidate, eligible):
    baseline = [[35, 65, 0], [0, 100, 0], [80, 0, 10]]
    for factor in (1, 10**12):
        assert (
            is_eligible(
                *[
                    (np.array(matrix) * factor).tolist()
                    for matrix in (candidate, baseline)
                ]
            )
            == eligible
        )


def test_reports_round_trip_and_status_distinguishes_missing_from_corrupt(
    frame, tmp_path
):
    zero_recall_matrix = [[3, 1, 0], [0, 2, 0], [1, 0, 0]]
    models = ["good", "../blind", "cut", "emptied", "hollow"]
    cases = [
        row
        for model in models
        for row in predictions_from_confusion_matrix(
            zero_recall_matrix if "blind" in model else np.eye(3, dtype=int), model
        )
    ]
    reports.write_reports(
        metrics.evaluate(frame(cases, SCORE), metrics.both_rules(), ["model_version"]),
        str(tmp_path),
    )

    saved_metrics = json.loads((tmp_path / "model-..%2Fblind/metrics.json").read_text())
    assert (
        saved_metrics["confusion_matrix"]
        == saved_metrics["comparison_argmax"]["confusion_matrix"]
        == zero_recall_matrix
    )
    assert (saved_metrics["classes"], saved_metrics["covid_threshold"]) == (
        list(CLASSES),
        0.35,
    )
    markdown = (tmp_path / "model-..%2Fblind/report.md").read_text()
    assert "| Normal | 0.7500 | 0.7500 | 0.7500 | 4 | 3 | 1 | 0 |" in markdown

    # Simulate corrupt reports: truncated JSON, an empty file and missing fields.
    for model, text in {
        "cut": json.dumps(saved_metrics)[:-9],
        "emptied": "",
        "hollow": '{"accuracy": 1}',
    }.items():
        (tmp_path / f"model-{model}/metrics.json").write_text(text)
    models_df = frame(
        [{"model_version": model} for model in [*models, "absent"]],
        "model_version string",
    )
    health_df = reports.check_model_health(
        reports.read_reports(models_df, str(tmp_path))
    )
    columns = [
        "model_version",
        "report_status",
        "n_cases",
        "zero_recall_classes",
        "degenerate",
    ]
    assert health_df.select(columns).collect() == [
        ("good", "ok", 3, [], False),
        ("../blind", "ok", 7, ["COVID-19"], True),
        *[(model, "corrupt", None, None, None) for model in models[2:]],
        ("absent", "missing", None, None, None),
    ]


def log_loss(cases, temperature):
    scaled_scores = np.maximum(
        [[row[name] for name in PROBABILITY_COLUMNS] for row in cases], 1e-6
    ) ** (1 / temperature)
    true_class_scores = scaled_scores[
        range(len(cases)), [CLASSES.index(row["true_class"]) for row in cases]
    ]
    return -np.log(true_class_scores / scaled_scores.sum(axis=1)).mean()


def search_temperature(cases):
    low, high = 0.05, 20.0
    for _ in range(80):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (
            (low, right)
            if log_loss(cases, left) <= log_loss(cases, right)
            else (left, high)
        )
    return low


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_calibration_matches_reference_ternary_search(spark, awkward_dir, tables):
    folder = awkward_dir if tables == "awkward" else get_sample_folder("sf0.01")
    cases = rows_of(
        metrics.get_labelled_cases(read_table(spark, folder, "xray_scores"))
    )
    calibrations = collect_by_key(
        queries.calibrate_scores(spark, folder), "model_version"
    )

    assert calibrations.keys() == {
        row["model_version"] for row in cases if row["split"] == "val"
    }
    for model, result in calibrations.items():
        model_cases = [row for row in cases if row["model_version"] == model]
        splits = {
            split: [row for row in model_cases if row["split"] == split]
            for split in ("val", "test")
        }
        assert result["n_val"] == len(splits["val"])
        assert result["temperature"] == pytest.approx(
            search_temperature(splits["val"]), rel=1e-6
        )
        for split, rows in splits.items():
            expected = [
                pytest.approx(log_loss(rows, t)) if rows else None
                for t in (1, result["temperature"])
            ]
            assert [
                result[f"{split}_loss_before"],
                result[f"{split}_loss_after"],
            ] == expected


def test_temperatures_for_degenerate_and_already_calibrated_models(frame):
    cases = [
        make_prediction(0, (0.3, 0.3, 0.3), "indifferent"),
        make_prediction(0, (1.0, 0.0, 0.0), "always right"),
        make_prediction(1, (1.0, 0.0, 0.0), "always wrong"),
        *[
            make_prediction(true_index, (0.5, 0.25, 0.25), "calibrated")
            for true_index in (0, 0, 1, 2)
        ],
        make_prediction(0, (0.5, 0.25, 0.25), "never validated", "test"),
    ]
    temperatures = dict(
        calibrate(frame(cases, SCORE)).select("model_version", "temperature").collect()
    )
    expected = {
        "indifferent": 1,
        "always right": 0.05,
        "always wrong": 20,
        "calibrated": 1,
    }
    assert temperatures == pytest.approx(expected, rel=1e-9)
