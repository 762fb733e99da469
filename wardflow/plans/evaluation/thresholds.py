"""Evaluate and select COVID-19 decision thresholds, trading off false negatives against false positives."""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, when

from wardflow.functions.basics import safe_divide
from wardflow.functions.decisions import (
    CLASSES,
    COVID,
    NORMAL,
    PNEUMONIA,
    argmax_class,
    threshold_class,
)
from wardflow.operators.ordering import with_ordered_windows
from wardflow.plans.evaluation.metrics import TEST, VALIDATION, class_metric, evaluate

CANDIDATE_PERCENTS = (20, 25, 30, 35, 40, 45, 50)

# An eligible threshold must beat argmax on macro-F1 and stay strictly within these limits.
MIN_COVID_PRECISION = Fraction(75, 100)
MAX_NORMAL_RECALL_LOSS = Fraction(5, 100)

_BASELINE = -1

Matrix = list[list[int]]


def evaluate_thresholds(cases: DataFrame) -> DataFrame:
    """Compute each model's metrics at every candidate threshold."""
    return evaluate(cases, _candidate_rules(), ["model_version"]).select(
        "model_version",
        col("rule").alias("threshold_pct"),
        "n_cases",
        "accuracy",
        "macro_f1",
        class_metric(COVID, "precision").alias("covid_precision"),
        class_metric(COVID, "recall").alias("covid_recall"),
        class_metric(NORMAL, "recall").alias("normal_recall"),
        class_metric(PNEUMONIA, "recall").alias("pneumonia_recall"),
    )


def select_threshold(cases: DataFrame) -> DataFrame:
    """Select each model's lowest eligible threshold on validation cases and report its test metrics."""
    split, rule = col("split"), col("rule")
    # Each window partition has only one row per split and rule.
    model_window = Window.partitionBy("model_version")
    baseline = F.max(
        when((split == VALIDATION) & (rule == _BASELINE), col("matrix"))
    ).over(model_window)

    def get_selected_metric(split_name: str, metric: Column) -> Column:
        return F.max(when((split == split_name) & (rule == col("choice")), metric))

    return (
        evaluate(
            cases,
            {**_candidate_rules(), _BASELINE: argmax_class()},
            ["model_version", "split"],
        )
        .withColumn("baseline", baseline)
        .filter(col("baseline").isNotNull())
        .withColumn(
            "eligible",
            (split == VALIDATION)
            & arrow_udf(_are_eligible, "boolean")("matrix", "baseline"),
        )
        .withColumn("choice", F.min(when(col("eligible"), rule)).over(model_window))
        .groupBy("model_version")
        .agg(
            count_if("eligible").cast("int").alias("n_eligible"),
            (F.max("choice") / 100).alias("threshold"),
            get_selected_metric(VALIDATION, class_metric(COVID, "recall")).alias(
                "val_covid_recall"
            ),
            get_selected_metric(TEST, col("accuracy")).alias("test_accuracy"),
            get_selected_metric(TEST, col("macro_f1")).alias("test_macro_f1"),
            get_selected_metric(TEST, class_metric(COVID, "precision")).alias(
                "test_covid_precision"
            ),
            get_selected_metric(TEST, class_metric(COVID, "recall")).alias(
                "test_covid_recall"
            ),
        )
    )


def is_eligible(candidate: Matrix, baseline: Matrix) -> bool:
    """Apply the clinical criteria to two confusion matrices. Exact fractions stop ties passing by rounding error."""
    macro_f1, covid_precision, normal_recall = _exact_metrics(candidate)
    baseline_f1, _, baseline_recall = _exact_metrics(baseline)
    return (
        macro_f1 > baseline_f1
        and covid_precision > MIN_COVID_PRECISION
        and baseline_recall - normal_recall < MAX_NORMAL_RECALL_LOSS
    )


def compute_covid_curve(cases: DataFrame) -> DataFrame:
    """Compute precision, recall and false positive rate per model, thresholding at each distinct `p_covid`."""
    is_covid = col("true_class") == COVID
    threshold_counts = cases.groupBy(
        "model_version", col("p_covid").alias("threshold")
    ).agg(count_if(is_covid).alias("covid"), count_if(~is_covid).alias("other"))
    curve = with_ordered_windows(
        threshold_counts,
        [-col("threshold")],
        within=["model_version"],
        running={"true_positives": col("covid"), "false_positives": col("other")},
        totals={"all_covid": col("covid"), "all_other": col("other")},
    )
    true_positives = col("true_positives")
    false_positives = col("false_positives")
    return curve.select(
        "model_version",
        "threshold",
        true_positives,
        false_positives,
        safe_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        safe_divide(true_positives, col("all_covid")).alias("recall"),
        safe_divide(false_positives, col("all_other")).alias("false_positive_rate"),
    )


def _candidate_rules() -> dict[int, Column]:
    return {percent: threshold_class(percent / 100) for percent in CANDIDATE_PERCENTS}


def _are_eligible(candidates: pa.Array, baselines: pa.Array) -> pa.Array:
    return pa.array(
        map(is_eligible, candidates.to_pylist(), baselines.to_pylist()), pa.bool_()
    )


def _exact_metrics(matrix: Matrix) -> tuple[Fraction, Fraction, Fraction]:
    """Return macro-F1, COVID-19 precision and Normal recall as exact fractions."""
    support = [sum(row) for row in matrix]
    n_predicted = [sum(column) for column in zip(*matrix)]
    f1_scores = [
        Fraction(2 * matrix[i][i], n + n_predicted[i])
        for i, n in enumerate(support)
        if n + n_predicted[i]
    ]
    covid_index = CLASSES.index(COVID)
    normal_index = CLASSES.index(NORMAL)
    return (
        sum(f1_scores) / len(f1_scores),
        Fraction(matrix[covid_index][covid_index], n_predicted[covid_index] or 1),
        Fraction(matrix[normal_index][normal_index], support[normal_index] or 1),
    )
