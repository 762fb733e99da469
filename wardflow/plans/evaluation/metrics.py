"""Confusion matrices and the classification metrics derived from them.

Cases are aggregated in one pass into a 3x3 matrix per group and decision rule. All metrics derive from those counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    count_if,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from wardflow.functions.basics import safe_divide
from wardflow.functions.decisions import (
    ARGMAX_RULE,
    CLASSES,
    PROBABILITY_COLUMNS,
    THRESHOLD_RULE,
    argmax_class,
    has_valid_probabilities,
    threshold_class,
)
from wardflow.operators.dedup import latest_per_key

TRAIN, VALIDATION, TEST = "train", "val", "test"
PREDICTED_COUNT_COLUMNS = ("as_normal", "as_pneumonia", "as_covid")


def with_predicted_classes(scores: DataFrame) -> DataFrame:
    """Return each score's predicted class under the threshold and argmax rules, or null for invalid probabilities."""
    is_valid = has_valid_probabilities()
    predictions = scores.select(
        "score_id",
        "object_key",
        when(is_valid, threshold_class()).alias("rule_class"),
        when(is_valid, argmax_class()).alias("argmax_class"),
    )
    return predictions.distinct().withColumn(
        "differs", col("rule_class") != col("argmax_class")
    )


def get_labelled_cases(
    scores: DataFrame, splits: Sequence[str] = (VALIDATION, TEST)
) -> DataFrame:
    """Return the latest valid, labelled score for each model, split and image."""
    keys = ["model_version", "split", "object_key"]
    valid_scores = scores.filter(
        col("split").isin(*splits)
        & col("true_class").isin(*CLASSES)
        & has_valid_probabilities()
    )
    return latest_per_key(valid_scores, keys, ["predicted_at", "score_id"]).select(
        *keys, "true_class", *PROBABILITY_COLUMNS
    )


def production_rule() -> dict[str, Column]:
    """Return the decision rule used in production, keyed by name."""
    return {THRESHOLD_RULE: threshold_class()}


def both_rules() -> dict[str, Column]:
    """Return the production rule and the argmax baseline, keyed by name."""
    return {**production_rule(), ARGMAX_RULE: argmax_class()}


def evaluate(
    cases: DataFrame, rules: Mapping[str | int, Column], by: Sequence[str]
) -> DataFrame:
    """Return one row per group and `rule`, with `matrix`, `per_class`, `n_cases`, `accuracy` and `macro_f1`.

    `matrix[actual][predicted]` and `per_class` follow the order of `CLASSES`. A metric is 0 if its denominator is 0.
    Macro-F1 averages over the classes present in the true or predicted labels.
    """
    n_classes = len(CLASSES)
    cell_index = _class_index(col("true_class")) * n_classes + _class_index(
        col("decision")
    )
    counts = [count_if(col("cell") == index) for index in range(n_classes * n_classes)]
    matrix = array(
        *[
            array(*counts[start : start + n_classes])
            for start in range(0, n_classes * n_classes, n_classes)
        ]
    )
    predictions = [
        struct(lit(rule).alias("rule"), prediction.alias("decision"))
        for rule, prediction in rules.items()
    ]

    n_cases = _sum(col("per_class.support"))
    n_present_classes = size(
        F.filter("per_class", lambda entry: entry["support"] + entry["decided"] > 0)
    )
    return (
        cases.select(*by, "true_class", inline(array(*predictions)))
        .select(*by, "rule", cell_index.alias("cell"))
        .groupBy(*by, "rule")
        .agg(matrix.alias("matrix"))
        .withColumn("per_class", transform("matrix", _class_metrics))
        .withColumns(
            {
                "n_cases": n_cases,
                "accuracy": safe_divide(_sum(col("per_class.right")), n_cases),
                "macro_f1": safe_divide(_sum(col("per_class.f1")), n_present_classes),
            }
        )
    )


def build_class_report(evaluation: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and class, with per-class metrics and the group's overall metrics."""
    return evaluation.select(*by, inline("per_class"), "accuracy", "macro_f1").select(
        *by, "label", "support", "precision", "recall", "f1", "accuracy", "macro_f1"
    )


def build_confusion_rows(evaluation: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and true class, with counts by predicted class, support, false negatives and recall."""
    return evaluation.select(*by, inline(arrays_zip("matrix", "per_class"))).select(
        *by,
        col("per_class.label").alias("true_class"),
        *[
            col("matrix")[index].alias(name)
            for index, name in enumerate(PREDICTED_COUNT_COLUMNS)
        ],
        "per_class.support",
        (col("per_class.support") - col("per_class.right")).alias("missed"),
        "per_class.recall",
    )


def compare_rules(cases: DataFrame) -> DataFrame:
    """Return each model's metrics under argmax and under the production rule, and the difference between them."""

    def build_metric_struct(metric: str, label: str, value: Column) -> Column:
        return struct(
            lit(metric).alias("metric"), lit(label).alias("label"), value.alias("value")
        )

    def get_rule_value(rule: str) -> Column:
        return F.max(when(col("rule") == rule, col("value")))

    metric_structs = [
        build_metric_struct(metric, "all", col(metric))
        for metric in ("accuracy", "macro_f1")
    ] + [
        build_metric_struct(metric, label, class_metric(label, metric))
        for metric in ("precision", "recall")
        for label in CLASSES
    ]
    return (
        evaluate(cases, both_rules(), ["model_version"])
        .select("model_version", "rule", inline(array(*metric_structs)))
        .groupBy("model_version", "metric", "label")
        .agg(
            get_rule_value(ARGMAX_RULE).alias("argmax_value"),
            get_rule_value(THRESHOLD_RULE).alias("rule_value"),
        )
        .withColumn("delta", col("rule_value") - col("argmax_value"))
    )


def class_metric(label: str, metric: str) -> Column:
    """Select one class's metric from the output of `evaluate`."""
    return col("per_class")[CLASSES.index(label)][metric]


def _class_index(label: Column) -> Column:
    return array_position(lit(list(CLASSES)), label) - 1


def _class_metrics(row: Column, index: Column) -> Column:
    true_positives, support = row[index], _sum(row)
    n_predicted = _sum(transform("matrix", lambda matrix_row: matrix_row[index]))
    return struct(
        lit(list(CLASSES))[index].alias("label"),
        support.alias("support"),
        n_predicted.alias("decided"),
        true_positives.alias("right"),
        safe_divide(true_positives, n_predicted).alias("precision"),
        safe_divide(true_positives, support).alias("recall"),
        safe_divide(2 * true_positives, support + n_predicted).alias("f1"),
    )


def _sum(per_class: Column) -> Column:
    return sum(per_class[index] for index in range(len(CLASSES)))
