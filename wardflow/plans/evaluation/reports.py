"""Each model's evaluation report, as metrics.json for machines and report.md for people."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    collect_list,
    concat,
    forall,
    from_json,
    lit,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    url_encode,
    when,
)
from pyspark.sql.types import MapType, StringType

from wardflow.functions.decisions import (
    ARGMAX_RULE,
    CLASSES,
    COVID_THRESHOLD,
    THRESHOLD_RULE,
)
from wardflow.schemas import DOUBLE, LONG, TEXT, build_struct
from wardflow.storage.files import for_each_partition, get_files
from wardflow.storage.folder import Folder, resolve_executor_folder
from wardflow.storage.tables import create_literal_df

METRICS_FILE = "metrics.json"
MARKDOWN_FILE = "report.md"
READABLE = "ok"
MISSING = "missing"
CORRUPT = "corrupt"

# A three-class model below this performs no better than chance.
MIN_MACRO_F1 = 0.35

_CLASS_METRICS_SCHEMA = build_struct(
    precision=DOUBLE, recall=DOUBLE, f1=DOUBLE, support=LONG
)
_SAVED_METRICS_SCHEMA = build_struct(
    accuracy=DOUBLE,
    macro_f1=DOUBLE,
    per_class=MapType(StringType(), _CLASS_METRICS_SCHEMA),
)


def build_report(model_version: str, rule_results: list[dict]) -> dict:
    """The content of metrics.json, from a model's two rows of `evaluate`."""
    sections = {
        result["rule"]: {
            "accuracy": result["accuracy"],
            "macro_f1": result["macro_f1"],
            "per_class": {
                entry["label"]: {
                    name: entry[name] for name in _CLASS_METRICS_SCHEMA.names
                }
                for entry in result["per_class"]
            },
            "confusion_matrix": result["matrix"],
        }
        for result in rule_results
    }
    return {
        "model_version": model_version,
        "classes": list(CLASSES),
        "decision_rule": THRESHOLD_RULE,
        "covid_threshold": COVID_THRESHOLD,
        **sections[THRESHOLD_RULE],
        "comparison_argmax": sections[ARGMAX_RULE],
    }


def save_report(report: dict, folder: Folder) -> None:
    """Write a report as JSON and Markdown, overwriting any existing files."""
    folder.write(METRICS_FILE, json.dumps(report, indent=2))
    folder.write(MARKDOWN_FILE, "\n".join(_markdown_lines(report)))


def write_reports(evaluation: DataFrame, folder_uri: str) -> None:
    """Write each model's report to its own subfolder, given its test evaluation under both rules."""
    root_uri = resolve_executor_folder(evaluation.sparkSession, folder_uri).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        for model in (row for batch in batches for row in batch.to_pylist()):
            report = build_report(model["model_version"], model["by_rule"])
            save_report(report, Folder(f"{root_uri}/{model['subfolder']}"))

    rule_result = struct("rule", "accuracy", "macro_f1", "per_class", "matrix")
    by_model = evaluation.groupBy("model_version").agg(
        collect_list(rule_result).alias("by_rule")
    )
    for_each_partition(
        by_model.withColumn("subfolder", _model_subfolder()), write_partition
    )


def read_reports(models: DataFrame, folder_uri: str) -> DataFrame:
    """Read the saved metrics of each `model_version`, with a `report_status` of 'ok', 'missing' or 'corrupt'.

    `per_class` follows the order of `CLASSES`. All metrics are null unless the status is 'ok'.
    """
    metrics_path = concat(_model_subfolder(), lit(f"/{METRICS_FILE}"))
    return _read_metrics(
        models.select("model_version", metrics_path.alias("file")), folder_uri
    )


def read_report(spark: SparkSession, folder_uri: str, model_version: str) -> DataFrame:
    """Read a single report stored directly in `folder_uri`, such as a trained model's folder. See `read_reports`."""
    report_file = {"model_version": model_version, "file": METRICS_FILE}
    return _read_metrics(
        create_literal_df(
            spark, [report_file], build_struct(model_version=TEXT, file=TEXT)
        ),
        folder_uri,
    )


def check_model_health(reports: DataFrame) -> DataFrame:
    """Flag models from `read_reports` that perform no better than chance or have zero recall for any class."""
    low_macro_f1 = col("macro_f1") < MIN_MACRO_F1
    zero_recall_classes = F.filter("per_class", lambda entry: entry["recall"] == 0)[
        "label"
    ]
    return reports.select(
        "model_version",
        "report_status",
        aggregate(
            "per_class.support", lit(0).cast("long"), lambda total, n: total + n
        ).alias("n_cases"),
        "accuracy",
        "macro_f1",
        low_macro_f1.alias("low_macro_f1"),
        zero_recall_classes.alias("zero_recall_classes"),
        (low_macro_f1 | (array_size(zero_recall_classes) > 0)).alias("degenerate"),
    )


def _read_metrics(report_files: DataFrame, folder_uri: str) -> DataFrame:
    parsed_reports = get_files(report_files, folder_uri, "file").withColumn(
        "report", from_json(col("content").cast("string"), _SAVED_METRICS_SCHEMA)
    )
    per_class = transform(
        lit(list(CLASSES)),
        lambda label: try_element_at("report.per_class", label).withField(
            "label", label
        ),
    )
    metrics = {
        "accuracy": col("report.accuracy"),
        "macro_f1": col("report.macro_f1"),
        "per_class": per_class,
    }
    is_complete = (metrics["accuracy"] + metrics["macro_f1"]).isNotNull() & forall(
        per_class,
        lambda entry: entry["recall"].isNotNull() & entry["support"].isNotNull(),
    )
    status = (
        when(col("content").isNull(), MISSING)
        .when(is_complete, READABLE)
        .otherwise(CORRUPT)
    )
    return parsed_reports.select(
        "model_version",
        status.alias("report_status"),
        *[when(is_complete, metric).alias(name) for name, metric in metrics.items()],
    )


def _markdown_lines(report: dict) -> Iterator[str]:
    yield f"# Evaluation of {report['model_version']}\n"
    yield "All figures are from the test split. Rows are true classes; the last columns count their decisions.\n"
    for rule, rule_metrics in (
        (report["decision_rule"], report),
        (ARGMAX_RULE, report["comparison_argmax"]),
    ):
        yield f"## Rule `{rule}`\n"
        yield f"Accuracy {rule_metrics['accuracy']:.4f}, macro-F1 {rule_metrics['macro_f1']:.4f}.\n"
        header = [
            "class",
            "precision",
            "recall",
            "F1",
            "support",
            *[f"as {label}" for label in CLASSES],
        ]
        table = [header, ["---"] * len(header)]
        for (label, class_metrics), counts in zip(
            rule_metrics["per_class"].items(), rule_metrics["confusion_matrix"]
        ):
            formatted_metrics = [
                f"{class_metrics[name]:.4f}" for name in ("precision", "recall", "f1")
            ]
            table.append([label, *formatted_metrics, class_metrics["support"], *counts])
        yield from (f"| {' | '.join(map(str, cells))} |" for cells in table)
        yield ""
    if "hyperparameters" in report:
        yield "## Training settings\n"
        yield from (
            f"- {name}: {value}" for name, value in report["hyperparameters"].items()
        )
        yield ""


def _model_subfolder() -> Column:
    """Build the `model-<version>` path, splitting long versions into nested folders to fit file name length limits."""
    return concat(
        lit("model-"),
        regexp_replace(url_encode("model_version"), "(.{200})(?=.)", "$1/-"),
    )
