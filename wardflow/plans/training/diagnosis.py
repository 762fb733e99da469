"""Validate a trained classifier before use, based on its saved artifacts and the dataset."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardflow.functions.basics import map_lookup
from wardflow.operators.pictures import OK
from wardflow.plans.evaluation.reports import READABLE, check_model_health, read_report
from wardflow.plans.training.classifier import load_model
from wardflow.plans.training.dataset import (
    discover_labelled_images,
    compute_class_weights,
)
from wardflow.plans.training.pictures import map_model_inputs
from wardflow.schemas import DOUBLE
from wardflow.session import checkpointed
from wardflow.storage.folder import Folder

log = logging.getLogger(__name__)

# If the inputs' mean brightness spans less than this on a [0, 1] scale, preprocessing is probably broken.
MIN_MEAN_SPREAD = 0.02

MODEL_METADATA_FIELDS = ("trained_at", "classes", "input_shape")


class ReportNotAvailableError(RuntimeError):
    """Raised when a model's evaluation report is missing or corrupt, as indicated by `status`."""

    def __init__(self, model_uri: str, status: str):
        super().__init__(f"the evaluation report in {model_uri} is {status}")
        self.status = status


def check_trained_model_health(spark: SparkSession, model_uri: str) -> DataFrame:
    """Return one row with a saved model's metadata and `health`. The report status may be missing or corrupt."""
    _, metadata = load_model(Folder(model_uri))
    health_df = check_model_health(
        read_report(spark, model_uri, metadata["model_version"])
    )
    return health_df.withColumns(
        {name: lit(metadata[name]) for name in MODEL_METADATA_FIELDS}
    )


def diagnose_model(files_df: DataFrame, model_uri: str) -> DataFrame:
    """Return one row per class with its split sizes and saved test metrics, plus model and input health checks.

    Does not score images or write data. Logs warnings for near-constant input brightness, low macro-F1 and zero recall.
    """
    _, metadata = load_model(Folder(model_uri))
    log.info(
        "%s: %s",
        metadata["model_version"],
        json.dumps({name: metadata[name] for name in MODEL_METADATA_FIELDS}),
    )
    report_df = checkpointed(
        read_report(files_df.sparkSession, model_uri, metadata["model_version"])
    )
    health = check_model_health(report_df).first()
    if health.report_status != READABLE:
        raise ReportNotAvailableError(model_uri, health.report_status)

    images_df = discover_labelled_images(files_df).select("label", "content")
    brightness_df = map_model_inputs(
        images_df, lambda image: [float(image.mean())], mean=DOUBLE
    )
    valid_df = checkpointed(
        brightness_df.filter(col("status") == OK).select("label", "mean")
    )
    mean_spread = valid_df.select(F.max("mean") - F.min("mean")).first()[0] or 0.0
    if mean_spread < MIN_MEAN_SPREAD:
        log.warning("the inputs are flat: their means differ by only %.4f", mean_spread)
    if health.low_macro_f1:
        log.warning("a macro-F1 of %.4f is no better than guessing", health.macro_f1)
    for label in health.zero_recall_classes:
        log.warning("the recall of %s is zero", label)

    class_index = map_lookup(
        col("label"), {label: index for index, label in enumerate(metadata["classes"])}
    )
    class_metrics = report_df.select("per_class").scalar()[class_index]
    return compute_class_weights(valid_df).select(
        "label",
        class_index.alias("class_index"),
        "n_train",
        "n_val",
        "n_test",
        *[class_metrics[name].alias(name) for name in ("precision", "recall")],
        *[
            lit(health[name]).alias(name)
            for name in ("model_version", "accuracy", "macro_f1", "degenerate")
        ],
        lit(mean_spread).alias("mean_spread"),
        lit(mean_spread < MIN_MEAN_SPREAD).alias("flat_inputs"),
    )
