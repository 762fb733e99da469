"""Jobs to train a model, re-evaluate a saved model and classify stored radiographs."""

import json
import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from wardflow.functions.decisions import (
    CLASSES,
    PROBABILITY_COLUMNS,
    THRESHOLD_RULE,
    threshold_class,
)
from wardflow.imaging.pixels import INPUT_SIZE
from wardflow.operators.documents import explode_radiographs
from wardflow.operators.joins import flag_members
from wardflow.operators.pictures import OK
from wardflow.plans.evaluation.metrics import TEST, both_rules, evaluate
from wardflow.plans.evaluation.reports import METRICS_FILE, build_report, save_report
from wardflow.plans.radiographs.classifications import write_classifications
from wardflow.plans.radiographs.ingest import read_images_by_key
from wardflow.plans.training.classifier import METADATA_FILE, load_model, score
from wardflow.plans.training.dataset import assign_splits, discover_labelled_images
from wardflow.plans.training.fitting import (
    TrainingSettings,
    fit,
    read_log,
    summarise_log,
)
from wardflow.plans.training.pictures import with_thumbnail
from wardflow.session import checkpointed
from wardflow.storage.folder import Folder, resolve_executor_folder
from wardflow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

CLASSIFIED = "classified"
NOT_FOUND = "not found"
INVALID_IMAGE = "invalid image"
NO_OWNER = "no owner"


def prepare_dataset(warehouse: Warehouse, files_df: DataFrame, seed: int) -> DataFrame:
    """Decode the labelled images once, record invalid ones, and return the valid thumbnails with splits assigned."""
    decoded_df = checkpointed(
        with_thumbnail(
            discover_labelled_images(files_df.select("path", "content"))
        ).drop("width", "height")
    )
    is_valid = col("status") == OK
    warehouse.note(
        "prepare_dataset", decoded_df.filter(~is_valid), col("path"), col("status")
    )
    return checkpointed(
        assign_splits(decoded_df.filter(is_valid).drop("status"), seed).drop(
            "n_train", "n_val", "n_test"
        )
    )


def train_model(
    warehouse: Warehouse,
    files_df: DataFrame,
    model_uri: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on the labelled images in `files_df`, evaluate once on the test split, and return each image's scores.

    Writes the training log, the evaluation report and finally the weights and metadata to the model folder.
    """
    folder = resolve_executor_folder(warehouse.spark, model_uri)
    images_df = prepare_dataset(warehouse, files_df, settings.seed)
    classifier = fit(images_df, folder, settings)
    scored_df = checkpointed(score(images_df.drop("class_index"), classifier))

    training_info = {
        **asdict(settings),
        **summarise_log(read_log(warehouse.spark, folder)).first().asDict(),
    }
    report = _build_and_save_report(
        _evaluate_test_split(scored_df), folder, classifier.version, training_info
    )
    metadata = {
        "model_version": classifier.version,
        "trained_at": warehouse.clock().isoformat(),
        "classes": list(CLASSES),
        "input_shape": [INPUT_SIZE, INPUT_SIZE, 1],
        "training": training_info,
        "metrics": {
            name: report[name] for name in ("accuracy", "macro_f1", "per_class")
        },
    }
    classifier.save(folder)
    folder.write(METADATA_FILE, json.dumps(metadata, indent=2))
    return scored_df.withColumn("predicted_class", threshold_class())


def reevaluate_model(
    warehouse: Warehouse, files_df: DataFrame, model_uri: str
) -> DataFrame:
    """Rebuild a saved model's split from its seed, overwrite its report, and return metrics for both decision rules.

    The model is unchanged, and the new report keeps the previous report's version and training settings.
    """
    folder = resolve_executor_folder(warehouse.spark, model_uri)
    classifier, metadata = load_model(folder)
    previous_report = _read_previous_report(folder)
    images_df = prepare_dataset(warehouse, files_df, metadata["training"]["seed"])
    metrics_df = checkpointed(
        _evaluate_test_split(score(images_df.filter(col("split") == TEST), classifier))
    )
    version = previous_report.get("model_version", metadata["model_version"])
    _build_and_save_report(
        metrics_df,
        folder,
        version,
        previous_report.get("hyperparameters", metadata["training"]),
    )
    return metrics_df


def classify_keys(
    warehouse: Warehouse, model_uri: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Read the stored image for each `object_key` in `keys_df` and classify it with `classify_images`.

    Defaults to the keys of all unclassified radiographs.
    """
    if keys_df is None:
        radiographs_df = explode_radiographs(
            warehouse.patients.read(), "object_key", "classification"
        )
        keys_df = radiographs_df.filter(
            col("classification").isNull() & (col("object_key") != "")
        )
    return classify_images(warehouse, read_images_by_key(warehouse, keys_df), model_uri)


def classify_images(
    warehouse: Warehouse, images_df: DataFrame, model_uri: str
) -> DataFrame:
    """Classify images from their `object_key` and `content`, write the results to the store, and return them.

    Missing, invalid and orphaned images are recorded, and returned with an `outcome` and null predictions.
    """
    classifier, metadata = load_model(Folder(model_uri))
    input_df = images_df.select(
        "object_key", "content", isnotnull("content").alias("found")
    )
    scored_df = score(with_thumbnail(input_df), classifier)
    referenced_keys_df = (
        explode_radiographs(warehouse.patients.read(), "object_key")
        .select("object_key")
        .distinct()
    )
    outcome = (
        when(~col("found"), NOT_FOUND)
        .when(col("status") != OK, INVALID_IMAGE)
        .when(col("owned"), CLASSIFIED)
        .otherwise(NO_OWNER)
    )
    results_df = checkpointed(
        flag_members(scored_df, referenced_keys_df, "owned").withColumn(
            "outcome", outcome
        )
    )

    is_classified = col("outcome") == CLASSIFIED
    audit_columns = {
        "predicted_at": warehouse.now(),
        "model_version": lit(metadata["model_version"]),
    }
    write_classifications(
        warehouse, results_df.filter(is_classified).withColumns(audit_columns)
    )
    warehouse.note(
        "classify_images",
        results_df.filter(~is_classified),
        col("object_key"),
        col("outcome"),
    )

    prediction_columns = {name: col(name) for name in PROBABILITY_COLUMNS}
    prediction_columns |= {
        "predicted_class": threshold_class(),
        "decision_rule": lit(THRESHOLD_RULE),
    }
    return results_df.select(
        "object_key",
        "outcome",
        *[
            when(is_classified, column).alias(name)
            for name, column in prediction_columns.items()
        ]
    )


def _read_previous_report(folder: Folder) -> dict:
    try:
        return json.loads(folder.read(METRICS_FILE))
    except (FileNotFoundError, ValueError) as error:
        log.warning(
            "the earlier report is unusable, so the model's metadata stands in for it: %s",
            error,
        )
        return {}


def _evaluate_test_split(scored_df: DataFrame) -> DataFrame:
    test_df = scored_df.filter(col("split") == TEST).select(
        col("label").alias("true_class"), *PROBABILITY_COLUMNS
    )
    # Add an all-null row so an empty test split still yields a report of zeros. The confusion matrix ignores it.
    padded_df = test_df.unionByName(
        scored_df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
    return evaluate(padded_df, both_rules(), by=[])


def _build_and_save_report(
    metrics_df: DataFrame, folder: Folder, model_version: str, training_info: dict
) -> dict:
    rule_metrics = [row.asDict(recursive=True) for row in metrics_df.collect()]
    report = {
        **build_report(model_version, rule_metrics),
        "hyperparameters": training_info,
    }
    save_report(report, folder)
    log.info(
        "%s: test accuracy %.4f, macro-F1 %.4f",
        model_version,
        report["accuracy"],
        report["macro_f1"],
    )
    return report
