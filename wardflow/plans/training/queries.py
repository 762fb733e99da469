"""Named queries over the labelled images in a table folder. Queries that need a saved model train one first."""

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow.plans.evaluation.metrics import (
    PREDICTED_COUNT_COLUMNS,
    build_confusion_rows,
)
from wardflow.plans.radiographs.ingest import filter_accepted_images, ingest_folder
from wardflow.plans.training import dataset, diagnosis, fitting, jobs, pictures
from wardflow.session import new_scratch_path
from wardflow.sources.folders import ensure_min_partitions
from wardflow.sources.tables import read_table, scratch_warehouse, table_path
from wardflow.storage.folder import Folder

log = logging.getLogger(__name__)


def dataset_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the files and images in each class folder, including unused folders."""
    return dataset.folder_inventory(read_table(spark, sf_dir, "dataset_files"))


def dataset_discover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discover the labelled images from the folder layout and return each with its class size."""
    files_df = read_table(spark, sf_dir, "dataset_files").select("path")
    dataset.check_layout(scratch_warehouse(spark), files_df)
    images_df = dataset.discover_labelled_images(files_df)
    return images_df.withColumn(
        "class_size", dataset.class_sizes(images_df).scalar()[col("class_index")]
    )


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible random 80/10/10 split of the images, stratified by class."""
    images_df = dataset.discover_labelled_images(
        read_table(spark, sf_dir, "dataset_files")
    ).select("path", "label")
    return dataset.assign_splits(images_df).select(
        "path", "label", "split", "n_train", "n_val", "n_test"
    )


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each class's split sizes and the training weights that offset class imbalance."""
    return dataset.compute_class_weights(
        dataset.discover_labelled_images(read_table(spark, sf_dir, "dataset_files"))
    )


def preprocess_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preprocess each image and return its model input's mean and diagonal, or the failure reason."""
    images_df = dataset.discover_labelled_images(_files(spark, sf_dir))
    return pictures.map_model_inputs(
        images_df.select("path", "content"),
        _summarise_image,
        **pictures.IMAGE_SUMMARY_FIELDS
    )


def augment_images(
    spark: SparkSession,
    sf_dir: str,
    n_epochs: int = fitting.TrainingSettings.max_epochs,
) -> DataFrame:
    """Return the augmentation parameters per valid image and epoch, with the augmented thumbnail's mean and diagonal."""
    images_df = jobs.prepare_dataset(
        scratch_warehouse(spark), _files(spark, sf_dir), dataset.SEED
    )
    return pictures.describe_augmentations(
        ensure_min_partitions(images_df.drop("class_index")), dataset.SEED, n_epochs
    )


def pixel_diagnostics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return brightness statistics for each valid image, flagging black and nearly uniform images."""
    return pictures.compute_brightness_stats(
        dataset.discover_labelled_images(_files(spark, sf_dir)).select(
            "path", "label", "content"
        )
    )


def training_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train with early stopping and return the learning curve from the saved log."""
    folder = Folder(new_scratch_path(spark, "model"))
    fitting.fit(
        jobs.prepare_dataset(
            scratch_warehouse(spark), _files(spark, sf_dir), dataset.SEED
        ),
        folder,
    )
    history_df = fitting.read_log(spark, folder)
    log.info("training ended: %s", fitting.summarise_log(history_df).first().asDict())
    return history_df.drop("validated_on")


def train_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, evaluate and save the classifier, and return its scores for every valid image."""
    return jobs.train_model(
        scratch_warehouse(spark),
        _files(spark, sf_dir),
        new_scratch_path(spark, "model"),
    )


def regenerate_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-evaluate a model from its saved artifacts and return the test confusion matrix for both decision rules."""
    warehouse = scratch_warehouse(spark)
    files_df = _files(spark, sf_dir)
    model_uri = new_scratch_path(spark, "model")
    jobs.train_model(warehouse, files_df, model_uri)
    confusion_df = build_confusion_rows(
        jobs.reevaluate_model(warehouse, files_df, model_uri), ["rule"]
    )
    return confusion_df.select(
        "rule", "true_class", "support", *PREDICTED_COUNT_COLUMNS, "recall"
    )


def classify_radiographs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every ingestible radiograph with a saved model, and persist each result in its patient's document."""
    warehouse = scratch_warehouse(spark, patients_from=sf_dir)
    model_uri = new_scratch_path(spark, "model")
    jobs.train_model(warehouse, _files(spark, sf_dir), model_uri)
    return jobs.classify_images(
        warehouse,
        filter_accepted_images(
            ensure_min_partitions(read_table(spark, sf_dir, "image_files"))
        ),
        model_uri,
    )


def classify_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the store's unclassified radiographs by key, and report those with missing or invalid images."""
    warehouse = scratch_warehouse(spark, patients_from=sf_dir)
    model_uri = new_scratch_path(spark, "model")
    jobs.train_model(warehouse, _files(spark, sf_dir), model_uri)
    ingest_folder(warehouse, table_path(sf_dir, "image_files"))
    return jobs.classify_keys(warehouse, model_uri).drop("decision_rule")


def diagnose_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check a saved model's class order, split sizes, input brightness and evaluation report."""
    files_df = _files(spark, sf_dir)
    model_uri = new_scratch_path(spark, "model")
    jobs.train_model(scratch_warehouse(spark), files_df, model_uri)
    return diagnosis.diagnose_model(files_df, model_uri)


def _files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, sf_dir, "dataset_files"))


def _summarise_image(picture: np.ndarray) -> tuple[float, np.ndarray]:
    return float(picture.mean()), picture.diagonal().astype(np.float64)
