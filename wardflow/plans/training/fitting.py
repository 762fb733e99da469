"""Data-parallel training of the classifier, with early stopping.

The images are partitioned into shards once. In each epoch, every shard runs mini-batch gradient descent from the
same weights and the results are averaged, which is sound because the loss is convex. An epoch is therefore one
Spark job that shuffles no image data. The shard count is a setting, independent of data size and cluster size.
"""

import csv
import io
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    max_by,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardflow.functions.decisions import CLASSES
from wardflow.imaging.pixels import DESCRIPTOR_SIZE, describe
from wardflow.plans.evaluation.metrics import TEST, TRAIN, VALIDATION
from wardflow.plans.training.classifier import (
    THUMBNAIL_BATCH_SIZE,
    Classifier,
    log_probabilities,
    stack_thumbnails,
)
from wardflow.plans.training.dataset import SEED, compute_class_weights
from wardflow.plans.training.pictures import (
    augment_thumbnails,
    with_augmentation_params,
)
from wardflow.schemas import BOOLEAN, BYTES, DOUBLE, INT, TEXT, build_struct
from wardflow.session import checkpointed
from wardflow.storage.files import slice_batches
from wardflow.storage.folder import Folder

log = logging.getLogger(__name__)

BEST_FILE = "best.npz"
LOG_FILE = "training_log.csv"
LOG_SCHEMA = build_struct(
    epoch=INT,
    loss=DOUBLE,
    accuracy=DOUBLE,
    val_loss=DOUBLE,
    val_accuracy=DOUBLE,
    kept=BOOLEAN,
    validated_on=TEXT,
)

# Maps each weight mode to the `compute_class_weights` column it uses.
WEIGHT_MODES = {"sqrt": "softened_weight", "balanced": "balanced_weight", "none": None}

# Maximum fan-in of the tree aggregation. Each shard returns a 12 KB partial result per epoch.
PARTS_PER_SUM = 64


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. An epoch is the new best if it lowers the best validation loss by more than `min_delta`.

    Each epoch averages `n_shards` runs, one per task. More shards use more cores but take fewer gradient steps each,
    so they produce a slightly different model. Keep at least a few hundred images per shard.
    """

    seed: int = SEED
    max_epochs: int = 35
    weight_mode: str = "sqrt"
    n_shards: int = 8
    augment: bool = True
    patience: int = 5
    min_delta: float = 0.001
    batch_size: int = 32
    learning_rate: float = 0.3
    rate_decay: float = 0.6
    l2: float = 0.01

    def __post_init__(self) -> None:
        if self.weight_mode not in WEIGHT_MODES:
            raise ValueError(
                f"weight_mode must be one of {', '.join(WEIGHT_MODES)}, got {self.weight_mode!r}"
            )
        if min(self.max_epochs, self.n_shards) < 1:
            raise ValueError(
                f"max_epochs and n_shards must be at least 1, got {self.max_epochs} and {self.n_shards}"
            )


def fit(
    images_df: DataFrame,
    folder: Folder,
    settings: TrainingSettings = TrainingSettings(),
) -> Classifier:
    """Train on thumbnails with assigned splits, holding out the test split, and return the best epoch's model.

    The best model so far and the log are saved during training, so both survive an interrupted run.
    A final model already in the folder is not overwritten. If the dataset is too small for a validation split, the
    training split is used instead, which is recorded in the log's `validated_on` column.
    """
    history, best_model, best_row = [], None, None
    for epoch, (classifier, metrics) in enumerate(
        islice(_run_epochs(images_df, settings), settings.max_epochs)
    ):
        history.append({"epoch": epoch, **metrics})
        log.info("epoch %d: %s", epoch, metrics)
        if (
            best_model is None
            or metrics["val_loss"] < best_row["val_loss"] - settings.min_delta
        ):
            best_model, best_row = classifier, history[-1]
            best_model.save(folder, BEST_FILE)
        _write_log(folder, [{**row, "kept": row is best_row} for row in history])
        if epoch - best_row["epoch"] >= settings.patience:
            break
    if best_row["validated_on"] == TRAIN:
        log.warning(
            "there is no validation picture, so training was stopped by its own loss"
        )
    return best_model


def read_log(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the saved training log, one row per epoch."""
    return spark.read.csv(
        f"{folder.uri}/{LOG_FILE}", LOG_SCHEMA, header=True, mode="FAILFAST"
    )


def summarise_log(history_df: DataFrame) -> DataFrame:
    """Return one row with the epoch count, the best epoch, and the last epoch's losses and validation accuracy."""
    return history_df.agg(
        F.count("*").alias("epochs_run"),
        F.max(when(col("kept"), col("epoch"))).alias("kept_epoch"),
        *[
            max_by(name, "epoch").alias(f"last_{name}")
            for name in ("loss", "val_loss", "val_accuracy")
        ],
        F.max("validated_on").alias("validated_on"),
    )


def _run_epochs(
    images_df: DataFrame, settings: TrainingSettings
) -> Iterator[tuple[Classifier, dict[str, float | str]]]:
    """Yield the model and its metrics after each epoch. A single pass evaluates one epoch and trains the next."""
    class_rows = sorted(
        compute_class_weights(images_df).collect(),
        key=lambda row: CLASSES.index(row.label),
    )
    n_train = sum(row.n_train for row in class_rows)
    if n_train == 0:
        raise ValueError("there is no usable training picture")
    weight_column = WEIGHT_MODES[settings.weight_mode]
    class_weights = np.array(
        [(row[weight_column] or 0.0) if weight_column else 1.0 for row in class_rows]
    )

    partitioned_df = (
        images_df.filter(col("split") != TEST)
        .select("path", "split", "class_index", "thumbnail")
        .repartition(settings.n_shards, "path")
        .sortWithinPartitions(xxhash64("path"), "path")
    )
    shards = checkpointed(
        partitioned_df.mapInArrow(
            _add_descriptors,
            StructType([*partitioned_df.schema, *build_struct(descriptor=BYTES)]),
        )
    )

    mean, mean_square = (
        _sum_over_shards(shards, settings.n_shards, _descriptor_moments).reshape(2, -1)
        / n_train
    )
    scale = np.sqrt(np.maximum(mean_square - mean**2, 0)) + 0.01
    classifier = Classifier(mean, scale, np.zeros((DESCRIPTOR_SIZE + 1, len(CLASSES))))
    for epoch in count():
        train_shard = partial(
            _evaluate_and_train_shard, classifier, class_weights, settings, epoch
        )
        sums = _sum_over_shards(
            with_augmentation_params(shards, settings.seed, lit(epoch)),
            settings.n_shards,
            train_shard,
        )
        weight_sums, metric_sums = np.split(sums, [classifier.weights.size])
        if epoch > 0:
            yield classifier, _compute_epoch_metrics(*metric_sums.reshape(2, -1))
        classifier = replace(
            classifier, weights=weight_sums.reshape(classifier.weights.shape) / n_train
        )


def _add_descriptors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, THUMBNAIL_BATCH_SIZE):
        descriptors = describe(stack_thumbnails(batch["thumbnail"]))
        yield batch.append_column(
            "descriptor", pa.array([descriptor.tobytes() for descriptor in descriptors])
        )


def _unpack_descriptors(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["descriptor"].to_pylist()), np.float32).reshape(
        -1, DESCRIPTOR_SIZE
    )


def _sum_over_shards(
    shards: DataFrame,
    n_shards: int,
    shard_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
) -> np.ndarray:
    """Sum per-shard vectors in a fixed order, tree-aggregating on the executors until at most PARTS_PER_SUM remain."""

    def map_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"part": [shard_fn(slice_batches(batches, THUMBNAIL_BATCH_SIZE)).tobytes()]}
        )

    def sum_partials(rows: list) -> np.ndarray:
        return sum(
            np.frombuffer(row["part"]) for row in sorted(rows, key=itemgetter("place"))
        )

    def reduce_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": [sum_partials(group.to_pylist()).tobytes()],
                "place": group["branch"][:1],
            }
        )

    partials_df = shards.mapInArrow(map_shard, "part binary").withColumn(
        "place", spark_partition_id()
    )
    n_partials = n_shards
    while n_partials > PARTS_PER_SUM:
        groups = partials_df.withColumn(
            "branch", floor(col("place") / PARTS_PER_SUM)
        ).groupBy("branch")
        partials_df = groups.applyInArrow(reduce_group, "part binary, place long")
        n_partials = -(-n_partials // PARTS_PER_SUM)
    return sum_partials(partials_df.collect())


def _descriptor_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return the sum and the sum of squares of the training images' descriptors."""
    sums = np.zeros((2, DESCRIPTOR_SIZE))
    for batch in batches:
        descriptors = _unpack_descriptors(batch)[_is_training(batch)]
        sums += descriptors.sum(axis=0), (descriptors**2).sum(axis=0)
    return sums.ravel()


def _evaluate_and_train_shard(
    classifier: Classifier,
    class_weights: np.ndarray,
    settings: TrainingSettings,
    epoch: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Return the updated weights scaled by the shard's training image count, then the input model's metric sums.

    The metric sums hold four values for each of the training and validation splits: image count, correct
    predictions, total sample weight and weighted loss.
    """
    weights = classifier.weights.copy()
    metric_sums = np.zeros((2, 4))
    learning_rate = settings.learning_rate * settings.rate_decay**epoch
    rng = np.random.default_rng([settings.seed % 2**64, epoch])
    for batch in batches:
        train_mask = _is_training(batch)
        targets = np.eye(len(CLASSES))[batch["class_index"].to_numpy()]
        sample_weights = np.where(train_mask, targets @ class_weights, 1.0)

        features = classifier.features(_unpack_descriptors(batch))
        log_probs = log_probabilities(features, classifier.weights)
        is_correct = log_probs.argmax(axis=1) == targets.argmax(axis=1)
        loss = -(log_probs * targets).sum(axis=1)
        sample_metrics = np.column_stack(
            [np.ones(len(targets)), is_correct, sample_weights, sample_weights * loss]
        )
        metric_sums += sample_metrics[train_mask].sum(axis=0), sample_metrics[
            ~train_mask
        ].sum(axis=0)

        if settings.augment:
            features = classifier.features(describe(augment_thumbnails(batch)))
        train_indices = rng.permutation(np.flatnonzero(train_mask))
        for start in range(0, len(train_indices), settings.batch_size):
            indices = train_indices[start : start + settings.batch_size]
            errors = (
                np.exp(log_probabilities(features[indices], weights)) - targets[indices]
            ) * sample_weights[indices, None]
            weights -= learning_rate * (
                features[indices].T @ errors / settings.batch_size
                + settings.l2 * weights
            )
    return np.concatenate([weights.ravel() * metric_sums[0, 0], metric_sums.ravel()])


def _is_training(batch: pa.RecordBatch) -> np.ndarray:
    return batch["split"].to_numpy(zero_copy_only=False) == TRAIN


def _compute_epoch_metrics(
    training: np.ndarray, validation: np.ndarray
) -> dict[str, float | str]:
    """Compute losses and accuracies from the metric sums, and record which split was used for validation."""
    metrics = {"validated_on": VALIDATION if validation[0] else TRAIN}
    for prefix, (n_images, n_correct, total_weight, total_loss) in {
        "": training,
        "val_": validation if validation[0] else training,
    }.items():
        metrics |= {
            f"{prefix}loss": float(total_loss / total_weight),
            f"{prefix}accuracy": float(n_correct / n_images),
        }
    return metrics


def _write_log(folder: Folder, rows: list[dict]) -> None:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, LOG_SCHEMA.names, lineterminator="\n")
    writer.writeheader()
    writer.writerows(rows)
    folder.write(LOG_FILE, buffer.getvalue())
