"""Image preprocessing, training augmentation and brightness statistics."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when, xxhash64
from pyspark.sql.types import ArrayType, DataType, FloatType, StructType

from wardflow.imaging.pixels import SampledImage, make_thumbnail, augment_images
from wardflow.operators.pictures import OK, measure_images
from wardflow.plans.evaluation.metrics import TRAIN
from wardflow.plans.training.classifier import THUMBNAIL_BATCH_SIZE, stack_thumbnails
from wardflow.schemas import BYTES, DOUBLE, build_struct
from wardflow.storage.files import slice_batches

# Augmentation parameters as (identity value, maximum deviation in either direction). Images are never
# flipped, because that would put the heart and any lesion on the wrong side.
AUGMENTATIONS = {
    "rotation_degrees": (0.0, 10.0),
    "zoom": (1.0, 0.1),
    "brightness": (1.0, 0.1),
}

# On a [0, 1] scale, an image is black if its maximum intensity is below this, and uniform if its range is below this.
UNIFORM_IMAGE_THRESHOLD = 0.05

# Summary fields used to sanity-check an image.
IMAGE_SUMMARY_FIELDS = {"mean": DOUBLE, "diagonal": ArrayType(DOUBLE)}

InputFn = Callable[[np.ndarray], Sequence]


def map_model_inputs(
    files_df: DataFrame, input_fn: InputFn, **fields: DataType
) -> DataFrame:
    """Apply `input_fn` to each valid image's full 224x224 model input to compute the values of `fields`.

    The function runs inside the decoding task, since an input is far larger than its file and costly to transfer.
    """
    return measure_images(files_df, lambda image: input_fn(image.as_input()), **fields)


def augment_thumbnails(batch: pa.RecordBatch) -> np.ndarray:
    """Scale thumbnails to [0, 1] and augment them for training, using the columns from `with_augmentation_params`."""
    return augment_images(
        stack_thumbnails(batch["thumbnail"]),
        *[batch[name].to_numpy() for name in AUGMENTATIONS]
    )


def describe_augmentations(images_df: DataFrame, seed: int, n_epochs: int) -> DataFrame:
    """Return the augmentation parameters and the augmented thumbnail's `mean` and `diagonal` per image and `epoch`."""
    image_epochs_df = images_df.withColumn(
        "epoch", explode(sequence(lit(0), lit(n_epochs - 1)))
    )
    params_df = with_augmentation_params(image_epochs_df, seed, col("epoch"))

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, THUMBNAIL_BATCH_SIZE):
            augmented = augment_thumbnails(batch).astype(np.float64)
            batch = batch.drop_columns("thumbnail").append_column(
                "mean", pa.array(augmented.mean(axis=(1, 2)))
            )
            yield batch.append_column(
                "diagonal", pa.array(augmented.diagonal(axis1=1, axis2=2).tolist())
            )

    return params_df.mapInArrow(
        summarise_batches,
        StructType(
            [*params_df.drop("thumbnail").schema, *build_struct(**IMAGE_SUMMARY_FIELDS)]
        ),
    )


def with_augmentation_params(
    images_df: DataFrame, seed: int, epoch: Column
) -> DataFrame:
    """Add each training image's augmentation parameters for an epoch. Other splits get identity values.

    Parameters are derived from hashes of seed, epoch and path, so they change every epoch but are stable on retry.
    """
    param_columns = {}
    for name, (identity, max_deviation) in AUGMENTATIONS.items():
        jitter = xxhash64(lit(seed), epoch, lit(name), "path") / 2.0**63
        param_columns[name] = when(
            col("split") == TRAIN, identity + max_deviation * jitter
        ).otherwise(identity)
    return images_df.withColumns(param_columns)


def with_pixels(files_df: DataFrame) -> DataFrame:
    """Add a `pixels` column with each valid image's model input in row-major order, for external trainers."""
    return map_model_inputs(
        files_df, lambda image: [image.ravel()], pixels=ArrayType(FloatType())
    )


def with_thumbnail(files_df: DataFrame) -> DataFrame:
    """Add a `thumbnail` column with each valid image's model input, pooled to the 1 KB that the classifier uses."""
    return map_model_inputs(
        files_df, lambda image: [make_thumbnail(image).tobytes()], thumbnail=BYTES
    )


def compute_brightness_stats(files_df: DataFrame) -> DataFrame:
    """Compute the min, max and mean intensity of each valid image, with a `flag` for black and uniform images."""

    def get_intensity_stats(image: SampledImage) -> tuple[float, float, float]:
        return image.darkest / 255, image.brightest / 255, image.mean / 255

    flag = (
        when(col("pixel_max") < UNIFORM_IMAGE_THRESHOLD, "black")
        .when(col("pixel_max") - col("pixel_min") < UNIFORM_IMAGE_THRESHOLD, "uniform")
        .otherwise("ok")
    )
    stats_df = measure_images(
        files_df,
        get_intensity_stats,
        pixel_min=DOUBLE,
        pixel_max=DOUBLE,
        pixel_mean=DOUBLE,
    )
    return (
        stats_df.filter(col("status") == OK)
        .drop("status", "width", "height")
        .withColumn("flag", flag)
    )
