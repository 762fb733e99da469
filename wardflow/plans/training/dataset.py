"""Discover labelled images, assign train/validation/test splits and compute class weights."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bool_or,
    bround,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    shiftright,
    sqrt,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from wardflow.functions.basics import map_lookup
from wardflow.functions.decisions import CLASSES, COVID, NORMAL, PNEUMONIA
from wardflow.operators.ordering import with_position
from wardflow.plans.evaluation.metrics import TEST, TRAIN, VALIDATION
from wardflow.session import checkpointed
from wardflow.storage.warehouse import Warehouse

# Maps dataset folders to class labels. Other folders are not used.
FOLDER_LABELS = {"Normal": NORMAL, "Viral Pneumonia": PNEUMONIA, "COVID": COVID}
_IMAGE_PATH_PATTERN = r"^[^/]*/images/[^/]*\.png\z"

SEED = 42
SPLIT_RATIOS = (0.8, 0.1, 0.1)

SplitRatios = tuple[float, float, float]


class DatasetLayoutError(ValueError):
    """Raised when the dataset does not follow the `<class>/images/<name>.png` layout."""


def folder_inventory(files_df: DataFrame) -> DataFrame:
    """Return each top-level folder's `label` (null if unused), file and image counts, and `has_images` flag."""
    path = col("path")
    return (
        files_df.filter(path.contains("/"))
        .groupBy(substring_index(path, "/", 1).alias("folder"))
        .agg(
            count("*").alias("n_files"),
            count_if(path.rlike(_IMAGE_PATH_PATTERN)).alias("n_pictures"),
            bool_or(path.rlike("^[^/]*/images/")).alias("has_images"),
        )
        .withColumn("label", map_lookup(col("folder"), FOLDER_LABELS))
    )


def check_layout(warehouse: Warehouse, files_df: DataFrame) -> None:
    """Raise if a labelled class folder has no `images` subfolder, and record the unused class folders."""
    folders_df = checkpointed(folder_inventory(files_df))
    has_label = col("label").isNotNull()
    invalid_folders = sorted(
        row.folder
        for row in folders_df.filter(has_label & ~col("has_images")).collect()
    )
    if invalid_folders:
        raise DatasetLayoutError(f"no images folder in {', '.join(invalid_folders)}")
    warehouse.note(
        "discover_dataset",
        folders_df.filter(~has_label),
        col("folder"),
        "not a used class",
    )


def discover_labelled_images(files_df: DataFrame) -> DataFrame:
    """Filter to files matching `<class folder>/images/<name>.png` and add `label` and `class_index`."""
    folder = substring_index("path", "/", 1)
    class_index_by_folder = {
        name: CLASSES.index(label) for name, label in FOLDER_LABELS.items()
    }
    images_df = files_df.filter(
        folder.isin(*FOLDER_LABELS) & col("path").rlike(_IMAGE_PATH_PATTERN)
    )
    return images_df.withColumns(
        {
            "label": map_lookup(folder, FOLDER_LABELS),
            "class_index": map_lookup(folder, class_index_by_folder),
        }
    )


def class_sizes(images_df: DataFrame) -> DataFrame:
    """Return a single row whose `sizes` array holds the image count per class, in `CLASSES` order."""
    return images_df.select(
        array(*[count_if(col("label") == label) for label in CLASSES]).alias("sizes")
    )


def split_sizes(
    n_images: Column, ratios: SplitRatios = SPLIT_RATIOS
) -> dict[str, Column]:
    """Return `n_train`, `n_val` and `n_test` for one class, rounding half to even. Test gets the remainder."""
    if len(ratios) != 3 or min(ratios) < 0 or not math.isclose(sum(ratios), 1):
        raise ValueError(f"ratios must be three shares that add up to 1, got {ratios}")
    n_train, n_val = (
        bround(n_images * lit(Decimal(str(ratio)))).cast("long") for ratio in ratios[:2]
    )
    n_val = least(n_val, n_images - n_train)
    return {"n_train": n_train, "n_val": n_val, "n_test": n_images - n_train - n_val}


def assign_splits(
    images_df: DataFrame, seed: int = SEED, ratios: SplitRatios = SPLIT_RATIOS
) -> DataFrame:
    """Add a `split` column, stratified by class, along with each class's three split sizes.

    Each class is ordered by a hash of seed and path, so the result is independent of row order and cluster
    configuration. The hash's leading bits divide that order into even ranges, which are numbered in parallel.
    """
    size_columns = split_sizes(col("n"), ratios)
    sort_hash = xxhash64(lit(seed), "path")
    ranked_df = with_position(
        images_df,
        [sort_hash, "path"],
        within=["label"],
        total="n",
        ranges=shiftright(sort_hash, 52),
    )
    position = col("position")
    split = (
        when(position <= col("n_train"), TRAIN)
        .when(position <= col("n_train") + col("n_val"), VALIDATION)
        .otherwise(TEST)
    )
    return (
        ranked_df.withColumns(size_columns)
        .withColumn("split", split)
        .drop("position", "n")
    )


def compute_class_weights(
    images_df: DataFrame, ratios: SplitRatios = SPLIT_RATIOS
) -> DataFrame:
    """Return one row per class with its split sizes and the training weights that offset class imbalance.

    `balanced_weight` gives every class the same total weight. `softened_weight` is its square root, normalised to
    a mean of 1, which keeps a rare class from dominating. Both are null for a class with no training images.
    """
    all_classes_window = Window.partitionBy("sizes")
    sqrt_weight = sqrt("balanced_weight")
    return (
        class_sizes(images_df)
        .select(
            "sizes",
            inline(arrays_zip(lit(list(CLASSES)), "sizes")).alias("label", "n_images"),
        )
        .withColumns(split_sizes(col("n_images"), ratios))
        .withColumn(
            "balanced_weight",
            try_divide(
                F.sum("n_train").over(all_classes_window), col("n_train") * len(CLASSES)
            ),
        )
        .withColumn(
            "softened_weight", sqrt_weight / avg(sqrt_weight).over(all_classes_window)
        )
        .drop("sizes")
    )
