"""Tests for image discovery, splitting, validation and preprocessing. All images, including corrupt ones, are synthetic."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.awkward_tables import write_table_folder
from tests.support import (
    collect_by_key,
    encode_png,
    get_skip_reasons,
    rows_of,
    get_sample_folder,
)
from wardflow.imaging.pixels import preprocess_image
from wardflow.plans.radiographs.queries import validate_image_files
from wardflow.plans.training import dataset, pictures, queries
from wardflow.schemas import DATASET_FILE
from wardflow.sources.tables import read_table

GRADIENT_IMAGE = np.add.outer(np.arange(32), 4 * np.arange(40))
IMAGE_CONTENTS = {
    "ramp": encode_png(GRADIENT_IMAGE, (4, 3)),
    "black": encode_png(np.full((32, 32), 12)),
    "red": encode_png(np.full((32, 32, 3), (255, 0, 0))),
    "narrow": encode_png(GRADIENT_IMAGE[:, :31]),
    "cut": encode_png(GRADIENT_IMAGE)[:-12],
    "text": b"not a picture",
    "empty": b"",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    labelled_files = [
        {"path": f"COVID/images/{name}.png", "content": content}
        for name, content in IMAGE_CONTENTS.items()
    ]
    incoming_files = [
        {"path": f"HOSP-000001_{name}.PNG", "content": content}
        for name, content in IMAGE_CONTENTS.items()
    ]
    misnamed_files = [
        {"path": path, "content": IMAGE_CONTENTS["ramp"]}
        for path in ("sub/a.jpg", "b.jpg", "HOSP-00001_c.png")
    ]
    tables = {
        "dataset_files": labelled_files,
        "image_files": incoming_files + misnamed_files,
    }
    return write_table_folder(tmp_path_factory.mktemp("pictures"), tables)


def collect_by_image_name(df, *columns):
    return {
        row.path.replace("_", "/").split("/")[-1][:-4]: tuple(row[c] for c in columns)
        for row in df.collect()
    }


def test_validation_reports_first_failed_check_per_file(spark, folder):
    assert collect_by_image_name(
        validate_image_files(spark, folder), "verdict", "ingestible", "width", "height"
    ) == {
        "ramp": ("ok", True, 40, 32),
        "black": ("ok", True, 32, 32),
        "red": ("ok", True, 32, 32),
        "narrow": ("too small", True, 31, 32),
        "cut": ("undecodable", True, None, None),
        "text": ("bad signature", False, None, None),
        "empty": ("bad signature", False, None, None),
        "a": ("in subfolder", False, None, None),
        "b": ("not png", False, None, None),
        "c": ("bad name", False, None, None),
    }


def test_preprocessing_rejects_invalid_images_and_returns_all_pixels_of_valid_ones(
    spark, folder
):
    preprocessed = collect_by_image_name(
        queries.preprocess_images(spark, folder), "status", "width", "mean", "diagonal"
    )
    expected_pixels = preprocess_image(GRADIENT_IMAGE.astype(np.uint8))

    assert preprocessed["ramp"] == (
        "ok",
        40,
        pytest.approx(GRADIENT_IMAGE.mean() / 255),
        pytest.approx(expected_pixels.diagonal().tolist()),
    )
    assert preprocessed["red"][3] == pytest.approx([76 / 255] * 224)
    assert preprocessed["narrow"] == ("too small", 31, None, None)
    assert (
        preprocessed["cut"] == preprocessed["text"] == ("undecodable", None, None, None)
    )
    assert preprocessed["empty"] == ("empty", None, None, None)
    pixels_by_name = collect_by_image_name(
        pictures.with_pixels(read_table(spark, folder, "dataset_files")), "pixels"
    )
    assert np.allclose(pixels_by_name["ramp"][0], expected_pixels.ravel())


def test_black_and_uniform_images_are_flagged(spark, folder):
    assert collect_by_image_name(
        queries.pixel_diagnostics(spark, folder),
        "pixel_min",
        "pixel_max",
        "pixel_mean",
        "flag",
    ) == {
        "ramp": (0, GRADIENT_IMAGE.max() / 255, GRADIENT_IMAGE.mean() / 255, "ok"),
        "black": (12 / 255, 12 / 255, 12 / 255, "black"),
        "red": (76 / 255, 76 / 255, 76 / 255, "uniform"),
    }


def test_augmentation_applies_only_to_train_split_and_differs_per_epoch(spark):
    sample_dir = get_sample_folder("sf0.001")
    thumbnails_df = pictures.with_thumbnail(
        dataset.discover_labelled_images(read_table(spark, sample_dir, "dataset_files"))
    )
    originals = dict(
        thumbnails_df.filter("status = 'ok'").select("path", "thumbnail").collect()
    )
    augmented = rows_of(queries.augment_images(spark, sample_dir, n_epochs=3))

    assert Counter(row["path"] for row in augmented) == dict.fromkeys(originals, 3)
    for row in augmented:
        original_diagonal = np.frombuffer(originals[row["path"]], np.uint8).reshape(
            32, 32
        ).diagonal() / np.float32(255)
        assert (row["diagonal"] != original_diagonal.tolist()) == (
            row["split"] == "train"
        )
        assert (
            abs(row["rotation_degrees"]) <= 10
            and abs(row["zoom"] - 1) <= 0.1
            and abs(row["brightness"] - 1) <= 0.1
        )
    angles = [row["rotation_degrees"] for row in augmented if row["split"] == "train"]
    assert len(set(angles)) == len(angles) and min(angles) < -5 and max(angles) > 5


def test_splits_have_exact_sizes_and_depend_only_on_paths_and_seed(frame):
    sizes = {"one": 1, "five": 5, "fifteen": 15, "twenty-five": 25, "many": 1345}
    rows = [
        {"path": f"{label}/{n:04d}", "label": label}
        for label, size in sizes.items()
        for n in range(size)
    ]

    def collect_splits(input_rows, num_partitions, seed):
        labelled_df = frame(input_rows, "path string, label string").repartition(
            num_partitions
        )
        return dict(
            dataset.assign_splits(labelled_df, seed).select("path", "split").collect()
        )

    split_by_path = collect_splits(rows, 1, 42)
    for label, size in sizes.items():
        n_train = round(Fraction(8 * size, 10))
        n_val = round(Fraction(size, 10))
        counts = Counter(
            split_by_path[row["path"]] for row in rows if row["label"] == label
        )
        assert counts == Counter(train=n_train, val=n_val, test=size - n_train - n_val)
    assert {split_by_path[f"many/{n:04d}"] for n in range(100)} == {
        "train",
        "val",
        "test",
    }
    assert (
        collect_splits(rows[::-1], 7, 42)
        == split_by_path
        != collect_splits(rows, 1, 43)
    )


def test_stratified_split_covers_every_discovered_image(spark, awkward_dir):
    rows_by_path = collect_by_key(queries.stratified_split(spark, awkward_dir), "path")
    counts = Counter((row["label"], row["split"]) for row in rows_by_path.values())
    assert (
        rows_by_path.keys()
        == collect_by_key(queries.dataset_discover(spark, awkward_dir), "path").keys()
    )
    for split in ("train", "val", "test"):
        assert all(
            row[f"n_{split}"] == counts[row["label"], split]
            for row in rows_by_path.values()
        )


@pytest.mark.parametrize("ratios", [(0.8, 0.1, 0.2), (1.2, -0.1, -0.1), (0.5, 0.5)])
def test_invalid_split_ratios_are_rejected(frame, ratios):
    with pytest.raises(ValueError):
        dataset.assign_splits(frame([], "path string, label string"), ratios=ratios)


def test_class_weights_for_known_class_sizes(frame):
    sizes = {"Normal": 10_192, "Pneumonia": 1_345, "COVID-19": 3_616}
    labelled_df = frame(
        [{"label": label} for label in Counter(sizes).elements()], "label string"
    )
    weights = dict(
        dataset.compute_class_weights(labelled_df)
        .select("n_train", "softened_weight")
        .collect()
    )
    assert weights == pytest.approx(
        {8_154: 0.5523, 1_076: 1.5204, 2_893: 0.9273}, abs=1e-4
    )


def test_softened_weights_average_to_one_over_non_empty_classes(frame):
    labelled_df = frame(
        [{"label": "Normal"}] * 45 + [{"label": "COVID-19"}] * 5, "label string"
    )
    weights = (
        dataset.compute_class_weights(labelled_df)
        .select("n_train", "balanced_weight", "softened_weight")
        .collect()
    )
    assert weights == [
        pytest.approx((36, 40 / 108, 0.5)),
        (0, None, None),
        pytest.approx((4, 40 / 12, 1.5)),
    ]


def test_check_layout_records_unused_classes_and_raises_on_class_without_images(
    warehouse, frame
):
    paths = ["Normal/images/1.png", "Lung_Opacity/masks/1.png", "README"]
    dataset.check_layout(
        warehouse, frame([{"path": path} for path in paths], DATASET_FILE)
    )
    assert get_skip_reasons(warehouse) == {"Lung_Opacity": "not a used class"}
    with pytest.raises(dataset.DatasetLayoutError, match="COVID"):
        dataset.check_layout(
            warehouse, frame([{"path": "COVID/masks/1.png"}], DATASET_FILE)
        )
