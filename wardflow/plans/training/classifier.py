"""The radiograph classifier: softmax regression on edge orientation histograms.

The model is only a few kilobytes, so it is serialised in the task closure.
"""

import hashlib
import io
import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardflow.functions.decisions import CLASSES, PROBABILITY_COLUMNS
from wardflow.imaging.pixels import THUMBNAIL_SIZE, describe
from wardflow.schemas import DOUBLE, build_struct
from wardflow.storage.files import slice_batches
from wardflow.storage.folder import Folder

WEIGHTS_FILE = "classifier.npz"
METADATA_FILE = "classifier.meta.json"

THUMBNAIL_BATCH_SIZE = 128


class ModelNotAvailableError(RuntimeError):
    """Raised when a model's weights or metadata are missing or do not match each other."""


@dataclass(frozen=True)
class Classifier:
    """Standardisation mean and scale, and a weight matrix with one column per class and the bias in the last row."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @property
    def version(self) -> str:
        """Version identifier derived from a hash of the weights."""
        return (
            f"edges-softmax-{hashlib.sha256(self.weights.tobytes()).hexdigest()[:12]}"
        )

    def features(self, descriptors: np.ndarray) -> np.ndarray:
        """Standardise the descriptors and append a bias column of ones."""
        return np.hstack(
            [(descriptors - self.mean) / self.scale, np.ones((len(descriptors), 1))]
        )

    def save(self, folder: Folder, filename: str = WEIGHTS_FILE) -> None:
        """Write the weights file, overwriting it if it exists."""
        buffer = io.BytesIO()
        np.savez(buffer, mean=self.mean, scale=self.scale, weights=self.weights)
        folder.write(filename, buffer.getvalue())

    @classmethod
    def load(cls, folder: Folder, filename: str = WEIGHTS_FILE) -> Self:
        """Load a classifier from a weights file."""
        return cls(**np.load(io.BytesIO(folder.read(filename))))


def load_model(folder: Folder) -> tuple[Classifier, dict]:
    """Load a trained model and its metadata, and check that they match."""
    missing_files = [
        filename
        for filename in (WEIGHTS_FILE, METADATA_FILE)
        if not folder.exists(filename)
    ]
    if missing_files:
        raise ModelNotAvailableError(f"{folder.uri} lacks {', '.join(missing_files)}")
    classifier = Classifier.load(folder)
    metadata = json.loads(folder.read(METADATA_FILE))
    if metadata["model_version"] != classifier.version or metadata["classes"] != list(
        CLASSES
    ):
        raise ModelNotAvailableError(
            f"the metadata in {folder.uri} describes another model"
        )
    return classifier, metadata


def log_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each row's log-softmax. Unlike a BLAS product, einsum is bitwise reproducible regardless of batching."""
    logits = np.einsum("nf,fc->nc", features, weights)
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def stack_thumbnails(thumbnails: pa.Array) -> np.ndarray:
    """Stack a column of thumbnails into one array scaled to [0, 1]. Nulls become black images."""
    pixel_bytes = b"".join(thumbnails.fill_null(bytes(THUMBNAIL_SIZE**2)).to_pylist())
    return np.frombuffer(pixel_bytes, np.uint8).reshape(
        -1, THUMBNAIL_SIZE, THUMBNAIL_SIZE
    ) / np.float32(255)


def score(images_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Replace `thumbnail` with the three class probability columns. Null thumbnails get null probabilities."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, THUMBNAIL_BATCH_SIZE):
            features = classifier.features(
                describe(stack_thumbnails(batch["thumbnail"]))
            )
            null_mask = batch["thumbnail"].is_null().to_numpy(zero_copy_only=False)
            for name, probabilities in zip(
                PROBABILITY_COLUMNS,
                np.exp(log_probabilities(features, classifier.weights)).T,
            ):
                batch = batch.append_column(
                    name, pa.array(probabilities, mask=null_mask)
                )
            yield batch.drop_columns("thumbnail")

    probability_schema = build_struct(**dict.fromkeys(PROBABILITY_COLUMNS, DOUBLE))
    return images_df.mapInArrow(
        score_batches,
        StructType([*images_df.drop("thumbnail").schema, *probability_schema]),
    )
