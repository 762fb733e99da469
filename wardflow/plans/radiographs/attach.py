"""Idempotently append ingested radiographs to patient documents."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    size,
    sort_array,
    struct,
)

from wardflow.functions.basics import array_size_or_zero, array_or_empty
from wardflow.functions.dates import format_iso_timestamp
from wardflow.operators.documents import explode_radiographs
from wardflow.operators.joins import flag_members, prefilter_by_keys
from wardflow.schemas import CLASSIFICATION
from wardflow.session import checkpointed, run_concurrently
from wardflow.storage.tables import Commit, Version
from wardflow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class MatchedImages(NamedTuple):
    """Images flagged with `has_document` and `is_new`, plus the patient store snapshot they were matched against."""

    pictures: DataFrame
    owners: DataFrame
    version: Version


def match_images_to_patients(warehouse: Warehouse, images: DataFrame) -> MatchedImages:
    """Flag each image with `has_document` (its patient exists) and `is_new` (not yet in that patient's document).

    `images` is read more than once, so it should be checkpointed, as ingestion output already is. Existing keys
    are exploded and joined, because scanning the patient's array for each image would be quadratic for large arrays.
    """
    documents, version = warehouse.patients.read_with_version()
    patients = prefilter_by_keys(
        documents, images.select(col("patient_external_id").alias("external_id"))
    )
    patient_id = col("external_id").alias("patient_external_id")
    existing_keys = (
        explode_radiographs(patients, "object_key")
        .select(patient_id, "object_key")
        .distinct()
    )
    matched = flag_members(
        flag_members(images, existing_keys, "is_held"),
        patients.select(patient_id),
        "has_document",
    )
    is_new = col("has_document") & ~col("is_held")
    return MatchedImages(
        checkpointed(matched.withColumn("is_new", is_new).drop("is_held")),
        patients,
        version,
    )


def attach_images(
    warehouse: Warehouse, matched: MatchedImages, tag: str | None = None
) -> Commit:
    """Append the new images from `match_images_to_patients`, unclassified and sorted by key.

    Images with no matching patient are recorded as notices. Only documents that gain an image are upserted,
    and they include their previous radiograph count as `n_before`.
    Raises ConcurrentWriteError without writing any document if the store has changed since matching.
    """
    radiograph = struct(
        "object_key",
        "original_filename",
        "file_size_bytes",
        format_iso_timestamp(col("ingested_at")).alias("ingested_at"),
        lit(None).cast(CLASSIFICATION).alias("classification"),
    )
    new_radiographs = (
        matched.pictures.filter("is_new")
        .groupBy(col("patient_external_id").alias("external_id"))
        .agg(sort_array(collect_list(radiograph)).alias("added"))
    )
    updates = {
        "n_before": array_size_or_zero("radiographies"),
        "radiographies": concat(array_or_empty("radiographies"), "added"),
        "updated_at": warehouse.now(),
    }
    documents = (
        matched.owners.join(new_radiographs, "external_id")
        .withColumns(updates)
        .drop("added")
    )
    commit_metrics = {"added": F.sum(size("radiographies") - col("n_before"))}
    unmatched_images = matched.pictures.filter(~col("has_document"))
    commit, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.patients.upsert(
            documents, tag, commit_metrics, matched.version
        ),
        lambda: warehouse.note(
            "attach_images", unmatched_images, col("object_key"), "no such patient", tag
        ),
    )
    log.info("%d pictures attached", commit.counts["added"])
    return commit
