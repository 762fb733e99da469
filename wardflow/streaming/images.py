"""Ingest radiographs as they arrive, and attach each to its stored patient exactly once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from wardflow.operators.documents import radiograph_count
from wardflow.plans.radiographs.attach import attach_images, match_images_to_patients
from wardflow.plans.radiographs.ingest import ingest_files
from wardflow.schemas import BOOLEAN, LONG, TEXT, build_struct
from wardflow.storage.tables import AppendTable
from wardflow.storage.warehouse import Warehouse
from wardflow.streaming.batches import start_stream
from wardflow.streaming.folders import watch_folder


def image_arrivals_table(warehouse: Warehouse) -> AppendTable:
    """Return the table of files the stream accepted. `is_new` marks those that were new to the patient's document."""
    schema = build_struct(
        object_key=TEXT, patient_external_id=TEXT, file_size_bytes=LONG, is_new=BOOLEAN
    )
    return warehouse.append_table("image_arrivals", schema)


def watch_image_folder(
    warehouse: Warehouse, location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest from a plain or packed folder, like `ingest_images`. Raise FileNotFoundError if it is missing."""
    return watch_folder(
        warehouse,
        "image_folder",
        location,
        partial(_ingest_batch, warehouse),
        trigger_interval,
    )


def ingest_images(
    warehouse: Warehouse, files: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Store and catalog the accepted files from a stream, and append them to their patients' radiograph arrays."""
    return start_stream(
        warehouse, "images", files, partial(_ingest_batch, warehouse), trigger_interval
    )


def count_arrivals_by_patient(warehouse: Warehouse) -> DataFrame:
    """Return the number of files received and attached, and the current radiograph count, per patient ID."""
    arrival_counts_df = (
        image_arrivals_table(warehouse)
        .read()
        .groupBy("patient_external_id")
        .agg(
            count("*").alias("n_files"),
            F.sum("file_size_bytes").alias("total_bytes"),
            count_if("is_new").alias("n_added"),
        )
    )
    radiograph_counts_df = warehouse.patients.read().select(
        col("external_id").alias("patient_external_id"),
        radiograph_count().alias("length"),
    )
    return arrival_counts_df.join(
        radiograph_counts_df, "patient_external_id", "left"
    ).select(
        "patient_external_id",
        "n_files",
        "total_bytes",
        isnotnull("length").alias("has_document"),
        "n_added",
        zeroifnull("length").alias("n_radiographies"),
    )


def _ingest_batch(warehouse: Warehouse, files: DataFrame, tag: str) -> None:
    matches = match_images_to_patients(warehouse, ingest_files(warehouse, files, tag))
    # Record arrivals before updating patients: on a replay after that update, the images would no longer appear new.
    arrivals_table = image_arrivals_table(warehouse)
    arrivals_table.append(matches.pictures.select(*arrivals_table.schema.names), tag)
    attach_images(warehouse, matches, tag)
