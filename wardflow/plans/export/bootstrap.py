"""Bootstrap the warehouse from a raw data folder, on first start or on a restart with existing data."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from wardflow.operators.documents import store_totals
from wardflow.plans.audit.runs import Run
from wardflow.plans.export.load import load_export
from wardflow.plans.radiographs.attach import attach_images, match_images_to_patients
from wardflow.plans.radiographs.catalog import ALREADY_THERE, UPLOAD, with_sync_action
from wardflow.plans.radiographs.ingest import ingest_files
from wardflow.schemas import ADMISSIONS_FILE, PATIENTS_FILE
from wardflow.sources.folders import PACKED_SUFFIX, read_folder
from wardflow.storage.folder import Folder
from wardflow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

IMAGE_FOLDER = "images"


@dataclass(frozen=True)
class BootstrapResult:
    """The result of a bootstrap: the load's audit record, if a load ran, and a one-row summary of image counts."""

    run: Run | None
    summary: DataFrame


def bootstrap(
    warehouse: Warehouse,
    raw_folder: str,
    as_of_date: date | None = None,
    multiline: bool = False,
) -> BootstrapResult:
    """Create the tables, sync the radiographs, load the export if there are no patients, and attach new images.

    `raw_folder` must contain patients.csv, admissions.csv and the `images` folder, plain or packed. Bootstrapping
    is idempotent: a rerun writes no patients, objects, catalogue entries or notices, and opens no run.
    """
    source = Folder(raw_folder)
    image_folder = (
        IMAGE_FOLDER + PACKED_SUFFIX
        if source.exists(IMAGE_FOLDER + PACKED_SUFFIX)
        else IMAGE_FOLDER
    )
    missing = [
        name
        for name in (PATIENTS_FILE, ADMISSIONS_FILE, image_folder)
        if not source.exists(name)
    ]
    if missing:
        raise FileNotFoundError(f"{raw_folder} lacks {', '.join(missing)}")

    warehouse.create_tables()
    images = ingest_files(
        warehouse, read_folder(warehouse.spark, f"{source.uri}/{image_folder}")
    )

    run = None
    existing_patients = warehouse.patients.read()
    if existing_patients.isEmpty():
        patients_csv = f"{source.uri}/{PATIENTS_FILE}"
        admissions_csv = f"{source.uri}/{ADMISSIONS_FILE}"
        run = load_export(
            warehouse,
            patients_csv,
            admissions_csv,
            "bootstrap",
            age_day=as_of_date,
            multiline=multiline,
        )
    else:
        log.info("the store has patients; the export is not loaded")

    matched = match_images_to_patients(warehouse, images)
    attach_images(warehouse, matched)
    return BootstrapResult(
        run,
        _summarise_bootstrap(
            with_sync_action(matched.pictures, existing_patients),
            warehouse.patients.read(),
        ),
    )


def _summarise_bootstrap(images: DataFrame, documents: DataFrame) -> DataFrame:
    counts = images.agg(
        count("*").alias("images"),
        count_if(col("action") == UPLOAD).alias("uploaded"),
        count_if(col("action") == ALREADY_THERE).alias("already_there"),
        count_if("has_document").alias("attached"),
        count_if(~col("has_document")).alias("orphans"),
        count_if("is_new").alias("added"),
    )
    return counts.withColumn("store", store_totals(documents)).select(
        *counts.columns, "store.patients_total", "store.radiographies_total"
    )
