"""Named queries over the radiographs in a table folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, posexplode

from wardflow.functions.basics import array_or_empty
from wardflow.operators.documents import explode_radiographs
from wardflow.plans.radiographs import attach, browse, catalog, classifications, ingest
from wardflow.session import checkpointed
from wardflow.sources.folders import ensure_min_partitions
from wardflow.sources.tables import read_table, scratch_warehouse, table_path

_CATALOG_ENTRY_COLUMNS = (
    "object_key",
    "patient_external_id",
    "original_filename",
    "file_size_bytes",
)


def image_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the folder's patient PNGs under their object keys and return the resulting catalog."""
    warehouse = scratch_warehouse(spark)
    ingest.ingest_folder(warehouse, table_path(sf_dir, "image_files"))
    return warehouse.catalog.read().select(*_CATALOG_ENTRY_COLUMNS)


def validate_image_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each file can be ingested and classified, with the reason if it cannot."""
    return ingest.with_file_status(
        ensure_min_partitions(read_table(spark, sf_dir, "image_files"))
    )


def attach_radiographs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attach the folder's images to their patients and return all radiographs in the updated store."""
    warehouse = scratch_warehouse(spark, patients_from=sf_dir)
    images_df = checkpointed(
        _read_accepted_images(spark, sf_dir).select(
            *_CATALOG_ENTRY_COLUMNS, warehouse.now().alias("ingested_at")
        )
    )
    updated_df = attach.attach_images(
        warehouse, attach.match_images_to_patients(warehouse, images_df)
    ).rows
    documents_df = warehouse.patients.read().join(
        updated_df.select("external_id", "n_before"), "external_id", "left"
    )
    return (
        explode_radiographs(
            documents_df,
            "object_key",
            "file_size_bytes",
            "classification.predicted_class",
            keep=["n_before"],
        )
        .withColumn("is_new", (col("position") > col("n_before")).eqNullSafe(True))
        .drop("n_before")
    )


def set_classifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the live scores to the matching radiographs and return all radiographs in the updated store."""
    warehouse = scratch_warehouse(spark, patients_from=sf_dir)
    updated_df = classifications.apply_live_scores(
        warehouse, read_table(spark, sf_dir, "xray_scores")
    ).rows
    documents_df = warehouse.patients.read().join(
        updated_df.select("external_id", "matched"), "external_id", "left"
    )
    output_fields = (
        "predicted_class",
        "p_covid",
        "predicted_at",
        "model_version",
        "decision_rule",
    )
    flagged_radiographs = arrays_zip(
        "radiographies", array_or_empty("matched").alias("matched")
    )
    return documents_df.select("external_id", posexplode(flagged_radiographs)).select(
        "external_id",
        (col("pos") + 1).alias("position"),
        "col.radiographies.object_key",
        col("col.matched").eqNullSafe(True).alias("matched"),
        *[f"col.radiographies.classification.{field}" for field in output_fields],
    )


def image_sync_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which of the folder's images are new and which are already in storage."""
    plan_df = catalog.with_sync_action(
        _read_accepted_images(spark, sf_dir), read_table(spark, sf_dir, "patient_docs")
    )
    return plan_df.select("object_key", "file_size_bytes", "action", "key_stored")


def catalog_by_prefix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the objects under each patient's prefix, with their storage usage."""
    return catalog.list_objects_by_prefix(_read_accepted_images(spark, sf_dir))


def reconcile_image_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile patient documents with the image objects to find missing and orphaned objects."""
    return catalog.reconcile(
        _read_accepted_images(spark, sf_dir), read_table(spark, sf_dir, "patient_docs")
    )


def page_radiographs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a page of stored radiographs ordered by key (limit 50, offset 25)."""
    return browse.radiographs_page(
        read_table(spark, sf_dir, "patient_docs"), limit=50, offset=25
    )


def classifier_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored radiographs that are large enough to classify, showcase images first."""
    return browse.build_classification_queue(read_table(spark, sf_dir, "patient_docs"))


def stored_classifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored classification with its probabilities, decision rule and UTC ingestion time."""
    return classifications.class_probabilities(
        read_table(spark, sf_dir, "patient_docs")
    )


def redecide_legacy_classifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which classifications that predate the threshold rule would change under it."""
    return classifications.reclassify_legacy(read_table(spark, sf_dir, "patient_docs"))


def _read_accepted_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest.filter_accepted_images(read_table(spark, sf_dir, "image_files"))
