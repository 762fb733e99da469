"""Ingest radiographs from a directory into the object store, keyed by `<patient id>/<file name>`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from wardflow.functions.validation import PATIENT_ID_PATTERN, first_failed_check
from wardflow.imaging.png import SIGNATURE
from wardflow.operators.joins import prefilter_by_keys
from wardflow.operators.pictures import measure_images
from wardflow.schemas import CATALOG_ENTRY
from wardflow.session import checkpointed, run_concurrently
from wardflow.sources.folders import read_folder
from wardflow.storage.files import get_files, put_files
from wardflow.storage.warehouse import Warehouse


def validate_files(files: DataFrame) -> DataFrame:
    """Add `skip_reason` for rejected files, `object_key` for accepted ones, and the patient ID and file metadata.

    Only the path and PNG signature are validated, so an otherwise corrupt image is still ingested.
    """
    path = col("path")
    patient_id = substring_index(path, "_", 1)
    skip_reason = first_failed_check(
        {
            "in subfolder": ~path.contains("/"),
            "not png": path.rlike(r"(?i)\.png\z"),
            "bad name": path.rlike(f"^{PATIENT_ID_PATTERN}_"),
            "bad signature": substring("content", 1, len(SIGNATURE)) == lit(SIGNATURE),
        }
    )
    return files.withColumn("skip_reason", skip_reason).withColumns(
        {
            "object_key": when(
                col("skip_reason").isNull(), concat_ws("/", patient_id, path)
            ),
            "patient_external_id": patient_id,
            "original_filename": path,
            "file_size_bytes": length("content").cast("long"),
        }
    )


def filter_accepted_images(files: DataFrame) -> DataFrame:
    """Return the files that pass ingestion validation, with their object keys."""
    return validate_files(files).filter(col("skip_reason").isNull()).drop("skip_reason")


def with_file_status(files: DataFrame) -> DataFrame:
    """Return each file's status as `verdict`: its skip reason, else the reason it cannot be classified, else 'ok'."""
    is_ingestible = col("skip_reason").isNull()
    validated_files = validate_files(files).select(
        "path", "skip_reason", when(is_ingestible, col("content")).alias("content")
    )
    return measure_images(validated_files).select(
        "path",
        coalesce("skip_reason", "status").alias("verdict"),
        is_ingestible.alias("ingestible"),
        "width",
        "height",
    )


def ingest_folder(warehouse: Warehouse, input_path: str) -> DataFrame:
    """Ingest a directory or a single file with `ingest_files`. Raises FileNotFoundError if the path does not exist."""
    return ingest_files(warehouse, read_folder(warehouse.spark, input_path))


def ingest_files(
    warehouse: Warehouse, files: DataFrame, tag: str | None = None
) -> DataFrame:
    """Store and catalogue accepted files, record notices for skipped ones, and return the accepted entries.

    Ingestion is idempotent: only images that are new to the catalogue or have changed content are written.
    If the file system rejects a key as a file name, the fallback name is recorded in the catalogue's
    `stored_as` column and in a notice.
    """
    validated_files = validate_files(files).withColumns(
        {"sha256": sha2("content", 256), "ingested_at": warehouse.now()}
    )
    catalog_cols = [name for name in CATALOG_ENTRY.names if name != "stored_as"]
    validated_files = validated_files.select(*catalog_cols, "skip_reason", "content")
    is_skipped, (catalog, version) = (
        col("skip_reason").isNotNull(),
        warehouse.catalog.read_with_version(),
    )
    if version:
        file_metadata = checkpointed(validated_files.drop("content"))
        changed_files = file_metadata.filter(~is_skipped).join(
            catalog, ["object_key", "sha256"], "left_anti"
        )
        stored_files = _store_files_by_key(
            warehouse, validated_files, checkpointed(changed_files.select("object_key"))
        )
    else:
        # On the initial load every file is new, so write the content to the object store in a single scan.
        file_metadata = checkpointed(
            put_files(validated_files, warehouse.objects, "object_key")
        )
        stored_files = file_metadata.filter(~is_skipped)

    rename_notices = stored_files.select(
        "original_filename", concat(lit("stored as "), "stored_as").alias("skip_reason")
    )
    notices = (
        file_metadata.select(rename_notices.columns)
        .union(rename_notices)
        .filter(is_skipped)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.catalog.upsert(
            stored_files.drop("skip_reason"), tag, None, version
        ),
        lambda: warehouse.note(
            "ingest_images", notices, col("original_filename"), col("skip_reason"), tag
        ),
    )
    return file_metadata.filter(~is_skipped).drop("skip_reason", "stored_as")


def read_stored_images(warehouse: Warehouse, prefix: str = "") -> DataFrame:
    """Return the `object_key` and `content` of catalogued objects whose key starts with `prefix`."""
    entries = warehouse.catalog.read().filter(col("object_key").startswith(prefix))
    return _fetch_objects(warehouse, entries.select("object_key", _file_name()))


def read_images_by_key(warehouse: Warehouse, keys: DataFrame) -> DataFrame:
    """Return each distinct `object_key` in `keys` with its `content`, which is null if there is no exact match."""
    entries = warehouse.catalog.read().select("object_key", _file_name())
    return _fetch_objects(
        warehouse,
        keys.select("object_key").distinct().join(entries, "object_key", "left"),
    )


def _store_files_by_key(
    warehouse: Warehouse, files: DataFrame, keys: DataFrame
) -> DataFrame:
    """Store the files matching `keys`. This rescans `files` for their content unless `keys` is empty."""
    selected_files = (
        files.limit(0)
        if keys.isEmpty()
        else prefilter_by_keys(files, keys).join(keys, "object_key", "left_semi")
    )
    return checkpointed(put_files(selected_files, warehouse.objects, "object_key"))


def _file_name() -> Column:
    return coalesce("stored_as", "object_key").alias("file_name")


def _fetch_objects(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    # Keys are much smaller than their objects, so Spark's size-based partitioning would leave most cores idle.
    n_partitions = 4 * warehouse.spark.sparkContext.defaultParallelism
    return get_files(
        entries.repartition(n_partitions, "object_key"), warehouse.objects, "file_name"
    ).drop("file_name")
