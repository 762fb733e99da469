"""Reconcile image listings (`object_key`, `file_size_bytes`) against the patient documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    lit,
    sort_array,
    substring_index,
    when,
    zeroifnull,
)

from wardflow.operators.documents import explode_radiographs
from wardflow.operators.joins import join_dimension

UPLOAD, ALREADY_THERE = "upload", "already there"


def with_sync_action(images: DataFrame, documents: DataFrame) -> DataFrame:
    """Add `key_stored` and a sync `action`, which depends on whether the file name is recorded under any prefix."""
    file_name = substring_index("object_key", "/", -1)
    # Ingestion derives the object key from the file name, so a single join on the name yields both columns.
    is_canonical_key = col("object_key") == concat_ws(
        "/", substring_index(file_name, "_", 1), file_name
    )
    recorded_files = (
        explode_radiographs(documents, "object_key")
        .groupBy(file_name.alias("original_filename"))
        .agg(bool_or(is_canonical_key).alias("key_stored"))
    )
    return join_dimension(images, recorded_files, ["original_filename"]).withColumns(
        {
            "action": when(col("key_stored").isNull(), UPLOAD).otherwise(ALREADY_THERE),
            "key_stored": col("key_stored").eqNullSafe(True),
        }
    )


def list_objects_by_prefix(images: DataFrame) -> DataFrame:
    """Summarise objects by patient prefix. Column pruning skips the `object_keys` aggregation if it is not selected."""
    return images.groupBy(concat("patient_external_id", lit("/")).alias("prefix")).agg(
        count("*").alias("n_objects"),
        F.sum("file_size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified_at"),
        sort_array(collect_list("object_key")).alias("object_keys"),
    )


def reconcile(images: DataFrame, documents: DataFrame) -> DataFrame:
    """Report whether each key exists as an object, in a document or both, with its patient count and file sizes."""
    recorded_keys = (
        explode_radiographs(documents, "object_key", "file_size_bytes")
        .filter(col("object_key").isNotNull())
        .groupBy("object_key")
        .agg(
            count_distinct("external_id").alias("n_owners"),
            F.max("file_size_bytes").alias("recorded_bytes"),
        )
    )
    objects = images.select("object_key", col("file_size_bytes").alias("object_bytes"))
    state = (
        when(col("n_owners").isNull(), "object only")
        .when(col("object_bytes").isNull(), "document only")
        .otherwise("both")
    )
    return objects.join(recorded_keys, "object_key", "full").select(
        "object_key",
        state.alias("state"),
        zeroifnull("n_owners").alias("n_owners"),
        "object_bytes",
        "recorded_bytes",
    )
