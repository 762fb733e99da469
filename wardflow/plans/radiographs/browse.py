"""Paginate stored radiographs and build the classification queue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when, zeroifnull

from wardflow.operators.documents import radiograph_count, explode_radiographs
from wardflow.operators.ordering import with_position
from wardflow.operators.paging import take_page

# Smaller files are placeholders, not radiographs.
MIN_CLASSIFIABLE_BYTES = 1024

# Object key prefixes of the showcase images, in priority order.
SHOWCASE_PREFIXES = ("HOSP-PRES-", "HOSP-DEMO-")


def radiographs_page(
    documents: DataFrame, limit: int = 50, offset: int = 0
) -> DataFrame:
    """Return one page of radiographs sorted by object key, with patient IDs and the total radiograph count."""
    fields = (
        "object_key",
        "original_filename",
        "file_size_bytes",
        "classification.predicted_class",
    )
    radiographs = explode_radiographs(documents, *fields).withColumnRenamed(
        "position", "place"
    )
    return take_page(
        radiographs, ["object_key", "external_id", "place"], limit, offset
    ).select(
        "position",
        "object_key",
        col("external_id").alias("patient_external_id"),
        "original_filename",
        "file_size_bytes",
        "predicted_class",
        documents.select(F.sum(radiograph_count())).scalar().alias("total"),
    )


def build_classification_queue(
    documents: DataFrame, min_bytes: int = MIN_CLASSIFIABLE_BYTES
) -> DataFrame:
    """Assign queue positions to radiographs of at least `min_bytes`: showcase images first, then by object key."""
    key = col("object_key")
    showcase_ranks = [
        when(key.startswith(prefix), rank)
        for rank, prefix in enumerate(SHOWCASE_PREFIXES)
    ]
    candidates = (
        explode_radiographs(
            documents, "object_key", "file_size_bytes", "classification"
        )
        .filter((key != "") & (zeroifnull("file_size_bytes") >= min_bytes))
        .select(
            coalesce(*showcase_ranks, lit(len(SHOWCASE_PREFIXES))).alias("priority"),
            "object_key",
            "external_id",
            "file_size_bytes",
            isnotnull("classification").alias("classified"),
            col("position").alias("place"),
        )
    )
    queue = with_position(
        candidates, ["priority", "object_key", "external_id", "place"]
    )
    return queue.select("position", *candidates.columns).drop("place")
