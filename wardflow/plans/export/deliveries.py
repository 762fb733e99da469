"""Load all complete inbox drops in a single plan, treating each drop as a separate export.

Thousands of drops are loaded in one batch. Each is validated independently, and every document records its source
drop. A late-arriving drop is counted but does not overwrite newer data, so the result is the same as loading the
drops sequentially in chronological order.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    to_date,
    when,
    zeroifnull,
)

from wardflow.functions.basics import array_or_empty
from wardflow.operators.dedup import group_by_hashed_keys
from wardflow.operators.joins import join_dimension, prefilter_by_keys
from wardflow.plans.audit.quality import (
    RATE_THRESHOLD,
    exceeds_rejection_threshold,
    record_quality,
    with_rejection_rate,
)
from wardflow.plans.audit.quarantine import quarantine
from wardflow.plans.audit.runs import FAILED, SUCCESS
from wardflow.plans.export.screening import Export, dimension_counts, with_age
from wardflow.schemas import (
    ADMISSIONS_FILE,
    DIMENSIONS,
    PATIENTS_FILE,
    PERSONAL_COLUMNS,
)
from wardflow.session import checkpointed, run_concurrently
from wardflow.sources.inbox import (
    select_file_metadata,
    header_error,
    inspect_headers,
    is_export_file,
    parse_blocks,
    read_rows,
    explode_records,
)
from wardflow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

TRIGGER = "watcher"


def read_delivered_rows(
    warehouse: Warehouse, files: DataFrame, file_name: str
) -> DataFrame:
    """Return the rows of all files named `file_name`, and report each rejected file with its missing columns."""
    rejected_files = inspect_headers(
        files.filter(col("file_name") == file_name)
    ).filter(header_error().isNotNull())
    warehouse.note(
        "read_delivered",
        rejected_files,
        concat_ws("/", "drop_id", "file_name"),
        header_error(),
    )
    return read_rows(files, file_name)


def find_complete_drops(file_metadata: DataFrame) -> DataFrame:
    """Return `ready_at`, `status` and `error_message` for each drop that contains both export files.

    `file_metadata` has one row per export file. A drop is marked as failed if either header has a `problem`.
    """
    drops = file_metadata.groupBy("drop_id").agg(
        count("*").alias("n_files"),
        F.max("arrived_at").alias("ready_at"),
        array_join(sort_array(collect_list("problem")), "; ").alias("problems"),
    )
    has_failed = col("problems") != ""
    return drops.filter(col("n_files") == len(DIMENSIONS)).select(
        "drop_id",
        "ready_at",
        when(has_failed, FAILED).otherwise(SUCCESS).alias("status"),
        when(has_failed, concat(lit("MissingColumnsError: "), "problems")).alias(
            "error_message"
        ),
    )


def backfill_quality(files: DataFrame, threshold: float = RATE_THRESHOLD) -> DataFrame:
    """Compute the quality summary for each complete drop, and whether loading it would trigger an alert."""
    blocks = checkpointed(parse_blocks(files.filter(is_export_file())))
    summary = with_rejection_rate(
        _count_records_per_drop(
            find_complete_drops(select_file_metadata(blocks)),
            _export_from_blocks(blocks).outcomes(),
        )
    )
    metrics = {
        name: col(name) for name in ("total", "valid", "rejected", "rejection_rate")
    }
    metrics["would_alert"] = exceeds_rejection_threshold(threshold)
    is_loadable = col("status") == SUCCESS
    return summary.select(
        "drop_id",
        "dimension",
        "status",
        *[when(is_loadable, metric).alias(name) for name, metric in metrics.items()],
    )


def load_drops(
    warehouse: Warehouse, drops: DataFrame, blocks: DataFrame, run_prefix: str, tag: str
) -> DataFrame:
    """Load `drops` from their parsed `blocks`, each under the run id `<run_prefix>-<drop_id>`.

    `drops` is the checkpointed output of `find_complete_drops`. For a failed drop, only the audit record is written.
    Returns the `valid` and `rejected` counts per loaded drop and `dimension`.
    """
    run_id = concat_ws("-", lit(run_prefix), "drop_id")
    is_loadable = col("status") == SUCCESS
    loadable_drops = drops.filter(is_loadable)
    loadable_blocks = join_dimension(
        blocks, loadable_drops.select("drop_id"), ["drop_id"], "left_semi"
    )
    documents, rejects = _export_from_blocks(loadable_blocks).documents_and_rejects()

    def upsert_documents() -> None:
        existing, version = warehouse.patients.read_with_version()
        merged = _merge_documents(
            documents,
            loadable_drops,
            prefilter_by_keys(existing, documents.select("external_id")),
        )
        warehouse.patients.upsert(merged, tag, None, version)

    def write_rejects_and_quality() -> DataFrame:
        checkpointed_rejects = checkpointed(rejects)
        record_counts = checkpointed(
            _count_records_per_drop(
                loadable_drops, _derive_outcomes(documents, checkpointed_rejects)
            )
        )
        quarantine(warehouse, checkpointed_rejects, run_id, tag)
        record_quality(warehouse, record_counts, run_id, tag)
        return record_counts

    _, counts = run_concurrently(
        warehouse.spark, upsert_documents, write_rejects_and_quality
    )
    audit_records = _build_audit_records(drops, counts, run_id, warehouse.now())
    audit_counts = warehouse.runs.upsert(
        audit_records, tag, {"loaded": count_if(is_loadable)}
    ).counts
    log.info(
        "%s loaded %d of %d complete drops",
        tag,
        audit_counts["loaded"],
        audit_counts["rows"],
    )
    return counts.select("drop_id", "dimension", "valid", "rejected")


def _export_from_blocks(blocks: DataFrame) -> Export:
    return Export(
        explode_records(blocks, PATIENTS_FILE),
        explode_records(blocks, ADMISSIONS_FILE),
        scope=("drop_id",),
    )


def _count_records_per_drop(drops: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count `valid` and `rejected` records per drop and `dimension`, filling missing counts with 0."""
    drop_dimensions = drops.withColumn(
        "dimension", explode(lit(list(DIMENSIONS.values())))
    )
    counts = dimension_counts(outcomes, ["drop_id"])
    return drop_dimensions.join(counts, ["drop_id", "dimension"], "left").fillna(
        0, ["valid", "rejected"]
    )


def _derive_outcomes(documents: DataFrame, rejects: DataFrame) -> DataFrame:
    """Derive the equivalent of `Export.outcomes` from the documents and rejects instead of the source files."""
    n_valid = create_map(
        lit(PATIENTS_FILE), lit(1), lit(ADMISSIONS_FILE), size("admissions")
    )
    valid = documents.select("drop_id", explode(n_valid).alias("source_file", "n"))
    return valid.unionByName(rejects.withColumn("n", lit(1)), allowMissingColumns=True)


def _merge_documents(
    documents: DataFrame, drops: DataFrame, existing: DataFrame
) -> DataFrame:
    """Merge incoming and existing documents, keeping the latest delivery's content for each patient in `drops`."""
    update_columns = [*PERSONAL_COLUMNS, "age", "admissions"]
    ordering_key = struct(
        col("ready_at").alias("last_ready_at"), col("drop_id").alias("last_drop_id")
    )
    candidates = join_dimension(
        documents, drops.select("drop_id", "ready_at"), ["drop_id"], "inner"
    )
    incoming = group_by_hashed_keys(
        with_age(candidates, to_date("ready_at")), ["external_id"]
    ).agg(
        max_by(struct(*update_columns), ordering_key).alias("latest"),
        F.max(ordering_key).alias("turn"),
        F.min("ready_at").alias("first_ready_at"),
        count("*").alias("n_loads"),
    )
    latest_delivery = greatest(
        "turn", struct("deliveries.last_ready_at", "deliveries.last_drop_id")
    )
    is_newer = latest_delivery == col("turn")
    return incoming.join(existing, "external_id", "left").select(
        "external_id",
        *[
            when(is_newer, col(f"latest.{name}")).otherwise(col(name)).alias(name)
            for name in update_columns
        ],
        array_or_empty("radiographies").alias("radiographies"),
        "triage",
        struct(
            (col("n_loads") + zeroifnull("deliveries.n_loads")).alias("n_loads"),
            latest_delivery["last_ready_at"].alias("last_ready_at"),
            latest_delivery["last_drop_id"].alias("last_drop_id"),
        ).alias("deliveries"),
        least("created_at", "first_ready_at").alias("created_at"),
        greatest("updated_at", "turn.last_ready_at").alias("updated_at"),
    )


def _build_audit_records(
    drops: DataFrame, counts: DataFrame, run_id: Column, now: Column
) -> DataFrame:
    totals = counts.groupBy("drop_id").agg(
        F.sum("valid").alias("valid"), F.sum("rejected").alias("rejected")
    )
    return drops.join(totals, "drop_id", "left").select(
        run_id.alias("run_id"),
        lit(TRIGGER).alias("trigger_type"),
        col("ready_at").alias("started_at"),
        greatest("ready_at", now).alias("finished_at"),
        "status",
        zeroifnull("valid").alias("records_processed"),
        zeroifnull("rejected").alias("records_rejected"),
        lit(0).alias("images_processed"),
        "error_message",
    )
