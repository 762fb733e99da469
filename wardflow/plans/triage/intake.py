"""Register walk-in patients with IDs in the format TRIAGE-yyyyMMdd-NNNN."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    date_format,
    format_string,
    lit,
    regexp_replace,
    split,
    struct,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from wardflow.functions.basics import array_or_empty
from wardflow.functions.triage_rules import RULES_VERSION
from wardflow.operators.joins import join_dimension
from wardflow.operators.ordering import with_position
from wardflow.plans.audit.quarantine import quarantine
from wardflow.plans.export.screening import REASON_COLUMN, to_reject_records
from wardflow.plans.patients.writes import new_documents
from wardflow.plans.triage.assessment import TRIAGE_RESULT_COLUMNS, assess_requests
from wardflow.schemas import TRIAGE_REQUEST
from wardflow.session import checkpointed, run_concurrently
from wardflow.storage.warehouse import Warehouse

CREATED = "created"
INVALID = "invalid"
DAY_FULL = "day full"
TRIAGE_SOURCE = "manual_triage"
MAX_DAILY_SEQUENCE = 9999


def register_walk_ins(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Insert a patient document per valid request, quarantine the rest, and return each request's `outcome`.

    Sequence numbers are assigned per day in arrival order, continuing from that day's highest stored number, so
    new IDs never collide with existing ones and existing documents are never modified. Requests beyond 9999 are
    rejected as 'day full'. A previously registered request keeps its ID and is not inserted again. A null
    `received_at` defaults to the current time, and each request without a `request_id` is treated as a new patient.
    """
    documents, version = warehouse.patients.read_with_version()
    documents = documents.filter(col("external_id").startswith("TRIAGE-"))
    registered = documents.select("triage.request_id", "external_id").dropna()
    assessed = checkpointed(
        join_dimension(
            assess_requests(with_arrival_time(requests, warehouse.now())),
            registered,
            ["request_id"],
        )
    )

    is_valid = col("is_valid")
    has_id = col("external_id").isNotNull()
    is_new = is_valid & ~has_id
    new_requests = checkpointed(
        _with_new_ids(assessed.filter(is_new), _get_last_sequence_numbers(documents))
    )
    all_requests = new_requests.unionByName(assessed.filter(~is_new))
    patients = new_documents(
        new_requests.filter(has_id).select(*_patient_document_columns()),
        warehouse.now(),
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.patients.upsert(patients, based_on=version),
        lambda: quarantine(
            warehouse,
            forms_to_rejects(all_requests.filter(~has_id)),
            lit(str(uuid.uuid4())),
        ),
    )

    outcome = when(has_id, CREATED).when(is_valid, DAY_FULL).otherwise(INVALID)
    result_columns = [
        when(is_valid, col(name)).alias(name) for name in TRIAGE_RESULT_COLUMNS
    ]
    return all_requests.select(
        "request_id", outcome.alias("outcome"), "external_id", *result_columns
    )


def with_arrival_time(requests: DataFrame, now: Column) -> DataFrame:
    """Fill null `received_at` values with `now`."""
    return requests.withColumn("received_at", coalesce("received_at", now))


def forms_to_rejects(assessed: DataFrame) -> DataFrame:
    """Convert assessed requests to reject records. The reason lists the invalid fields, or is 'day full' if valid."""
    invalid_reason = concat(lit(f"{INVALID} "), array_join("failed_fields", ", "))
    reason = when(col("is_valid"), DAY_FULL).otherwise(invalid_reason)
    submitted = assessed.withColumn("age", col("stated_age")).select(
        *TRIAGE_REQUEST.names, reason.alias(REASON_COLUMN)
    )
    return to_reject_records(submitted, "triage_requests")


def _with_new_ids(requests: DataFrame, last_sequence_numbers: DataFrame) -> DataFrame:
    """Assign `external_id`, or null past the daily limit. A row hash breaks ties when `request_id` is null."""
    with_day = requests.withColumn(
        "day", date_format(to_date("received_at"), "yyyyMMdd")
    )
    ranked = with_position(
        with_day,
        ["received_at", "request_id", xxhash64(*TRIAGE_REQUEST.names)],
        within=["day"],
    )
    sequence_number = zeroifnull("last_number") + col("position")
    new_id = when(
        sequence_number <= MAX_DAILY_SEQUENCE,
        format_string("TRIAGE-%s-%04d", "day", sequence_number),
    )
    return (
        join_dimension(ranked, last_sequence_numbers, ["day"])
        .withColumn("external_id", new_id)
        .select(*requests.columns)
    )


def _get_last_sequence_numbers(documents: DataFrame) -> DataFrame:
    external_id = col("external_id")
    parts = split(external_id, "-")
    return (
        documents.filter(external_id.rlike(r"^TRIAGE-[0-9]{8}-[0-9]{4}\z"))
        .groupBy(parts[1].alias("day"))
        .agg(F.max(parts[2].cast("int")).alias("last_number"))
    )


def _patient_document_columns() -> list[Column | str]:
    triage = struct(
        "level",
        "score",
        "reasons",
        "vital_signs",
        array_or_empty("symptoms").alias("symptoms"),
        array_or_empty("risk_factors").alias("risk_factors"),
        col("received_at").alias("triaged_at"),
        lit(TRIAGE_SOURCE).alias("source"),
        lit(RULES_VERSION).alias("rules_version"),
        "request_id",
    )
    name = regexp_replace("name", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    return [
        "external_id",
        name.alias("name"),
        "birth_date",
        "gender",
        "blood_type",
        "age",
        triage.alias("triage"),
    ]
