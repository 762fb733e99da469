"""Validate an export's raw rows and split them into patients, accepted admissions, orphans and rejects.

An orphan is a well-formed admission that has no valid patient in the same export.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    trim,
    when,
)

from wardflow.functions.basics import to_json_object, map_lookup, array_or_empty
from wardflow.functions.clinical import age_on, diagnosis_category
from wardflow.functions.validation import (
    ORPHAN_REASON,
    admission_rejection_reason,
    patient_rejection_reason,
)
from wardflow.operators.dedup import (
    group_by_hashed_keys,
    deduplicate_by_key,
    deduplicate_hot_keys,
)
from wardflow.operators.joins import flag_members, join_dimension
from wardflow.schemas import (
    ADMISSION,
    ADMISSION_KEY,
    ADMISSIONS_FILE,
    DIMENSIONS,
    PATIENTS_FILE,
)
from wardflow.session import checkpointed, run_concurrently

REASON_COLUMN = "rejection_reason"

# Number of rows one task can deduplicate, group and join within a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000

# Materialises a DataFrame and returns the persisted result.
PersistFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ValidatedRows:
    """Raw rows `tagged` with a `rejection_reason`: the first validation rule they fail, or null if valid."""

    tagged: DataFrame

    @property
    def passing(self) -> DataFrame:
        """The valid rows, with their original columns."""
        return self.tagged.filter(col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)

    @property
    def rejected(self) -> DataFrame:
        """The invalid rows, with their rejection reason."""
        return self.tagged.filter(col(REASON_COLUMN).isNotNull())


@dataclass(frozen=True)
class Export:
    """The raw rows and original file names of a patients file and its admissions file.

    Multiple exports can be validated together. `scope` then lists the columns that identify each export, and rows
    are deduplicated and joined only within their own export. `is_parsed` is set by `parsed_once` and means that
    the rows are materialised, so they are cheap to re-read, and already include their validation results.
    """

    patient_rows: DataFrame
    admission_rows: DataFrame
    patients_name: str = PATIENTS_FILE
    admissions_name: str = ADMISSIONS_FILE
    scope: tuple[str, ...] = ()
    is_parsed: bool = False

    @cached_property
    def patients(self) -> ValidatedRows:
        """The patient rows with their validation results."""
        return self._validated(self.patient_rows, patient_rejection_reason())

    @cached_property
    def admissions(self) -> ValidatedRows:
        """The admission rows with their validation results."""
        return self._validated(self.admission_rows, admission_rejection_reason())

    @cached_property
    def patient_ids(self) -> DataFrame:
        """The distinct ids of valid patients, aliased to match the admissions join key."""
        return self.patients.passing.select(
            *self.scope, col("external_id").alias("patient_external_id")
        ).distinct()

    def parsed_once(self, keep: PersistFn = checkpointed) -> Self:
        """Return a copy with its rows validated and materialised, for sources that are costly to read, such as CSV."""
        # Sort similar rows together so that files and shuffle data compress much better.
        admissions = self.admissions.tagged.sortWithinPartitions(
            "diagnosis_code", "status", "department"
        )
        patient_rows, admission_rows = run_concurrently(
            admissions.sparkSession,
            lambda: keep(self.patients.tagged),
            lambda: keep(admissions),
        )
        return replace(
            self,
            patient_rows=patient_rows,
            admission_rows=admission_rows,
            is_parsed=True,
        )

    def trimmed_patients(self) -> DataFrame:
        """Return valid patient rows with `name` trimmed."""
        return self.patients.passing.withColumn("name", trim("name"))

    def trimmed_admissions(self) -> DataFrame:
        """Return valid admission rows with `department` trimmed."""
        return self.admissions.passing.withColumn("department", trim("department"))

    def clean_patients(self) -> DataFrame:
        """Deduplicate valid patients by id, with the original row count in `copies`."""
        return deduplicate_by_key(self.trimmed_patients(), [*self.scope, "external_id"])

    def clean_admissions(self) -> DataFrame:
        """Deduplicate valid admissions by patient, date and department, with the original row count in `copies`."""
        return deduplicate_by_key(
            self.trimmed_admissions(), [*self.scope, *ADMISSION_KEY]
        )

    def accepted_keys(self) -> DataFrame:
        """Return the distinct (patient, date, department) keys of valid admissions that have a valid patient."""
        keys = self.trimmed_admissions().select(*self.scope, *ADMISSION_KEY).distinct()
        return join_dimension(
            keys, self.patient_ids, self.patient_ids.columns, "left_semi"
        )

    def documents(self) -> DataFrame:
        """Return the cleaned patients, each with an array of accepted `admissions`, oldest first."""
        return _finalise_documents(self._by_patient("left"))

    def rejects(self) -> DataFrame:
        """Return rejected patients, rejected admissions and cleaned orphans in the quarantine format."""
        unmatched = join_dimension(
            self.trimmed_admissions(),
            self.patient_ids,
            self.patient_ids.columns,
            "left_anti",
        )
        return self._rejects(
            with_category(
                deduplicate_by_key(unmatched, [*self.scope, *ADMISSION_KEY]).drop(
                    "copies"
                )
            )
        )

    def documents_and_rejects(
        self, existing: DataFrame | None = None, keep: PersistFn = checkpointed
    ) -> tuple[DataFrame, DataFrame]:
        """Return documents and rejects, grouping admissions only once. Groups without a valid patient are orphans.

        The columns of `existing` are also joined to the documents on `external_id`. Joining them afterwards
        would shuffle all admissions again.
        """
        by_patient = keep(self._by_patient("full", existing))
        orphans = by_patient.filter(~col("passed")).select(
            *self.scope, inline("admissions")
        )
        return _finalise_documents(by_patient), self._rejects(orphans)

    def outcomes(self) -> DataFrame:
        """Return validation outcomes as `source_file`, `rejection_reason` (null if valid) and a record count `n`.

        Every rejected row is counted. Valid records and orphans are counted once per key.
        """
        patients = self._weighted(self.patients.tagged, ["external_id"])
        trimmed = self.admissions.tagged.withColumn("department", trim("department"))
        admissions = flag_members(
            self._weighted(trimmed, ADMISSION_KEY), self.patient_ids, "known"
        )
        reason = coalesce(REASON_COLUMN, when(~col("known"), ORPHAN_REASON))
        return patients.select(
            *self.scope, lit(PATIENTS_FILE).alias("source_file"), REASON_COLUMN, "n"
        ).union(admissions.select(*self.scope, lit(ADMISSIONS_FILE), reason, "n"))

    def _validated(self, rows: DataFrame, rejection_reason: Column) -> ValidatedRows:
        return ValidatedRows(
            rows if self.is_parsed else rows.withColumn(REASON_COLUMN, rejection_reason)
        )

    def _by_patient(self, how: str, existing: DataFrame | None = None) -> DataFrame:
        """Join cleaned patients to their arrays of cleaned `admissions`. `passed` flags rows with a valid patient."""
        join_keys, (patients, admissions) = [
            *self.scope,
            "external_id",
        ], self._gathered()
        admissions = with_category(admissions).withColumn(
            "external_id", col("patient_external_id")
        )
        grouped_admissions = group_by_hashed_keys(admissions, join_keys).agg(
            collect_list(struct(*ADMISSION.names)).alias("admissions")
        )
        if existing is not None:
            patients = patients.join(existing, "external_id", "left")
        joined = patients.withColumn("passed", lit(True)).join(
            grouped_admissions, join_keys, how
        )
        return joined.withColumn("passed", isnotnull("passed")).drop("_key_hash")

    def _gathered(self) -> Sequence[DataFrame]:
        """Return cleaned patients and admissions, with admissions partitioned by patient for the grouping and join.

        Placeholder patient ids are hot keys, so their admissions are first deduplicated on the full key. This spreads
        them across all tasks and leaves at most one admission per day and department in each array. If the rows are
        cheap to re-read, they are counted to detect hot keys, and all other patients skip that first shuffle.
        """
        if not self.is_parsed:
            admissions = self.clean_admissions().repartition(
                *self.scope, "patient_external_id"
            )
            return self.clean_patients().drop("copies"), admissions
        n_partitions = self._task_count()

        def repartition_and_deduplicate(
            rows: DataFrame, patient_id_column: str, *other_keys: str
        ) -> DataFrame:
            partition_keys = [*self.scope, patient_id_column]
            dedup_keys = [*self.scope, patient_id_column, *other_keys]
            rows = deduplicate_hot_keys(rows, dedup_keys, partition_keys)
            rows = (
                rows.repartition(n_partitions, *partition_keys)
                if n_partitions
                else rows.repartition(*partition_keys)
            )
            return deduplicate_by_key(rows, dedup_keys).drop("copies")

        return run_concurrently(
            self.patient_rows.sparkSession,
            lambda: repartition_and_deduplicate(self.trimmed_patients(), "external_id"),
            lambda: repartition_and_deduplicate(
                self.trimmed_admissions(), *ADMISSION_KEY
            ),
        )

    def _task_count(self) -> int | None:
        """Return the partition count for a large export, or None to let Spark decide.

        Spark sizes partitions by compressed bytes, which would make them large enough for sorts to spill.
        """
        spark = self.patient_rows.sparkSession
        min_partitions = math.ceil(
            self.patient_rows.select().union(self.admission_rows.select()).count()
            / ROWS_PER_TASK
        )
        if min_partitions <= spark.sparkContext.defaultParallelism:
            return None
        # With fewer partitions than the patient store side of the join, Spark would shuffle these rows again.
        return max(min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def _rejects(self, orphans: DataFrame) -> DataFrame:
        orphans = orphans.withColumn(REASON_COLUMN, lit(ORPHAN_REASON))
        return (
            to_reject_records(
                self.patients.rejected, PATIENTS_FILE, self.patients_name, self.scope
            )
            .union(
                to_reject_records(
                    self.admissions.rejected,
                    ADMISSIONS_FILE,
                    self.admissions_name,
                    self.scope,
                )
            )
            .union(
                to_reject_records(
                    orphans, ADMISSIONS_FILE, self.admissions_name, self.scope
                )
            )
        )

    def _weighted(self, tagged: DataFrame, key: Sequence[str]) -> DataFrame:
        """Deduplicate valid rows by key (`n` is 1) and count rejected rows per reason, in a single aggregation."""
        is_valid = col(REASON_COLUMN).isNull()
        groups = tagged.groupBy(
            *self.scope,
            REASON_COLUMN,
            *[when(is_valid, col(name)).alias(name) for name in key],
        )
        return groups.count().withColumn("n", when(is_valid, 1).otherwise(col("count")))


def with_age(patients: DataFrame, as_of_date: Column | date) -> DataFrame:
    """Add each patient's `age` in whole years on `as_of_date`."""
    return patients.withColumn("age", age_on(col("birth_date"), as_of_date))


def with_category(admissions: DataFrame) -> DataFrame:
    """Add each admission's `diagnosis_category`."""
    return admissions.withColumn(
        "diagnosis_category", diagnosis_category(col("diagnosis_code"))
    )


def dimension_counts(outcomes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate rows in the `Export.outcomes` schema into `valid` and `rejected` counts per `dimension`."""
    is_valid = col(REASON_COLUMN).isNull()
    record_count = col("n")
    return (
        outcomes.groupBy(
            *scope, map_lookup(col("source_file"), DIMENSIONS).alias("dimension")
        )
        .agg(
            F.sum(when(is_valid, record_count)).alias("valid"),
            F.sum(when(~is_valid, record_count)).alias("rejected"),
        )
        .fillna(0, ["valid", "rejected"])
    )


def to_reject_records(
    rows: DataFrame,
    source_file: str,
    file_name: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert rejected rows of any schema to `source_file`, `rejection_reason` and a JSON object `raw_data`.

    `source_file` identifies the file type. The JSON also records the actual `file_name` if it differs.
    """
    raw_columns = [name for name in rows.columns if name not in (REASON_COLUMN, *keep)]
    raw_data = to_json_object(
        *raw_columns, lit(file_name or source_file).alias("_source_file")
    )
    return rows.select(
        *keep,
        lit(source_file).alias("source_file"),
        REASON_COLUMN,
        raw_data.alias("raw_data"),
    )


def _finalise_documents(by_patient: DataFrame) -> DataFrame:
    return (
        by_patient.filter("passed")
        .drop("passed")
        .withColumn("admissions", sort_array(array_or_empty("admissions")))
    )
