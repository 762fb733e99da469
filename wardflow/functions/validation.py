"""Validation rules for exported patient and admission rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, trim, when

from wardflow.functions.dates import DATE_PATTERN

PATIENT_ID_PATTERN = "HOSP-[0-9]{6,}"

# Accepted values from the source systems.
GENDERS = ("M", "F", "Other")
BLOOD_TYPES = ("A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-")
ADMISSION_STATUSES = ("admitted", "discharged", "transferred")

ORPHAN_REASON = "orphan patient_external_id"


def is_violated(check: Column) -> Column:
    """Return whether a check fails. A null result counts as a failure."""
    return ~check.eqNullSafe(True)


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first failed check, or null if all pass."""
    return coalesce(*[when(is_violated(check), name) for name, check in checks.items()])


def matched_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all conditions that evaluate to true, in input order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def is_patient_id(text: Column) -> Column:
    """Return whether `text` fully matches the hospital patient ID pattern."""
    return text.rlike(rf"^{PATIENT_ID_PATTERN}\z")


def patient_rejection_reason() -> Column:
    """Return the rejection reason for a patient row, or null if it is valid. Dates are checked for format only."""
    return first_failed_check(
        {
            "invalid external_id": is_patient_id(col("external_id")),
            "missing name": trim("name") != "",
            "invalid birth_date": col("birth_date").rlike(DATE_PATTERN),
            "invalid gender": col("gender").isin(*GENDERS),
            "invalid blood_type": col("blood_type").isin(*BLOOD_TYPES),
        }
    )


def admission_rejection_reason() -> Column:
    """Return the rejection reason for an admission row, or null if it is valid.

    The discharge date and diagnosis are optional and are not validated.
    """
    return first_failed_check(
        {
            "invalid patient_external_id": is_patient_id(col("patient_external_id")),
            "invalid admission_date": col("admission_date").rlike(DATE_PATTERN),
            "missing department": trim("department") != "",
            "invalid status": col("status").isin(*ADMISSION_STATUSES),
        }
    )
