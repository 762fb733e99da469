"""Validation checks and triage severity rules for walk-in forms.

The rules provide decision support for intake staff. They are not a diagnosis.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, expr, lit, size, to_date, when

from wardflow.functions.basics import has_text
from wardflow.functions.dates import parse_strict_date
from wardflow.functions.validation import GENDERS, is_violated, matched_condition_names

SEVERE, MODERATE, MILD = LEVELS = ("grave", "medio", "leve")
RULES_VERSION = "1.0"


class TriageRule(NamedTuple):
    """A triage rule with a SQL predicate over the form's columns and a description for ward staff."""

    rule_id: str
    level: str
    condition: str
    description: str


RULES = (
    TriageRule(
        "spo2_lt_92",
        SEVERE,
        "vital_signs.oxygen_saturation < 92",
        "saturacion de oxigeno inferior a 92",
    ),
    TriageRule(
        "sbp_lt_90",
        SEVERE,
        "vital_signs.systolic_bp < 90",
        "tension sistolica inferior a 90",
    ),
    TriageRule(
        "fr_gt_30",
        SEVERE,
        "vital_signs.respiratory_rate > 30",
        "mas de 30 respiraciones por minuto",
    ),
    TriageRule(
        "fc_gt_130",
        SEVERE,
        "vital_signs.heart_rate > 130",
        "mas de 130 latidos por minuto",
    ),
    TriageRule(
        "alteracion_conciencia",
        SEVERE,
        "array_contains(symptoms, 'alteracion_conciencia')",
        "alteracion de conciencia",
    ),
    TriageRule(
        "dolor_toracico_fuerte",
        SEVERE,
        "array_contains(symptoms, 'dolor_toracico_fuerte')",
        "dolor toracico fuerte",
    ),
    TriageRule(
        "spo2_92_94",
        MODERATE,
        "vital_signs.oxygen_saturation BETWEEN 92 AND 94",
        "saturacion de oxigeno de 92 a 94",
    ),
    TriageRule(
        "temp_ge_39",
        MODERATE,
        "vital_signs.temperature_celsius >= 39",
        "fiebre de 39 grados o mas",
    ),
    TriageRule(
        "fr_22_30",
        MODERATE,
        "vital_signs.respiratory_rate BETWEEN 22 AND 30",
        "de 22 a 30 respiraciones por minuto",
    ),
    TriageRule(
        "fc_110_130",
        MODERATE,
        "vital_signs.heart_rate BETWEEN 110 AND 130",
        "de 110 a 130 latidos por minuto",
    ),
    TriageRule(
        "anciano_riesgo_respiratorio",
        MODERATE,
        "age >= 70 AND (vital_signs.temperature_celsius >= 38"
        " OR arrays_overlap(symptoms, array('tos', 'disnea', 'fiebre')))",
        "edad de 70 o mas con fiebre, tos o disnea",
    ),
)

# Inclusive bounds. Out-of-range values are treated as data entry errors.
AGE_RANGE = (0, 130)
VITAL_RANGES = {
    "temperature_celsius": (30, 45),
    "oxygen_saturation": (0, 100),
    "heart_rate": (0, 300),
    "respiratory_rate": (0, 100),
    "systolic_bp": (0, 300),
}


def failed_fields() -> Column:
    """Return the names of a form's missing or invalid fields, or an empty array if the form is valid."""
    birth_date = col("birth_date")
    age = col("age")
    vitals = col("vital_signs")
    failed_fields = matched_condition_names(
        {
            "name": is_violated(has_text(col("name"))),
            "gender": is_violated(col("gender").isin(*GENDERS)),
            "birth_date": birth_date.isNotNull()
            & is_violated(parse_strict_date(birth_date) <= to_date("received_at")),
            "age": ~age.between(*AGE_RANGE),
            "vital_signs": vitals.isNull(),
            **{
                vital: vitals.isNotNull() & is_violated(vitals[vital].between(*bounds))
                for vital, bounds in VITAL_RANGES.items()
            },
        }
    )
    only_age_is_missing = (
        birth_date.isNull() & age.isNull() & (size(failed_fields) == 0)
    )
    return when(only_age_is_missing, lit(["birth_date_or_age"])).otherwise(
        failed_fields
    )


def matched_rule_ids(level: str) -> Column:
    """Return the IDs of the rules at `level` that match a form, in `RULES` order."""
    return matched_condition_names(
        {rule.rule_id: expr(rule.condition) for rule in RULES if rule.level == level}
    )


def level_counts(level: Column) -> list[Column]:
    """Return one count aggregate per triage level, aliased to the level name."""
    return [count_if(level == name).alias(name) for name in LEVELS]
