"""Column expressions for patient age and diagnosis category."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    floor,
    lit,
    month,
    months_between,
    substring,
    when,
    year,
)

from wardflow.functions.dates import parse_strict_date

# ICD-10 three-character categories.
COVID_CODES = ("U07",)
PNEUMONIA_CODES = ("J12", "J13", "J14", "J15", "J16", "J17", "J18")

DIAGNOSIS_CATEGORIES = ("COVID-19", "Pneumonia", "Other", "Unknown")


def age_on(birth_date: Column, as_of_date: Column | date) -> Column:
    """Return the age in completed years on `as_of_date`, or null if the `birth_date` string is not a valid date.

    In non-leap years a 29 February birthday falls on 28 February, following the patient record convention.
    """
    return floor(
        months_between(lit(as_of_date), parse_strict_date(birth_date)) / 12
    ).cast("int")


def calendar_age(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in completed years on `as_of_date`.

    In non-leap years a 29 February birthday falls on 1 March, following the triage convention.
    """
    is_before_birthday = month(as_of_date) * 100 + dayofmonth(as_of_date) < month(
        birth_date
    ) * 100 + dayofmonth(birth_date)
    return year(as_of_date) - year(birth_date) - is_before_birthday.cast("int")


def diagnosis_category(code: Column) -> Column:
    """Map an ICD-10 code to 'COVID-19', 'Pneumonia' or 'Other' by prefix, or to 'Unknown' if null or empty."""
    prefix = substring(code, 1, 3)
    return (
        when(prefix.isin(*COVID_CODES), "COVID-19")
        .when(prefix.isin(*PNEUMONIA_CODES), "Pneumonia")
        .when(prefix != "", "Other")
        .otherwise("Unknown")
    )
