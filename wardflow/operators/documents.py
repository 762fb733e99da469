"""Read the nested arrays in patient documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, posexplode, struct, zeroifnull

from wardflow.functions.basics import array_size_or_zero


def select_nested_fields(array_col: str, fields: Sequence[str]) -> Column:
    """Project an array of structs to `fields`, naming each field after the last segment of its path.

    Spark reads every field of an array that is exploded or transformed as a whole. Zipping the required fields
    lets the Parquet scan prune the others, such as the long diagnosis descriptions.
    """
    return arrays_zip(
        *[
            col(f"{array_col}.{field}").alias(field.rpartition(".")[2])
            for field in fields
        ]
    )


def explode_admissions(
    documents: DataFrame, *fields: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per admission: the patient's `external_id` and `keep` columns, 1-based `position` and `fields`."""
    return _explode_nested_list(documents, "admissions", fields, keep)


def explode_radiographs(
    documents: DataFrame, *fields: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per radiograph: the patient's `external_id` and `keep` columns, 1-based `position` and `fields`."""
    return _explode_nested_list(documents, "radiographies", fields, keep)


def admission_count() -> Column:
    """Count a document's admissions, reading only one small nested field."""
    return array_size_or_zero("admissions.status")


def radiograph_count() -> Column:
    """Count a document's radiographs, reading only one small nested field."""
    return array_size_or_zero("radiographies.file_size_bytes")


def list_lengths() -> list[Column]:
    """Return the per-document `n_admissions` and `n_radiographies` columns."""
    return [
        admission_count().alias("n_admissions"),
        radiograph_count().alias("n_radiographies"),
    ]


def store_totals(documents: DataFrame) -> Column:
    """Return the total patient, admission and radiograph counts as a struct-valued scalar subquery."""
    return totals_from_lengths(documents.select(list_lengths()))


def totals_from_lengths(lengths_df: DataFrame) -> Column:
    """Compute `store_totals` from a DataFrame with the `list_lengths` columns."""
    totals = struct(
        count("*").alias("patients_total"),
        zeroifnull(F.sum("n_admissions")).alias("admissions_total"),
        zeroifnull(F.sum("n_radiographies")).alias("radiographies_total"),
    )
    return lengths_df.select(totals).scalar()


def _explode_nested_list(
    documents: DataFrame, array_col: str, fields: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    exploded_df = documents.select(
        "external_id", *keep, posexplode(select_nested_fields(array_col, fields))
    )
    return exploded_df.select(
        "external_id", *keep, (col("pos") + 1).alias("position"), "col.*"
    )
