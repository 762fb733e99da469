"""Lookup and pagination queries for the patient store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from wardflow.functions.basics import array_or_empty
from wardflow.functions.clinical import diagnosis_category
from wardflow.operators.documents import (
    admission_count,
    explode_admissions,
    select_nested_fields,
    radiograph_count,
    explode_radiographs,
)
from wardflow.operators.ordering import with_ordered_windows
from wardflow.operators.paging import MAX_PAGE_SIZE, page_number, row_count, take_page

_LISTED_FIELDS = (
    "admission_date",
    "discharge_date",
    "department",
    "diagnosis_code",
    "status",
)


def find_patient(documents: DataFrame, external_id: str) -> DataFrame:
    """Return the document that exactly matches `external_id`, if any."""
    return documents.filter(col("external_id") == external_id)


def flatten_patient(documents: DataFrame, external_id: str) -> DataFrame:
    """Flatten one patient's document into rows labelled by `section`: 'patient', 'admission' or 'radiograph'."""
    document = find_patient(documents, external_id)
    patient = document.select(
        lit("patient").alias("section"), lit(0).alias("position"), "external_id", "name"
    )
    admissions = (
        explode_admissions(document, *_LISTED_FIELDS, keep=["name"])
        .withColumns(
            {
                "section": lit("admission"),
                "diagnosis_category": diagnosis_category(col("diagnosis_code")),
            }
        )
        .drop("diagnosis_code")
    )
    radiographs = explode_radiographs(
        document,
        "object_key",
        "file_size_bytes",
        "classification.predicted_class",
        keep=["name"],
    ).withColumn("section", lit("radiograph"))
    return patient.unionByName(admissions, allowMissingColumns=True).unionByName(
        radiographs, allowMissingColumns=True
    )


def summarise_patient_records(documents: DataFrame) -> DataFrame:
    """Return each patient's admission and radiograph counts, image object keys and total image size in bytes."""
    file_sizes = array_compact(array_or_empty("radiographies.file_size_bytes"))
    return documents.select(
        "external_id",
        admission_count().alias("n_admissions"),
        radiograph_count().alias("n_radiographies"),
        sort_array(array_or_empty("radiographies.object_key")).alias("object_keys"),
        aggregate(
            file_sizes, lit(0).cast("long"), lambda total, size: total + size
        ).alias("image_bytes"),
    )


def patients_page(documents: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """Return one page of patients sorted by ID, with the total patient count."""
    patients = documents.select(
        "external_id", "name", "gender", admission_count().alias("n_admissions")
    )
    return (
        take_page(patients, ["external_id"], limit, offset)
        .select("position", *patients.columns, row_count(documents).alias("total"))
        .withColumn("last_page", page_number(col("total"), limit))
    )


def admissions_page(
    documents: DataFrame, limit: int = 50, offset: int = 0
) -> DataFrame:
    """Return one page of admissions sorted by patient, date and array position, with the total admission count."""
    admissions = explode_admissions(documents, *_LISTED_FIELDS).withColumnRenamed(
        "position", "place"
    )
    return take_page(
        admissions, ["external_id", "admission_date", "place"], limit, offset
    ).select(
        "position",
        "external_id",
        *_LISTED_FIELDS,
        documents.select(F.sum(admission_count())).scalar().alias("total")
    )


def paginate_admissions(
    documents: DataFrame, page_size: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Assign row and page numbers to all admissions, ordered by patient, date and array position.

    Only the documents are sorted globally. A running total of admission counts gives each document's
    starting offset, and its admissions array is sorted within the row.
    """
    admissions = select_nested_fields("admissions", _LISTED_FIELDS)
    admission_arrays = documents.select(
        "external_id", admissions.alias("items"), admission_count().alias("n")
    )
    with_offsets = with_ordered_windows(
        admission_arrays,
        ["external_id"],
        running={"end": col("n")},
        totals={"total": col("n")},
    )
    sorted_admissions = sort_array(
        transform(
            "items",
            lambda item, index: struct(
                item["admission_date"], index, item.alias("item")
            ),
        )
    )
    position = col("end") - col("n") + col("pos") + 1
    return with_offsets.select("*", posexplode(sorted_admissions)).select(
        position.alias("position"),
        page_number(position, page_size).alias("page"),
        "external_id",
        "col.item.*",
        "total",
    )
