"""Case mix analysis of stored admissions by diagnosis category.

All of a patient's admissions are nested in one row, so deduplication happens within the row and
distinct patient counts do not require a shuffle of patient IDs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    grouping_id,
    inline,
    last,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from wardflow.functions.clinical import DIAGNOSIS_CATEGORIES, age_on, diagnosis_category
from wardflow.functions.dates import parse_strict_date
from wardflow.operators.documents import (
    explode_admissions,
    select_nested_fields,
    explode_radiographs,
)


def category_mix(documents: DataFrame) -> DataFrame:
    """Return the admission count and share of all admissions for each diagnosis category."""
    admissions = documents.select(explode("admissions.diagnosis_code").alias("code"))
    categorised = admissions.select(diagnosis_category(col("code")).alias("category"))
    category_counts = [
        struct(lit(name), count_if(col("category") == name))
        for name in DIAGNOSIS_CATEGORIES
    ]
    return (
        categorised.agg(
            array(*category_counts).alias("tallies"), count("*").alias("total")
        )
        .select(inline("tallies").alias("diagnosis_category", "n_admissions"), "total")
        .filter(col("n_admissions") > 0)
        .select(
            "diagnosis_category",
            "n_admissions",
            (col("n_admissions") / col("total")).alias("share"),
        )
    )


def department_rollup(documents: DataFrame) -> DataFrame:
    """Count admissions and distinct patients per level: 'detail' (department and category), 'department', 'total'."""

    def to_rollup_struct(admission: Column) -> Column:
        group_key = struct(
            admission["department"].alias("department"),
            diagnosis_category(admission["diagnosis_code"]).alias("c"),
        )
        return struct(
            group_key.alias("kind"),
            (admission["status"] == "admitted").alias("admitted"),
        )

    # Count each patient once per group: sort the array and flag elements whose key differs from the previous one.
    sorted_admissions = sort_array(
        transform(
            select_nested_fields(
                "admissions", ["department", "diagnosis_code", "status"]
            ),
            to_rollup_struct,
        )
    )
    adjacent_pairs = arrays_zip(
        col("items").alias("this"), array_prepend("items", lit(None)).alias("last")
    )
    is_first = col("last").isNull()
    flagged_admissions = (
        documents.select(sorted_admissions.alias("items"))
        .select(inline(adjacent_pairs))
        .filter(col("this").isNotNull())
        .select(
            "this.kind.department",
            col("this.kind.c").alias("diagnosis_category"),
            "this.admitted",
            (is_first | (col("this.kind") != col("last.kind"))).alias("opens_detail"),
            (
                is_first | ~equal_null("this.kind.department", "last.kind.department")
            ).alias("opens_department"),
            is_first.alias("opens_total"),
        )
    )

    def select_by_level(
        detail: Column | str, department: Column | str, total: Column | str
    ) -> Column:
        return (
            when(grouping_id() == 0, detail)
            .when(grouping_id() == 1, department)
            .otherwise(total)
        )

    # Add an all-null row so that empty input still yields a grand total. It does not affect the counts.
    padded_admissions = flagged_admissions.unionByName(
        documents.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
    return (
        padded_admissions.rollup("department", "diagnosis_category")
        .agg(
            select_by_level("detail", "department", "total").alias("level"),
            count("opens_total").alias("n_admissions"),
            count_if("admitted").alias("n_admitted"),
            select_by_level(
                *map(count_if, ["opens_detail", "opens_department", "opens_total"])
            ).alias("n_patients"),
        )
        .filter((col("n_admissions") > 0) | (col("level") == "total"))
        .select(
            "level",
            "department",
            "diagnosis_category",
            "n_admissions",
            "n_admitted",
            "n_patients",
        )
    )


def mix_by_age(documents: DataFrame, as_of_date: date) -> DataFrame:
    """Count admissions and patients by 10-year age band on `as_of_date`, gender and category, with category shares."""
    age = col("age")
    category = col("diagnosis_category")
    patients = documents.select(
        age_on(col("birth_date"), as_of_date).alias("age"),
        "gender",
        transform("admissions.diagnosis_code", diagnosis_category).alias("categories"),
    )
    n_in_category = size(F.filter("categories", lambda x: x == category))
    counts = (
        patients.withColumn("diagnosis_category", explode(array_distinct("categories")))
        .groupBy(when(age >= 0, age - age % 10).alias("age_band"), "gender", category)
        .agg(F.sum(n_in_category).alias("n_admissions"), count("*").alias("n_patients"))
    )
    return counts.withColumn("share", _share("n_admissions", "age_band", "gender"))


def predictions_by_diagnosis(documents: DataFrame) -> DataFrame:
    """Count stored predictions by the category of the patient's latest admission on or before the prediction date.

    This is an as-of join. Admissions and predictions are pre-aggregated by patient and day and unioned into
    a timeline, then the category is forward-filled. This avoids joining each prediction to every admission.
    """
    classified_documents = documents.filter(
        size(array_compact("radiographies.classification.predicted_at")) > 0
    )
    fields = ("model_version", "predicted_class", "predicted_at")
    predictions = (
        explode_radiographs(
            classified_documents, *[f"classification.{field}" for field in fields]
        )
        .dropna(subset=list(fields))
        .groupBy(
            "external_id",
            to_date("predicted_at").alias("day"),
            "model_version",
            "predicted_class",
        )
        .agg(count("*").alias("n"))
    )
    admissions = (
        explode_admissions(classified_documents, "admission_date", "diagnosis_code")
        .groupBy("external_id", parse_strict_date(col("admission_date")).alias("day"))
        .agg(
            min_by(diagnosis_category(col("diagnosis_code")), "position").alias(
                "category"
            )
        )
        .filter(col("day").isNotNull())
    )
    # Admission rows have a null `n` and nulls sort first, so they precede predictions from the same day.
    as_of_window = (
        Window.partitionBy("external_id")
        .orderBy("day", "n")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    category = coalesce(
        last("category", ignorenulls=True).over(as_of_window), lit("No admission")
    )
    counts = (
        predictions.unionByName(admissions, allowMissingColumns=True)
        .withColumn("diagnosis_category", category)
        .filter(col("n").isNotNull())
        .groupBy("model_version", "predicted_class", "diagnosis_category")
        .agg(F.sum("n").alias("n_radiographs"))
    )
    return counts.withColumn(
        "share", _share("n_radiographs", "model_version", "predicted_class")
    )


def _share(count_col: str, *group_cols: str) -> Column:
    """Return each category's share of its group total. Expects one row per category in each group."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))
