"""Profile an export's contents and data quality without loading it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    substring,
    when,
    zeroifnull,
)

from wardflow.functions.dates import parse_strict_date
from wardflow.functions.validation import ORPHAN_REASON
from wardflow.operators.documents import admission_count
from wardflow.operators.joins import join_dimension
from wardflow.operators.ordering import with_position
from wardflow.plans.audit.quality import (
    METRIC_COLUMNS,
    RATE_THRESHOLD,
    exceeds_rejection_threshold,
    with_rejection_rate,
)
from wardflow.plans.export.screening import REASON_COLUMN, Export, dimension_counts
from wardflow.plans.patients.writes import INSERTED, UNTOUCHED, UPDATED
from wardflow.schemas import (
    ADMISSION_COLUMNS,
    ADMISSION_KEY,
    DIMENSIONS,
    PATIENT_COLUMNS,
)


def department_counts(export: Export) -> DataFrame:
    """Count accepted admissions per department, ranked by descending count."""
    counts = (
        export.accepted_keys()
        .groupBy("department")
        .agg(count("*").alias("n_admissions"))
    )
    return with_position(counts, [-col("n_admissions"), "department"])


def month_counts(export: Export) -> DataFrame:
    """Count accepted admissions per yyyy-MM month. Well-formed but nonexistent dates are grouped under a null month."""
    admission_date = col("admission_date")
    month = when(
        parse_strict_date(admission_date).isNotNull(), substring(admission_date, 1, 7)
    )
    return (
        export.accepted_keys()
        .groupBy(month.alias("month"))
        .agg(count("*").alias("n_admissions"))
    )


def reason_counts(export: Export) -> DataFrame:
    """Count rejects by source file and reason, with each reason's share of that file's rejects."""
    rejects = export.outcomes().filter(col(REASON_COLUMN).isNotNull())
    counts = rejects.groupBy("source_file", REASON_COLUMN).agg(
        F.sum("n").alias("n_rejected")
    )
    return counts.withColumn(
        "share",
        col("n_rejected") / F.sum("n_rejected").over(Window.partitionBy("source_file")),
    )


def preview_quality(export: Export, threshold: float = RATE_THRESHOLD) -> DataFrame:
    """Compute the quality summary that loading the export would record, and whether it would trigger an alert."""
    zero_counts = export.patient_rows.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(DIMENSIONS))).alias("source_file"), lit(0).alias("n")
    )
    summary = with_rejection_rate(
        dimension_counts(
            export.outcomes().unionByName(zero_counts, allowMissingColumns=True)
        )
    )
    return summary.select(
        "dimension",
        *METRIC_COLUMNS,
        exceeds_rejection_threshold(threshold).alias("would_alert")
    )


def preview_merge(export: Export, documents: DataFrame) -> DataFrame:
    """Dry-run the merge, returning the document count and the before and after admission counts per `action`.

    A load overwrites admission lists, so this reveals data loss from a partial export before anything is written.
    """
    admission_counts = (
        export.accepted_keys()
        .groupBy("patient_external_id")
        .agg(count("*").alias("sent"))
    )
    incoming = export.patient_ids.join(
        admission_counts, "patient_external_id", "left"
    ).fillna(0, ["sent"])
    existing = documents.select(
        col("external_id").alias("patient_external_id"),
        admission_count().alias("stored"),
    )
    action = (
        when(col("stored").isNull(), INSERTED)
        .when(col("sent").isNull(), UNTOUCHED)
        .otherwise(UPDATED)
    )
    return (
        incoming.join(existing, "patient_external_id", "full")
        .groupBy(action.alias("action"))
        .agg(
            count("*").alias("n_documents"),
            F.sum(zeroifnull("stored")).alias("admissions_before"),
            F.sum(coalesce("sent", "stored")).alias("admissions_after"),
        )
    )


def explain_orphans(export: Export) -> DataFrame:
    """Return the keys of orphan admissions, flagging whether the patient was rejected or missing from the export."""
    patient_validity = export.patients.tagged.groupBy(
        col("external_id").alias("patient_external_id")
    ).agg(bool_or(col(REASON_COLUMN).isNull()).alias("passed"))
    joined = join_dimension(
        export.trimmed_admissions().select(*ADMISSION_KEY),
        patient_validity,
        ["patient_external_id"],
    )
    return (
        joined.filter(~col("passed").eqNullSafe(True))
        .select(
            *ADMISSION_KEY,
            lit(ORPHAN_REASON).alias(REASON_COLUMN),
            isnotnull("passed").alias("patient_rejected")
        )
        .distinct()
    )


def repeated_keys(export: Export) -> DataFrame:
    """Find duplicate business keys among valid rows. `variants` is 1 for exact duplicates and higher for conflicts."""

    def count_copies(
        df: DataFrame,
        entity: str,
        columns: tuple[str, ...],
        key_columns: tuple[str, ...],
    ) -> DataFrame:
        business_key = concat_ws("|", *key_columns).alias("business_key")
        return (
            df.groupBy(*columns)
            .count()
            .select(lit(entity).alias("entity"), business_key, "count")
        )

    return (
        count_copies(
            export.trimmed_patients(), "patients", PATIENT_COLUMNS, ("external_id",)
        )
        .union(
            count_copies(
                export.trimmed_admissions(),
                "admissions",
                ADMISSION_COLUMNS,
                ADMISSION_KEY,
            )
        )
        .groupBy("entity", "business_key")
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .filter(col("copies") > 1)
    )
