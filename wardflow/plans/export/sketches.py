"""Approximate aggregations over admissions. Each task builds a fixed-size sketch, and only the sketches are merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    substring,
    when,
)

from wardflow.functions.dates import parse_strict_date
from wardflow.operators.dedup import group_by_hashed_keys

# 2^13 registers give a standard error of about 1.2%.
_HLL_PRECISION = 13

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Tracking this many ids keeps the count error below 0.00022 of the rows. A threshold halfway between the share that
# must be reported (0.001) and the share that must not (0.0005) therefore gives no false negatives or false positives.
# Fewer than 2,000 ids can exceed the threshold.
_TRACKED_IDS = 10_000
_FREQUENT_SHARE = 0.00075
_MAX_FREQUENT_IDS = 2_000


def estimate_distinct_patients(admissions: DataFrame) -> DataFrame:
    """Count rows and estimate distinct patients per department and month, with department totals under month 'all'."""
    with_month = admissions.withColumn("month", substring("admission_date", 1, 7))
    monthly = group_by_hashed_keys(with_month, ["department", "month"]).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("patient_external_id", _HLL_PRECISION).alias("sketch"),
    )
    return (
        monthly.withColumn("month", explode(array("month", lit("all"))))
        .groupBy("department", "month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_patients"),
        )
    )


def estimate_stay_percentiles(admissions: DataFrame) -> DataFrame:
    """Count distinct completed stays per department and estimate the p50, p90 and p99 length of stay in days."""
    admitted = parse_strict_date(col("admission_date"))
    discharged = parse_strict_date(col("discharge_date"))
    stays = admissions.select(
        "department",
        "patient_external_id",
        admitted.alias("admitted"),
        datediff(discharged, admitted).alias("days"),
    )
    days = when(col("days") >= 0, col("days"))
    summary = (
        stays.distinct()
        .groupBy("department")
        .agg(
            count(days).alias("n_stays"),
            percentile_approx(days, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias("q"),
        )
    )
    quantiles = [
        col("q")[i].alias(name)
        for i, name in enumerate(["p50_days", "p90_days", "p99_days"])
    ]
    return summary.filter(col("n_stays") > 0).select(
        "department", "n_stays", *quantiles
    )


def find_frequent_patients(admission_rows: DataFrame) -> DataFrame:
    """Find patient ids that account for roughly 0.1% of rows or more, such as placeholders for unidentified patients."""
    top_k = expr(
        f"approx_top_k(patient_external_id, {_MAX_FREQUENT_IDS}, {_TRACKED_IDS})"
    )
    return (
        admission_rows.filter(col("patient_external_id").isNotNull())
        .agg(top_k.alias("top"), count("*").alias("total_rows"))
        .select(inline("top").alias("patient_external_id", "approx_rows"), "total_rows")
        .filter(col("approx_rows") >= col("total_rows") * _FREQUENT_SHARE)
    )
