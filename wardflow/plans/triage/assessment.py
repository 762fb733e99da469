"""Validate triage requests and assign their triage level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    to_date,
    when,
)

from wardflow.functions.clinical import calendar_age
from wardflow.functions.dates import parse_strict_date
from wardflow.functions.triage_rules import (
    MILD,
    MODERATE,
    RULES,
    RULES_VERSION,
    SEVERE,
    failed_fields,
    matched_rule_ids,
    level_counts,
)
from wardflow.schemas import TEXT, build_struct
from wardflow.storage.tables import create_literal_df

TRIAGE_RESULT_COLUMNS = ("age", "level", "score", "reasons")

# Inclusive UTC hour range of each shift. All other hours belong to the night shift.
DAY_SHIFTS = {"turno manana": (7, 14), "turno tarde": (15, 22)}
NIGHT_SHIFT = "turno noche"


def assess_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming requests and add `failed_fields`, `is_valid` and the triage result.

    The result columns are `age` (as stated, or derived from the birth date), `level`, `reasons` and `score` (the
    number of reasons). They are only meaningful for valid requests. The original age is preserved as `stated_age`.
    Rows are deduplicated on `request_id`; all rows with a null `request_id` are kept.
    """
    age = coalesce(
        "age",
        calendar_age(parse_strict_date(col("birth_date")), to_date("received_at")),
    )
    is_severe = size("severe") > 0
    is_moderate = size("moderate") > 0
    has_id = col("request_id").isNotNull()
    return (
        requests.filter(has_id)
        .dropDuplicates(["request_id"])
        .unionByName(requests.filter(~has_id))
        .withColumns(
            {"failed_fields": failed_fields(), "stated_age": col("age"), "age": age}
        )
        .withColumns(
            {"severe": matched_rule_ids(SEVERE), "moderate": matched_rule_ids(MODERATE)}
        )
        .withColumns(
            {
                "is_valid": size("failed_fields") == 0,
                "level": when(is_severe, SEVERE)
                .when(is_moderate, MODERATE)
                .otherwise(MILD),
                "reasons": when(is_severe, col("severe")).otherwise(col("moderate")),
            }
        )
        .drop("severe", "moderate")
        .withColumn("score", size("reasons"))
    )


def rule_catalogue(spark: SparkSession) -> DataFrame:
    """Return one row per active triage rule."""
    schema = build_struct(
        rule_id=TEXT, level=TEXT, rules_version=TEXT, description=TEXT
    )
    return create_literal_df(
        spark,
        [{**rule._asdict(), "rules_version": RULES_VERSION} for rule in RULES],
        schema,
    )


def count_rule_hits(assessed: DataFrame) -> DataFrame:
    """Return the rule catalogue with counts of valid requests where each rule was a reason, and the only reason."""
    hits = (
        assessed.filter("is_valid")
        .select(explode("reasons").alias("rule_id"), "score")
        .groupBy("rule_id")
        .agg(count("*").alias("hits"), count_if(col("score") == 1).alias("sole_hits"))
    )
    # Safe to broadcast: there is at most one row per rule.
    return (
        rule_catalogue(assessed.sparkSession)
        .join(broadcast(hits), "rule_id", "left")
        .fillna(0)
    )


def shift_counts(assessed: DataFrame) -> DataFrame:
    """Count valid requests by calendar day, shift and triage level."""
    hour = F.hour("received_at")
    shift = coalesce(
        *[when(hour.between(*hours), name) for name, hours in DAY_SHIFTS.items()],
        lit(NIGHT_SHIFT)
    )
    return (
        assessed.filter("is_valid")
        .groupBy(to_date("received_at").alias("day"), shift.alias("shift"))
        .agg(*level_counts(col("level")), count("*").alias("total"))
    )
