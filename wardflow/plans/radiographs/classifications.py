"""Read and update the radiograph classifications nested in patient documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    equal_null,
    flatten,
    get,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from wardflow.functions.dates import iso_to_utc
from wardflow.functions.decisions import (
    CLASSES,
    LEGACY_RULE,
    PROBABILITY_COLUMNS,
    THRESHOLD_RULE,
    has_valid_probabilities,
    threshold_class,
)
from wardflow.operators.dedup import latest_per_key
from wardflow.operators.documents import explode_radiographs
from wardflow.operators.joins import join_dimension, prefilter_by_keys
from wardflow.session import checkpointed
from wardflow.storage.tables import Commit
from wardflow.storage.warehouse import Warehouse


def apply_live_scores(warehouse: Warehouse, scores: DataFrame) -> Commit:
    """Write the latest valid score per key, excluding evaluation splits, and record notices for unmatched keys."""
    live_scores = scores.filter(col("split").isNull() & has_valid_probabilities()).drop(
        "split", "true_class"
    )
    latest_scores = checkpointed(
        latest_per_key(live_scores, ["object_key"], ["predicted_at", "score_id"])
    )
    existing_keys = (
        explode_radiographs(warehouse.patients.read(), "object_key")
        .select("object_key")
        .distinct()
    )
    unmatched_scores = latest_scores.join(existing_keys, "object_key", "left_anti")
    warehouse.note(
        "set_classifications", unmatched_scores, col("object_key"), "no owner"
    )
    return write_classifications(warehouse, latest_scores)


def write_classifications(warehouse: Warehouse, scores: DataFrame) -> Commit:
    """Overwrite the classification of every radiograph matched by `scores`, which must be unique by `object_key`.

    Only documents with a match are upserted. They include a `matched` array with one flag per radiograph,
    ending at the last match.
    """
    classification = struct(
        threshold_class().alias("predicted_class"),
        *PROBABILITY_COLUMNS,
        "predicted_at",
        "model_version",
        lit(THRESHOLD_RULE).alias("decision_rule"),
    )
    documents = warehouse.patients.read()
    predictions = scores.select("object_key", classification.alias("verdict"))
    matches = join_dimension(
        explode_radiographs(documents, "object_key"),
        predictions,
        ["object_key"],
        "inner",
    )
    sorted_matches = sort_array(collect_list(struct("position", "verdict")))
    patient_matches = checkpointed(
        matches.groupBy("external_id").agg(sorted_matches.alias("found"))
    )

    def left_pad_with_nulls(match: Column, index: Column) -> Column:
        n_unmatched = (
            match["position"] - zeroifnull(get("found", index - 1)["position"]) - 1
        )
        return concat(array_repeat(lit(None), n_unmatched), array(match["verdict"]))

    def apply_prediction(radiograph: Column, prediction: Column) -> Column:
        return when(prediction.isNull(), radiograph).otherwise(
            radiograph.withField("classification", prediction)
        )

    updates = {
        "radiographies": zip_with("radiographies", "verdicts", apply_prediction),
        "matched": transform("verdicts", isnotnull),
        "updated_at": warehouse.now(),
    }
    patients = prefilter_by_keys(documents, patient_matches.select("external_id")).join(
        patient_matches, "external_id"
    )
    # Pad the predictions with nulls to align them with the radiographs, so the arrays can be zipped in one pass.
    aligned = patients.withColumn(
        "verdicts", flatten(transform("found", left_pad_with_nulls))
    )
    return warehouse.patients.upsert(
        aligned.withColumns(updates).drop("found", "verdicts")
    )


def find_classification(documents: DataFrame, object_key: str) -> DataFrame:
    """Return the stored classification of each radiograph with `object_key`, omitting unclassified radiographs."""
    patients = documents.filter(array_contains("radiographies.object_key", object_key))
    return (
        explode_radiographs(patients, "object_key", "classification")
        .filter((col("object_key") == object_key) & col("classification").isNotNull())
        .select("external_id", "object_key", "classification.*")
        .fillna(LEGACY_RULE, ["decision_rule"])
    )


def class_probabilities(documents: DataFrame) -> DataFrame:
    """Unpivot each classification into three rows, one per `label`, ranked in `place` by ascending probability."""
    label_structs = [
        struct(
            col(f"classification.{col_name}").alias("probability"),
            lit(index),
            lit(label).alias("label"),
        )
        for index, (label, col_name) in enumerate(zip(CLASSES, PROBABILITY_COLUMNS))
    ]
    return (
        explode_radiographs(documents, "object_key", "ingested_at", "classification")
        .filter(col("classification").isNotNull())
        .withColumn("ingested_at", iso_to_utc(col("ingested_at")))
        .select("*", posexplode(sort_array(array(*label_structs))))
        .select(
            "external_id",
            "position",
            "col.label",
            "col.probability",
            (col("pos") + 1).alias("place"),
            "object_key",
            "classification.predicted_class",
            "classification.model_version",
            coalesce("classification.decision_rule", lit(LEGACY_RULE)).alias(
                "decision_rule"
            ),
            "ingested_at",
        )
    )


def reclassify_legacy(documents: DataFrame) -> DataFrame:
    """Apply the threshold rule to the stored probabilities of legacy predictions and compare old and new classes."""
    classifications = explode_radiographs(
        documents, "object_key", "classification"
    ).select("*", "classification.*")
    is_legacy = coalesce("decision_rule", lit(LEGACY_RULE)) == LEGACY_RULE
    return (
        classifications.filter(is_legacy & has_valid_probabilities())
        .select(
            "external_id",
            "position",
            "object_key",
            col("predicted_class").alias("old_class"),
            threshold_class().alias("new_class"),
        )
        .withColumn("changed", ~equal_null("old_class", "new_class"))
    )
