"""Named queries over the model scores in a table folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow.functions.decisions import THRESHOLD_RULE
from wardflow.plans.evaluation import calibration, metrics, reports, thresholds
from wardflow.plans.evaluation.metrics import TEST, VALIDATION
from wardflow.session import checkpointed, new_scratch_path
from wardflow.sources.tables import read_table

_MODEL_AND_SPLIT = ("model_version", "split")


def decide_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each score's predicted class under the production threshold rule and the argmax baseline."""
    return metrics.with_predicted_classes(read_table(spark, sf_dir, "xray_scores"))


def evaluation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each model's report and return its metrics under the production rule per split and class."""
    evaluation = _evaluate_and_report(
        spark, sf_dir, new_scratch_path(spark, "evaluation"), VALIDATION, TEST
    )
    return metrics.build_class_report(evaluation, _MODEL_AND_SPLIT)


def model_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each model's report, read the saved reports back, and flag degenerate models."""
    folder = new_scratch_path(spark, "evaluation")
    models = _evaluate_and_report(spark, sf_dir, folder, TEST)
    return reports.check_model_health(reports.read_reports(models, folder)).drop(
        "report_status"
    )


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's confusion matrix per split, with false negative counts."""
    evaluation = metrics.evaluate(
        _read_labelled_cases(spark, sf_dir, VALIDATION, TEST),
        metrics.production_rule(),
        _MODEL_AND_SPLIT,
    )
    return metrics.build_confusion_rows(evaluation, _MODEL_AND_SPLIT).drop("recall")


def decision_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the threshold rule's metrics with the argmax baseline's on test cases."""
    return metrics.compare_rules(_read_labelled_cases(spark, sf_dir, TEST))


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate seven candidate COVID-19 thresholds on each model's validation cases."""
    return thresholds.evaluate_thresholds(
        _read_labelled_cases(spark, sf_dir, VALIDATION)
    )


def threshold_choice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select each model's threshold on validation cases and evaluate it once on test cases."""
    return thresholds.select_threshold(
        _read_labelled_cases(spark, sf_dir, VALIDATION, TEST)
    )


def covid_threshold_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full trade-off curve between COVID-19 recall and false positives on validation cases."""
    return thresholds.compute_covid_curve(
        _read_labelled_cases(spark, sf_dir, VALIDATION)
    )


def calibrate_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one fitted temperature per model, with the log losses before and after scaling."""
    return calibration.calibrate(_read_labelled_cases(spark, sf_dir, VALIDATION, TEST))


def _read_labelled_cases(spark: SparkSession, sf_dir: str, *splits: str) -> DataFrame:
    return metrics.get_labelled_cases(read_table(spark, sf_dir, "xray_scores"), splits)


def _evaluate_and_report(
    spark: SparkSession, sf_dir: str, folder: str, *splits: str
) -> DataFrame:
    evaluation = checkpointed(
        metrics.evaluate(
            _read_labelled_cases(spark, sf_dir, *splits),
            metrics.both_rules(),
            _MODEL_AND_SPLIT,
        )
    )
    reports.write_reports(evaluation.filter(col("split") == TEST), folder)
    return evaluation.filter(col("rule") == THRESHOLD_RULE)
