"""Decision rules that map the radiograph classifier's three probabilities to a predicted class."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, when

# Class labels and their probability columns in model output order, which is also the tie-break order.
NORMAL, PNEUMONIA, COVID = CLASSES = ("Normal", "Pneumonia", "COVID-19")
PROBABILITY_COLUMNS = ("p_normal", "p_pneumonia", "p_covid")

COVID_THRESHOLD = 0.35
THRESHOLD_RULE = f"covid_threshold_{COVID_THRESHOLD}"
ARGMAX_RULE = "argmax"
LEGACY_RULE = "legacy_argmax"


def has_valid_probabilities() -> Column:
    """Return whether all three probabilities are in [0, 1]. NaN fails because Spark orders it above every number."""
    normal_valid, pneumonia_valid, covid_valid = (
        col(name).between(0.0, 1.0) for name in PROBABILITY_COLUMNS
    )
    return normal_valid & pneumonia_valid & covid_valid


def threshold_class(threshold: float = COVID_THRESHOLD) -> Column:
    """Predict COVID-19 if its probability is at least `threshold`, otherwise the more probable of the other classes.

    The threshold applies even when another class is more probable. A COVID-19 false negative costs more than a
    false positive, so production trades precision for recall.
    """
    p_normal, p_pneumonia, p_covid = map(col, PROBABILITY_COLUMNS)
    return (
        when(p_covid >= threshold, COVID)
        .when(p_normal >= p_pneumonia, NORMAL)
        .otherwise(PNEUMONIA)
    )


def argmax_class() -> Column:
    """Predict the class with the highest probability."""
    p_normal, p_pneumonia, p_covid = map(col, PROBABILITY_COLUMNS)
    return (
        when(p_normal >= greatest(p_pneumonia, p_covid), NORMAL)
        .when(p_pneumonia >= p_covid, PNEUMONIA)
        .otherwise(COVID)
    )
