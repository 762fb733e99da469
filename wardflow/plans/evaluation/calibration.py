"""Measure each model's probability calibration using temperature scaling.

The log loss is convex in 1/T, so the optimal temperature is where its slope changes sign. The slope is smooth in
log T, so interpolating it at 65 Chebyshev nodes is accurate to about twelve digits. A single pass over the cases
therefore replaces an iterative search, for any number of models at once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    sort_array,
    struct,
    when,
)

from wardflow.functions.basics import map_lookup
from wardflow.functions.decisions import CLASSES, PROBABILITY_COLUMNS
from wardflow.operators.joins import join_dimension
from wardflow.plans.evaluation.metrics import TEST, VALIDATION

MIN_PROBABILITY = 1e-6
MAX_TEMPERATURE = 20.0
MIN_TEMPERATURE = 1 / MAX_TEMPERATURE

# A node x in [-1, 1] maps to the temperature MAX_TEMPERATURE ** x.
_CHEBYSHEV_NODES = np.polynomial.chebyshev.chebpts2(65)
_LOGIT_GAP_COLUMNS = tuple(f"gap_{name}" for name in PROBABILITY_COLUMNS)


def calibrate(cases: DataFrame) -> DataFrame:
    """Fit one temperature per model on validation cases and return each split's log loss before and after scaling."""
    logits = {
        label: log(greatest(name, lit(MIN_PROBABILITY)))
        for label, name in zip(CLASSES, PROBABILITY_COLUMNS)
    }
    true_logit = map_lookup(col("true_class"), logits)
    logit_gaps = cases.select(
        "model_version",
        "split",
        *[
            (logit - true_logit).alias(name)
            for name, logit in zip(_LOGIT_GAP_COLUMNS, logits.values())
        ],
    )

    split = col("split")
    temperature = col("temperature")
    loss_before = {
        name: avg(when(split == name, _log_loss(lit(1.0))))
        for name in (VALIDATION, TEST)
    }
    loss_after = {
        name: avg(when(split == name, _log_loss(temperature)))
        for name in (VALIDATION, TEST)
    }
    return (
        join_dimension(
            logit_gaps,
            _fit_temperatures(logit_gaps.filter(split == VALIDATION)),
            ["model_version"],
            "inner",
        )
        .groupBy("model_version")
        .agg(
            count_if(split == VALIDATION).alias("n_val"),
            F.max(temperature).alias("temperature"),
            loss_before[VALIDATION].alias("val_loss_before"),
            # Near T = 1, rounding error alone could push the minimised loss above the unscaled loss.
            least(loss_after[VALIDATION], loss_before[VALIDATION]).alias(
                "val_loss_after"
            ),
            loss_before[TEST].alias("test_loss_before"),
            loss_after[TEST].alias("test_loss_after"),
        )
    )


def _scaled_odds(temperature: Column) -> list[Column]:
    """Return the ratio of each class's temperature-scaled probability to that of the true class."""
    return [exp(col(name) / temperature) for name in _LOGIT_GAP_COLUMNS]


def _log_loss(temperature: Column) -> Column:
    return log(sum(_scaled_odds(temperature)))


def _fit_temperatures(logit_gaps: DataFrame) -> DataFrame:
    odds = _scaled_odds(col("node"))
    slope = sum(
        col(name) * class_odds for name, class_odds in zip(_LOGIT_GAP_COLUMNS, odds)
    ) / sum(odds)
    slopes = sort_array(collect_list(struct("node", "slope")))["slope"]
    return (
        logit_gaps.withColumn("node", explode(lit(MAX_TEMPERATURE**_CHEBYSHEV_NODES)))
        .groupBy("model_version", "node")
        .agg(avg(slope).alias("slope"))
        .groupBy("model_version")
        .agg(arrow_udf(_best_temperatures, "double")(slopes).alias("temperature"))
    )


def _best_temperatures(slopes: pa.Array) -> pa.Array:
    return pa.array(map(_best_temperature, slopes.to_pylist()), pa.float64())


def _best_temperature(slopes: list[float]) -> float:
    """Bisect for the temperature where the loss's slope in 1/T changes sign. The slope decreases as T increases."""
    if not any(slopes):
        return 1.0
    if slopes[0] <= 0:
        return MIN_TEMPERATURE
    if slopes[-1] >= 0:
        return MAX_TEMPERATURE
    interpolant = np.polynomial.Chebyshev.fit(
        _CHEBYSHEV_NODES, slopes, len(_CHEBYSHEV_NODES) - 1, domain=[-1, 1]
    )
    high_index = next(index for index, slope in enumerate(slopes) if slope <= 0)
    low = _CHEBYSHEV_NODES[high_index - 1]
    high = _CHEBYSHEV_NODES[high_index]
    while high - low > 1e-14:
        mid = (low + high) / 2
        low, high = (mid, high) if interpolant(mid) > 0 else (low, mid)
    return float(MAX_TEMPERATURE**high)
