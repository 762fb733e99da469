"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Finds the document sampling rates that meet each source's target word count while minimising the KL divergence from
sampling every document once. The rates are exponential tilts, `min(max_copies, exp(multiplier * size))`, with one
multiplier per source, found by Newton's method on the convex dual. Every iteration is a Spark aggregation over
the per-source size histograms, so neither documents nor sources are collected to a single node. The rates are then
rounded to integer copy counts.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wardflow.llm.arrays import mix64
from wardflow.llm.equal_rows import split_into_batches, replicate_rows
from wardflow.llm.frames import WORD_PATTERN, Workspace, hash_bucket, sanitized_text
from wardflow.operators.joins import join_dimension
from wardflow.operators.ordering import with_position
from wardflow.session import checkpointed

_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200
# Low enough that every sampling rate rounds to zero.
_MIN_MULTIPLIER = -50.0


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `budget` times the corpus word count, with at most `max_copies` copies per document.

    Rates are tilted by `size ** length_tilt`. At 1, the fewest documents are duplicated or dropped, because the
    rates of long documents change most; at 0, all documents in a source share one rate. Rates are rounded in
    groups of about `task_rows` documents.
    """

    budget: float = 1.0
    max_copies: int = 3
    length_tilt: float = 1.0
    seed: int = 0
    task_rows: int = 1_000

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1 or self.length_tilt < 0:
            raise ValueError(
                "budget and length_tilt must not be negative, and max_copies must be at least 1"
            )


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign the weights in `cycle` to sources round-robin, in code point order with nulls last."""
    indexed_sources = with_position(
        docs.select("source").distinct(), [col("source").isNull(), "source"]
    )
    weight = lit([float(value) for value in cycle])[
        ((col("position") - 1) % len(cycle)).cast("int")
    ]
    return indexed_sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return `doc_id`, `size` in words, `source_size`, the source's `target`, sampling `rate` and `copies` per row.

    `weights` has columns `source` and `weight`. The budget is allocated by weight, with each source capped at
    `max_copies` times its size and the excess redistributed to the others. Null is treated as a regular source,
    and a source without a positive weight is excluded. A text with no words affects no totals and is kept once if
    its source is included. Duplicate rows count as separate documents. The result is deterministic for a given
    input and seed, regardless of row order.
    """
    return _build_mix_plan(docs, weights, settings).drop("row_hash")


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Replicate each row of `docs`, unchanged, according to its copy count from `plan_mix`."""
    grouped_plan = _build_mix_plan(docs, weights, settings).groupBy(
        struct("doc_id", "row_hash").alias("key")
    )
    copy_counts = checkpointed(
        grouped_plan.agg(count("*").alias("n_rows"), F.sum("copies").alias("copies"))
    )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        _row_hash(settings.seed).alias("row_hash"),
    )
    return replicate_rows(docs, join_key, copy_counts)


def _row_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", "text")


def _source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("name")).alias("source")


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    word_count = regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")
    with Workspace(docs.sparkSession) as workspace:
        doc_sizes = docs.select(
            col("doc_id").cast("long"),
            _row_hash(settings.seed).alias("row_hash"),
            _source_key(),
            word_count.alias("size"),
        )
        rows = workspace.table(
            doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("n"))
        )
        histogram = workspace.table(
            rows.groupBy("source", "size").agg(F.sum("n").alias("n"))
        )
        sources = _solve_dual(
            histogram,
            _compute_source_targets(histogram, weights, settings, workspace),
            settings,
            workspace,
        )
        n_slices = ceil(col("n_docs") / settings.task_rows)
        doc_rates = split_into_batches(
            join_dimension(rows, sources, ["source"]), "n", "batch", settings.task_rows
        ).select(
            *rows.columns,
            "source_size",
            "target",
            _rate(settings).alias("rate"),
            ((hash_bucket(n_slices, "row_hash") + col("batch")) % n_slices).alias(
                "slice"
            ),
        )
        schema = "doc_id long, row_hash long, size long, source_size long, target double, rate double, copies long"
        return checkpointed(
            doc_rates.groupBy("source", "slice").applyInArrow(_round_rates, schema)
        )


def _compute_source_targets(
    histogram: DataFrame,
    weights: DataFrame,
    settings: MixSettings,
    workspace: Workspace,
) -> DataFrame:
    """Compute target word counts by water-filling, redistributing the excess from capped sources to the others."""
    n_words = col("n") * col("size")
    source_sizes = histogram.groupBy("source").agg(
        F.sum("n").alias("n_docs"),
        F.sum(n_words).alias("source_size"),
        try_divide(F.sum(n_words * _tilted_size(settings)), F.sum(n_words)).alias(
            "mean_tilted"
        ),
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    sources = workspace.table(
        source_sizes.join(source_weights, "source", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )

    max_words = col("source_size") * settings.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        remaining_budget = F.sum("source_size") * settings.budget - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, max_words)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _tilted_size(settings: MixSettings) -> Column:
    return F.pow("size", settings.length_tilt)


def _rate(settings: MixSettings) -> Column:
    max_rate = lit(float(settings.max_copies))
    return (
        when(col("target") == 0, 0.0)
        .when(col("size") == 0, 1.0)
        .when(col("target") >= col("source_size") * max_rate, max_rate)
        .otherwise(least(exp(col("multiplier") * _tilted_size(settings)), max_rate))
    )


def _solve_dual(
    histogram: DataFrame,
    targets: DataFrame,
    settings: MixSettings,
    workspace: Workspace,
) -> DataFrame:
    """Solve the dual problem and add each source's `multiplier`.

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal. Newton's method
    is applied to the log of the word count, which is nearly linear. A step outside the root's bracket falls back
    to bisection, because capping the rates makes the gradient non-smooth.
    """
    multiplier = col("multiplier")
    target = col("target")
    expected_words = col("taken")
    initial_guess = try_divide(log(try_divide(target, "source_size")), "mean_tilted")
    initial_bounds = {
        "low": lit(_MIN_MULTIPLIER),
        "high": lit(math.log(settings.max_copies)),
    }
    sources = targets.withColumns(
        {"multiplier": coalesce(initial_guess, lit(0.0)), **initial_bounds}
    ).drop("mean_tilted")

    rate = _rate(settings)
    n_words = col("n") * col("size") * rate
    curvature = F.sum(
        when(rate < settings.max_copies, n_words * _tilted_size(settings))
    )
    is_converged = F.abs(expected_words - target) <= _TOLERANCE * target
    low = when(expected_words < target, multiplier).otherwise(col("low"))
    high = when(expected_words > target, multiplier).otherwise(col("high"))
    newton_estimate = multiplier + log(try_divide(target, expected_words)) * try_divide(
        expected_words, "curvature"
    )
    next_multiplier = (
        when(is_converged, multiplier)
        .when((low < newton_estimate) & (newton_estimate < high), newton_estimate)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_ITERATIONS):
        groups = join_dimension(histogram, sources, ["source"]).groupBy(
            *sources.columns
        )
        source_stats = groups.agg(
            F.sum(n_words).alias("taken"), curvature.alias("curvature")
        )
        # Round to single precision to mask differences in summation order and keep reruns reproducible.
        updates = {
            "multiplier": next_multiplier.cast("float").cast("double"),
            "low": low,
            "high": high,
            "solved": is_converged,
        }
        updated_sources = workspace.table(source_stats.withColumns(updates))
        sources = updated_sources.select(*sources.columns)
        if updated_sources.filter("NOT solved").isEmpty():
            return sources
    raise ArithmeticError(
        f"entropy balancing did not converge in {_MAX_ITERATIONS} iterations"
    )


def _round_rates(rows: pa.Table) -> pa.Table:
    """Stochastically round each rate, longest document first, carrying the rounding error to shorter documents."""
    rows = rows.sort_by([("size", "descending"), ("row_hash", "ascending")])
    rows = rows.drop_columns(["source", "slice", "n"]).take(
        np.repeat(np.arange(len(rows)), rows["n"].to_numpy())
    )
    fractions, copies = np.modf(rows["rate"].to_numpy())
    fractional_indices = np.flatnonzero(fractions > 0)
    fractions = fractions[fractional_indices]
    sizes = rows["size"].to_numpy()[fractional_indices]
    draws = (
        mix64(
            rows["row_hash"].to_numpy()[fractional_indices].view(np.uint64)
            + fractional_indices.view(np.uint64)
        )
        / 2.0**64
    )
    expected_words = np.cumsum((fractions * sizes)[::-1])[::-1]
    available_words = np.cumsum(sizes[::-1])[::-1] - sizes

    remaining_budget = float(fractions @ sizes)
    for index, size, fraction, draw, expected, available in zip(
        fractional_indices, sizes, fractions, draws, expected_words, available_words
    ):
        excess = max(size - remaining_budget, 0)
        shortfall = max(remaining_budget - available, 0)
        if excess < shortfall or (
            excess == shortfall and draw * expected < fraction * remaining_budget
        ):
            copies[index] += 1
            remaining_budget -= size
    return rows.append_column("copies", [copies.astype(np.int64)])
