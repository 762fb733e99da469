"""Row numbers, running totals and lead values over groups that are too large for one task.

A plain window sends each group, or the whole table, to a single task. These operators range-partition the rows by
sort key instead. Each range is its own window partition, and a small summary table carries sums across ranges.
A row's range depends only on its key, so recomputing a lost partition is deterministic.

Sort keys are ascending with nulls first. For descending order, negate a number or use `descending_time_key`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    get,
    lead,
    lit,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from wardflow.functions.basics import evaluate_once
from wardflow.session import checkpointed

# Sampled ranges vary in size, so use several per shuffle partition to balance the load.
RANGES_PER_PARTITION = 8
MAX_RANGES = 65_536

# Up to this many rows, sorting in a single task is faster than sampling range boundaries.
ONE_TASK_ROWS = 20_000


def with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    *,
    within: Sequence[str] = (),
    name: str = "position",
    total: str | None = None,
    ranges: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, and optionally the group size as column `total`."""
    one = lit(1)
    return with_ordered_windows(
        rows,
        order,
        within=within,
        running={name: one},
        totals={total: one} if total else None,
        ranges=ranges,
    )


def with_ordered_windows(
    rows: DataFrame,
    order: Sequence[Column | str],
    *,
    within: Sequence[str] = (),
    running: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    ranges: Column | None = None,
) -> DataFrame:
    """Add window columns, partitioned by `within` and sorted by `order`.

    `running` defines cumulative sums including the current row, `totals` defines group sums, and `following` defines
    lead values. `ranges` is an integer range id that must be non-decreasing in `order` and distribute rows evenly.
    If it is omitted, `rows` is eagerly checkpointed and the range boundaries are sampled from it.
    """
    totals, following = totals or {}, following or {}
    if ranges is None:
        rows = checkpointed(rows)
        if rows.count() <= ONE_TASK_ROWS:
            return _with_single_task_windows(
                rows, order, within, running, totals, following
            )
    ranged_df = (
        _with_sampled_ranges(rows, [*within, *order])
        if ranges is None
        else rows.withColumn("_range", ranges)
    )
    # Wrapping the group keys in a struct makes the join below null-safe.
    ranged_df = ranged_df.withColumn(
        "_slice", struct(struct(*within).alias("group"), "_range")
    )

    summary_df = ranged_df.groupBy("_range", "_slice").agg(
        *[F.sum(value).alias(name) for name, value in {**running, **totals}.items()],
        *[
            min_by(value, struct(*order)).alias(name)
            for name, value in following.items()
        ],
    )
    # These windows process one row per range, so at most MAX_RANGES rows per group.
    group_window = Window.partitionBy("_slice.group")
    summary_window = group_window.orderBy("_range")
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_struct = struct(
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in running
        ],
        *[F.sum(name).over(group_window).alias(name) for name in totals],
        *[lead(name).over(summary_window).alias(name) for name in following],
    )

    local_window = Window.partitionBy("_range", "_slice").orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carry = F.col("_carry")
    return ranged_df.join(
        summary_df.select("_range", "_slice", carry_struct.alias("_carry")),
        ["_range", "_slice"],
    ).select(
        *rows.columns,
        *[
            (carry[name] + F.sum(value).over(running_window)).alias(name)
            for name, value in running.items()
        ],
        *[carry[name].alias(name) for name in totals],
        *[
            coalesce(lead(array(value)).over(local_window), array(carry[name]))[
                0
            ].alias(name)
            for name, value in following.items()
        ],
    )


def _with_single_task_windows(
    rows: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column],
    following: Mapping[str, Column],
) -> DataFrame:
    group_window = Window.partitionBy("_task", *within)
    running_window = group_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    coalesced_df = rows.coalesce(1).withColumn("_task", spark_partition_id())
    return coalesced_df.select(
        *rows.columns,
        *[
            F.sum(value).over(running_window).alias(name)
            for name, value in running.items()
        ],
        *[
            F.sum(value).over(group_window).alias(name)
            for name, value in totals.items()
        ],
        *[
            lead(value).over(group_window.orderBy(*order)).alias(name)
            for name, value in following.items()
        ],
    )


def _with_sampled_ranges(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `_range`, the number of sampled boundaries that are less than or equal to the row's sort key."""
    sort_cols = [F.col(col) if isinstance(col, str) else col for col in order]
    keyed_df = rows.withColumn(
        "_key", struct(*[col.alias(f"k{i}") for i, col in enumerate(sort_cols)])
    )
    boundaries = _sample_range_boundaries(keyed_df)
    array_type = ArrayType(keyed_df.schema["_key"].dataType)

    # Unroll the binary search, since Spark does not generate code for lambdas. Each level holds only the
    # boundaries it can compare against and appends one bit to the range id. It references the previous id
    # twice, so inlining would double the plan size at every level.
    ranged_df = keyed_df.withColumn("_range", lit(0))
    range_id = F.col("_range")
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = from_json(
            lit(f"[{','.join(boundaries[2**level - 1 :: 2 ** (level + 1)])}]"),
            array_type,
        )
        in_upper_half = get(pivots, range_id) <= F.col("_key")
        ranged_df = ranged_df.withColumn(
            "_range", evaluate_once(range_id * 2 + when(in_upper_half, 1).otherwise(0))
        )
    return ranged_df.drop("_key")


def _sample_range_boundaries(keyed_df: DataFrame) -> list[str]:
    """Sample one key per hash bucket in a single pass, returning fewer than MAX_RANGES sorted keys as JSON."""
    conf = keyed_df.sparkSession.conf
    n_partitions = int(
        conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
        or conf.get("spark.sql.shuffle.partitions")
    )
    n_boundaries = min(n_partitions * RANGES_PER_PARTITION, MAX_RANGES) - 1
    key_hash = xxhash64("_key")
    sampled_df = keyed_df.groupBy(pmod(key_hash, n_boundaries)).agg(
        min_by("_key", key_hash).alias("fence")
    )
    return [
        row[0]
        for row in sampled_df.orderBy("fence")
        .limit(n_boundaries)
        .select(to_json("fence"))
        .collect()
    ]
