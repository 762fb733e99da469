"""Data quality snapshots: valid and rejected record counts per load and dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnan,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    to_date,
    when,
    xxhash64,
)

from wardflow import schemas
from wardflow.functions.basics import safe_divide
from wardflow.functions.dates import descending_time_key
from wardflow.operators.ordering import with_ordered_windows
from wardflow.operators.paging import page_number, row_count, take_page
from wardflow.storage.tables import Commit
from wardflow.storage.warehouse import Warehouse

COUNTS_SCHEMA = schemas.build_struct(
    dimension=schemas.TEXT, valid=schemas.LONG, rejected=schemas.LONG
)
METRIC_COLUMNS = ("total", "valid", "rejected", "rejection_rate")

RATE_THRESHOLD = 0.10
TEST_LOAD_SIZE = 100


def with_rejection_rate(counts: DataFrame) -> DataFrame:
    """Derive `total` and `rejection_rate` from `valid` and `rejected`. Dropped duplicates are not counted."""
    total = col("valid") + col("rejected")
    return counts.withColumns(
        {"total": total, "rejection_rate": safe_divide(col("rejected"), total)}
    )


def exceeds_rejection_threshold(threshold: float) -> Column:
    """Check whether `rejection_rate` exceeds `threshold`. Excludes NaN, which Spark orders above every number."""
    return (col("rejection_rate") > threshold) & ~isnan("rejection_rate")


def record_quality(
    warehouse: Warehouse, counts: DataFrame, run_id: Column, tag: str | None = None
) -> Commit:
    """Append a snapshot for each (`dimension`, `valid`, `rejected`) row in `counts`."""
    now = warehouse.now()
    snapshot_id = shiftrightunsigned(xxhash64(run_id, "dimension", now), 1)
    snapshots = with_rejection_rate(counts).select(
        snapshot_id.alias("snapshot_id"),
        run_id.alias("run_id"),
        "dimension",
        *METRIC_COLUMNS,
        now.alias("recorded_at")
    )
    return warehouse.quality.append(snapshots, tag)


def latest_value(value: Column, condition: Column | None = None) -> Column:
    """Build an aggregate that takes `value` from the group's latest snapshot matching the optional `condition`."""
    sort_key = struct(*_newest_first())
    return min_by(value, sort_key if condition is None else when(condition, sort_key))


def get_latest_run_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return all snapshots from the run that recorded the latest snapshot."""
    latest_run_id = (
        snapshots.orderBy(*_newest_first()).limit(1).select("run_id").scalar()
    )
    return snapshots.filter(col("run_id") == latest_run_id)


def get_latest_non_test_snapshots(
    snapshots: DataFrame, test_load_size: int = TEST_LOAD_SIZE
) -> DataFrame:
    """Return each dimension's latest snapshot with over `test_load_size` records, and its count of test snapshots."""
    is_non_test = col("total") > test_load_size
    snapshot = struct("snapshot_id", "run_id", *METRIC_COLUMNS, "recorded_at")
    return (
        snapshots.groupBy("dimension")
        .agg(
            latest_value(snapshot, is_non_test).alias("latest"),
            count_if(~is_non_test).alias("hidden"),
        )
        .filter(col("latest").isNotNull())
        .select("dimension", "latest.*", "hidden")
    )


def get_end_of_day_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot and the snapshot count for each day and dimension."""
    return (
        snapshots.groupBy(to_date("recorded_at").alias("day"), "dimension")
        .agg(
            latest_value(struct("snapshot_id", *METRIC_COLUMNS)).alias("latest"),
            count("*").alias("n_snapshots"),
        )
        .select("day", "dimension", "latest.*", "n_snapshots")
    )


def get_history_page(
    snapshots: DataFrame, dimension: str, limit: int = 50, offset: int = 0
) -> DataFrame:
    """Return one page of a dimension's snapshots, newest first, with the dimension's total snapshot count."""
    history = snapshots.filter(col("dimension") == dimension)
    page = take_page(history, _newest_first(), limit, offset)
    return page.select(
        "position", *snapshots.columns, row_count(history).alias("history_total")
    )


def get_rejection_rate_history(snapshots: DataFrame, page_size: int = 50) -> DataFrame:
    """Number and paginate each dimension's snapshots, newest first, and add the previous rejection rate."""
    history = with_ordered_windows(
        snapshots.select("snapshot_id", "dimension", "recorded_at", "rejection_rate"),
        _newest_first(),
        within=["dimension"],
        running={"position": lit(1)},
        totals={"history_total": lit(1)},
        following={"previous_rate": col("rejection_rate")},
    )
    page = page_number(col("position"), page_size).alias("page")
    return history.select(
        "snapshot_id",
        "dimension",
        "recorded_at",
        "rejection_rate",
        "position",
        page,
        "history_total",
        "previous_rate",
    )


def _newest_first() -> list[Column]:
    return [descending_time_key(col("recorded_at")), col("snapshot_id")]
