"""The run audit table, with one record per load."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    lit,
    max_by,
    struct,
    when,
)

from wardflow.functions.basics import map_lookup
from wardflow.functions.dates import format_timestamp, descending_time_key
from wardflow.operators.paging import page_number, take_page
from wardflow.schemas import RUN, RUN_METRIC_FIELDS
from wardflow.storage.tables import Commit, create_literal_df
from wardflow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
TEST_TRIGGER = "e2e-test"

# Display values for statuses, missing timestamps and missing error messages in the run list.
STATUS_LABELS = {
    SUCCESS: "[OK] success",
    FAILED: "[FAIL] failed",
    RUNNING: "[..] running",
    "": "?",
}
NO_TIME = "\N{EM DASH}"
NO_ERROR = "(sin mensaje de error)"
RUNS_PER_PAGE = 20


@dataclass
class Run:
    """The audit record of one load."""

    run_id: str
    trigger_type: str
    started_at: datetime
    finished_at: datetime | None = None
    status: str = RUNNING
    records_processed: int = 0
    records_rejected: int = 0
    images_processed: int = 0
    error_message: str | None = None


def open_run(warehouse: Warehouse, trigger: str, run_id: str | None = None) -> Run:
    """Record the start of a run, reusing the existing record if a scheduler has already opened `run_id`."""
    if run_id is not None:
        existing_run = warehouse.runs.read().filter(col("run_id") == run_id).first()
        if existing_run is not None:
            return Run(**existing_run.asDict())
    run = Run(run_id or str(uuid.uuid4()), trigger, warehouse.clock())
    _upsert_run(warehouse, run)
    return run


@contextmanager
def audited_run(
    warehouse: Warehouse, trigger: str, run_id: str | None = None
) -> Iterator[Run]:
    """Yield an open run for the caller to update. On exit, record success, or record the failure and re-raise."""
    run = open_run(warehouse, trigger, run_id)
    try:
        yield run
    except Exception as error:
        run.status, run.finished_at = FAILED, warehouse.clock()
        run.error_message = f"{type(error).__name__}: {error}"
        try:
            _upsert_run(warehouse, run)
        except Exception:
            log.exception("run %s failed, and so did recording that", run.run_id)
        raise
    run.status, run.finished_at, run.error_message = SUCCESS, warehouse.clock(), None
    _upsert_run(warehouse, run)


def close_runs(warehouse: Warehouse, finish_calls: DataFrame) -> Commit:
    """Close runs in bulk and record notices for calls to unknown runs. The returned rows include `n_calls`.

    A run's status, end time and metrics each take the latest non-null value among its finish calls.
    """
    finish_calls = finish_calls.dropDuplicates(["call_id"])
    sort_key = struct("finished_at", "call_id")
    update_columns = ["status", "finished_at", *RUN_METRIC_FIELDS]
    latest_values = [
        max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
        for name in update_columns
    ]
    updates = finish_calls.groupBy("run_id").agg(
        struct(*latest_values).alias("given"), count("*").alias("n_calls")
    )

    runs = warehouse.runs.read()
    unmatched_calls = finish_calls.join(runs, "run_id", "left_anti")
    warehouse.note(
        "finish_runs",
        unmatched_calls,
        format_string("call %d for %s", "call_id", "run_id"),
        "unknown run",
    )
    closed_runs = runs.join(updates, "run_id").withColumns(
        {name: coalesce(f"given.{name}", name) for name in update_columns}
    )
    return warehouse.runs.upsert(closed_runs.drop("given"))


def get_latest_run(runs: DataFrame) -> DataFrame:
    """Return the most recently started run, breaking ties by lowest `run_id`. An empty table yields no rows."""
    return runs.orderBy(desc("started_at"), "run_id").limit(1)


def get_runs_page(
    runs: DataFrame, page: int = 1, show_tests: bool = False
) -> DataFrame:
    """Return one page of runs formatted for display, newest first, with counts of visible and hidden runs."""
    if page < 1:
        raise ValueError(f"pages count from 1, got {page}")
    is_visible = lit(True) if show_tests else col("trigger_type") != TEST_TRIGGER
    counts = runs.select(
        struct(
            count_if(is_visible).alias("visible"), count_if(~is_visible).alias("hidden")
        )
    ).scalar()
    sort_keys = [descending_time_key(col("started_at")), "run_id"]
    status = col("status")
    error = col("error_message")
    return (
        take_page(
            runs.filter(is_visible),
            sort_keys,
            RUNS_PER_PAGE,
            (page - 1) * RUNS_PER_PAGE,
        )
        .withColumn("counts", counts)
        .select(
            "position",
            "run_id",
            "trigger_type",
            coalesce(format_timestamp(col("started_at")), lit(NO_TIME)).alias(
                "started"
            ),
            coalesce(format_timestamp(col("finished_at")), lit(NO_TIME)).alias(
                "finished"
            ),
            coalesce(map_lookup(status, STATUS_LABELS), status).alias("status_label"),
            "records_processed",
            "records_rejected",
            when(status == FAILED, when(error != "", error).otherwise(NO_ERROR)).alias(
                "error"
            ),
            "counts.*",
            page_number(col("counts.visible"), RUNS_PER_PAGE).alias("last_page"),
        )
    )


def _upsert_run(warehouse: Warehouse, run: Run) -> None:
    warehouse.runs.upsert(create_literal_df(warehouse.spark, [asdict(run)], RUN))
