"""Track which drops have a complete file pair and which are still missing a file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from wardflow.schemas import DIMENSIONS, LONG, TEXT, TIME, build_struct
from wardflow.session import checkpointed
from wardflow.sources.inbox import is_export_file
from wardflow.storage.tables import AppendTable, KeyedTable
from wardflow.storage.warehouse import Warehouse
from wardflow.streaming.batches import start_stream

READY = "ready"


def drop_states(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the current state of each drop."""
    schema = build_struct(
        drop_id=LONG,
        state=TEXT,
        first_arrived_at=TIME,
        ready_at=TIME,
        wait_seconds=LONG,
    )
    return warehouse.keyed_table("drop_states", schema, ["drop_id"])


def ready_drops_table(warehouse: Warehouse) -> AppendTable:
    """Return the table of completion events, one per drop."""
    return warehouse.append_table(
        "ready_drops", build_struct(drop_id=LONG, ready_at=TIME)
    )


def track_pairs(
    warehouse: Warehouse, files_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track drop completeness using only file names and arrival times. Streaming state is two timestamps per drop."""
    arrivals_df = (
        files_df.filter(is_export_file())
        .groupBy("drop_id")
        .agg(
            *[
                F.min(when(col("file_name") == file_name, col("arrived_at"))).alias(
                    dimension
                )
                for file_name, dimension in DIMENSIONS.items()
            ]
        )
    )
    waiting_state = coalesce(
        *[
            when(col(name).isNull(), f"waiting for {name}")
            for name in DIMENSIONS.values()
        ]
    )
    first_arrived_at = least(*DIMENSIONS.values())
    ready_at = when(waiting_state.isNull(), greatest(*DIMENSIONS.values()))
    states_df = arrivals_df.select(
        "drop_id",
        coalesce(waiting_state, lit(READY)).alias("state"),
        first_arrived_at.alias("first_arrived_at"),
        ready_at.alias("ready_at"),
        (ready_at - first_arrived_at).cast("long").alias("wait_seconds"),
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        updates_df = checkpointed(batch_df)
        ready_table = ready_drops_table(warehouse)
        ready_df = updates_df.filter(col("state") == READY).select(
            "drop_id", "ready_at"
        )
        ready_table.append(
            ready_df.join(ready_table.read(), "drop_id", "left_anti"), tag
        )
        drop_states(warehouse).upsert(updates_df, tag)

    return start_stream(
        warehouse, "file_pairs", states_df, write_batch, trigger_interval, "update"
    )
