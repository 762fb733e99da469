"""Write streams to warehouse tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from wardflow.session import STREAM_DEFAULTS, set_defaults
from wardflow.storage.tables import KeyedTable
from wardflow.storage.warehouse import Warehouse

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def start_stream(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming job. It stops once caught up unless `trigger_interval` is set, e.g. '30 seconds'.

    `write_batch` receives each micro-batch and an idempotency tag for its writes. Spark replays an unfinished batch
    with the same rows and tag, and tables skip tags they have already committed, so no write is lost or duplicated.

    Spark commits a stateful stream's state while the batch is evaluated. Such a batch must be evaluated exactly
    once, even on a replay with nothing left to write, so its `write_batch` starts by checkpointing it.
    Unset session options are taken from STREAM_DEFAULTS, so the state store defaults to RocksDB.
    """
    set_defaults(stream_df.sparkSession, STREAM_DEFAULTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE to plan a stateful batch, but the downstream joins need it to handle skewed keys.
        conf = batch_df.sparkSession.conf
        original_aqe_setting = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, warehouse.spark.conf.get(_AQE_ENABLED_KEY))
        try:
            write_batch(batch_df, f"{job_name}-{batch_id}")
        finally:
            conf.set(_AQE_ENABLED_KEY, original_aqe_setting)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{job_name}")
        .foreachBatch(process_batch)
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def increment_counts(table: KeyedTable, increments_df: DataFrame, tag: str) -> None:
    """Add a batch's counts to the table's running totals. `increments_df` must have the table's columns."""
    count_cols = [name for name in table.schema.names if name not in table.key]
    existing_df = table.read().select(*table.key, struct(*count_cols).alias("before"))
    totals = [
        (col(name) + zeroifnull(f"before.{name}")).alias(name) for name in count_cols
    ]
    table.upsert(
        increments_df.join(existing_df, table.key, "left").select(*table.key, *totals),
        tag,
    )
