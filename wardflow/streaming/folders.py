"""Watch a folder for new and modified files.

Spark's file source skips empty, hidden and overwritten files. A plain folder is therefore listed on every
trigger and compared with the previously recorded listing. Source files are never moved or deleted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardflow.schemas import TEXT, build_struct
from wardflow.session import checkpointed
from wardflow.sources.folders import (
    FILE_METADATA,
    require_folder,
    is_packed,
    list_files,
    read_folder,
    with_contents,
)
from wardflow.sources.tables import stream_parquet
from wardflow.storage.folder import Folder
from wardflow.storage.warehouse import Warehouse
from wardflow.streaming.batches import start_stream


def watch_folder(
    warehouse: Warehouse,
    job_name: str,
    location: str,
    write_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
    read_contents: Callable[[DataFrame, Folder], DataFrame] = with_contents,
) -> StreamingQuery:
    """Run `start_stream` over the existing and new files in a plain or packed folder, regardless of file age.

    A file is treated as new if its size or modification time has changed. `read_contents` loads the listed files.
    """
    spark = warehouse.spark
    if is_packed(location):
        files_df = stream_parquet(spark, location, read_folder(spark, location).schema)
        return start_stream(
            warehouse, job_name, files_df, write_batch, trigger_interval
        )
    folder = require_folder(spark, location)
    listing_table = warehouse.keyed_table(
        f"{job_name}_listing",
        StructType([*FILE_METADATA, *build_struct(batch=TEXT)]),
        ["path"],
    )

    def poll_folder(_: DataFrame, tag: str) -> None:
        # Commit the listing first, so that a replay processes the same files even if more have arrived since.
        new_files_df = list_files(spark, folder).join(
            listing_table.read(), FILE_METADATA.names, "left_anti"
        )
        listing_table.upsert(new_files_df.withColumn("batch", lit(tag)), tag)
        if listing_table.has_commit(tag):
            write_batch(
                read_contents(
                    checkpointed(listing_table.read().filter(col("batch") == tag)),
                    folder,
                ),
                tag,
            )

    ticks_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start_stream(warehouse, job_name, ticks_df, poll_folder, trigger_interval)
