"""Watch the inbox and load each complete pair of CSV files exactly once.

Exports arrive either sequentially at the top level of the folder, or in any order in numbered subfolders (drops).
Each file is parsed once, on arrival. Pairing then uses only file names, timestamps and header validation results.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat_ws,
    lit,
    regexp_extract,
    shiftrightunsigned,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from wardflow.operators.joins import flag_members, join_dimension
from wardflow.plans.export.deliveries import TRIGGER, find_complete_drops, load_drops
from wardflow.schemas import BOOLEAN, build_struct
from wardflow.session import checkpointed
from wardflow.sources.inbox import (
    BLOCK_FIELDS,
    BLOCK_KEY,
    FILE_KEY,
    select_file_metadata,
    is_export_file,
    parse_blocks,
    read_in_parts,
)
from wardflow.storage.tables import KeyedTable
from wardflow.storage.warehouse import Warehouse
from wardflow.streaming.batches import start_stream
from wardflow.streaming.flat_inbox import load_in_turn
from wardflow.streaming.folders import watch_folder

STRAY = "not an export file"
MISPLACED = "not in a numbered drop"
REPEATED = "already delivered in this drop"


def inbox_ledger_table(warehouse: Warehouse) -> KeyedTable:
    """Return the ledger of export files delivered in drops. A file's records are retained until it is `processed`."""
    return warehouse.keyed_table(
        "inbox", build_struct(**BLOCK_FIELDS, processed=BOOLEAN), BLOCK_KEY
    )


def watch_inbox_folder(
    warehouse: Warehouse, location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Watch a plain or packed folder, load pairs from its top level and drops, and record notices for other files.

    Raises FileNotFoundError if the folder is missing.
    """

    def write_batch(files_df: DataFrame, tag: str) -> None:
        is_top_level = ~col("path").contains("/")
        drop_number = regexp_extract("path", r"^([0-9]+)/[^/]+\z", 1).try_cast("long")
        # Top-level file names are reused, so each arrival gets a synthetic ID, negative to avoid real drop IDs.
        synthetic_drop_id = bitwise_not(
            shiftrightunsigned(xxhash64(lit(tag), "modified_at"), 1)
        )
        delivery_cols = {
            "drop_id": when(is_top_level, synthetic_drop_id).otherwise(drop_number),
            "file_name": substring_index("path", "/", -1),
            "arrived_at": col("modified_at"),
        }
        files_df = checkpointed(files_df.withColumns(delivery_cols))
        skip_reason = when(~is_export_file(), STRAY).when(
            col("drop_id").isNull(), MISPLACED
        )
        warehouse.note(
            "watch_inbox",
            files_df.filter(skip_reason.isNotNull()),
            col("path"),
            skip_reason,
            tag,
        )
        for layout, is_in_layout, loader in (
            ("drops", ~is_top_level, load_arrivals),
            ("top", is_top_level, load_in_turn),
        ):
            arrivals_df = files_df.filter(is_in_layout & skip_reason.isNull())
            if not arrivals_df.isEmpty():
                loader(warehouse, arrivals_df, f"{tag}-{layout}")

    return watch_folder(
        warehouse,
        "inbox_folder",
        location,
        write_batch,
        trigger_interval,
        read_in_parts,
    )


def watch_inbox(
    warehouse: Warehouse, files_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Consume a stream of delivered files, buffer each until its counterpart arrives, and load the complete drops."""
    return start_stream(
        warehouse,
        "inbox",
        files_df,
        lambda batch_df, tag: load_arrivals(warehouse, batch_df, tag),
        trigger_interval,
    )


def load_arrivals(warehouse: Warehouse, arrivals: DataFrame, tag: str) -> None:
    """Load the drops completed by `arrivals`, and record notices for non-export files and duplicate deliveries.

    A drop with an invalid header or an empty file is recorded as a failed run and does not block other drops.
    """
    ledger = inbox_ledger_table(warehouse)
    if ledger.has_commit(tag):
        return
    ledger_df = ledger.read()
    parsed_df = checkpointed(parse_blocks(arrivals))
    metadata_df = flag_members(
        select_file_metadata(parsed_df),
        select_file_metadata(ledger_df).select(*FILE_KEY),
        "is_known",
    )
    skip_reason = when(~is_export_file(), STRAY).when(col("is_known"), REPEATED)
    warehouse.note(
        "watch_inbox",
        metadata_df.filter(skip_reason.isNotNull()),
        concat_ws("/", *FILE_KEY),
        skip_reason,
        tag,
    )

    new_metadata_df = metadata_df.filter(skip_reason.isNull()).drop("is_known")
    pending_df = ledger_df.filter("NOT processed").drop("processed")
    new_blocks_df = join_dimension(
        parsed_df, new_metadata_df.select(*FILE_KEY), FILE_KEY, "left_semi"
    )
    complete_drops_df = checkpointed(
        find_complete_drops(
            new_metadata_df.unionByName(select_file_metadata(pending_df))
        )
    )
    blocks_df = new_blocks_df.withColumn("is_new", lit(True)).unionByName(
        pending_df.withColumn("is_new", lit(False))
    )
    load_drops(warehouse, complete_drops_df, blocks_df, TRIGGER, tag)

    # Commit the ledger last, so a replay after an earlier failure sees the same pending files.
    is_processed = col("processed")
    is_new = col("is_new")
    has_changed = (is_processed != is_new) | (is_new & (col("block") == 0))
    entries_df = (
        flag_members(blocks_df, complete_drops_df.select("drop_id"), "processed")
        .filter(has_changed)
        .drop("is_new")
    )
    ledger.upsert(
        entries_df.withColumn("records", when(~is_processed, col("records"))), tag
    )
