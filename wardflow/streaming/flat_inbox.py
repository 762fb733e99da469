"""Load exports that arrive sequentially in a single folder under the same two file names.

A file is pending until its counterpart arrives, and is replaced if a file with the same name arrives first. This looks
sequential, but is a gaps-and-islands problem: a new island starts wherever a name appears twice in a row. Within an
island the names alternate and files are paired from the start, so all arrivals can be paired and numbered in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.basics import map_lookup
from wardflow.functions.dates import timestamp_literal
from wardflow.operators.joins import join_dimension
from wardflow.operators.ordering import with_ordered_windows
from wardflow.plans.export.deliveries import TRIGGER, find_complete_drops, load_drops
from wardflow.schemas import DIMENSIONS, LONG, TEXT, build_struct
from wardflow.session import checkpointed
from wardflow.sources.inbox import (
    BLOCK_FIELDS,
    BLOCK_KEY,
    FILE_KEY,
    select_file_metadata,
    is_export_file,
    parse_blocks,
)
from wardflow.storage.tables import KeyedTable
from wardflow.storage.warehouse import Warehouse
from wardflow.streaming.batches import start_stream

IGNORED = "ignored"
WAITING = "waiting"
REPLACED = "replaced"
FAILED = "failed"
LOADED = "loaded"
FILES_PER_TASK = 100_000

_OUTCOME_FIELDS = {"outcome": TEXT, "run_no": LONG, "valid": LONG, "rejected": LONG}


def flat_ledger_table(warehouse: Warehouse) -> KeyedTable:
    """Return the ledger of received files and their `outcome`. Only the pending file retains its records."""
    return warehouse.keyed_table(
        "flat_inbox", build_struct(**BLOCK_FIELDS, **_OUTCOME_FIELDS), BLOCK_KEY
    )


def read_file_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each file's `outcome`, the `run_no` of its pair and, once loaded, its valid and rejected row counts."""
    return select_file_metadata(flat_ledger_table(warehouse).read()).select(
        *FILE_KEY, *_OUTCOME_FIELDS
    )


def watch_flat_inbox(
    warehouse: Warehouse, files_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Consume a stream of files from a single folder and load each pair in arrival order."""
    return start_stream(
        warehouse,
        "flat_inbox",
        files_df,
        lambda batch_df, tag: load_in_turn(warehouse, batch_df, tag),
        every,
    )


def load_in_turn(warehouse: Warehouse, arrivals: DataFrame, tag: str) -> None:
    """Pair `arrivals` in order of `arrived_at`, `drop_id` and name, after all earlier batches, and load the pairs."""
    ledger = flat_ledger_table(warehouse)
    if ledger.has_commit(tag):
        return
    ledger_df = ledger.read()
    last_run_no, last_arrived_at = (
        ledger_df.filter(is_export_file())
        .select(F.max("run_no"), F.max("arrived_at"))
        .first()
    )
    pending_df = ledger_df.filter(col("outcome") == WAITING).select(
        *BLOCK_FIELDS, lit(False).alias("is_new")
    )
    blocks_df = checkpointed(
        parse_blocks(arrivals).withColumn("is_new", lit(True)).unionByName(pending_df)
    )
    pairings_df = checkpointed(
        _pair_files(
            select_file_metadata(blocks_df).filter(is_export_file()), last_run_no or 0
        )
    )

    blocks_df = join_dimension(blocks_df, pairings_df, FILE_KEY)
    if last_arrived_at is not None:
        # Later runs must take precedence in the patient store, even if their files were copied in with old timestamps.
        blocks_df = blocks_df.withColumn(
            "arrived_at", greatest("arrived_at", timestamp_literal(last_arrived_at))
        )
    paired_df = blocks_df.filter(col("run_no").isNotNull()).withColumn(
        "drop_id", col("run_no")
    )
    counts_df = load_drops(
        warehouse,
        checkpointed(find_complete_drops(select_file_metadata(paired_df))),
        paired_df,
        f"{TRIGGER}-flat",
        tag,
    )

    # Commit the ledger last, so a replay after an earlier failure sees the same pending file and unused run numbers.
    outcome = (
        when(~is_export_file(), IGNORED)
        .when(col("valid").isNotNull(), LOADED)
        .when(col("run_no").isNotNull(), FAILED)
        .when(col("is_waiting"), WAITING)
        .otherwise(REPLACED)
    )
    entries_df = blocks_df.filter(
        (col("block") == 0) | col("is_waiting") | ~col("is_new")
    ).withColumns(
        {
            "dimension": map_lookup(col("file_name"), DIMENSIONS),
            "records": when(col("is_waiting"), col("records")),
        }
    )
    entries_df = join_dimension(
        entries_df,
        counts_df.withColumnRenamed("drop_id", "run_no"),
        ["run_no", "dimension"],
    )
    ledger.upsert(
        entries_df.withColumn("outcome", outcome).select(*ledger.schema.names), tag
    )


def _pair_files(files_df: DataFrame, last_run_no: int) -> DataFrame:
    """Return each file's `run_no` (null if unpaired) and an `is_waiting` flag marking the pending file."""
    position = col("position")
    next_name = col("next_name")
    ordered_df = with_ordered_windows(
        files_df.drop("problem"),
        ["is_new", "arrived_at", *FILE_KEY],
        running={"position": lit(1)},
        following={"next_name": col("file_name")},
    )
    island_end_flag = next_name.eqNullSafe(col("file_name")).cast("long")
    cumulative_df = with_ordered_windows(
        checkpointed(ordered_df),
        [position],
        running={"n_ends": island_end_flag},
        ranges=floor(position / FILES_PER_TASK),
    )
    ordered_df = checkpointed(
        cumulative_df.withColumn("stretch", col("n_ends") - island_end_flag)
    )

    island_start = col("first")
    n_pairs = col("n_pairs")
    islands_df = ordered_df.groupBy("stretch").agg(
        F.min(position).alias("first"), floor(count("*") / 2).alias("n_pairs")
    )
    islands_df = with_ordered_windows(
        islands_df,
        [island_start],
        running={"n_so_far": n_pairs},
        ranges=floor(island_start / FILES_PER_TASK),
    )
    pair_no = floor((position - island_start) / 2) + 1
    return join_dimension(ordered_df, islands_df, ["stretch"]).select(
        *FILE_KEY,
        when(
            pair_no <= n_pairs, last_run_no + col("n_so_far") - n_pairs + pair_no
        ).alias("run_no"),
        ((pair_no > n_pairs) & next_name.isNull()).alias("is_waiting"),
    )
