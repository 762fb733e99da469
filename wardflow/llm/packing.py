"""Bin-pack document chunks into fixed-capacity training sequences without splitting any chunk.

A sequence holds at most two chunks longer than a third of its capacity, so these are paired greedily: the longest
with the longest that still fits. Smaller chunks are then packed using best-fit decreasing.

Chunks of equal length are interchangeable, so the plan for the whole corpus is computed from the length histogram,
as runs of sequences with the same layout. The plan's size depends only on the capacity. Each chunk's placement is
then looked up by its rank among chunks of the same length.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from wardflow.llm.arrays import lengths_to_offsets
from wardflow.llm.equal_rows import BATCH_ROWS
from wardflow.llm.frames import nested_literal, hash_bucket
from wardflow.operators.ordering import with_position
from wardflow.session import checkpointed


class Placement(NamedTuple):
    """A run of `n_sequences` from `first_sequence`, each holding `per_sequence` chunks of `length` from `offset`."""

    length: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    offset: int


def pack_pieces(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add a zero-based `sequence_id` and contiguous zero-based `offset` to rows with `doc_id`, `piece` and `length`.

    Every row is placed exactly once, including duplicates. Existing `sequence_id` and `offset` columns are replaced;
    other columns are preserved. Raises ValueError if a length is null or not between 1 and `capacity`.
    """
    sort_key = xxhash64("doc_id", "piece").alias("order")
    row_id = monotonically_increasing_id().alias("serial")
    rows = checkpointed(
        chunks.select(
            col("length").cast("long"), sort_key, row_id, struct("*").alias("row")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length between 1 and {capacity}"
        )

    # Rank chunks of each length in buckets. Bucket count and size both scale with the square root of the chunk count.
    n_buckets = [
        math.isqrt(histogram.get(length, 0)) // 4 + 1 for length in range(capacity + 1)
    ]
    bucket = hash_bucket(
        nested_literal(n_buckets, "array<int>")[col("length").cast("int")],
        _choose_distribution_key(rows),
    )
    ranked = with_position(rows, ["order"], within=["length"], ranges=bucket)
    placement = _lookup_placement(ranked, plan_sequences(histogram, capacity))
    packed_row = (
        col("row")
        .withField("sequence_id", placement["sequence_id"])
        .withField("offset", placement["offset"])
    )
    return ranked.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with concatenated `ids`, `doc_ids` and their `offsets`."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan for `histogram[length]` chunks of each length."""
    allocator = _SequenceAllocator(capacity)
    large_counts = {
        length: histogram[length]
        for length in sorted(histogram, reverse=True)
        if 3 * length > capacity
    }
    for length in large_counts:
        for paired_length in (
            other for other in large_counts if other <= min(length, capacity - length)
        ):
            n_pairs = (
                large_counts[length] // 2
                if paired_length == length
                else min(large_counts[length], large_counts[paired_length])
            )
            allocator.start([(length, 1), (paired_length, 1)], n_pairs)
            large_counts[length] -= n_pairs
            large_counts[paired_length] -= n_pairs
            if not large_counts[length]:
                break
        allocator.start([(length, 1)], large_counts[length])
    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        allocator.fit(length, histogram[length])
    return allocator.placements


class _SequenceAllocator:
    """Allocate sequences, tracking partially filled ones as sorted runs of (free space, first sequence, count)."""

    def __init__(self, capacity: int) -> None:
        self.placements: list[Placement] = []
        self._capacity, self._n_started = capacity, 0
        self._runs: list[tuple[int, int, int]] = []

    def start(self, contents: list[tuple[int, int]], n_sequences: int) -> None:
        """Allocate `n_sequences` new sequences that each hold `contents`, a list of (length, count) pairs."""
        self._fill(self._capacity, self._n_started, n_sequences, contents)
        self._n_started += n_sequences

    def fit(self, length: int, n_chunks: int) -> None:
        """Place chunks by best fit. The chosen sequence remains the best fit until it has no room for another."""
        while n_chunks:
            best_fit_idx = bisect_left(self._runs, (length,))
            if best_fit_idx == len(self._runs):
                self.start([], -(-n_chunks // (self._capacity // length)))
            free_space, first_sequence, n_available = self._runs.pop(best_fit_idx)
            per_sequence = min(free_space // length, n_chunks)
            n_used = min(n_chunks // per_sequence, n_available)
            self._fill(free_space, first_sequence, n_used, [(length, per_sequence)])
            self._fill(free_space, first_sequence + n_used, n_available - n_used, [])
            n_chunks -= per_sequence * n_used

    def _fill(
        self,
        free_space: int,
        first_sequence: int,
        n_sequences: int,
        contents: list[tuple[int, int]],
    ) -> None:
        if not n_sequences:
            return
        for length, per_sequence in contents:
            self.placements.append(
                Placement(
                    length,
                    first_sequence,
                    n_sequences,
                    per_sequence,
                    self._capacity - free_space,
                )
            )
            free_space -= length * per_sequence
        if free_space:
            insort(self._runs, (free_space, first_sequence, n_sequences))


def _choose_distribution_key(rows: DataFrame) -> str:
    """Return `order`, which is independent of input partitioning, or the unique `serial` if `order` is skewed."""
    skewed_keys = (
        rows.groupBy("length", "order").count().filter(col("count") > BATCH_ROWS)
    )
    return "order" if skewed_keys.isEmpty() else "serial"


def _lookup_placement(ranked: DataFrame, placements: list[Placement]) -> Column:
    """Look up each chunk's planned `sequence_id` and `offset` by its `position` among chunks of the same `length`."""
    broadcast_plan = ranked.sparkSession.sparkContext.broadcast(
        np.array(sorted(placements), np.int64).reshape(-1, 5).T
    )

    def resolve_placement(length: pa.Array, position: pa.Array) -> pa.Array:
        plan = Placement(*broadcast_plan.value)
        slot_offsets = lengths_to_offsets(plan.n_sequences * plan.per_sequence)
        slots = (
            slot_offsets[np.searchsorted(plan.length, length.to_numpy())]
            + position.to_numpy()
            - 1
        )
        plan_idx = np.searchsorted(slot_offsets, slots, "right") - 1
        sequence_idx, chunk_idx = np.divmod(
            slots - slot_offsets[plan_idx], plan.per_sequence[plan_idx]
        )
        columns = [
            plan.first_sequence[plan_idx] + sequence_idx,
            plan.offset[plan_idx] + chunk_idx * plan.length[plan_idx],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return arrow_udf(resolve_placement, "struct<sequence_id: long, offset: long>")(
        "length", "position"
    )
