"""Partition the distinct texts of a corpus into size-bounded blocks and compute exact global counts of their keys.

A corpus has too many shingles to shuffle efficiently as individual rows. Instead, each block pre-aggregates its
keys and sends packed partial counts to the buckets that own them, receiving totals only for keys that occur more
than once in the corpus. Even a hot key that appears in a third of all documents is shuffled only once per block.

With very many blocks, each packed row would shrink to a single key. In that case an intermediate aggregation stage
is added, where each group sums the partial counts of a subset of blocks for a subset of buckets. This limits fan-in
and fan-out to about the square root of the number of blocks.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from wardflow.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    reduce_lists,
    index_in,
    run_offsets,
    unpack_binary,
    combine_chunks,
)
from wardflow.llm.frames import (
    Workspace,
    group_round_robin,
    hash_bucket,
    select_id_and_text,
    sanitized_text,
)

BLOCK_BYTES = 4 * 1024**2
BLOCKS_PER_TASK = 32
MAX_DIRECT_BLOCKS = 16_384

_BYTES_PER_ROW = 64
_MIN_BLOCK_BYTES = 256 * 1024
_PARTIAL_COUNTS_SCHEMA = "bucket long, block int, keys binary, counts binary"
_TOTAL_COUNTS_SCHEMA = "block int, keys binary, counts binary, occurrences long"


def text_digest() -> Column:
    """Return the 128-bit text digest used to identify exact duplicates."""
    return substring(unhex(sha2(sanitized_text(), 256)), 1, 16)


class KeyCounts(NamedTuple):
    """The keys of one block that occur more than once in the corpus, with their global counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def in_answers(cls, total_counts: pa.Table) -> Self:
        """Unpack the keys and total counts returned by the buckets."""
        return cls(
            unpack_binary(total_counts["keys"], np.uint64)[0],
            unpack_binary(total_counts["counts"], np.int64)[0],
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the global count of each of the block's keys, defaulting to 1 for non-repeated keys."""
        return np.append(self.counts, 1)[index_in(keys, self.keys)]


@dataclass(frozen=True)
class TextBlocks:
    """A corpus deduplicated by exact text match and partitioned into blocks.

    `rows` has `doc_id`, `digest` and `n_bytes` for every distinct (id, text) pair, with its row count in `n_rows`.
    `originals` has the first three columns for every distinct text, keeping the smallest id, plus `text_hash` and an
    arbitrary unique `text_id`.
    """

    docs: DataFrame
    rows: DataFrame
    originals: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, docs: DataFrame, workspace: Workspace, block_bytes: int = BLOCK_BYTES
    ) -> Self:
        """Compute text digests and choose a block count that limits each block to roughly `block_bytes`.

        Duplicate rows hash to the same block. If they would exceed its size, they are dropped before the shuffle.
        """
        texts = select_id_and_text(docs, text_digest().alias("digest"))
        grouped_rows = texts.groupBy(
            "doc_id", "digest", octet_length("text").cast("long").alias("n_bytes")
        )
        rows = workspace.table(grouped_rows.agg(count("*").alias("n_rows")))
        distinct_texts = rows.groupBy("digest", "n_bytes").agg(
            F.min("doc_id").alias("doc_id")
        )
        originals = distinct_texts.withColumns(
            {"text_hash": xxhash64("digest"), "text_id": monotonically_increasing_id()}
        )
        row_bytes = col("n_bytes") + _BYTES_PER_ROW
        n_rows = col("n_rows")
        total_bytes, max_duplicate_bytes = (
            rows.select(F.sum(row_bytes * n_rows), F.max(row_bytes * (n_rows - 1)))
            .fillna(1)
            .first()
        )
        if max_duplicate_bytes > block_bytes:
            texts = texts.distinct()
        min_blocks = min(
            docs.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _MIN_BLOCK_BYTES,
        )
        return cls(
            texts,
            rows,
            workspace.table(originals),
            max(math.ceil(total_bytes / block_bytes), min_blocks),
        )

    def repeated_keys(
        self, extract_keys: Callable[[pa.Array], np.ndarray]
    ) -> DataFrame:
        """Count keys across all distinct texts and return those that occur more than once.

        `extract_keys` must return uniformly distributed unsigned 64-bit keys. The result is intended for `apply`.
        Its `occurrences` column sums to the total number of occurrences of repeated keys.
        """
        is_direct = self.n_blocks <= MAX_DIRECT_BLOCKS
        fan_out = self.n_blocks if is_direct else math.isqrt(self.n_blocks) + 1

        def count_block_keys(
            group_key: tuple, docs: pa.Table, originals: pa.Table
        ) -> pa.Table:
            keys, counts = np.unique(
                extract_keys(_lookup_texts(originals, docs)), return_counts=True
            )
            return _partition_key_counts(
                group_key[0],
                keys,
                counts.astype(np.uint32),
                group_key[0].as_py() // fan_out * fan_out,
                fan_out,
            )

        def merge_partial_counts(
            group_key: tuple, partial_counts: pa.Table
        ) -> pa.Table:
            keys, inverse_indices = np.unique(
                unpack_binary(partial_counts["keys"], np.uint64)[0], return_inverse=True
            )
            counts = np.bincount(
                inverse_indices, unpack_binary(partial_counts["counts"], np.uint32)[0]
            ).astype(np.int64)
            return _partition_key_counts(group_key[0], keys, counts, 0, fan_out**2)

        def propagate_totals(
            partial_counts: pa.Table, total_counts: pa.Table
        ) -> pa.Table:
            return _resolve_total_counts(
                partial_counts, np.uint32, KeyCounts.in_answers(total_counts)
            )

        blocks = self._grouped(self._in_blocks(self.docs)).cogroup(
            self._grouped(self._in_blocks(self.originals))
        )
        grouped_partials = self._grouped(
            blocks.applyInArrow(count_block_keys, _PARTIAL_COUNTS_SCHEMA), "bucket"
        )
        if is_direct:
            return grouped_partials.applyInArrow(
                lambda partial_counts: _resolve_total_counts(partial_counts, np.uint32),
                _TOTAL_COUNTS_SCHEMA,
            )
        buckets = self._grouped(
            grouped_partials.applyInArrow(merge_partial_counts, _PARTIAL_COUNTS_SCHEMA),
            "bucket",
        )
        bucket_totals = buckets.applyInArrow(
            lambda partial_counts: _resolve_total_counts(partial_counts, np.int64),
            _TOTAL_COUNTS_SCHEMA,
        )
        return grouped_partials.cogroup(self._grouped(bucket_totals)).applyInArrow(
            propagate_totals, _TOTAL_COUNTS_SCHEMA
        )

    def apply(
        self,
        repeated_counts: DataFrame,
        func: Callable[[pa.Table, KeyCounts], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `func` with each block's `originals`, including their `text`, and its counts from `repeated_keys`."""
        columns = self.originals.columns

        def process_block(docs: pa.Table, originals_and_counts: pa.Table) -> pa.Table:
            originals = originals_and_counts.filter(
                originals_and_counts["keys"].is_null()
            ).select(columns)
            counts = KeyCounts.in_answers(
                originals_and_counts.filter(originals_and_counts["keys"].is_valid())
            )
            return func(
                originals.append_column("text", _lookup_texts(originals, docs)), counts
            )

        originals_and_counts = self._in_blocks(self.originals).unionByName(
            repeated_counts.drop("occurrences"), allowMissingColumns=True
        )
        return (
            self._grouped(self._in_blocks(self.docs))
            .cogroup(self._grouped(originals_and_counts))
            .applyInArrow(process_block, schema)
        )

    def _grouped(self, rows: DataFrame, key: str = "block") -> GroupedData:
        """Group by block or bucket. Their numbers are similar, and groups per task stay bounded as the corpus grows."""
        return group_round_robin(rows, key, self.n_blocks, BLOCKS_PER_TASK)

    def _in_blocks(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("block", hash_bucket(self.n_blocks, "doc_id", "digest"))


def _lookup_texts(originals: pa.Table, docs: pa.Table) -> pa.Array:
    return combine_chunks(
        docs["text"].take(index_in(originals["digest"], combine_chunks(docs["digest"])))
    )


def _partition_key_counts(
    source_id: pa.Scalar,
    keys: np.ndarray,
    counts: np.ndarray,
    first_bucket: int,
    n_buckets: int,
) -> pa.Table:
    """Partition sorted keys and their counts into equal-width key ranges, one per bucket."""
    buckets = (keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    offsets = run_offsets(buckets)
    return pa.table(
        {
            "bucket": first_bucket + buckets[offsets[:-1]].view(np.int64),
            "block": pa.repeat(source_id, len(offsets) - 1),
            "keys": pack_binary(keys, offsets),
            "counts": pack_binary(counts, offsets),
        }
    )


def _resolve_total_counts(
    partial_counts: pa.Table, count_dtype: type, known_totals: KeyCounts | None = None
) -> pa.Table:
    """Return totals for each source's repeated keys, using `known_totals` if given, or else summing `partial_counts`."""
    keys, offsets = unpack_binary(partial_counts["keys"], np.uint64)
    counts = unpack_binary(partial_counts["counts"], count_dtype)[0].astype(np.int64)
    if known_totals is None:
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(codes, counts).astype(np.int64)[codes]
    else:
        totals = known_totals.of(keys)
    is_repeated = totals > 1
    repeated_offsets = lengths_to_offsets(is_repeated)[offsets]
    result_columns = {
        "block": partial_counts["block"],
        "keys": pack_binary(keys[is_repeated], repeated_offsets),
        "counts": pack_binary(totals[is_repeated], repeated_offsets),
        "occurrences": reduce_lists(counts[is_repeated], repeated_offsets),
    }
    return pa.table(result_columns).filter(np.diff(repeated_offsets) > 0)
