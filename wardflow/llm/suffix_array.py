"""Build suffix arrays within a single task using two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wardflow.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

_PAIR_BATCH_SIZE = 8192


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of `data`, sorted by at least their first `depth` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. They fill the end of the bucket
    for their first byte. Every other suffix sorts after its successor, so their order is induced in a single
    ascending scan over the buckets.
    """
    if not len(data):
        return np.empty(0, np.int64)
    runs = run_offsets(data)
    run_bytes = data[runs[:-1]]
    run_lengths = np.diff(runs)
    is_s_type = np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_lengths)
    offset_in_run = concat_ranges(0, run_lengths)
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))

    suffix_array = np.empty(len(data), np.int64)
    s_suffixes = _sort_by_prefix(data, np.flatnonzero(is_s_type), depth)
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    suffix_array[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes

    bucket_heads = bucket_offsets[:-1].copy()

    def append_to_buckets(suffixes: np.ndarray) -> None:
        counts = np.bincount(data[suffixes], minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = suffixes[
            np.argsort(data[suffixes], kind="stable")
        ]
        bucket_heads[:] += counts

    append_to_buckets(np.array([len(data) - 1]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Each suffix induced from an earlier bucket ends a run of this byte. Scan these runs backward in lockstep.
        run_ends = suffix_array[bucket_offsets[byte] : bucket_heads[byte]]
        lengths = offset_in_run[run_ends] + 1
        steps = concat_ranges(0, lengths)
        induced = (np.repeat(run_ends, lengths) - steps)[
            np.argsort(steps, kind="stable")
        ]
        suffix_array[bucket_offsets[byte] : bucket_offsets[byte] + len(induced)] = (
            induced
        )

        predecessors = suffix_array[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        append_to_buckets(
            predecessors[(predecessors >= 0) & (data[predecessors] > byte)]
        )
    return suffix_array


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous one, up to `depth`; 0 for the first."""
    prefixes = _prefixes(data, depth)
    lcp = np.zeros(len(suffixes), np.int64)
    for start in range(1, len(suffixes), _PAIR_BATCH_SIZE):
        batch = suffixes[start - 1 : start + _PAIR_BATCH_SIZE]
        batch_prefixes = prefixes[batch]
        mismatches = np.ones((len(batch) - 1, depth + 1), bool)
        np.not_equal(batch_prefixes[1:], batch_prefixes[:-1], out=mismatches[:, :depth])
        remaining = len(data) - np.maximum(batch[1:], batch[:-1])
        lcp[start : start + _PAIR_BATCH_SIZE] = np.minimum(
            mismatches.argmax(axis=1), remaining
        )
    return lcp


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.pad(data, (0, depth)), depth)


def _sort_by_prefix(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    # The sort is stable, so putting the shortest suffix first makes the end of the data sort before a zero byte.
    suffixes = suffixes[::-1]
    buffers = [None, pa.py_buffer(_prefixes(data, depth)[suffixes].reshape(-1))]
    return suffixes[
        pc.sort_indices(
            pa.Array.from_buffers(pa.binary(depth), len(suffixes), buffers)
        ).to_numpy()
    ]
