"""Exact substring deduplication: use suffix arrays to remove every passage that occurs earlier in the corpus.

A window is a substring of `min_bytes` bytes within one document. A corpus is too large for a single suffix array, so
equal windows are co-located by their anchor (minimizer): the shorter substring with the minimum hash. Adjacent
windows usually share an anchor and are shuffled as one segment; segments with a unique anchor skip the shuffle.
Each task builds a suffix array over its segments and finds repeats from the longest common prefix (LCP) array.
Hashes are used only for partitioning; duplicates are identified by comparing bytes.

An anchor that is too frequent for one task is salted across several. The first occurrence of each of its windows
in each task is compared again in a further pass, using longer and therefore rarer anchors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from wardflow.llm.arrays import (
    mix64,
    lengths_to_offsets,
    pack_binary,
    reduce_lists,
    run_offsets,
    find_true_runs,
    unpack_binary,
    combine_chunks,
)
from wardflow.llm.blocks import BLOCK_BYTES, KeyCounts, TextBlocks, text_digest
from wardflow.llm.frames import (
    Workspace,
    group_round_robin,
    hash_bucket,
    unique_column_name,
    sanitized_text,
)
from wardflow.llm.suffix_array import compute_lcp_array, sort_suffixes
from wardflow.operators.joins import join_dimension
from wardflow.session import checkpointed

# Each row is a segment, or a span to remove if `anchor` and `bytes` are null.
_SEGMENT_SCHEMA = (
    "doc_id long, text_hash long, start long, end long, anchor long, bytes binary"
)
_DOCUMENT_KEY = ["doc_id", "text_hash"]

_HASH_BASE = 0xD1342543DE82EF95
_WINDOW_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)
_MAX_WINDOW = 2**16
_SHARDS_PER_TASK = 256


@dataclass(frozen=True)
class PassageSettings:
    """`min_bytes` is the minimum repeat length to remove. Other settings bound task memory and do not affect results."""

    min_bytes: int = 100
    block_bytes: int = BLOCK_BYTES
    task_segments: int = 4096

    def __post_init__(self) -> None:
        if not 2 <= self.min_bytes <= _MAX_WINDOW or self.task_segments < 2:
            raise ValueError(
                f"min_bytes must lie between 2 and {_MAX_WINDOW}, and a task must take two segments"
            )

    def anchor_bytes(self, level: int) -> int:
        """Return the anchor length: 1/3 of a window in the first pass, 4/5 in the second, then the full window."""
        return math.ceil(self.min_bytes * (1 / 3, 4 / 5, 1)[min(level, 2)])


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal removed `spans` (`start`, `end`) and `kept` bytes.

    A byte is removed if a window covering it also occurs earlier: under a smaller id, or earlier in the same text.
    Windows are matched against the original input, may overlap, and never cross documents. Nothing is removed from
    null, empty or short texts. Duplicate rows count as one document and get the same result. Different texts with
    the same id are ordered by hash, and null ids sort last.
    """
    rows, spans_col = _with_repeated_spans(docs.select("doc_id", "text"), settings)
    result_schema = "struct<spans: array<struct<start: long, end: long>>, kept: binary>"
    deduplicated = arrow_udf(_remove_spans_from_bytes, result_schema)(
        sanitized_text(), spans_col
    )
    results = rows.select(
        "doc_id",
        octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        deduplicated.alias("cut"),
    )
    return results.select("doc_id", "n_bytes", "cut.*")


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove the spans reported by `find_repeated_passages` from `text`, dropping rows that become empty.

    Characters partially covered by a span are removed too. Rows without spans, including null texts, are unchanged.
    """
    rows, spans_col = _with_repeated_spans(docs, settings)
    has_no_spans = col(spans_col).isNull()
    deduplicated = arrow_udf(_remove_spans_from_text, "string")(
        when(~has_no_spans, sanitized_text()), spans_col
    )
    # Filter via explode; with a plain filter, Spark would evaluate the UDF a second time for the predicate.
    remaining_text = F.filter(
        array(coalesce(deduplicated, "text")), lambda text: has_no_spans | (text != "")
    )
    return rows.withColumn("text", explode(remaining_text)).drop(spans_col)


def _with_repeated_spans(
    docs: DataFrame, settings: PassageSettings
) -> tuple[DataFrame, str]:
    """Add a column of unmerged spans (null if there are none) and return the DataFrame and the column name."""
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    with Workspace(docs.sparkSession) as workspace:
        spans = _find_repeated_spans(docs, settings, workspace)
        spans_by_doc = spans.groupBy(*_DOCUMENT_KEY).agg(
            collect_list(struct("start", "end")).alias(spans_col)
        )
        spans_by_doc = checkpointed(
            spans_by_doc.select(struct(*_DOCUMENT_KEY).alias(key_col), spans_col)
        )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_digest()).alias("text_hash"),
    )
    return (
        docs.withColumn(key_col, join_key)
        .join(spans_by_doc, key_col, "left")
        .drop(key_col),
        spans_col,
    )


def _find_repeated_spans(
    docs: DataFrame, settings: PassageSettings, workspace: Workspace
) -> DataFrame:
    corpus = TextBlocks.of(docs, workspace, settings.block_bytes)
    repeated_anchors = workspace.table(
        corpus.repeated_keys(
            lambda texts: _group_windows_by_anchor(*unpack_binary(texts), settings, 0)[
                0
            ]
        )
    )
    n_segments = repeated_anchors.select(F.sum("occurrences")).first()[0]
    segments = corpus.apply(
        repeated_anchors,
        lambda block, counts: _find_candidate_segments(block, counts, settings),
        f"{_SEGMENT_SCHEMA}, frequency long",
    )
    spans = _exact_duplicate_spans(corpus, settings.min_bytes)
    for level in count():
        if not n_segments:
            return spans
        n_shards = math.ceil(n_segments / settings.task_segments)
        sharded_segments = segments.withColumn(
            "shard", _shard_id(n_shards, level, settings)
        )
        shards = group_round_robin(
            sharded_segments, "shard", n_shards, _SHARDS_PER_TASK
        )
        shard_results = workspace.table(
            shards.applyInArrow(
                lambda shard: _find_shard_repeats(shard, level, settings),
                _SEGMENT_SCHEMA,
            )
        )
        spans = spans.unionByName(
            shard_results.filter("anchor IS NULL").select(spans.columns)
        )
        unresolved = shard_results.filter("anchor IS NOT NULL")
        segments = join_dimension(
            unresolved,
            unresolved.groupBy("anchor").agg(F.count("*").alias("frequency")),
            ["anchor"],
        )
        n_segments = unresolved.count()


def _exact_duplicate_spans(corpus: TextBlocks, min_bytes: int) -> DataFrame:
    """Return a full-text span for each exact duplicate of at least `min_bytes`: all its windows occur in the original."""
    originals = corpus.originals.select(
        "digest", "text_hash", col("doc_id").alias("original")
    )
    rows = join_dimension(
        corpus.rows.filter(col("n_bytes") >= min_bytes), originals, ["digest"]
    )
    duplicates = rows.filter(~col("doc_id").eqNullSafe(col("original")))
    return duplicates.select(
        *_DOCUMENT_KEY, lit(0).cast("long").alias("start"), col("n_bytes").alias("end")
    )


def _shard_id(n_shards: int, level: int, settings: PassageSettings) -> Column:
    n_salts = ceil(col("frequency") / settings.task_segments)
    salt = hash_bucket(n_salts, *_DOCUMENT_KEY, "start", lit(level))
    return pmod(shiftright(xxhash64("anchor"), 1) + salt, n_shards)


def _group_windows_by_anchor(
    data: np.ndarray, offsets: np.ndarray, settings: PassageSettings, level: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group windows by anchor position, returning each group's anchor hash and [start, end) range of window starts."""
    window_size = settings.min_bytes
    anchor_size = settings.anchor_bytes(level)
    buffer_size = min(_WINDOW_BATCH_SIZE + window_size, len(data))
    powers = np.cumprod(np.full(buffer_size, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(buffer_size, pow(_HASH_BASE, -1, 2**64), np.uint64)
    ) * np.uint64(_HASH_BASE)
    positions = np.arange(buffer_size, dtype=np.uint64)
    text_boundaries = np.sort(np.concatenate([offsets, offsets - window_size + 1]))

    runs = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for chunk_start in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        chunk = data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + window_size - 1]
        prefix_hashes = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_hashes[1:])
        hashes = (
            prefix_hashes[anchor_size:] - prefix_hashes[:-anchor_size]
        ) * inverse_powers[: len(chunk) - anchor_size + 1]
        minimizers = _sliding_minimum(
            hashes & ~_POSITION_MASK | positions[: len(hashes)],
            window_size - anchor_size + 1,
        )

        boundaries_in_chunk = text_boundaries[
            slice(
                *np.searchsorted(
                    text_boundaries, [chunk_start, chunk_start + len(minimizers)]
                )
            )
        ]
        boundaries = np.sort(
            np.concatenate([run_offsets(minimizers) + chunk_start, boundaries_in_chunk])
        )
        starts, ends = boundaries[:-1], boundaries[1:]
        is_valid = (starts < ends) & (
            starts + window_size <= offsets[np.searchsorted(offsets, starts, "right")]
        )
        # Minimum hashes cluster near zero. Rehash them so that counting is not skewed onto a few buckets.
        runs.append(
            (
                mix64(
                    hashes[minimizers[starts[is_valid] - chunk_start] & _POSITION_MASK]
                ),
                starts[is_valid],
                ends[is_valid],
            )
        )
    return tuple(map(np.concatenate, zip(*runs)))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _split_into_segments(
    sources: pa.Table,
    texts: pa.Array,
    level: int,
    settings: PassageSettings,
    counts: KeyCounts | None = None,
) -> pa.Table:
    """Split `texts`, whose start offsets are in `sources`, into segments. With `counts`, keep only repeated anchors."""
    data, offsets = unpack_binary(texts)
    anchors, starts, ends = _group_windows_by_anchor(data, offsets, settings, level)
    # Periodic text repeats the same anchor at successive positions. Merge these runs to avoid one segment per window.
    merged_offsets = run_offsets(
        anchors, np.searchsorted(offsets, starts, "right"), starts // _WINDOW_BATCH_SIZE
    )
    anchors = anchors[merged_offsets[:-1]]
    starts = starts[merged_offsets[:-1]]
    ends = ends[merged_offsets[1:] - 1]
    selection = slice(None) if counts is None else counts.of(anchors) > 1
    starts, lengths = (
        starts[selection],
        (ends - starts)[selection] + settings.min_bytes - 1,
    )
    segments = _to_document_ranges(sources, offsets, starts, lengths).append_column(
        "anchor", [anchors[selection].view(np.int64)]
    )
    return segments.append_column("bytes", _extract_byte_ranges(data, starts, lengths))


def _to_document_ranges(
    sources: pa.Table, offsets: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Convert task buffer ranges to document ranges. `offsets` gives each source row's position in the buffer."""
    source_idx = np.searchsorted(offsets, starts, "right") - 1
    doc_starts = sources["start"].to_numpy()[source_idx] + starts - offsets[source_idx]
    doc_keys = sources.select(_DOCUMENT_KEY).take(source_idx)
    return doc_keys.append_column("start", [doc_starts]).append_column(
        "end", [doc_starts + lengths]
    )


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    gathered = pa.LargeListViewArray.from_arrays(starts, lengths, data).flatten()
    return pack_binary(gathered.to_numpy(), lengths_to_offsets(lengths))


def _find_candidate_segments(
    block: pa.Table, counts: KeyCounts, settings: PassageSettings
) -> pa.Table:
    sources = block.append_column("start", [np.zeros(len(block), np.int64)])
    segments = _split_into_segments(sources, block["text"], 0, settings, counts)
    return segments.append_column(
        "frequency", [counts.of(segments["anchor"].to_numpy().view(np.uint64))]
    )


def _find_shard_repeats(
    shard: pa.Table, level: int, settings: PassageSettings
) -> pa.Table:
    """Return spans repeated within the shard, plus next-pass segments for first occurrences under salted anchors."""
    window_size = settings.min_bytes
    shard = shard.sort_by([(name, "ascending") for name in (*_DOCUMENT_KEY, "start")])
    encoded = combine_chunks(shard["bytes"]).dictionary_encode()
    is_first = (
        np.diff(np.maximum.accumulate(encoded.indices.to_numpy()), prepend=-1) > 0
    )
    sources, (data, offsets) = shard.filter(is_first), unpack_binary(encoded.dictionary)

    is_window_start = np.arange(len(data)) + window_size <= np.repeat(
        offsets[1:], np.diff(offsets)
    )
    is_repeat = _flag_repeated_windows(data, is_window_start, window_size)
    starts, n_windows = find_true_runs(is_repeat)
    spans = _to_document_ranges(sources, offsets, starts, n_windows + window_size - 1)

    is_salted = np.repeat(
        sources["frequency"].to_numpy() > settings.task_segments, np.diff(offsets)
    )
    starts, n_windows = find_true_runs(is_window_start & ~is_repeat & is_salted)
    lengths = n_windows + window_size - 1
    unresolved = _split_into_segments(
        _to_document_ranges(sources, offsets, starts, lengths),
        _extract_byte_ranges(data, starts, lengths),
        level + 1,
        settings,
    )
    duplicate_segments = shard.select(spans.column_names).filter(~is_first)
    return pa.concat_tables(
        [unresolved, spans, duplicate_segments], promote_options="default"
    )


def _flag_repeated_windows(
    data: np.ndarray, is_window_start: np.ndarray, window_size: int
) -> np.ndarray:
    """Flag the windows that also occur earlier in `data`."""
    suffixes = sort_suffixes(data, window_size)
    window_starts = suffixes[is_window_start[suffixes]]
    group_offsets = np.append(
        np.flatnonzero(
            compute_lcp_array(data, window_starts, window_size) < window_size
        ),
        len(window_starts),
    )
    is_repeat = is_window_start.copy()
    is_repeat[reduce_lists(window_starts, group_offsets, np.minimum)] = False
    return is_repeat


def _split_around_spans(
    texts: pa.Array, spans: pa.ListArray
) -> Iterator[tuple[list[tuple[int, int]], list[bytes | None]]]:
    """Yield each text's spans merged into maximal intervals, along with the byte fragments outside them."""
    flat_spans = spans.flatten()
    offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    all_starts = flat_spans.field("start").to_numpy()
    all_ends = flat_spans.field("end").to_numpy()
    for text, start_idx, end_idx in zip(
        texts.cast(pa.large_binary()), offsets, offsets[1:]
    ):
        content = text.as_py()
        if start_idx == end_idx:
            yield [], [content]
            continue
        starts, ends = np.sort(all_starts[start_idx:end_idx]), np.sort(
            all_ends[start_idx:end_idx]
        )
        is_gap = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, is_gap)].tolist(),
            ends[np.append(is_gap, True)].tolist(),
        )
        yield list(zip(starts, ends)), [
            content[start:end] for start, end in zip([0, *ends], [*starts, None])
        ]


def _remove_spans_from_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    results = [
        (merged_spans, b"".join(fragments))
        for merged_spans, fragments in _split_around_spans(texts, spans)
    ]
    return pa.array(
        results, pa.struct({"spans": pa.list_(span_type), "kept": pa.binary()})
    )


def _remove_spans_from_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    remaining_texts = [
        (
            "".join(fragment.decode(errors="ignore") for fragment in fragments)
            if merged_spans
            else None
        )
        for merged_spans, fragments in _split_around_spans(texts, spans)
    ]
    return pa.array(remaining_texts, pa.string())
