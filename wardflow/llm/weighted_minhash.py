"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Each text is a vector of lowercased word shingles, weighted by count times `1 + log((1 + N) / (1 + df))`, so that
boilerplate contributes less to similarity than distinctive content. `N` and `df` are exact counts over the whole
corpus, with exact duplicates counted once. The logarithm uses base `1 + N`, which keeps the IDF factor between 1
and 2. A steeper IDF would treat a text as boilerplate just because it has many near duplicates.

Improved consistent weighted sampling (Ioffe, 2010) produces signatures whose collision probability equals the
weighted Jaccard similarity. Texts that match on a whole LSH band are compared exactly, and the connected
components of the verified edges form the clusters.

Candidate pairs are never materialized. The texts in a bucket are grouped under a leader, the member with the lowest
mean IDF, and a task only compares texts it has not yet connected, so a near-duplicate group has linear cost.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from wardflow.llm.arrays import (
    mix64,
    lengths_to_offsets,
    pack_binary,
    reduce_lists,
    concat_ranges,
    unpack_binary,
    combine_chunks,
)
from wardflow.llm.blocks import BLOCK_BYTES, KeyCounts, TextBlocks, text_digest
from wardflow.llm.components import connected_components
from wardflow.llm.equal_rows import replicate_rows
from wardflow.llm.frames import Workspace, hash_bucket
from wardflow.llm.words import hash_shingles, split_words
from wardflow.operators.joins import join_dimension
from wardflow.session import checkpointed

_VECTOR_SCHEMA = "node long, rarity double, load long, bands array<long>, features binary, weights binary"
_FEATURE_BATCH_SIZE = 128
# Fixed per-text overhead added to its shingle count. This also limits the number of short texts per task.
_LOAD_PER_TEXT = 1000


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters. With the defaults, a pair at the threshold shares a band with probability 0.9999.

    `block_bytes` and `task_shingles` bound per-task memory and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 24
    band_rows: int = 5
    block_bytes: int = BLOCK_BYTES
    task_shingles: int = 500_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and shingles and bands must not be empty"
            )


def find_near_duplicate_clusters(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return one row per document: `doc_id`, `class_id` (its cluster's smallest id) and `kept` (one per cluster).

    Exact duplicates always share a cluster, as do null and empty texts. A text shorter than a shingle is one shingle.
    Duplicate rows count as one document; different texts with the same id are handled separately. Null ids sort last.
    """
    return _cluster_documents(docs, settings).drop("digest", "n_rows")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by `find_near_duplicate_clusters`."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    copies = col("kept").cast("int").alias("copies")
    copy_counts = _cluster_documents(docs, settings).select(
        struct(doc_id, "digest").alias("key"), "n_rows", copies
    )
    return replicate_rows(
        docs, struct(doc_id, text_digest().alias("digest")), copy_counts
    )


def draw_weighted_samples(
    features: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Draw consistent weighted samples from one vector, each a hash of the selected feature and its quantized weight."""
    seeds = mix64(np.arange(2 * n_samples, dtype=np.uint64))
    sample_idx = np.arange(n_samples)
    min_scores = np.full(n_samples, np.inf, np.float32)
    samples = np.zeros(n_samples, np.uint64)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        bits = (
            mix64(features[batch, None] ^ seeds)
            .view(np.uint32)
            .reshape(-1, 4, n_samples)
        )
        exponentials = -np.log(((bits >> 9).astype(np.float32) + 0.5) * 2.0**-23)
        # The sum of two exponentials is Gamma(2, 1), and either one's fraction of the sum is uniform and independent of it.
        step = exponentials[:, 0] + exponentials[:, 1]
        cost = exponentials[:, 2] + exponentials[:, 3]
        phase = exponentials[:, 0] / step
        level = np.floor(np.log(weights[batch, None]).astype(np.float32) / step + phase)
        scores = np.log(cost) - step * (level - phase + 1)
        min_idx = scores.argmin(axis=0)
        batch_samples = features[batch][min_idx] + level[min_idx, sample_idx].astype(
            np.int64
        ).view(np.uint64)
        samples = np.where(
            scores[min_idx, sample_idx] < min_scores, batch_samples, samples
        )
        min_scores = np.minimum(scores[min_idx, sample_idx], min_scores)
    return mix64(samples ^ seeds[:n_samples])


def _cluster_documents(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        corpus = TextBlocks.of(docs, workspace, settings.block_bytes)
        n_texts = corpus.originals.count()
        shared_shingles = workspace.table(
            corpus.repeated_keys(
                lambda texts: _count_shingles(texts, settings.shingle_words)[0]
            )
        )
        vectors = corpus.apply(
            shared_shingles,
            lambda block, counts: _compute_signatures(block, counts, n_texts, settings),
            _VECTOR_SCHEMA,
        )
        roots = _find_duplicate_components(
            workspace.table(vectors), settings, workspace
        ).withColumnRenamed("node", "text_id")

        rank = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
        texts = corpus.originals.join(roots, "text_id", "left").select(
            "digest", coalesce("root", "text_id").alias("root"), rank.alias("rank")
        )
        representatives = join_dimension(
            texts, texts.groupBy("root").agg(F.min("rank").alias("head")), ["root"]
        )
        members = join_dimension(
            corpus.rows, representatives.select("digest", "head"), ["digest"]
        )
        is_representative = col("doc_id").eqNullSafe(col("head.doc_id")) & (
            col("digest") == col("head.digest")
        )
        return checkpointed(
            members.select(
                "doc_id",
                "digest",
                "n_rows",
                col("head.doc_id").alias("class_id"),
                is_representative.alias("kept"),
            )
        )


def _count_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their term frequencies and the per-text offsets."""
    shingles, offsets = hash_shingles(split_words(pc.utf8_lower(texts)), shingle_size)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_boundary = np.ones(len(shingles) + 1, bool)
    is_boundary[1:-1] = shingles[1:] != shingles[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        shingles[boundaries[:-1]],
        np.diff(boundaries),
        np.searchsorted(boundaries, offsets),
    )


def _compute_signatures(
    block: pa.Table, corpus_counts: KeyCounts, n_texts: int, settings: MinHashSettings
) -> pa.Table:
    """Compute the weighted vector and LSH band keys of each text that could have a near duplicate.

    Similarity is bounded by the fraction of a text's weight that is in shared shingles. Shingles unique to a text
    never match, so merging them into one feature does not change any of its similarities.
    """
    shingles, counts, offsets = _count_shingles(block["text"], settings.shingle_words)
    doc_freqs = corpus_counts.of(shingles)
    is_shared = doc_freqs > 1
    weights = counts * (2 - np.log1p(doc_freqs) / np.log1p(n_texts))
    total_weight = reduce_lists(weights, offsets)
    unique_weight = reduce_lists(weights * ~is_shared, offsets)
    candidates = np.flatnonzero(
        (total_weight > 0)
        & (total_weight - unique_weight >= settings.threshold * total_weight)
    )

    features, feature_weights, bands = [], [], []
    for i, unique_feature in zip(
        candidates, block["text_hash"].to_numpy().view(np.uint64)[candidates]
    ):
        shared_idx = offsets[i] + np.flatnonzero(is_shared[offsets[i] : offsets[i + 1]])
        size = len(shared_idx) + (unique_weight[i] > 0)
        features.append(np.append(shingles[shared_idx], unique_feature)[:size])
        feature_weights.append(np.append(weights[shared_idx], unique_weight[i])[:size])
        samples = draw_weighted_samples(
            features[-1], feature_weights[-1], settings.n_bands * settings.band_rows
        )
        bands.append(samples.reshape(settings.n_bands, -1).sum(axis=1).view(np.int64))
    sizes = np.array([len(vector) for vector in features], np.int64)
    return pa.table(
        {
            "node": block["text_id"].take(candidates),
            "rarity": total_weight[candidates]
            / reduce_lists(counts, offsets)[candidates],
            "load": sizes + _LOAD_PER_TEXT,
            "bands": pa.array(bands, pa.list_(pa.int64())),
            "features": pack_binary(
                np.concatenate([shingles[:0], *features]), lengths_to_offsets(sizes)
            ),
            "weights": pack_binary(
                np.concatenate([weights[:0], *feature_weights]),
                lengths_to_offsets(sizes),
            ),
        }
    )


def _find_duplicate_components(
    vectors: DataFrame, settings: MinHashSettings, workspace: Workspace
) -> DataFrame:
    """Find the connected components of the verified edges between texts that share a band.

    A candidate group too large for one task is split into slices, with the leader replicated to each. Members of
    the leader's cluster need no further comparison with each other; the rest are compared with every slice of the group.
    """
    groups = workspace.table(
        _build_candidate_groups(vectors, settings.task_shingles, workspace)
    )
    node_slice = hash_bucket(col("n_slices"), "node")
    all_slices = sequence(lit(0).cast("long"), col("n_slices") - 1)
    slices = when(col("node") == col("leader"), all_slices).otherwise(array(node_slice))
    assignments = groups.select(
        "leader", explode(slices).alias("slice"), "node", col("node").alias("root")
    )
    roots = connected_components(
        _verify_candidates(assignments, vectors, settings.threshold), workspace
    )

    split_groups = groups.filter("n_slices > 1")
    if split_groups.isEmpty():
        return roots
    members = workspace.table(
        join_dimension(split_groups, roots, ["node"]).withColumn(
            "root", coalesce("root", "node")
        )
    )
    leaders = members.filter("node = leader").select(
        "leader", col("root").alias("leader_root")
    )
    unmatched = join_dimension(members, leaders, ["leader"]).filter(
        "root != leader_root"
    )
    n_batches = least(ceil(F.sum("load") / settings.task_shingles), count("*")).alias(
        "n_batches"
    )
    batch_counts = workspace.table(
        unmatched.groupBy("leader", "leader_root").agg(n_batches)
    )
    if batch_counts.isEmpty():
        return roots
    unresolved = join_dimension(members, batch_counts, ["leader"], "inner")
    all_batches = sequence(lit(0).cast("long"), col("n_batches") - 1)
    targets = unresolved.select(
        "leader",
        node_slice.alias("slice"),
        explode(all_batches).alias("batch"),
        "node",
        "root",
    )
    probes = unresolved.filter("root != leader_root").select(
        "leader",
        explode(all_slices),
        hash_bucket(col("n_batches"), "node"),
        "node",
        "root",
    )
    return connected_components(
        roots.union(
            _verify_candidates(targets.union(probes), vectors, settings.threshold)
        ),
        workspace,
    )


def _build_candidate_groups(
    vectors: DataFrame, task_shingles: int, workspace: Workspace
) -> DataFrame:
    """Merge LSH buckets with the same leader into groups, returning (`leader`, `node`, `load`, `n_slices`) rows.

    The leader is the text with the lowest mean IDF in its bucket. Among edited copies, that is the original.
    """
    entries = vectors.select("node", "rarity", "load", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min(struct("rarity", "node")).alias("least"), count("*").alias("n")
    )
    leaders = buckets.filter("n > 1").select(
        "bucket", col("least.node").alias("leader")
    )
    members = workspace.table(
        join_dimension(entries, leaders, ["bucket"], "inner")
        .select("leader", "node", "load")
        .distinct()
    )
    n_slices = least(
        ceil(F.sum("load") / task_shingles), greatest(count("*") - 1, lit(1))
    )
    return join_dimension(
        members, members.groupBy("leader").agg(n_slices.alias("n_slices")), ["leader"]
    )


def _verify_candidates(
    assignments: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Group `assignments` by all columns except `node` and `root`, and compare the texts within each group."""
    keys = [name for name in assignments.columns if name not in ("node", "root")]
    groups = join_dimension(
        assignments, vectors.drop("load"), ["node"], "inner"
    ).groupBy(*keys)
    return groups.applyInArrow(
        lambda group: _find_spanning_edges(group, threshold), "node long, root long"
    )


def _find_spanning_edges(group: pa.Table, threshold: float) -> pa.Table:
    """Return a minimal set of edges connecting the texts that share a band and meet the weighted Jaccard threshold."""
    group = group.sort_by("rarity")
    features, offsets = unpack_binary(group["features"], np.uint64)
    weights = unpack_binary(group["weights"], np.float64)[0]
    sizes = np.diff(offsets)
    feature_ids = pa.array(features).dictionary_encode().indices.to_numpy()
    bands = combine_chunks(group["bands"]).flatten().to_numpy().reshape(len(group), -1)
    totals = reduce_lists(weights, offsets)
    roots = group["root"].to_numpy().copy()
    dense_weights = np.zeros(feature_ids.max() + 1)
    for i in range(len(group) - 1):
        candidates = i + np.flatnonzero(roots[i:] != roots[i])
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if not len(candidates):
            continue
        text_span = slice(offsets[i], offsets[i + 1])
        candidate_spans = concat_ranges(offsets[candidates], sizes[candidates])
        dense_weights[feature_ids[text_span]] = weights[text_span]
        overlap = reduce_lists(
            np.minimum(
                dense_weights[feature_ids[candidate_spans]], weights[candidate_spans]
            ),
            lengths_to_offsets(sizes[candidates]),
        )
        dense_weights[feature_ids[text_span]] = 0
        matches = candidates[
            overlap >= threshold * (totals[i] + totals[candidates] - overlap)
        ]
        roots[np.isin(roots, roots[matches])] = roots[i]
    return pa.table({"node": group["node"], "root": roots}).filter(
        roots != group["root"].to_numpy()
    )
