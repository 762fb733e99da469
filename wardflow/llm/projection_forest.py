"""Find near-duplicate embeddings using a forest of random-projection spill trees (Dasgupta and Sinha, 2013).

Each tree recursively partitions the vectors along random directions. Vectors near a split go to both children, and
pairs separated in one tree are likely to share a leaf in another. All pairs within a leaf are compared exactly, and
those that meet the similarity threshold become the edges from which connected components are computed.

The trees grow several levels per pass: a task plans a node's subtree from a bounded sample, then all of the node's
vectors are routed through that plan. A cluster too dense to split remains one large leaf and is compared in tiles.
Pairs are never shuffled. Each pair is counted exactly once, in the first leaf that contains both vectors.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wardflow.llm.arrays import lengths_to_offsets, owners, run_offsets, combine_chunks
from wardflow.llm.components import connected_components, find_component_roots
from wardflow.llm.frames import Workspace, hash_bucket
from wardflow.operators.dedup import group_by_hashed_keys, deduplicate_by_key
from wardflow.operators.joins import join_dimension
from wardflow.schemas import BOOLEAN, INT, build_struct
from wardflow.session import checkpointed

# Each plan step filters its parent's vectors to those whose projection onto `direction` is at most `bound`.
_PLAN_SCHEMA = "group long, node long, size long, step int, parent int, direction array<double>, bound double, state string"
_INNER, _LEAF, _OPEN = "inner", "leaf", "open"

_N_CANDIDATE_DIRECTIONS = 4
_SPLIT_QUANTILES = (0.5, 0.4, 0.6, 0.25, 0.75, 0.1, 0.9)
# A split must eliminate 10% of the comparisons and be evaluated on a large enough sample.
_MAX_REMAINING_PAIR_RATIO = 0.9
_MIN_SAMPLE_SIZE = 32


@dataclass(frozen=True)
class ForestSettings:
    """Settings for the random-projection forest.

    `spill` is the overlap on each side of a split, in standard deviations of the projected distance of a pair at the
    similarity threshold. With the defaults, such a pair stays together in 95% of splits, giving recall above 0.95 at
    depth 23 (a billion vectors). `sample_size` bounds the sample used to plan a subtree, and `task_rows` bounds the
    number of vectors per task.
    """

    threshold: float = 0.93
    n_trees: int = 8
    spill: float = 0.35
    leaf_size: int = 512
    sample_size: int = 2048
    task_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold < 1
            or self.n_trees < 1
            or self.sample_size < 2 * _MIN_SAMPLE_SIZE
        ):
            raise ValueError(
                f"needs a threshold in (0, 1), a tree, and a sample of {2 * _MIN_SAMPLE_SIZE} or more"
            )


def embedding_components(
    vectors: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`, `label`) rows and return each vector's `n_links`, `component_id` and `kept` flag.

    Vectors are linked if they have the same non-null label and dimension, and their double-precision cosine
    similarity meets the threshold. A vector that is null, empty or zero, has a null or non-finite element, or
    has no id is never linked. Rows are deduplicated by id, keeping the smallest row.
    """
    rows = deduplicate_by_key(
        vectors.select(col("vec_id").cast("long"), "embedding", "label"), ["vec_id"]
    ).drop("copies")
    with Workspace(vectors.sparkSession) as workspace:
        rows = workspace.table(rows.withColumn("usable", _is_valid_vector()))
        valid_rows = rows.filter("usable")
        grouped = group_by_hashed_keys(valid_rows, ["label", "embedding"])
        distinct = workspace.table(
            grouped.agg(F.min("vec_id").alias("point"), count("*").alias("copies"))
        )
        group_key = xxhash64("label", size("embedding")).alias("group")
        points = distinct.select("point", "copies", "embedding", group_key)

        matches = workspace.table(
            _compare_leaves(points, _grow_forest(points, settings, workspace), settings)
        )
        degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        linked = degrees.join(
            connected_components(matches, workspace), "node", "left"
        ).withColumnRenamed("node", "point")
        results = join_dimension(
            valid_rows, distinct.join(linked, "point", "left"), ["label", "embedding"]
        ).select(
            "vec_id",
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
            coalesce("root", "point").alias("component_id"),
        )
        invalid_rows = rows.filter("NOT usable").select("vec_id", lit(0), "vec_id")
        return checkpointed(
            results.union(invalid_rows).withColumn(
                "kept", col("vec_id").eqNullSafe(col("component_id"))
            )
        )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_nonzero = exists("embedding", lambda component: component != 0)
    return (
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite & is_nonzero
    ).eqNullSafe(True)


def _grow_forest(
    points: DataFrame, settings: ForestSettings, workspace: Workspace
) -> DataFrame:
    """Build the forest and return the (`point`, `leaf`) assignments for all trees."""
    pending = points.select("group", col("group").alias("node"), "point", "embedding")
    routed_schema = StructType([*pending.schema, *build_struct(step=INT, open=BOOLEAN)])
    n_slices = ceil(col("size") / (8 * settings.task_rows))
    leaves, n_trees = None, settings.n_trees
    while True:
        with_sizes = join_dimension(
            pending,
            pending.groupBy("group", "node").agg(count("*").alias("size")),
            ["group", "node"],
        )
        sample = with_sizes.filter(
            hash_bucket(col("size"), "node", "point") < settings.sample_size
        )
        plans = sample.groupBy("group", "node").applyInArrow(
            lambda rows: _plan_trees(rows, n_trees, settings), _PLAN_SCHEMA
        )
        replicated_plans = workspace.table(plans).withColumn(
            "slice", explode(sequence(lit(0), n_slices - 1))
        )
        salted = with_sizes.withColumn("slice", hash_bucket(n_slices, "point")).groupBy(
            "group", "node", "slice"
        )
        routed = salted.cogroup(
            replicated_plans.groupBy("group", "node", "slice")
        ).applyInArrow(_route_to_leaves, routed_schema)
        child_columns = {
            "node": xxhash64("node", "step"),
            "embedding": when(col("open"), col("embedding")),
        }
        routed = workspace.table(routed.withColumns(child_columns))

        new_leaves = routed.filter("NOT open").select(
            "point", col("node").alias("leaf")
        )
        leaves = new_leaves if leaves is None else leaves.union(new_leaves)
        pending, n_trees = routed.filter("open").select(*pending.columns), 1
        if pending.isEmpty():
            return leaves


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    vectors = (
        combine_chunks(rows["embedding"])
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _plan_trees(sample: pa.Table, n_trees: int, settings: ForestSettings) -> pa.Table:
    """Grow trees on a node's sample until each branch is small enough, too dense to split, or has too few samples."""
    node = sample.select(["group", "node", "size"]).slice(0, 1).to_pylist()[0]
    unit_vectors = _unit_vectors(sample.sort_by("point"))
    rng = np.random.default_rng([settings.seed, node["node"] % 2**64])
    margin = settings.spill * np.sqrt(2 - 2 * settings.threshold)

    steps = []
    stack = [(-1, np.zeros(unit_vectors.shape[1]), 0.0, unit_vectors)] * n_trees
    while stack:
        parent, direction, bound, parent_members = stack.pop()
        members = parent_members[parent_members @ direction <= bound]
        state = _LEAF
        if len(members) / len(unit_vectors) * node["size"] > settings.leaf_size:
            if (
                parent >= 0
                and len(members) < _MIN_SAMPLE_SIZE
                and len(unit_vectors) < node["size"]
            ):
                state = _OPEN
            elif split := _best_split(members, margin, rng):
                state, (axis, split_value) = _INNER, split
                stack += [
                    (len(steps), axis, split_value + margin, members),
                    (len(steps), -axis, margin - split_value, members),
                ]
        step = {
            "step": np.int32(len(steps)),
            "parent": np.int32(parent),
            "direction": direction,
            "bound": bound,
        }
        steps.append({**node, **step, "state": state})
    return pa.Table.from_pylist(steps)


def _best_split(
    unit_vectors: np.ndarray, margin: float, rng: np.random.Generator
) -> tuple[np.ndarray, float] | None:
    """Return the candidate (direction, split value) that leaves the fewest pairs, or None if none saves enough.

    Minimizing the remaining pairs avoids splitting through a dense cluster.
    """
    directions = rng.standard_normal((_N_CANDIDATE_DIRECTIONS, unit_vectors.shape[1]))
    projected = directions @ unit_vectors.T
    split_values = np.quantile(projected, _SPLIT_QUANTILES, axis=1, keepdims=True)
    pair_ratios = (projected <= split_values + margin).mean(axis=2) ** 2 + (
        projected >= split_values - margin
    ).mean(axis=2) ** 2
    quantile, direction = np.unravel_index(pair_ratios.argmin(), pair_ratios.shape)
    return (
        (directions[direction], split_values[quantile, direction, 0])
        if pair_ratios.min() < _MAX_REMAINING_PAIR_RATIO
        else None
    )


def _route_to_leaves(rows: pa.Table, plan: pa.Table) -> pa.Table:
    """Route vectors through the plan, returning one row for each terminal step a vector reaches."""
    plan = plan.sort_by("step")
    directions = (
        combine_chunks(plan["direction"]).flatten().to_numpy().reshape(len(plan), -1)
    )
    unit_vectors = _unit_vectors(rows) if len(rows) else directions[:0]
    members = []
    for parent, direction, bound in zip(
        plan["parent"].to_pylist(), directions, plan["bound"].to_pylist()
    ):
        parent_members = members[parent] if parent >= 0 else np.arange(len(rows))
        members.append(
            parent_members[unit_vectors[parent_members] @ direction <= bound]
        )
    states = plan["state"].to_numpy()
    terminal_steps = np.flatnonzero(states != _INNER)
    steps = np.repeat(
        terminal_steps, [len(members[step]) for step in terminal_steps]
    ).astype(np.int32)
    routed = rows.select(["group", "node", "point", "embedding"]).take(
        np.concatenate([members[step] for step in terminal_steps])
    )
    return routed.append_column("step", [steps]).append_column(
        "open", [states[steps] == _OPEN]
    )


def _compare_leaves(
    points: DataFrame, leaves: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Compare each leaf's vectors in tiles, returning (`node`, `n_links`, `root`) per linked vector and tile."""
    slice_counts = leaves.groupBy("leaf").agg(
        ceil(count("*") / settings.task_rows).alias("n_slices")
    )
    with_leaves = points.join(
        leaves.groupBy("point").agg(collect_list("leaf").alias("leaves")), "point"
    )
    replicated_points = join_dimension(
        with_leaves.withColumn("leaf", explode("leaves")), slice_counts, ["leaf"]
    ).select(
        *points.columns,
        "leaf",
        F.filter("leaves", lambda leaf: leaf < col("leaf")).alias("earlier"),
        hash_bucket(col("n_slices"), "point").alias("slice"),
        explode(sequence(lit(0), col("n_slices") - 1)).alias("facing"),
    )
    tiles = replicated_points.withColumns(
        {"low": least("slice", "facing"), "high": greatest("slice", "facing")}
    )
    return tiles.groupBy("leaf", "group", "low", "high").applyInArrow(
        lambda tile: _compare_tile(tile, settings.threshold),
        "node long, n_links long, root long",
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = _unit_vectors(tile)
    slice_ids = tile["slice"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    rows = np.flatnonzero(slice_ids == low)
    columns = np.flatnonzero(slice_ids == high)
    adjacency = np.zeros((len(tile), len(tile)), bool)
    is_similar = unit_vectors[rows] @ unit_vectors[columns].T >= threshold
    match_rows, match_columns = np.nonzero(
        np.triu(is_similar, 1) if low == high else is_similar
    )
    adjacency[rows[match_rows], columns[match_columns]] = True

    linked = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    earlier_leaf_lists = combine_chunks(tile["earlier"]).take(linked)
    earlier_leaves = earlier_leaf_lists.flatten().to_numpy()
    leaf_order = np.argsort(earlier_leaves)
    leaf_members = linked[
        owners(lengths_to_offsets(earlier_leaf_lists.value_lengths().to_numpy()))[
            leaf_order
        ]
    ]
    for start, end in pairwise(run_offsets(earlier_leaves[leaf_order]).tolist()):
        if end - start > 1:
            adjacency[np.ix_(leaf_members[start:end], leaf_members[start:end])] = False
        if end - start == len(linked):
            break

    left, right = np.nonzero(adjacency)
    copies = tile["copies"].to_numpy()
    points = tile["point"].to_numpy()
    n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    roots = points[find_component_roots(len(tile), left, right)]
    return pa.table(
        {"node": points, "n_links": n_links.astype(np.int64), "root": roots}
    ).filter(n_links > 0)
