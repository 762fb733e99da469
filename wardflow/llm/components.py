"""Connected components of a graph of any size and degree."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from wardflow.llm.frames import Workspace, hash_bucket
from wardflow.operators.joins import join_dimension

EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, workspace: Workspace, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges (`node`, `root`), map each non-root `node` to its `root`, the minimum node of its component.

    Each iteration contracts shards of about `links_per_task` edges into stars, then hooks every node to its smallest
    neighbour and shortcuts the trees (Liu and Tarjan, 2019). The edge count never grows, the iteration count is
    logarithmic in component size, and the edges of high-degree nodes are sharded like any others.
    """
    links = workspace.table(
        links.filter(col("node") != col("root")).select("node", "root")
    )
    n_edges = links.count()
    while True:
        n_shards = max(1, math.ceil(n_edges / links_per_task))
        shards = links.select(
            "node", "root", hash_bucket(n_shards, "node", "root").alias("shard")
        ).groupBy("shard")
        stars = workspace.table(shards.applyInArrow(_contract, "node long, root long"))
        if n_shards == 1:
            return stars
        links = workspace.table(_hook_and_shortcut(stars))
        n_edges, n_changed = links.select(count("*"), count_if("moved")).first()
        if not n_changed:
            return links.drop("moved")


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to `n_nodes - 1`, given edges between `left` and `right`."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _contract(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([links["node"].to_numpy(), links["root"].to_numpy()]),
        return_inverse=True,
    )
    roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _hook_and_shortcut(stars: DataFrame) -> DataFrame:
    """Redirect each node's parent edge to its grandparent, and move its other edges to the endpoints' parents."""
    parents = stars.groupBy("node").agg(F.min("root").alias("parent"))
    with_parents = join_dimension(
        join_dimension(stars, parents, ["node"]),
        parents.toDF("root", "above"),
        ["root"],
    )
    src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    dst = coalesce("above", "root")
    is_changed = (col("root") != col("parent")) | col("above").isNotNull()
    updated_edges = with_parents.filter(src != dst).select(
        greatest(src, dst).alias("node"),
        least(src, dst).alias("root"),
        is_changed.alias("moved"),
    )
    return updated_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
