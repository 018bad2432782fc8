"""Distributed connected components using iterative graph contraction.

Each iteration partitions the edges evenly into tasks of bounded size, regardless of node degree.
Each task contracts its edges into star graphs. Stars that share a node are linked by their centres,
and those links form the smaller graph for the next iteration. Centres are chosen by a hash that is
reseeded every iteration, so even a long path shrinks by a constant factor each time.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.llm.words import mix64
from trackside.operators.lookup import join_dimensions
from trackside.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of edges (`a`, `b`) with its `component` representative. IDs are longs."""
    mappings = []
    for iteration in count():
        edges = materialize(edges.select("a", "b").distinct())
        n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        stars = materialize(_contract_edges(edges, n_tasks, seed=iteration))
        mappings.append(stars.select("node", "component").distinct())
        if n_tasks == 1:
            break
        edges = stars.filter("centre != component").selectExpr(
            "least(centre, component) as a", "greatest(centre, component) as b"
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        dimensions = {"component": components.toDF("component", "later")}
        joined = join_dimensions(mapping, dimensions, spread_by=["node"])
        components = materialize(
            joined.selectExpr("node", "nvl(later, component) as component")
        )
    return components


def min_component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with the smallest node ID in their connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_edges(edges: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    """Return each `node` with its `centre` per task, and the first by priority as `component`."""
    stars = edges.groupBy(F.pmod(F.xxhash64("a", "b"), F.lit(n_tasks))).applyInArrow(
        lambda group: _build_star_edges(group, seed),
        "node long, centre long, priority long",
    )
    first_centre = F.min_by("centre", "priority").over(Window.partitionBy("node"))
    return stars.select("node", "centre", first_centre.alias("component"))


def _build_star_edges(edges: pa.Table, seed: int) -> pa.Table:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(np.int64)
    priorities, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    centres = min_component_labels(len(priorities), *np.split(inverse, 2))
    nodes = endpoints[first_indices]
    return pa.table(
        {"node": nodes, "centre": nodes[centres], "priority": priorities[centres]}
    )
