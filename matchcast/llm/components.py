"""Connected components of a graph of integer nodes, by contracting size-bounded partitions."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.batches import Batches, map_batches, rebatch, mix_bits
from matchcast.operators.joins import salted_join
from matchcast.sources.scratch import materialize, materialize_measured

EDGES_PER_PARTITION = 500_000


def connected_components(
    edges: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its connected component id, `group`.

    Edges are partitioned in their existing order, not by key, so high-degree nodes do not cause
    skew. Each partition contracts its local components to one root each, chosen pseudorandomly in
    every iteration. Roots that share a node are joined by an edge, and the process repeats on that
    smaller graph until no edges remain.
    """
    root_mappings = []
    for iteration in count():
        edges, metrics = materialize_measured(edges.select("a", "b"), rows=F.count("*"))
        num_partitions = max(1, math.ceil(metrics["rows"] / edges_per_partition))
        star_edges = materialize(
            _local_star_edges(
                edges.coalesce(num_partitions), edges_per_partition, iteration
            )
        )
        if num_partitions == 1:
            break
        roots = materialize(
            star_edges.groupBy("node").agg(F.min_by("group", "draw").alias("chosen"))
        )
        root_mappings.append(roots)
        cross_edges = star_edges.join(roots, "node").filter(
            F.col("group") != F.col("chosen")
        )
        edges = cross_edges.selectExpr("chosen AS a", "group AS b").distinct()

    components = star_edges.select("node", "group")
    for roots in reversed(root_mappings):
        resolved = salted_join(roots, components, {"node": "chosen"}, "node")
        components = materialize(
            resolved.select("node", F.coalesce("group", "chosen").alias("group"))
        )
    return components


def min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest node id in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _local_star_edges(
    edges: DataFrame, edges_per_partition: int, seed: int
) -> DataFrame:
    """Map each `node` to its local root `group`, the member with the smallest hash (`draw`)."""

    def contract(batches: Batches) -> Batches:
        for chunk in rebatch(batches, edges_per_partition):
            endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
            hashes = mix_bits(mix_bits(endpoints.view(np.uint64)) + seed).view(np.int64)
            node_hashes, first_indices, local_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            roots = min_component_labels(*np.split(local_ids, 2), len(node_hashes))
            nodes = endpoints[first_indices]
            yield pa.record_batch(
                {"node": nodes, "group": nodes[roots], "draw": node_hashes[roots]}
            )

    return map_batches(edges, contract, "node long, group long, draw long")
