"""Distributed connected components, computed without collecting the graph on one machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import numbers
from playlens.functions.draws import assign_shard
from playlens.llm.corpus import num_groups, checkpoint_stage
from playlens.operators.relational import join_lookup
from playlens.scratch import drop_materialized

# An edge from a node to one with a smaller id.
EDGE_SCHEMA = "node BIGINT, root BIGINT"


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return pa.table({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})


def connected_components(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Map each node in ``edges`` (``EDGE_SCHEMA``) to the smallest node in its component, which has no row itself.

    Alternates the small-star and large-star steps of Kiveris et al. (2014), which never increase the edge count and
    converge in few rounds even on long chains. Here, small-star processes about ``links_per_task`` edges at once.
    """
    edges = checkpoint = checkpoint_stage(edges)
    num_shards = num_groups(edges.count(), links_per_task)

    def apply_small_star(shard: pa.Table) -> pa.Table:
        return to_star_edges(numbers(shard["node"]), numbers(shard["root"]))

    while True:
        sharded = edges.distinct().withColumn("group", assign_shard(num_shards, "node"))
        previous = checkpoint
        checkpoint = checkpoint_stage(
            sharded.groupBy("group").applyInArrow(apply_small_star, EDGE_SCHEMA)
        )
        drop_materialized(previous)
        if _is_star_forest(checkpoint):
            return checkpoint.distinct()
        edges = _large_star(checkpoint)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    with_self_loops = edges.union(edges.select("root", "root"))
    return (
        with_self_loops.groupBy("node")
        .agg((F.min("root") < F.max("root")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if it is smaller still."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return join_lookup(edges, min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )
