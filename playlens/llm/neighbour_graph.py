"""A nearest-neighbour graph over vectors, built with NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour. Starting from random edges, each round joins every node with its
forward and reverse neighbours, compares them pairwise, and keeps each node's highest-scoring edges.
Similarity is the inner product. All tables have a bounded number of rows per node, so a round is linear in the data.

Nodes are assigned to bounded-size *home* partitions. Edges, vectors and candidates are shuffled as batched messages.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import (
    to_matrix,
    numbers,
    index_in,
    row_chunks,
    sort_table,
)
from playlens.functions.draws import random_bits
from playlens.llm.batches import run_start_mask, concat_ranges, find_runs
from playlens.llm.corpus import checkpoint_stage
from playlens.llm.parcels import (
    MESSAGE_SCHEMA,
    TileMessage,
    partition_by_node,
    drop_payloads,
    exchange_messages,
    map_messages,
    concat_payloads,
    opened,
    pack_message,
)
from playlens.operators.relational import join_lookup, with_row_number, get_parallelism
from playlens.operators.tiles import compute_block_count, map_batches, map_blocks
from playlens.scratch import drop_materialized, freed_shuffles, materialize

log = logging.getLogger(__name__)

# Maximum number of vector components sent to one task.
TILE_VALUES = 1 << 26
# Early rounds use few edges per node, since nearly every comparison at that stage finds a better edge.
_INITIAL_WIDTH = 8
_CANDIDATES_PER_CHUNK = 1 << 22
# Minimum number of nodes that justifies a separate task.
_NODES_PER_CORE = 1024


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph with one node per distinct vector. Nodes are numbered from 0, ordered by minimum ``vec_id``."""

    nodes: DataFrame  # node, vector
    members: DataFrame  # node, vec_id
    vectors: DataFrame  # one message per partition: its nodes' vectors
    lists: DataFrame  # one message per partition: node, near, score, fresh; sorted by node, then descending score
    homes: int
    size: int
    dimension: int
    degree: int

    @property
    def links(self) -> DataFrame:
        """One row per edge: node, near, score and rank."""
        return map_batches(
            self.lists,
            _unpack_edges,
            "node BIGINT, near BIGINT, score DOUBLE, rank INT",
        )


def select_valid_vectors(df: DataFrame, key: str) -> DataFrame:
    """Select ``key`` and ``vector`` for rows with a non-null id and a finite, non-zero ``embedding``.

    If an id has several valid vectors, the one that sorts first is kept.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_rows = df.filter(
        F.col(key).isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_rows.groupBy(F.col(key).cast("long").alias(key)).agg(
        F.min("embedding").alias("vector")
    )


def build_bidirectional_adjacency(
    lists: DataFrame, stock: DataFrame, homes: int, size: int, width: int
) -> DataFrame:
    """Group each node with its top ``width`` forward and top ``width`` reverse neighbours, which caps hub degree.

    Each partition's message holds one row of distinct members per node, padded with -1, and a mask of the new ones.
    """
    reverse_edges = map_messages(
        lambda node, neighbour, score, is_new: partition_by_node(
            homes, neighbour, node, score, is_new
        ),
        lists,
    )
    return exchange_messages(
        partial(_build_neighbourhoods, homes=homes, size=size, width=width),
        homes,
        lists,
        reverse_edges,
        drop_payloads(stock),
    )


def build_node_requests(nodes: np.ndarray, homes: int) -> Iterator[TileMessage]:
    """Request each distinct node in ``nodes`` from its home partition. Negative ids are padding and are skipped."""
    sorted_nodes = np.sort(nodes, axis=None)
    return partition_by_node(
        homes, sorted_nodes[run_start_mask(sorted_nodes) & (sorted_nodes >= 0)]
    )


def node_dtype(size: int) -> np.dtype:
    return np.promote_types(np.int32, np.min_scalar_type(-size - 1))


def build_graph(
    vectors: DataFrame,
    degree: int = 32,
    max_rounds: int = 12,
    tolerance: float = 0.1,
    seed: int = 0,
) -> NeighbourGraph:
    """Connect each valid row of ``vectors`` (vec_id, embedding) to its ``degree`` approximate nearest neighbours.

    Iteration stops once the fraction of new edges is at most ``tolerance``. Vectors that do not have the most common
    dimension (the smaller one, on a tie) are excluded, because their inner product with the rest is undefined.
    """
    valid_vectors = checkpoint_stage(select_valid_vectors(vectors, "vec_id"))
    most_common = (
        valid_vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    dimension = most_common.length if most_common else 0
    valid_vectors = valid_vectors.filter(F.size("vector") == dimension)
    distinct_vectors = valid_vectors.groupBy("vector").agg(
        F.min("vec_id").alias("first")
    )
    nodes = with_row_number(distinct_vectors, ["first"], "node").select(
        "node", "vector"
    )
    n_nodes = nodes.count()

    n_values = n_nodes * (2 * degree + 1) * max(dimension, 2 * degree)
    n_partitions = compute_block_count(
        n_values,
        TILE_VALUES,
        multiple_of=min(get_parallelism(nodes), n_nodes // _NODES_PER_CORE + 1),
    )
    partition_id = (F.col("node") % n_partitions).cast("int")
    with freed_shuffles(nodes.sparkSession):
        vector_blocks = materialize(
            map_blocks(
                nodes.withColumn("tile", partition_id),
                n_partitions,
                _pack_vectors,
                MESSAGE_SCHEMA,
            )
        )
        random_edges = _init_random_edges(
            nodes, n_nodes, min(_INITIAL_WIDTH, degree), seed
        ).withColumn("tile", partition_id)
        edge_lists = materialize(
            map_blocks(
                random_edges,
                n_partitions,
                partial(_pack_edges, size=n_nodes),
                MESSAGE_SCHEMA,
            )
        )
        for round_idx in range(max_rounds):
            width = min(_INITIAL_WIDTH << round_idx, degree)
            previous, edge_lists = edge_lists, _run_nn_descent_round(
                edge_lists, vector_blocks, n_partitions, n_nodes, width, degree
            )
            drop_materialized(previous)
            n_new_edges = edge_lists.agg(F.sum("weight")).first()[0] or 0
            log.info("%d links of %d nodes are new", n_new_edges, n_nodes)
            if n_new_edges <= tolerance * n_nodes * min(degree, n_nodes - 1):
                break
    members = join_lookup(valid_vectors, nodes, "vector").select("node", "vec_id")
    return NeighbourGraph(
        nodes,
        checkpoint_stage(members),
        vector_blocks,
        edge_lists,
        n_partitions,
        n_nodes,
        dimension,
        degree,
    )


def _init_random_edges(nodes: DataFrame, size: int, width: int, seed: int) -> DataFrame:
    """Create random, unscored edges that any scored edge outranks. An edge is ``fresh`` until used in a local join."""
    edge_slots = nodes.select(
        "node", F.explode(F.sequence(F.lit(1), F.lit(width))).alias("rank")
    )
    offset = 1 + F.pmod(
        random_bits("neighbours", seed, "node", "rank"), F.lit(max(size - 1, 1))
    )
    columns = {
        "near": (F.col("node") + offset) % max(size, 1),
        "score": F.lit(float("-inf")),
        "fresh": F.lit(True),
    }
    return edge_slots.withColumns(columns).filter("node != near")


def _pack_vectors(nodes: pa.Table) -> dict:
    partition_id = nodes["tile"][0].as_py()
    return pack_message(
        partition_id, partition_id, [to_matrix(sort_table(nodes, "node")["vector"])]
    )


def _pack_edges(links: pa.Table, size: int) -> dict:
    links, partition_id = sort_table(links, "node", "rank"), links["tile"][0].as_py()
    endpoints = (
        numbers(links[name]).astype(node_dtype(size)) for name in ("node", "near")
    )
    return pack_message(
        partition_id,
        partition_id,
        [*endpoints, numbers(links["score"]), numbers(links["fresh"])],
    )


def _unpack_edges(lists: pa.RecordBatch) -> dict:
    node, neighbour, score, _ = concat_payloads(
        dict(enumerate(map(opened, lists["arrays"])))
    )
    return {
        "node": node,
        "near": neighbour,
        "score": score,
        "rank": _rank_within_node(node) + 1,
    }


def _rank_within_node(node: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal node ids."""
    return concat_ranges(0, find_runs(node)[1])


def _run_nn_descent_round(
    lists: DataFrame, stock: DataFrame, homes: int, size: int, width: int, degree: int
) -> DataFrame:
    """Run one NN-descent round. Each vector is sent once to every partition whose nodes have it as a neighbour."""
    adjacency = materialize(
        build_bidirectional_adjacency(lists, stock, homes, size, width)
    )
    requests = map_messages(
        lambda members, _: build_node_requests(members, homes), adjacency
    )
    responses = exchange_messages(
        partial(_serve_vector_requests, homes=homes, degree=degree),
        homes,
        stock,
        lists,
        requests,
    )
    candidates = exchange_messages(
        partial(_local_join, homes=homes, degree=degree), homes, adjacency, responses
    )
    updated_lists = materialize(
        exchange_messages(
            partial(_merge_candidate_edges, homes=homes, width=width, degree=degree),
            homes,
            lists,
            candidates,
        )
    )
    drop_materialized(adjacency)
    return updated_lists


def _build_neighbourhoods(
    home: int, lists: dict, turned: dict, _: dict, homes: int, size: int, width: int
) -> Iterator[TileMessage]:
    local_nodes = np.arange(home, size, homes, dtype=node_dtype(size))
    edge_chunks = [(local_nodes, local_nodes, np.zeros(len(local_nodes), bool))]
    for messages in filter(None, (lists, turned)):
        node, neighbour, score, is_new = concat_payloads(messages)
        top_idx = _top_edges_per_node(node // homes, neighbour, score, width)
        edge_chunks.append((node[top_idx], neighbour[top_idx], is_new[top_idx]))
    node, neighbour, is_new = map(np.concatenate, zip(*edge_chunks))
    packed_edges = np.sort(
        ((node // homes).astype(np.int64) * size + neighbour) << 1 | ~is_new
    )
    packed_edges = packed_edges[run_start_mask(packed_edges >> 1)]
    row, neighbour = np.divmod(packed_edges >> 1, size)
    members = np.full((len(local_nodes), 2 * width + 1), -1, local_nodes.dtype)
    is_new = np.zeros((len(local_nodes), 2 * width + 1), bool)
    indices = row, _rank_within_node(row)
    members[indices], is_new[indices] = neighbour, packed_edges & 1 == 0
    yield home, (members, is_new)


def _serve_vector_requests(
    home: int, stock: dict, lists: dict, wanted: dict, homes: int, degree: int
) -> Iterator[TileMessage]:
    """Yield the requested vectors, each with the score an edge must exceed to enter that node's neighbour list."""
    (vectors,) = stock[home]
    thresholds = np.full(len(vectors), -np.inf)
    for node, _, score, _ in lists.values():
        is_last = _rank_within_node(node) == degree - 1
        thresholds[node[is_last] // homes] = score[is_last]
    for requester, (node,) in wanted.items():
        yield requester, (
            node,
            vectors.take(node // homes, axis=0),
            thresholds[node // homes],
        )


def _local_join(
    home: int, around: dict, sent: dict, homes: int, degree: int
) -> Iterator[TileMessage]:
    """Compare each node's neighbours pairwise and yield candidate edges that outscore a node's current worst edge."""
    ids, vectors, thresholds = concat_payloads(sent)
    members, is_new = (array[around[home][1].any(axis=1)] for array in around[home])
    members = index_in(pa.array(members.ravel()), pa.array(ids)).reshape(members.shape)

    def merge_top_edges(chunks: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        node, neighbour, score = map(np.concatenate, zip(*chunks))
        top_idx = _top_edges_per_node(node, neighbour, score, degree)
        return node[top_idx], neighbour[top_idx], score[top_idx]

    candidates, n_buffered = [], 0
    off_diagonal = ~np.eye(members.shape[1], dtype=bool)
    for rows in row_chunks(
        len(members), members.shape[1] * max(members.shape[1], vectors.shape[1])
    ):
        chunk_members = members[rows]
        chunk_is_new = is_new[rows]
        chunk_vectors = vectors.take(chunk_members, axis=0).astype(float)
        scores = chunk_vectors @ chunk_vectors.transpose(0, 2, 1).copy()
        is_candidate = (
            scores
            > np.where(chunk_members < 0, np.inf, thresholds[chunk_members])[:, :, None]
        )
        is_candidate &= (
            (chunk_is_new[:, :, None] | chunk_is_new[:, None, :])
            & (chunk_members >= 0)[:, None, :]
            & off_diagonal
        )
        flat_idx = np.flatnonzero(is_candidate)
        src_idx, dst_col = np.divmod(flat_idx, members.shape[1])
        candidates.append(
            (
                chunk_members.ravel()[src_idx],
                chunk_members[src_idx // members.shape[1], dst_col],
                scores.ravel()[flat_idx],
            )
        )
        n_buffered += len(flat_idx)
        if n_buffered > max(_CANDIDATES_PER_CHUNK, len(candidates[0][0])):
            candidates = [merge_top_edges(candidates)]
            n_buffered = 0
    if candidates:
        node, neighbour, score = merge_top_edges(candidates)
        yield from partition_by_node(homes, ids[node], ids[neighbour], score)


def _merge_candidate_edges(
    home: int, lists: dict, proposed: dict, homes: int, width: int, degree: int
) -> Iterator[TileMessage]:
    """Merge candidates into each node's top edges. Its previous top ``width`` are marked old even if proposed again."""
    old_node, old_neighbour, old_score, was_new = lists[home]
    node, neighbour, score = concat_payloads(
        {-1: (old_node, old_neighbour, old_score)} | proposed
    )
    top_idx = _top_edges_per_node(node // homes, neighbour, score, degree)
    stride = np.int64(neighbour.max()) + 1
    was_joined = ~was_new | (_rank_within_node(old_node) < width)
    edge_keys = node[top_idx] // homes * stride + neighbour[top_idx]
    joined_keys = old_node[was_joined] // homes * stride + old_neighbour[was_joined]
    yield home, (
        node[top_idx],
        neighbour[top_idx],
        score[top_idx],
        index_in(pa.array(edge_keys), pa.array(joined_keys)) < 0,
    )


def _top_edges_per_node(
    node: np.ndarray, neighbour: np.ndarray, score: np.ndarray, degree: int
) -> np.ndarray:
    """Return indices of each node's top distinct edges, ordered by node, descending score and then ``neighbour``."""
    if not len(node):
        return np.empty(0, int)
    edge_keys = node * (np.int64(neighbour.max()) + 1) + neighbour
    order = np.argsort(edge_keys)
    starts, sizes = find_runs(edge_keys[order])
    ordered_scores = score[order]
    order = order[
        ~(
            ordered_scores
            < np.repeat(np.maximum.reduceat(ordered_scores, starts), sizes)
        )
    ]
    distinct_idx = order[run_start_mask(edge_keys[order])]
    negated_scores = -score[distinct_idx]
    score_order = np.argsort(negated_scores)
    by_score = distinct_idx[
        np.sort(
            np.cumsum(run_start_mask(negated_scores[score_order])) << 32 | score_order
        )
        & 0xFFFFFFFF
    ]
    ranked = by_score[
        np.sort(node[by_score].astype(np.int64) << 32 | np.arange(len(by_score)))
        & 0xFFFFFFFF
    ]
    starts, sizes = find_runs(node[ranked])
    return ranked[concat_ranges(starts, np.minimum(sizes, degree))]
