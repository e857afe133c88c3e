"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a beam of the best nodes seen so far. Each hop expands the highest-scoring unexpanded nodes in the
beam, and the query finishes when none remain. A hop fetches edges and then neighbour vectors from the nodes' home
partitions, so the graph stays distributed and each query reads only a small part of it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import (
    top_k_per_row,
    to_matrix,
    numbers,
    index_in,
    row_chunks,
)
from playlens.functions.draws import random_bits, assign_shard
from playlens.llm.batches import run_start_mask
from playlens.llm.corpus import random_sample, checkpoint_stage
from playlens.llm.neighbour_graph import (
    TILE_VALUES,
    NeighbourGraph,
    build_bidirectional_adjacency,
    node_dtype,
    build_node_requests,
    select_valid_vectors,
)
from playlens.llm.parcels import (
    MESSAGE_SCHEMA,
    TileMessage,
    drop_payloads,
    exchange_messages,
    map_messages,
    concat_payloads,
    opened,
    pack_message,
)
from playlens.operators.relational import join_lookup, get_parallelism, top_k
from playlens.operators.tiles import compute_block_count, map_batches, map_blocks
from playlens.scratch import drop_materialized, freed_shuffles, materialize

log = logging.getLogger(__name__)

# Minimum number of queries that justifies a separate task.
_QUERIES_PER_CORE = 64
# Above this many queries per probe, the beam width is tuned on the probe queries only.
QUERIES_PER_PROBE = 16


def search(
    graph: NeighbourGraph, queries: DataFrame, k: int = 20, beam: int = 256
) -> DataFrame:
    """Find the ``k`` approximate nearest rows for each of ``queries`` (query_id, embedding), or all rows if fewer.

    Returns query_id, rank (1-based), vec_id and score, the double-precision inner product. Ties go to the smaller
    vec_id, and rows whose vec_id equals the query_id are excluded. Invalid or wrong-dimension queries get no rows.
    A wider ``beam`` improves recall. Each hop expands up to half of the beam.
    """
    beam = max(beam, k + 1)
    valid_queries = checkpoint_stage(
        join_lookup(
            _select_valid_queries(graph, queries), graph.nodes, "vector", "left"
        )
    )
    n_queries = valid_queries.count()
    n_edges = n_queries * beam * graph.degree
    n_values = (
        n_edges * graph.dimension
        if graph.size * graph.dimension > TILE_VALUES
        else n_edges
    )
    n_tiles = compute_block_count(
        n_values,
        TILE_VALUES,
        multiple_of=min(
            get_parallelism(valid_queries), n_queries // _QUERIES_PER_CORE + 1
        ),
    )
    with freed_shuffles(valid_queries.sparkSession):
        adjacency = materialize(
            build_bidirectional_adjacency(
                graph.lists, graph.vectors, graph.homes, graph.size, graph.degree
            )
        )
        tiled_queries = valid_queries.withColumn(
            "tile", assign_shard(n_tiles, "query_id")
        )
        state = materialize(
            map_blocks(
                tiled_queries,
                n_tiles,
                partial(_init_search_state, size=graph.size),
                MESSAGE_SCHEMA,
            )
        )
        entry_points = np.arange(
            0, graph.size, max(graph.size // beam, 1), dtype=node_dtype(graph.size)
        )
        while len(entry_points) or state.agg(F.sum("weight")).first()[0]:
            previous, state = state, _expand_frontiers(
                state, n_tiles, graph, adjacency, entry_points, beam
            )
            entry_points = entry_points[:0]
            drop_materialized(previous)
    schema = "query_id BIGINT, best ARRAY<BIGINT>, scores ARRAY<DOUBLE>"
    results = checkpoint_stage(
        map_batches(state, partial(_extract_results, k=k + 1), schema)
    )
    drop_materialized(valid_queries, adjacency, state)
    scored_nodes = F.inline(F.arrays_zip("best", "scores")).alias("node", "score")
    return _nearest_rows(graph, results.select("query_id", scored_nodes), k)


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    min_recall: float = 0.93,
    probes: int = 256,
    beam: int = 256,
) -> DataFrame:
    """Run :func:`search`, doubling the beam until :func:`recall` on ``probes`` sampled queries reaches ``min_recall``.

    The required width depends on the data and grows with its size. A graph-sized beam is exact, so the loop terminates.
    """
    ground_truth = _exact_neighbours(graph, queries, k, probes)
    tune_on_sample = (
        not ground_truth.empty and queries.count() > QUERIES_PER_PROBE * probes
    )
    tuning_queries = (
        queries.where(F.col("query_id").isin(ground_truth.query_id.unique().tolist()))
        if tune_on_sample
        else queries
    )
    while True:
        results = checkpoint_stage(search(graph, tuning_queries, k, beam))
        measured_recall = _compute_recall(ground_truth, results)
        log.info(
            "a beam of %d finds %.1f%% of the nearest neighbours",
            beam,
            100 * measured_recall,
        )
        if measured_recall >= min_recall or beam >= graph.size:
            return (
                checkpoint_stage(search(graph, queries, k, beam))
                if tune_on_sample
                else results
            )
        drop_materialized(results)
        beam *= 2


def recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    k: int = 20,
    probes: int = 256,
) -> float:
    """Estimate recall@k of ``results`` against a brute-force search for ``probes`` randomly sampled queries."""
    return _compute_recall(_exact_neighbours(graph, queries, k, probes), results)


def _exact_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int, probes: int
) -> pd.DataFrame:
    sample = random_sample(
        _select_valid_queries(graph, queries),
        random_bits("probes", 0, "query_id"),
        probes,
    ).toArrow()
    if not len(sample):
        return pd.DataFrame()
    query_ids = numbers(sample["query_id"])
    query_vectors = to_matrix(sample["vector"]).astype(float)

    def find_batch_top_k(nodes: pa.RecordBatch) -> dict:
        scores = query_vectors @ to_matrix(nodes["vector"]).astype(float).T
        query_idx, node_idx, _ = top_k_per_row(scores, k + 1, decimals=None)
        return {
            "query_id": query_ids[query_idx],
            "node": nodes["node"].take(node_idx),
            "score": scores[query_idx, node_idx],
        }

    candidates = map_batches(
        graph.nodes, find_batch_top_k, "query_id BIGINT, node BIGINT, score DOUBLE"
    )
    return _nearest_rows(
        graph, top_k(candidates, ["query_id"], [F.desc("score"), "node"], k + 1), k
    ).toPandas()


def _compute_recall(ground_truth: pd.DataFrame, results: DataFrame) -> float:
    """Compute recall, counting a result that ties with the lowest ground-truth score as a hit."""
    if ground_truth.empty:
        return 1.0
    min_scores = ground_truth.groupby("query_id").score.min()
    probe_results = results.where(
        F.col("query_id").isin(min_scores.index.tolist())
    ).toPandas()
    thresholds = probe_results.query_id.map(min_scores)
    return (probe_results.score >= thresholds - 1e-12 * thresholds.abs()).sum() / len(
        ground_truth
    )


def _select_valid_queries(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    return select_valid_vectors(queries, "query_id").where(
        F.size("vector") == graph.dimension
    )


def _nearest_rows(graph: NeighbourGraph, candidates: DataFrame, k: int) -> DataFrame:
    joined = join_lookup(
        candidates,
        top_k(graph.members, ["node"], ["vec_id"], k + 1).drop("rank"),
        "node",
    )
    ranked = top_k(
        joined.where("vec_id != query_id"), ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _init_search_state(queries: pa.Table, size: int) -> dict:
    """Build a tile's initial state: query ids, vectors, and padded beam node, score, expanded and frontier arrays.

    A query whose vector is in the graph also starts from its own node.
    """
    tile = queries["tile"][0].as_py()
    empty = np.empty((len(queries), 0))
    frontier = numbers(queries["node"].fill_null(-1)).astype(node_dtype(size))[:, None]
    beam_state = (
        empty.astype(frontier.dtype),
        empty,
        empty.astype(bool),
        frontier,
        frontier >= 0,
    )
    return pack_message(
        tile,
        tile,
        [numbers(queries["query_id"]), to_matrix(queries["vector"]), *beam_state],
    )


def _extract_results(state: pa.RecordBatch, k: int) -> dict:
    rows = [
        (query_id, nodes[nodes >= 0], node_scores[nodes >= 0])
        for query_ids, _, beam_nodes, scores, *_ in map(opened, state["arrays"])
        for query_id, nodes, node_scores in zip(
            query_ids.tolist(), beam_nodes[:, :k].astype(np.int64), scores[:, :k]
        )
    ]
    return dict(zip(("query_id", "best", "scores"), map(list, zip(*rows))))


def _expand_frontiers(
    state: DataFrame,
    n_tiles: int,
    graph: NeighbourGraph,
    adjacency: DataFrame,
    entrances: np.ndarray,
    beam: int,
) -> DataFrame:
    """Run one hop, sending each query tile its frontiers' adjacency lists and one copy of each neighbour's vector.

    Every query also scores ``entrances``, which on the first hop holds entry points spread across the graph.
    """
    n_partitions = graph.homes

    def serve_row_requests(
        partition_id: int, blocks: dict, requests: dict
    ) -> Iterator[TileMessage]:
        return (
            (
                requester,
                (blocks[partition_id][0].take(node // n_partitions, axis=0), node),
            )
            for requester, (node,) in requests.items()
        )

    def request_neighbour_vectors(
        _: int, queries: dict, lists: dict
    ) -> Iterator[TileMessage]:
        return build_node_requests(
            np.concatenate(
                [entrances, *(neighbours.ravel() for neighbours, _ in lists.values())]
            ),
            n_partitions,
        )

    frontier_requests = map_messages(
        lambda *arrays: build_node_requests(arrays[-2], n_partitions), state
    )
    neighbour_lists = materialize(
        exchange_messages(
            serve_row_requests, n_partitions, adjacency, frontier_requests
        )
    )
    vector_requests = exchange_messages(
        request_neighbour_vectors, n_tiles, drop_payloads(state), neighbour_lists
    )
    vectors = exchange_messages(
        serve_row_requests, n_partitions, graph.vectors, vector_requests
    )
    next_state = materialize(
        exchange_messages(
            partial(_update_beams, entrances=entrances, beam=beam),
            n_tiles,
            state,
            neighbour_lists,
            vectors,
        )
    )
    drop_materialized(neighbour_lists)
    return next_state


def _update_beams(
    tile: int, state: dict, lists: dict, sent: dict, entrances: np.ndarray, beam: int
) -> Iterator[TileMessage]:
    """Score the neighbours of each query's frontier, keep the top ``beam`` nodes, and select the next frontier."""
    if not sent:
        yield tile, state[tile]
        return
    query_ids, queries, old_beam_nodes, old_scores, old_expanded, old_frontier, _ = (
        state[tile]
    )
    vectors, ids = concat_payloads(sent)

    def lookup_indices(nodes: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
        return index_in(pa.array(nodes.ravel()), pa.array(lookup_ids)).reshape(
            nodes.shape
        )

    neighbours, frontier_ids = (
        concat_payloads(lists) if lists else (ids[:0, None], ids[:0])
    )
    neighbours, entry_idx, beam_idx = (
        lookup_indices(nodes, ids) for nodes in (neighbours, entrances, old_beam_nodes)
    )
    frontier_idx = lookup_indices(old_frontier, frontier_ids)

    beam_nodes, frontier = (
        np.full((len(queries), width), -1, ids.dtype) for width in (beam, beam // 2)
    )
    scores = np.full(beam_nodes.shape, -np.inf)
    expanded = np.zeros(beam_nodes.shape, bool)
    for new, old in (
        (beam_nodes, old_beam_nodes),
        (scores, old_scores),
        (expanded, old_expanded),
    ):
        new[:, : old.shape[1]] = old
    # The extra last entry is a sentinel for padding (index -1).
    in_beam_of = np.full(len(ids) + 1, -1, np.int32)
    for i, query in enumerate(queries.astype(float)):
        candidates = np.sort(
            np.append(
                neighbours.take(frontier_idx[i][frontier_idx[i] >= 0], axis=0),
                entry_idx,
            )
        )
        if not len(candidates):
            continue
        in_beam_of[beam_idx[i]] = in_beam_of[-1] = i
        candidates = candidates[
            run_start_mask(candidates) & (in_beam_of[candidates] != i)
        ]
        candidate_scores = np.empty(len(candidates))
        for rows in row_chunks(len(candidates), 4 * len(query)):
            candidate_scores[rows] = np.einsum(
                "ij,j->i", vectors.take(candidates[rows], axis=0).astype(float), query
            )
        meets_threshold = ~(candidate_scores < scores[i, -1])
        is_valid = beam_nodes[i] >= 0
        nodes, node_scores = np.append(
            beam_nodes[i, is_valid], ids[candidates[meets_threshold]]
        ), np.append(scores[i, is_valid], candidate_scores[meets_threshold])
        top_idx = np.lexsort((nodes, -node_scores))[:beam]
        is_expanded = np.append(
            expanded[i, is_valid], np.zeros(meets_threshold.sum(), bool)
        )[top_idx]
        to_expand = np.flatnonzero(~is_expanded)[: beam // 2]
        is_expanded[to_expand] = True
        (
            beam_nodes[i, : len(top_idx)],
            scores[i, : len(top_idx)],
            expanded[i, : len(top_idx)],
        ) = (nodes[top_idx], node_scores[top_idx], is_expanded)
        frontier[i, : len(to_expand)] = beam_nodes[i, to_expand]
    yield tile, (
        query_ids,
        queries,
        beam_nodes,
        scores,
        expanded,
        frontier,
        frontier[:, :1] >= 0,
    )
