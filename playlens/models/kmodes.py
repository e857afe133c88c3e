"""k-modes clustering of categorical profiles (Huang, 1998).

A profile is a list of tokens: one for each attribute, then one for each indicator that is present. Null is treated as
its own category, and a list of developers or publishers is treated as a single value.

Each iteration is one pass over the games: tasks assign them to the nearest mode, and Spark counts the tokens of each
cluster and picks the new modes. Only the modes are collected to the driver. All values of ``k`` share the same passes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import (
    ArrowColumn,
    top_k_per_row,
    numbers,
    index_in,
    unnest,
)
from playlens.functions.draws import random_bits, uniform
from playlens.operators.features import with_indicators
from playlens.operators.holdings import KEY_COLUMNS, filter_by_users
from playlens.operators.relational import (
    join_lookup,
    create_literal_table,
    repartition_for_fan_out,
    top_k,
)
from playlens.operators.tiles import compute_block_count, map_batches
from playlens.scratch import materialize

ATTRIBUTES = [
    "windows",
    "mac",
    "linux",
    "price",
    "developers",
    "publishers",
    "has_achievements",
    "is_free",
    "year_text",
]
GAMES_PER_LANE = 5_000_000

Mode = tuple[str, ...]

# Sentinel indicator on every game, so its count is the cluster size. Also the prefix of all other indicators.
_MEMBER = "+"
_VALUES = ", ".join(f"'{name}=' || to_json(array({name}))" for name in ATTRIBUTES)
_TOKENS = f"array({_VALUES}, '{_MEMBER}') || transform(indicators, name -> '{_MEMBER}' || name) AS tokens"
_ASSIGNED = "k INT, appid BIGINT, cluster INT, distance INT"


def cluster(
    profiles: DataFrame,
    k_values: Sequence[int],
    seed: int = 0,
    max_iterations: int = 100,
) -> DataFrame:
    """Run k-modes for each ``k`` and return every game's ``cluster`` and ``distance`` to that cluster's mode."""
    games = materialize(with_indicators(profiles).selectExpr("appid", _TOKENS))
    n_games = games.count()
    initial_modes = _init_modes(games, n_games, max(k_values), seed) if n_games else []
    modes = {k: initial_modes[:k] for k in k_values if initial_modes}
    unconverged, n_buckets = dict(modes), compute_block_count(n_games, GAMES_PER_LANE)
    for _ in range(max_iterations):
        if not unconverged:
            break
        unconverged = {
            k: new
            for k, new in _update_modes(games, unconverged, n_buckets).items()
            if new != modes[k]
        }
        modes |= unconverged
    return materialize(
        map_batches(games, partial(_assign_clusters, modes=modes), _ASSIGNED)
    )


def compute_modes(clusters: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the mode of each non-empty ``cluster`` as an array of ``tokens``.

    Ties go to the lowest value, nulls first. An indicator is included if more than half of the cluster's games have it.
    """
    dtypes = dict(profiles.dtypes)
    sort_keys = {"string": ("NULL", "array({})"), "array<string>": ("NULL", "{}")}
    structs = []
    for slot, name in enumerate(ATTRIBUTES):
        numeric_key, text_key = (
            key.format(name) for key in sort_keys.get(dtypes[name], ("{}", "NULL"))
        )
        structs.append(
            f"struct({slot} AS slot, tokens[{slot}] AS token, {numeric_key} AS number, {text_key} AS texts)"
        )
    members = materialize(
        with_indicators(profiles)
        .join(clusters, "appid")
        .selectExpr("cluster", *ATTRIBUTES, _TOKENS)
    )
    values = members.selectExpr("cluster", f"inline(array({', '.join(structs)}))")
    most_frequent = F.expr("min_by(token, struct(-count, number, texts)) AS token")
    attribute_modes = (
        values.groupBy(*values.columns)
        .count()
        .groupBy("cluster", "slot")
        .agg(most_frequent)
        .drop("slot")
    )

    indicators = members.selectExpr("cluster", "explode(tokens) AS token").filter(
        F.col("token").startswith(_MEMBER)
    )
    totals = members.groupBy("cluster").agg(F.expr("count(*) AS games"))
    majority = join_lookup(
        indicators.groupBy("cluster", "token").count(), totals, "cluster"
    ).filter("2 * count > games")
    tokens = attribute_modes.unionByName(majority.select("cluster", "token"))
    return tokens.groupBy("cluster").agg(
        F.expr("sort_array(collect_list(token)) AS tokens")
    )


def nearest_clusters(profiles: DataFrame, modes: DataFrame) -> DataFrame:
    """Return each game's nearest ``cluster`` from :func:`compute_modes` and its ``distance``; null if none exist."""
    mode_rows = sorted(modes.select("cluster", "tokens").collect())
    if not mode_rows:
        return profiles.selectExpr(
            "appid", "int(NULL) AS cluster", "int(NULL) AS distance"
        )
    assign = partial(
        _assign_clusters,
        modes={len(mode_rows): [tuple(row.tokens) for row in mode_rows]},
    )
    assigned = map_batches(
        with_indicators(profiles).selectExpr("appid", _TOKENS), assign, _ASSIGNED
    )
    cluster_id = F.lit([row.cluster for row in mode_rows])[F.col("cluster")]
    return assigned.select("appid", cluster_id.alias("cluster"), "distance")


def _init_modes(games: DataFrame, n_games: int, k: int, seed: int) -> list[Mode]:
    """Sample attribute values by frequency, then replace each sampled mode with the nearest unused real profile.

    Both steps use the whole catalog. The first modes are the same regardless of ``k``.
    """
    slot_tokens = games.selectExpr("posexplode(tokens) AS (place, token)").selectExpr(
        f"least(place, {len(ATTRIBUTES)}) AS slot", "token"
    )
    counts = (
        slot_tokens.groupBy("slot", "token")
        .count()
        .selectExpr("*", f"explode(sequence(0, {k - 1})) AS ideal")
    )
    rand = uniform("modes", seed, "ideal", "token")
    is_indicator = F.col("slot") == len(ATTRIBUTES)
    # Sample one value per attribute, weighted by count, using exponential keys. Indicators are sampled independently.
    candidates = counts.filter(~is_indicator | (rand * n_games < F.col("count")))
    groups = candidates.groupBy("ideal", "slot", F.when(is_indicator, F.col("token")))
    sampled = groups.agg(
        F.min_by("token", -F.log1p(-rand) / F.col("count")).alias("token")
    )
    sampled_modes = [
        tuple(tokens)
        for _, tokens in sorted(
            sampled.groupBy("ideal").agg(F.collect_list("token")).collect()
        )
    ]

    def find_nearest(batch: pa.RecordBatch) -> dict:
        batch = batch.sort_by("draw")
        distances = _hamming_distances(batch["tokens"], sampled_modes).T.astype(float)
        mode_idx, row, _ = top_k_per_row(-distances, k, decimals=None)
        selected = {name: batch[name].take(row) for name in ("tokens", "draw")}
        return selected | {"ideal": mode_idx, "distance": distances[mode_idx, row]}

    profiles = (
        games.select("tokens")
        .distinct()
        .withColumn("draw", random_bits("profiles", seed, "tokens"))
    )
    neighbours = map_batches(
        profiles,
        find_nearest,
        "tokens ARRAY<STRING>, draw BIGINT, ideal INT, distance DOUBLE",
    )
    initial_modes: dict[int, Mode] = {}
    ranked = top_k(neighbours, ["ideal"], ["distance", "draw"], k).filter(
        "rank <= ideal + 1"
    )
    for mode_idx, _, tokens in sorted(
        ranked.select("ideal", "rank", "tokens").collect()
    ):
        if (mode := tuple(sorted(tokens))) not in initial_modes.values():
            initial_modes.setdefault(mode_idx, mode)
    return list(initial_modes.values())


def _hamming_distances(profiles: ArrowColumn, modes: Sequence[Mode]) -> np.ndarray:
    """Count the attributes in which each profile differs from each mode."""
    vocab = {
        token: idx
        for idx, token in enumerate(sorted({token for mode in modes for token in mode}))
    }
    # A matching value reduces the distance by 1. A matching indicator reduces it by 2, as both sides count it.
    weights = np.zeros((len(vocab) + 1, len(modes)), np.float32)
    for column, mode in enumerate(modes):
        weights[[vocab[token] for token in mode], column] = [
            1 + token.startswith(_MEMBER) for token in mode
        ]
    row, tokens = unnest(profiles)
    multi_hot = np.zeros((len(profiles), len(weights)), np.float32)
    multi_hot[row, index_in(tokens, list(vocab))] = 1
    return (
        np.bincount(row, minlength=len(profiles))[:, None]
        + (weights == 2).sum(axis=0)
        - multi_hot @ weights
    )


def _assign_clusters(games: pa.RecordBatch, modes: dict[int, list[Mode]]) -> dict:
    """Assign each game to its nearest ``cluster`` for every ``k``; ties go to the lowest cluster ID."""
    distances = [
        _hamming_distances(games["tokens"], centroids) for centroids in modes.values()
    ]
    return {
        "k": np.repeat(list(modes), len(games)),
        "appid": np.tile(numbers(games["appid"]), len(modes)),
        "cluster": np.concatenate([matrix.argmin(axis=1) for matrix in distances]),
        "distance": np.concatenate([matrix.min(axis=1) for matrix in distances]).astype(
            int
        ),
    }


def _count_tokens(games: pa.RecordBatch, modes: dict[int, list[Mode]]) -> dict:
    """Count token occurrences per cluster. ``slot`` is the attribute index; indicators share the last slot."""
    row, tokens = unnest(games["tokens"])
    tokens = tokens.dictionary_encode()
    token = numbers(tokens.indices)
    vocab_size = len(tokens.dictionary)
    slot = np.zeros(vocab_size, int)
    slot[token] = np.minimum(
        np.arange(len(row)) - np.searchsorted(row, row), len(ATTRIBUTES)
    )

    results = []
    for k, clusters in zip(
        modes, _assign_clusters(games, modes)["cluster"].reshape(len(modes), -1)
    ):
        pairs, counts = np.unique(
            clusters[row] * vocab_size + token, return_counts=True
        )
        results.append((np.full(len(pairs), k), *np.divmod(pairs, vocab_size), counts))
    k, cluster_id, token, counts = map(np.concatenate, zip(*results))
    return {
        "k": k,
        "cluster": cluster_id,
        "slot": slot[token],
        "token": tokens.dictionary.take(token),
        "n": counts,
    }


def _update_modes(
    games: DataFrame, modes: dict[int, list[Mode]], n_buckets: int
) -> dict[int, list[Mode]]:
    """Recompute each cluster's mode from its most frequent attribute values and strict-majority indicators.

    Empty clusters keep their mode. Attribute values, such as the developers of a large cluster, are hashed into
    ``n_buckets`` buckets to bound the window partition size.
    """
    is_indicator = f"slot = {len(ATTRIBUTES)}"
    partition_keys = ["k", "cluster", "slot", "lane"]
    schema = "k INT, cluster INT, slot INT, token STRING, n BIGINT"
    partial_counts = map_batches(games, partial(_count_tokens, modes=modes), schema)
    partial_counts = partial_counts.selectExpr(
        "*", f"if({is_indicator}, 0, pmod(hash(token), {n_buckets})) AS lane"
    )
    counts = (
        partial_counts.repartition(*partition_keys)
        .groupBy(*partition_keys, "token")
        .agg(F.expr("sum(n) AS n"))
    )
    window = f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY n DESC, token)"
    is_candidate = f"if({is_indicator}, 2 * n > first(n) {window}, row_number() {window} = 1) AS leads"

    mode_tokens = defaultdict(dict)
    for row in sorted(
        counts.selectExpr("*", is_candidate).filter("leads").collect(),
        key=lambda row: (-row.n, row.token),
    ):
        mode_tokens[row.k, row.cluster].setdefault(
            row.token if row.slot == len(ATTRIBUTES) else row.slot, row.token
        )
    return {
        k: [
            tuple(sorted(mode_tokens[k, cluster_id].values())) or mode
            for cluster_id, mode in enumerate(centroids)
        ]
        for k, centroids in modes.items()
    }


def sizes(clusters: DataFrame, k: int) -> DataFrame:
    """Return the ``games`` count and ``total_distance`` for clusters 0 to ``k - 1``, including empty clusters."""
    totals = clusters.groupBy("cluster").agg(
        F.expr("count(*) AS games"), F.expr("sum(distance) AS total_distance")
    )
    all_clusters = create_literal_table(
        clusters.sparkSession, [(i,) for i in range(k)], "cluster INT"
    )
    return all_clusters.join(totals, "cluster", "left").fillna(0)


def summarize_clusters(clusters: DataFrame, profiles: DataFrame, k: int) -> DataFrame:
    """Return the cluster :func:`sizes` with the indicators present in more than half of each cluster's games."""
    totals = sizes(clusters, k)
    joined = clusters.join(with_indicators(profiles), "appid")
    features = joined.selectExpr("cluster", "explode(indicators) AS feature")
    majority = (
        features.groupBy("cluster", "feature")
        .count()
        .join(totals, "cluster")
        .filter("2 * count > games")
    )
    feature_lists = majority.groupBy("cluster").agg(
        F.expr("sort_array(collect_list(feature)) AS typical")
    )
    return totals.join(feature_lists, "cluster", "left").selectExpr(
        *totals.columns, "coalesce(typical, array()) AS typical_features"
    )


def members(clusters: DataFrame, profiles: DataFrame, cluster_id: int) -> DataFrame:
    """Return the ID, name and distance of each game in the given cluster."""
    return (
        clusters.filter(F.col("cluster") == cluster_id)
        .join(profiles, "appid")
        .select("appid", "ascii_name", "distance")
    )


def recommend(clusters: DataFrame, plays: DataFrame, users: DataFrame) -> DataFrame:
    """Return all games from the clusters in which each user has played a game, with a ``played`` flag."""
    games = clusters.select("appid", "cluster")
    played = materialize(
        filter_by_users(plays, users)
        .join(games, "appid")
        .selectExpr(*KEY_COLUMNS, "cluster", "true AS played")
    )
    candidates = join_lookup(
        repartition_for_fan_out(games, "appid"),
        played.select("user_id", "cluster").distinct(),
        "cluster",
    )
    return candidates.join(played.drop("cluster"), KEY_COLUMNS, "left").selectExpr(
        *KEY_COLUMNS, "cluster", "played IS NOT NULL AS played"
    )
