"""Friend graph extraction and traversal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.documents import parse_json_object
from playlens.operators.holdings import get_distinct_users
from playlens.scratch import drop_materialized, materialize
from playlens.sources import schemas

FEW_USERS = 200
LEVELS_PER_MERGE = 8


def extract_friend_edges(friend_lists: DataFrame) -> DataFrame:
    """Extract the distinct directed (``user_id``, ``friend_id``) edges from all well-formed saved friend lists."""
    parsed = friend_lists.select(
        "user_id", parse_json_object("body", schemas.FRIEND_LIST_SCHEMA).alias("doc")
    )
    edges = parsed.selectExpr(
        "user_id", "explode(doc.friendslist.friends.accountid) AS friend_id"
    )
    return edges.filter("friend_id != ''").distinct()


def find_reachable_users(
    edges: DataFrame, seeds: DataFrame, max_depth: int | None = None
) -> DataFrame:
    """Return all users reachable from ``seeds``, with the shortest path length as ``depth``.

    Runs a breadth-first search until the frontier is empty, writing only newly visited users. Edges and levels
    are stored sorted by user, so a small frontier reads only the few Parquet pages that can contain its users.
    """
    edges = _materialize_sorted_by_user(materialize(edges))
    frontier = materialize(get_distinct_users(seeds).withColumn("depth", F.lit(0)))
    levels, depth = [(frontier, frontier.count())], 0
    while depth != max_depth:
        depth += 1
        friends = materialize(
            _filter_by_users(edges, frontier)
            .selectExpr("friend_id AS user_id")
            .distinct()
        )
        visited = _filter_by_users(
            reduce(DataFrame.union, (df for df, _ in levels)), friends
        )
        unvisited = friends.join(visited, "user_id", "left_anti").withColumn(
            "depth", F.lit(depth)
        )
        frontier = materialize(unvisited.sortWithinPartitions("user_id"))
        drop_materialized(friends)
        if not (size := frontier.count()):
            break
        levels.append((frontier, size))
        if len(levels) > 2 * LEVELS_PER_MERGE:
            # Compact the smallest levels to keep the query plan short on deep graphs without rewriting the large ones.
            levels.sort(key=lambda level: level[1])
            dfs, sizes = zip(*levels[:LEVELS_PER_MERGE])
            levels[:LEVELS_PER_MERGE] = [
                (_materialize_sorted_by_user(reduce(DataFrame.union, dfs)), sum(sizes))
            ]
    return reduce(DataFrame.union, (df for df, _ in levels))


def _materialize_sorted_by_user(df: DataFrame) -> DataFrame:
    return materialize(df.orderBy("user_id"))


def _filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Filter to the given users. Small user sets use an IN predicate, which is pushed down to the Parquet scan."""
    user_ids = [
        row.user_id for row in users.select("user_id").limit(FEW_USERS + 1).collect()
    ]
    if len(user_ids) > FEW_USERS:
        return df.join(users, "user_id", "left_semi")
    return df.filter(F.col("user_id").isin(user_ids))
