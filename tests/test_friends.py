from __future__ import annotations

import pytest

from playlens.operators import friends
from playlens.operators.relational import create_literal_table


@pytest.mark.parametrize("max_depth", [0, 5])
def test_traversal_stops_at_max_depth(spark, max_depth):
    ring_edges_df = spark.range(20).selectExpr(
        "string(id) AS user_id", "string((id + 1) % 20) AS friend_id"
    )
    reachable_df = friends.find_reachable_users(
        ring_edges_df,
        create_literal_table(spark, [("0",), ("0",), (None,)], "user_id STRING"),
        max_depth,
    )
    assert sorted(reachable_df.collect()) == [
        (str(depth), depth) for depth in range(max_depth + 1)
    ]


def test_traversal_handles_long_path_with_hub_and_cycles(spark, monkeypatch):
    monkeypatch.setattr(friends, "FEW_USERS", 5)
    monkeypatch.setattr(friends, "LEVELS_PER_MERGE", 2)
    edges = [(str(node), str(node + 1)) for node in range(8)] + [("8", "1")]
    edges += [
        edge
        for spoke in range(30)
        for edge in (("2", f"spoke{spoke}"), (f"spoke{spoke}", "0"))
    ]
    edges_df = create_literal_table(spark, edges, "user_id STRING, friend_id STRING")
    reachable_users = friends.find_reachable_users(
        edges_df, create_literal_table(spark, [("0",)], "user_id STRING")
    ).collect()
    assert sorted(reachable_users) == sorted(
        [(str(n), n) for n in range(9)] + [(f"spoke{n}", 3) for n in range(30)]
    )
