from __future__ import annotations

from playlens.evaluation import lists
from playlens.operators.relational import create_literal_table


def test_hit_rates(spark):
    def make_pairs(*rows):
        return create_literal_table(spark, rows, "user_id STRING, appid BIGINT")

    recommendations_by_model = {
        "good": make_pairs(("a", 1), ("a", 2), ("a", 3), ("b", 1)),
        "silent": make_pairs(),
    }
    metrics_df = lists.hit_rates(
        recommendations_by_model,
        make_pairs(("a", 1), ("a", 2), ("b", 2), ("c", 1), ("c", 2)),
    )
    assert sorted(metrics_df.collect()) == [
        ("good", 2, 1, 4, 2, 5, 0.4, 0.5),
        ("silent", 0, 0, 0, 0, 5, 0.0, None),
    ]
