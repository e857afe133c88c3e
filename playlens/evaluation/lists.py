"""Evaluate recommendation lists against watchlists and held-out plays."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.holdings import KEY_COLUMNS
from playlens.operators.relational import join_lookup, create_literal_table
from playlens.scratch import materialize


def watchlist_hits(recs: DataFrame, expected: DataFrame) -> DataFrame:
    """Return each expected game's ``rank`` in the user's recommendations, with per-user hit and expected counts."""
    watchlist = expected.select(*KEY_COLUMNS).dropna().distinct()
    results = materialize(
        watchlist.join(recs, KEY_COLUMNS, "left").selectExpr(
            *KEY_COLUMNS, "rank", "rank IS NOT NULL AS hit"
        )
    )
    totals = results.groupBy("user_id").agg(
        F.expr("count_if(hit) AS user_hits"), F.expr("count(*) AS user_expected")
    )
    return join_lookup(results, totals, "user_id")


def hit_rates(recs_by_model: Mapping[str, DataFrame], held_out: DataFrame) -> DataFrame:
    """Compute each recommender's hit counts, recall and precision on the ``held_out`` plays."""
    tagged_recs = [
        df.select(F.lit(name).alias("recommender"), *KEY_COLUMNS)
        for name, df in recs_by_model.items()
    ]
    results = reduce(DataFrame.unionByName, tagged_recs).join(
        held_out.selectExpr(*KEY_COLUMNS, "true AS hit"), KEY_COLUMNS, "left"
    )
    per_user = results.groupBy("recommender", "user_id").agg(
        F.expr("count(*) AS listed"), F.expr("count(hit) AS hits")
    )
    totals = per_user.groupBy("recommender").agg(
        F.expr("count(*) AS users_served"),
        F.expr("count_if(hits > 0) AS users_hit"),
        F.expr("sum(listed) AS recommended"),
        F.expr("sum(hits) AS hits"),
    )
    recommenders = create_literal_table(
        held_out.sparkSession, [(name,) for name in recs_by_model], "recommender STRING"
    )
    summary = (
        recommenders.join(totals, "recommender", "left")
        .fillna(0)
        .selectExpr("*", f"{held_out.count()}L AS held_out")
    )
    return summary.selectExpr(
        "*",
        "try_divide(hits, held_out) AS recall",
        "try_divide(hits, recommended) AS precision",
    )
