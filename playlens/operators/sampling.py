"""Deterministic splits and samples that depend only on row keys and a seed, not on file layout or task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.draws import random_bits, uniform
from playlens.operators.holdings import get_distinct_users
from playlens.operators.relational import with_row_number


def split_every_nth(
    df: DataFrame, n: int = 100, order_by: Sequence[str] = ("appid", "user_id")
) -> DataFrame:
    """Add a 0-based ``row_no`` in the given order and flag every ``n``-th row as ``is_test``, starting at row 0."""
    return with_row_number(df, order_by, "row_no").selectExpr(
        "*", f"row_no % {n} = 0 AS is_test"
    )


def split_random(
    df: DataFrame,
    keys: Sequence[str] = ("user_id", "appid"),
    test_share: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Add an ``is_test`` flag, sampled independently for each value of ``keys``."""
    return df.withColumn("is_test", uniform("split", seed, *keys) < test_share)


def sample_users(users: DataFrame, n_samples: int = 10_000, seed: int = 0) -> DataFrame:
    """Sample uniformly with replacement from the distinct users, returning a 1-based ``draw`` and ``user_id``."""
    indexed_users = with_row_number(get_distinct_users(users), ["user_id"], "place")
    random_index = F.pmod(
        random_bits("sample", seed, "id"), F.lit(max(indexed_users.count(), 1))
    )
    samples = users.sparkSession.range(1, n_samples + 1).select(
        F.expr("int(id) AS draw"), random_index.alias("place")
    )
    return samples.join(indexed_users, "place").select("draw", "user_id")
