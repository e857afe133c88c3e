from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playlens.operators import ratings, relational
from playlens.operators.relational import create_literal_table
from playlens.scratch import materialize
from tests.support import settings

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(500).selectExpr(
        "if(id % 3 = 0, 0, id % 17) AS hot", "string(id) AS name"
    )
    with settings(spark, MULTI_PARTITION_CONF):
        numbered_rows = relational.with_row_number(df, ["hot", "name"], "n").collect()
    assert [row.n for row in sorted(numbered_rows)] == list(range(500))


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k(spark, k):
    df = spark.range(9000).selectExpr("id % 2 AS team", "id")
    top_k_df = relational.top_k(df, ["team"], [F.desc("id")], k)
    assert sorted(top_k_df.collect()) == sorted(
        (i % 2, i, (8999 - i) // 2 + 1) for i in range(9000 - 2 * k, 9000)
    )


@pytest.mark.parametrize("inline_limit", [3, 100])
def test_cross_join_users_returns_cartesian_product(spark, inline_limit):
    users_df = spark.range(10).selectExpr("string(id) AS user_id")
    games_df = spark.range(6)
    joined_df = relational.cross_join_users(games_df, users_df, inline_limit)
    assert sorted(joined_df.collect()) == [
        (str(user), game) for user in range(10) for game in range(6)
    ]


def test_playtime_ratings_use_skew_join_when_broadcast_is_disabled(spark):
    playtimes_df = materialize(
        spark.range(0, 60_000, numPartitions=8).selectExpr(
            "md5(string(id)) AS user_id",
            "if(id % 3 = 0, 0, id % 5000) AS appid",
            "id + 1 AS minutes",
        )
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        ratings_df = ratings.compute_playtime_ratings(playtimes_df)
        assert len(ratings_df.toArrow()) == 60_000
    assert "skew=true" in ratings_df._jdf.queryExecution().executedPlan().toString()


def test_rating_on_boundary_is_assigned_to_upper_bucket(spark):
    values = [0.3 - 6e-10, 0.3 - 4e-10, 0.1 + 0.2, 0.9, -1 - 6e-10, -1 - 4e-10]
    df = create_literal_table(spark, [(value,) for value in values], "r DOUBLE")
    buckets_df = df.select(ratings.bucketize_rating("r", [-1.0, 0.3, 0.3 + 1e-12]))
    assert [row[0] for row in buckets_df.collect()] == [2, 4, 4, 4, 1, 2]


def test_constant_ratings_are_assigned_to_first_equal_width_bucket(spark):
    df = create_literal_table(spark, [(2.5,), (2.5,)], "rating DOUBLE")
    assert ratings.with_equal_width_levels(df).collect() == [(2.5, 0.0, 1)] * 2
