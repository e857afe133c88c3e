"""General-purpose relational operators that tolerate data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlens.functions.draws import assign_shard
from playlens.functions.text import string_array_literal
from playlens.scratch import materialize

RANKED_LIST_SCHEMA = "user_id STRING, rank INT, appid BIGINT, score DOUBLE"
# Maximum row replication factor per task; larger fan-outs are spread across more tasks.
FAN_OUT = 32
BYTES_PER_TASK = 32 << 20
ROWS_PER_SALT_BUCKET = 50_000

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


def keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str, count_as: str | None = None
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the lowest ``order_col``. ``count_as`` adds each key's row count."""
    return _deduplicate_by_key(df, keys, order_col, count_as, "min_by")


def keep_last(
    df: DataFrame, keys: Sequence[str], order_col: str, count_as: str | None = None
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the highest ``order_col``. ``count_as`` adds each key's row count."""
    return _deduplicate_by_key(df, keys, order_col, count_as, "max_by")


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    count_as: str | None,
    agg_name: str,
) -> DataFrame:
    # One aggregate per column: duplicates are combined before the shuffle, and unused columns are pruned.
    value_exprs = [
        f"{agg_name}(`{name}`, `{order_col}`) AS `{name}`"
        for name in df.columns
        if name not in keys
    ]
    count_exprs = [f"count(*) AS `{count_as}`"] if count_as else []
    return df.groupBy(*keys).agg(*map(F.expr, value_exprs + count_exprs))


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to an aggregated lookup table.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise splits skewed
    partitions across tasks. It cannot split a join that reuses an aggregate's partitioning, so the key's hash is
    added as an extra join key to force a separate shuffle of the lookup.
    """
    keys = [on] if isinstance(on, str) else on
    left, right = (
        side.selectExpr("*", f"hash({', '.join(keys)}) AS _key_hash")
        for side in (df, lookup)
    )
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``. ``order_by`` must define a total order."""

    def rank_and_limit(
        candidates: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("rank", rank).filter(f"rank <= {k}")

    spark = df.sparkSession
    # Up to this threshold Spark applies the group limit before the shuffle; above it, use a salted first pass.
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df, [*group_cols, assign_shard(get_parallelism(df), *df.columns)]
        )
    return rank_and_limit(df, group_cols)


def to_fixed_point_sql(value: str, decimals: int) -> str:
    """Build SQL that scales ``value`` by ``10 ** decimals`` and rounds half up. Far cheaper per row than ``round``."""
    return f"(signum({value}) * floor(abs({value}) * 1e{decimals} + 0.5D))"


def top_k_games(scores: DataFrame, k: int, decimals: int | None = 6) -> DataFrame:
    """Return each user's top ``k`` games by score rounded to ``decimals`` places, breaking ties by lowest appid."""
    score = (
        F.col("score")
        if decimals is None
        else F.expr(to_fixed_point_sql("score", decimals))
    )
    value_cols = [name for name in scores.columns if name not in ("user_id", "appid")]
    return top_k(scores, ["user_id"], [score.desc(), "appid"], k).select(
        "user_id", "rank", "appid", *value_cols
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive 0-based row number. ``order_by`` must define a total order.

    Rows are range-partitioned, then sorted and numbered per partition; only partition sizes are collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_sizes = dict(
        with_ids.groupBy(F.shiftright(output_col, _ROW_BITS)).count().collect()
    )
    offsets, start = [], 0
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{start - (partition_id << _ROW_BITS)}L")
        start += partition_sizes.get(partition_id, 0)
    return with_ids.withColumn(
        output_col,
        F.expr(
            f"{output_col} + array({', '.join(offsets)})[shiftright({output_col}, {_ROW_BITS})]"
        ),
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan as a local relation, which Spark reads without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_for_fan_out(
    df: DataFrame, *keys: Column | str, growth: int = 1
) -> DataFrame:
    """Repartition by ``keys`` before a step whose compute cost or output is large relative to its input.

    AQE would coalesce these partitions based on their small input size. Instead, use at least one per core, and
    enough to keep them small when the next step multiplies the row count by ``growth``.
    """
    return df.repartition(_estimate_task_count(df, growth), *keys)


def _estimate_task_count(df: DataFrame, growth: int = 1) -> int:
    return max(
        get_parallelism(df),
        math.ceil(get_input_bytes(df) / BYTES_PER_TASK) * math.ceil(growth / FAN_OUT),
    )


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the source files of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        node.relation().sizeInBytes()
        for node in nodes
        if node.nodeName() == "LogicalRelation"
    )


def salted_join(df: DataFrame, other: DataFrame, key: str, salt: str) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys whose output is far larger than their input.

    AQE detects skew by input size and would miss these keys. Unless the materialized ``other`` is small enough to
    broadcast, each key's rows in ``df`` are hashed by ``salt`` into buckets of bounded size, and the matching rows
    of ``other`` are replicated to every bucket.
    """
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        other._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= broadcast_threshold
    ):
        return df.join(other, key)
    bucket_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT_BUCKET).cast("int").alias("_lanes")
    )
    hot_keys = materialize(bucket_counts.filter("_lanes > 1"))
    left, right = (
        side.join(hot_keys, key, "left").fillna({"_lanes": 1}) for side in (df, other)
    )
    salted = left.withColumn("_lane", assign_shard(F.col("_lanes"), salt)).drop(
        "_lanes"
    )
    replicated = right.withColumn(
        "_lane", F.expr("explode(sequence(0, _lanes - 1))")
    ).drop("_lanes")
    # Co-partition both sides into at least spark.sql.shuffle.partitions partitions, or Spark shuffles them again.
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(_estimate_task_count(salted), min_partitions)
    join_keys = [key, "_lane"]
    return (
        salted.repartition(n_partitions, *join_keys)
        .join(replicated.repartition(n_partitions, *join_keys), join_keys)
        .drop("_lane")
    )


def cross_join_users(
    df: DataFrame, users: DataFrame, inline_limit: int = 1000
) -> DataFrame:
    """Cross join ``df``, whose rows should be distinct, with each ``user_id``, for results per user and game.

    Up to ``inline_limit`` users are inlined as an array literal. Larger sets are batched into arrays of about that
    length, each of which is joined to every shard of ``df``.
    """
    users = users.select("user_id")
    user_ids = [row.user_id for row in users.limit(inline_limit + 1).collect()]
    if len(user_ids) <= inline_limit:
        return repartition_for_fan_out(df, *df.columns, growth=len(user_ids)).select(
            F.explode(string_array_literal(user_ids)).alias("user_id"), "*"
        )

    n_users = users.count()
    n_shards = max(get_parallelism(df), math.isqrt(n_users))
    user_batches = users.groupBy(assign_shard(n_users // inline_limit, "user_id")).agg(
        F.collect_list("user_id").alias("_users")
    )
    replicated = repartition_for_fan_out(user_batches, "_users").selectExpr(
        "_users", f"explode(sequence(0, {n_shards - 1})) AS _shard"
    )
    sharded = df.withColumn("_shard", assign_shard(n_shards, *df.columns)).repartition(
        n_shards, "_shard"
    )
    return sharded.join(replicated, "_shard").select(
        F.explode("_users").alias("user_id"), *df.columns
    )
