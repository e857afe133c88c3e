"""Incremental updates to each game's mean playtime from a stream of entries and corrections."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from playlens.functions.draws import assign_shard
from playlens.operators.holdings import (
    KEY_COLUMNS,
    MINUTES_EXPR,
    compute_means_from_totals,
)
from playlens.sources.store import KeyedStore
from playlens.streaming.batches import computed_once, start

_TOTAL_COLUMNS = ["owners", "players", "total_minutes"]
_TOTALS_SCHEMA = ", ".join(f"{name} BIGINT" for name in ["appid", *_TOTAL_COLUMNS])
_HOLDINGS_STATE_SCHEMA = "user_ids ARRAY<STRING>, appids ARRAY<BIGINT>, entry_ids ARRAY<BIGINT>, minutes ARRAY<BIGINT>"


def _open_totals_store(spark: SparkSession, folder: str) -> KeyedStore:
    return KeyedStore(spark, f"{folder}/games", _TOTALS_SCHEMA, ["appid"])


def read_game_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's mean playtime as of the last committed micro-batch."""
    return compute_means_from_totals(_open_totals_store(spark, folder).read())


def track_game_means(
    entries_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    state_keys: int = 2048,
) -> StreamingQuery:
    """Update each game's totals with the deltas from new or updated holdings, ignoring stale entries.

    Holdings are hashed into ``state_keys`` shards in the state store; a micro-batch touches only shards with new data.
    Use about one shard per few hundred expected holdings, and do not change the count for an existing ``folder``.
    """

    @computed_once
    def store_batch(batch_df: DataFrame, label: str) -> None:
        totals_store = _open_totals_store(batch_df.sparkSession, folder)
        combined_df = batch_df.unionByName(
            totals_store.read(matching=batch_df.select("appid").distinct())
        )
        totals_store.upsert(
            combined_df.groupBy("appid").agg(
                *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
            ),
            label,
        )

    grouped_entries = entries_df.select(
        assign_shard(state_keys, *KEY_COLUMNS).alias("key"),
        *KEY_COLUMNS,
        "entry_id",
        F.expr(MINUTES_EXPR),
    ).groupBy("key")
    deltas_df = grouped_entries.applyInPandasWithState(
        _update_holdings_state,
        _TOTALS_SCHEMA,
        _HOLDINGS_STATE_SCHEMA,
        "update",
        "NoTimeout",
    )
    return start(deltas_df, folder, store_batch, trigger_interval)


def _update_holdings_state(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Keep the latest entry for each holding in state and yield the resulting deltas to each game's totals."""
    holdings = {
        (user_id, appid): (entry_id, minutes)
        for user_id, appid, entry_id, minutes in zip(*state.getOption or ())
    }
    for batch in batches:
        deltas = []
        for user_id, appid, entry_id, minutes in zip(
            *(batch[name].tolist() for name in (*KEY_COLUMNS, "entry_id", "minutes"))
        ):
            old_entry_id, old_minutes = holdings.get((user_id, appid), (None, 0))
            if old_entry_id is None or entry_id > old_entry_id:
                holdings[user_id, appid] = entry_id, minutes
                deltas.append(
                    (
                        appid,
                        int(old_entry_id is None),
                        (minutes > 0) - (old_minutes > 0),
                        minutes - old_minutes,
                    )
                )
        if deltas:
            yield pd.DataFrame(deltas, columns=["appid", *_TOTAL_COLUMNS])
    state.update(
        tuple(
            map(
                list,
                zip(
                    *(
                        holding_key + latest_entry
                        for holding_key, latest_entry in holdings.items()
                    )
                ),
            )
        )
    )
