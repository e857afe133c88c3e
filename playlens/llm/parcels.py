"""Shuffle NumPy arrays between tiles as one binary message per sender and receiver, instead of one row per element."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import numbers
from playlens.llm.batches import find_runs
from playlens.operators.tiles import arrow_schema

# ``weight`` counts the non-zero entries in the message's last array, so Spark can sum flags without deserializing it.
MESSAGE_SCHEMA = "tile INT, sender INT, weight BIGINT, arrays ARRAY<BINARY>"
TileMessage = tuple[int, Sequence[np.ndarray]]


def pack_message(sender: int, tile: int, arrays: Sequence[np.ndarray]) -> dict:
    """Serialize the arrays and return the columns of a single message row."""
    serialized = []
    for array in arrays:
        sink = pa.BufferOutputStream()
        values = np.ascontiguousarray(array, np.uint8 if array.dtype == bool else None)
        pa.ipc.write_tensor(pa.Tensor.from_numpy(values), sink)
        serialized.append(sink.getvalue().to_pybytes())
    return {
        "tile": [tile],
        "sender": [sender],
        "weight": [np.count_nonzero(arrays[-1])],
        "arrays": [serialized],
    }


def opened(arrays: pa.ListScalar) -> list[np.ndarray]:
    """Deserialize a message's arrays without copying. ``uint8`` arrays are interpreted as booleans."""
    deserialized = (
        pa.ipc.read_tensor(pa.BufferReader(value.as_buffer())).to_numpy()
        for value in arrays
    )
    return [
        array.view(bool) if array.dtype == np.uint8 else array for array in deserialized
    ]


def partition_by_node(
    homes: int, node_ids: np.ndarray, *columns: np.ndarray
) -> Iterator[TileMessage]:
    """Partition rows by node id modulo the tile count ``homes``, yielding one message per destination tile."""
    tile_ids = (node_ids % homes).astype(np.min_scalar_type(homes))
    order = np.argsort(tile_ids, kind="stable")
    for start, size in zip(*find_runs(tile_ids[order])):
        row_idx = order[start : start + size]
        yield int(tile_ids[row_idx[0]]), [
            column[row_idx] for column in (node_ids, *columns)
        ]


def map_messages(
    func: Callable[..., Iterable[TileMessage]], messages: DataFrame
) -> DataFrame:
    """Apply ``func`` to each message's arrays and return the messages it emits, without a shuffle."""
    schema = arrow_schema(MESSAGE_SCHEMA)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, arrays in zip(batch["tile"].to_pylist(), batch["arrays"]):
                yield from (
                    pa.record_batch(pack_message(tile, *message), schema=schema)
                    for message in func(*opened(arrays))
                )

    return messages.mapInArrow(process_partition, MESSAGE_SCHEMA)


def exchange_messages(
    func: Callable[..., Iterable[TileMessage]], n_tiles: int, *message_dfs: DataFrame
) -> DataFrame:
    """Shuffle messages to their destination tiles, one task per tile, and return the messages that ``func`` emits.

    ``func`` receives the tile id and, for each input DataFrame, a dict of sender to arrays in ascending sender order.
    """
    schema = arrow_schema(MESSAGE_SCHEMA)
    n_kinds = len(message_dfs)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        inboxes_by_tile: dict[int, list[dict]] = {}
        for batch in batches:
            header_columns = (
                numbers(batch[name]).tolist() for name in ("tile", "kind", "sender")
            )
            for tile, kind, sender, arrays in zip(*header_columns, batch["arrays"]):
                inboxes_by_tile.setdefault(tile, [{} for _ in range(n_kinds)])[kind][
                    sender
                ] = opened(arrays)
        for tile, inboxes in inboxes_by_tile.items():
            for message in func(
                tile, *(dict(sorted(inbox.items())) for inbox in inboxes)
            ):
                yield pa.record_batch(pack_message(tile, *message), schema=schema)

    tagged_dfs = (
        df.withColumn("kind", F.lit(kind)) for kind, df in enumerate(message_dfs)
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .repartitionById(n_tiles, "tile")
        .mapInArrow(process_partition, MESSAGE_SCHEMA)
    )


def concat_payloads(inbox: dict[int, Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate the corresponding arrays from all senders."""
    return [np.concatenate(parts) for parts in zip(*inbox.values())]


def drop_payloads(messages: DataFrame) -> DataFrame:
    """Return the messages with empty payloads, used to trigger tiles that might otherwise receive no input."""
    return messages.withColumn("arrays", F.array().cast("array<binary>"))
