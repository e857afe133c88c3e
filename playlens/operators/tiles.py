"""Tiled matrix operations: Spark partitions both inputs into bounded-size blocks and NumPy multiplies each tile."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlens.functions.arrays import row_chunks
from playlens.functions.draws import assign_shard
from playlens.operators.relational import FAN_OUT, join_lookup, repartition_for_fan_out


def compute_block_count(
    size: float, max_block_size: float, at_least: int = 1, multiple_of: int = 1
) -> int:
    """Return the number of blocks needed to keep each within ``max_block_size``.

    Set ``multiple_of`` to the core count to avoid idle cores.
    """
    return multiple_of * math.ceil(max(at_least, size / max_block_size) / multiple_of)


@dataclass(frozen=True)
class TileGrid:
    """A grid that pairs ``rows`` blocks of one table with ``columns`` blocks of another."""

    rows: int
    columns: int

    @property
    def size(self) -> int:
        return self.rows * self.columns

    def tile(self, row: Column, column: Column) -> Column:
        return row * self.columns + column

    def along_row(self, df: DataFrame, *keys: str) -> DataFrame:
        """Hash each record to a grid row and replicate it to every ``tile`` in that row."""
        first_tile = assign_shard(self.rows, *keys) * self.columns
        return _replicate_to_tiles(
            df,
            keys,
            F.sequence(first_tile, first_tile + (self.columns - 1)),
            self.columns,
        )

    def along_column(self, df: DataFrame, *keys: str) -> DataFrame:
        """Hash each record to a grid column and replicate it to every ``tile`` in that column."""
        tile_ids = F.sequence(
            assign_shard(self.columns, *keys), F.lit(self.size - 1), F.lit(self.columns)
        )
        return _replicate_to_tiles(df, keys, tile_ids, self.rows)


def _replicate_to_tiles(
    df: DataFrame, keys: Sequence[str], tile_ids: Column, n_copies: int
) -> DataFrame:
    source = (
        df
        if n_copies <= FAN_OUT
        else repartition_for_fan_out(df, *keys, growth=n_copies)
    )
    return source.withColumn("tile", F.explode(tile_ids))


def replicate_to_destinations(
    records: DataFrame,
    requests: DataFrame,
    keys: list[str],
    destination_col: str,
    n_destinations: int,
) -> DataFrame:
    """Replicate each record once per distinct integer ``destination_col`` in the ``requests`` matching its ``keys``.

    A record may be requested by every destination. With many destinations, the fan-out runs in two stages so that
    no single task writes all of its copies.
    """
    routes = requests.select(*keys, destination_col).distinct()
    if n_destinations <= FAN_OUT:
        return join_lookup(records, routes, keys)
    routes = routes.selectExpr(
        "*", f"{destination_col} DIV {math.isqrt(n_destinations)} AS relay"
    )
    relay_keys = [*keys, "relay"]
    first_stage = join_lookup(records, routes.select(*relay_keys).distinct(), keys)
    return (
        first_stage.repartition(n_destinations, *relay_keys)
        .join(routes.repartition(n_destinations, *relay_keys), relay_keys)
        .drop("relay")
    )


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    n_tiles: int,
    func: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Cogroup by ``tile`` and apply ``func`` to each tile with records on both sides, one task per tile.

    ``func`` returns a dict of the columns in ``schema``, keyed by name.
    """
    output_schema = arrow_schema(schema)

    def process_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return (
            pa.table(func(left_block, right_block), schema=output_schema)
            if len(left_block) and len(right_block)
            else output_schema.empty_table()
        )

    # toDF assigns new expression ids, avoiding ambiguous columns when both sides derive from the same DataFrame.
    grouped = [
        side.toDF(*side.columns).repartitionById(n_tiles, "tile").groupBy("tile")
        for side in (left, right)
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(process_tile, schema)


def map_blocks(
    df: DataFrame, n_tiles: int, func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each ``tile`` of a single DataFrame. See :func:`map_tiles`."""
    output_schema = arrow_schema(schema)
    grouped = df.repartitionById(n_tiles, "tile").groupBy("tile")
    return grouped.applyInArrow(
        lambda table: pa.table(func(table), schema=output_schema), schema
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str, width: int = 1
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` without a shuffle.

    ``width`` is the number of values ``func`` expands each row into; :func:`slice_batches` splits batches to fit.
    """
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(batch), schema=output_schema)
            for batch in slice_batches(batches, width)
        )

    return df.mapInArrow(process_batches, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to bound memory use when each row expands to ``width`` values.

    Spark sizes batches by their sparse input rows and does not account for this expansion.
    """
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in row_chunks(len(batch), width)
    )


@cache
def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
