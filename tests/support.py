"""Test helpers for comparing results and building small datasets."""

from __future__ import annotations

import math
import tracemalloc
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playlens.operators.tiles import arrow_schema
from playlens.sources import schemas

# Keep the memory pools alive: Arrow buffers may outlive a measurement, and a pool must outlive its buffers.
_POOLS: list[pa.MemoryPool] = []


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in schemas.TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table()


def run_sql_to_pandas(sql: str, data_dir: str | Path) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by their non-float values so rounding errors cannot affect the order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_format_field_type(field) for field in actual.schema] == [
        _format_field_type(field) for field in expected.schema
    ]
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _format_field_type(field: pa.Field) -> str:
    return (
        f"list of {field.type.value_type}"
        if pa.types.is_list(field.type)
        else str(field.type)
    )


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    schema = arrow_schema(schemas.TABLE_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def create_data_dir(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all source tables as Parquet and return the directory. Tables missing from ``tables`` are empty."""
    for table_name in schemas.TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def measure_peak_memory[T](func: Callable[[], T]) -> tuple[T, int]:
    """Call ``func`` and return its result and the sum of its peak Arrow and peak Python/NumPy memory, in bytes."""
    original_pool = pa.default_memory_pool()
    _POOLS.append(pa.proxy_memory_pool(original_pool))
    pa.set_memory_pool(_POOLS[-1])
    tracemalloc.start()
    try:
        return func(), _POOLS[-1].max_memory() + tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)
