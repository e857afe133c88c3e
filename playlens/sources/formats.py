"""File formats with read and write options for lossless round trips."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType


@dataclass(frozen=True)
class Format:
    source: str
    read_options: dict[str, str] = field(default_factory=dict)
    write_options: dict[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, paths: str | list[str], schema: StructType | str
    ) -> DataFrame:
        return spark.read.load(paths, self.source, schema, **self.read_options)

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder, adding the ``_SUCCESS`` marker last. Fail if the folder already exists."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(path, self.source, **self.write_options)


class _NestedAsJsonFormat(Format):
    """A flat format that serializes array, map and struct columns as JSON strings."""

    def read(
        self, spark: SparkSession, paths: str | list[str], schema: StructType | str
    ) -> DataFrame:
        target_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        flat_schema = StructType(
            [
                StructField(f.name, StringType()) if _is_nested(f) else f
                for f in target_schema
            ]
        )
        parsed_columns = {
            f.name: F.from_json(f.name, f.dataType)
            for f in target_schema
            if _is_nested(f)
        }
        return super().read(spark, paths, flat_schema).withColumns(parsed_columns)

    def write(self, df: DataFrame, path: str) -> None:
        super().write(
            df.withColumns(
                {f.name: F.to_json(f.name) for f in df.schema if _is_nested(f)}
            ),
            path,
        )


def _is_nested(column: StructField) -> bool:
    return isinstance(column.dataType, ArrayType | MapType | StructType)


_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values may contain line breaks, so CSV files are not splittable and each is read by a single task.
CSV_ROWS_PER_FILE = 100_000

PARQUET = Format("parquet")
JSON_LINES = Format("json", {"mode": "FAILFAST"})
TEXT_LINES = Format("text", {"lineSep": "\n"})
# Nulls are written as empty fields and empty strings as "". To distinguish them, the read nullValue must match neither.
CSV = _NestedAsJsonFormat(
    "csv",
    _CSV_DIALECT
    | {"multiLine": "true", "mode": "FAILFAST", "nullValue": uuid.uuid4().hex},
    _CSV_DIALECT | {"maxRecordsPerFile": str(CSV_ROWS_PER_FILE)},
)
