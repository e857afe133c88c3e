"""Strict parsing of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def parse_json_object(column: str, fields: str) -> Column:
    """Parse the column into a struct with the given ``fields``, or null unless it is exactly one complete JSON object.

    On its own, ``from_json`` returns partial results for truncated input and ignores anything after the first value.
    To detect both, the input is wrapped in an array and followed by a sentinel element containing its hash.
    The parser reaches the sentinel as the second element only if the input is a single complete value.

    The result is a single-row generator, which stops Spark from re-parsing for each filter and field access.
    """
    checksum = F.xxhash64(column)
    wrapped = F.concat(
        F.lit('{"values":['),
        column,
        F.lit(',{"_seal":'),
        checksum.cast("string"),
        F.lit("}]}"),
    )
    parsed = F.from_json(
        wrapped,
        f"values ARRAY<STRUCT<{fields}, _seal BIGINT>>, _corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(result: Column) -> Column:
        values = result["values"]
        is_valid = (
            result["_corrupt"].isNull()
            & (F.size(values) == 2)
            & (F.get(values, 1)["_seal"] == checksum)
        )
        return F.when(is_valid, F.get(values, 0).dropFields("_seal"))

    return F.explode(F.transform(F.array(parsed), extract_if_valid))
