"""Column expressions for plain text."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PADDING = " \t\r\n"
# A token is a run of two or more letters, digits or underscores, in any script.
TOKEN = r"[\p{L}\p{N}_]{2,}"


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal that is sent to the JVM as one value; ``lit`` would send each element separately."""
    return F.from_json(F.lit(json.dumps(list(values))), "ARRAY<STRING>")


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(PADDING))


def strip_non_ascii(text: Column | str, drop_quotes: bool = False) -> Column:
    """Remove non-ASCII characters and, if ``drop_quotes`` is set, double quotes."""
    return F.regexp_replace(
        text, r'[^\x00-\x7F]|"' if drop_quotes else r"[^\x00-\x7F]", ""
    )


def parse_unsigned_int(text: Column | str) -> Column:
    """Parse one to nine ASCII digits as an integer. Return null for anything else, such as ``18+`` or ``-1``."""
    return F.regexp_extract(text, r"\A[0-9]{1,9}\z", 0).try_cast("int")


def tokens(text: Column | str) -> Column:
    """Extract all tokens from the text, in order."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)
