"""Format conversations for training with a compiled chat template, and parse the output to audit it."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.escaping import unescape
from playlens.llm.template_compiler import ChatTemplate, compile_template
from playlens.operators.relational import join_lookup, with_row_number
from playlens.operators.tiles import arrow_schema

FORMATTED_SCHEMA = "conv_id BIGINT, part BIGINT, text STRING, loss_spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"
AUDIT_SCHEMA = """conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
    formatted_chars BIGINT"""

TURN_START, TURN_END = "###", "</turn>"
STANDARD_TEMPLATE_SOURCE = r"""
{%- for message in messages -%}
    {{ turn_start ~ ' ' }}{{ message.role | escape(':') }}{{ ': ' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    {{ turn_end ~ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start ~ ' assistant: ' }}{% endif -%}
"""
_STANDARD_TURN = re.compile(f"{re.escape(TURN_START)} ([^:]*): (.*)", re.DOTALL)
_ROWS_PER_BATCH = 256


def standard_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Build a template that renders one ``### role: text</turn>`` line per turn, with loss on assistant text only."""
    markers = {"turn_start": TURN_START, "turn_end": TURN_END}
    constants = markers | {"add_generation_prompt": add_generation_prompt}
    return compile_template(
        STANDARD_TEMPLATE_SOURCE, list(markers.values()), **constants
    )


def parse_standard(text: str) -> list[tuple[str, str]]:
    """Parse text rendered by :func:`standard_template` into (role, content) turns."""
    *turns, _ = text.split(f"{TURN_END}\n")
    matches = [_STANDARD_TURN.fullmatch(turn) for turn in turns]
    if not all(matches):
        raise ValueError("the text was not rendered by the standard template")
    return [(unescape(match[1]), unescape(match[2])) for match in matches]


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = 256
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) as conv_id, part, text and loss_spans (code points, stop exclusive).

    Each conversation produces one row, unless it exceeds ``turns_per_part`` and is split into parts that separate tasks
    can render. A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation. Turns
    are ordered by ``turn``, nulls last, then by role and text. Rows are not deduplicated. Other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    # Wrap the id in a struct to make the join key null-safe.
    keyed = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("chat"),
        "turn",
        role,
        text,
    )
    numbered = with_row_number(
        keyed, ["chat", F.asc_nulls_last("turn"), "role", "text"], "place"
    )
    conv_ranges = numbered.groupBy("chat").agg(
        F.min("place").alias("origin"), F.count("*").alias("total")
    )
    with_part = join_lookup(numbered, conv_ranges, "chat").withColumn(
        "part", F.expr(f"(place - origin) div {turns_per_part}")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "role", "text")))
    parts = with_part.groupBy("chat.conv_id", "part", "total").agg(
        sorted_turns.alias("turns")
    )
    schema = arrow_schema(FORMATTED_SCHEMA)

    def render_part(part: dict) -> dict:
        messages = [(turn["role"], turn["text"]) for turn in part["turns"]]
        text, spans = template.render(
            messages, part["part"] * turns_per_part, part["total"]
        )
        return {
            "conv_id": part["conv_id"],
            "part": part["part"],
            "text": text,
            "loss_spans": spans,
        }

    return parts.mapInArrow(
        lambda batches: _to_record_batches(
            map(render_part, _iter_rows(batches)), schema
        ),
        FORMATTED_SCHEMA,
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse conversations in the standard format and compute counts and digests to compare against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss spans. Hashing is sequential, so all parts of a conversation are streamed
    through a single task, one at a time.
    """
    schema = arrow_schema(AUDIT_SCHEMA)

    def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_rows(batches), lambda part: part["conv_id"])
        return _to_record_batches(
            (
                {"conv_id": conv_id} | _digest_conversation(parts)
                for conv_id, parts in conversations
            ),
            schema,
        )

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(audit_partition, AUDIT_SCHEMA)
    )


def _digest_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns = parse_standard(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["stop"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        counts["n_turns"] += len(turns)
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(part["text"])
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(batch), schema)
        for batch in batched(rows, _ROWS_PER_BATCH)
    )
