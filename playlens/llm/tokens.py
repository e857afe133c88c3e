"""Turning documents into token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlens.functions.arrays import numbers, index_in
from playlens.llm.batches import (
    sizes_to_offsets,
    from_byte_buffer,
    dictionary_encode,
    concat_ranges,
    to_byte_buffer,
    text_chunks,
)
from playlens.operators.tiles import arrow_schema

PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"

# Large chunks hold fewer distinct words per byte; the tokenizer itself needs far more memory than its input.
_CHUNK_BYTES, _CALL_BYTES = 4 << 20, 64 << 10
_CACHE_BYTES = 64 << 20

# The bytes before which a text may be cut, each with its kind: space, line break, or punctuation.
_SPACE, _BREAK, _MARK = 1, 2, 3
_CHAR_CLASSES = {" ": _SPACE, "\n": _BREAK} | dict.fromkeys(string.punctuation, _MARK)
_BYTE_CLASSES = bytes(_CHAR_CLASSES.get(chr(byte), 0) for byte in range(256))


class Encoder:
    """A ``tokenizers`` model that encodes each distinct word once, and gives the same ids as for whole texts.

    A byte-level tokenizer never merges across the space before a word, a lone line break, or the end of a word
    before punctuation, so its texts can be cut there. Any other tokenizer is given whole texts.
    """

    def __init__(self, definition: str, special_tokens_as_text: bool = False):
        self.definition = definition
        self.special_tokens_as_text = special_tokens_as_text
        self.word_starts = _safe_word_starts(json.loads(definition))
        self.known = pa.array([], pa.large_binary())
        self.known_ids = pa.array([], pa.large_binary())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.special_tokens_as_text
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text in them."""
        data, bounds = to_byte_buffer(texts)
        cuts = self._cuts(data, bounds)
        codes, words = dictionary_encode(from_byte_buffer(data, cuts))
        ids, word_bounds = to_byte_buffer(self._ids_of(words).take(codes))
        return ids.view(np.uint32), word_bounds[np.searchsorted(cuts, bounds)] // 4

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        kinds = np.frombuffer(data[2:-1].tobytes().translate(_BYTE_CLASSES), np.uint8)
        spaces, breaks, marks = (
            np.flatnonzero(kinds == kind) + 2 for kind in (_SPACE, _BREAK, _MARK)
        )
        after_word = _ends_letter(data, breaks - 1) | (kinds[breaks - 3] == _MARK) & (
            breaks > 2
        )
        lone = breaks[after_word & self.word_starts[data[breaks + 1]]]
        cut = np.zeros(len(data) + 1, bool)
        cut[spaces] = self.word_starts[data[spaces + 1]]
        # A space that ends a text stands before no word, whatever the next text begins with.
        cut[bounds - 1] = False
        cut[marks] = _ends_letter(data, marks - 1) & self.word_starts[data[marks]]
        cut[lone] = cut[lone + 1] = cut[bounds] = True
        return np.flatnonzero(cut)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The packed ids of distinct words. Only those not yet known go to the tokenizer."""
        if self.known.nbytes + self.known_ids.nbytes > _CACHE_BYTES:
            # Frequent words are met early.
            self.known, self.known_ids = (
                part[: len(part) // 2] for part in (self.known, self.known_ids)
            )
        entry = np.full(len(words) + 1, -1)
        entry[index_in(self.known, words)] = np.arange(len(self.known))
        new = np.flatnonzero(entry[:-1] < 0)
        entry[new], unknown = len(self.known) + np.arange(len(new)), words.take(new)

        parts = [self.known_ids]
        for rows in text_chunks(unknown, _CALL_BYTES):
            texts = [
                word.decode(errors="replace") for word in unknown[rows].to_pylist()
            ]
            encodings = self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
            )
            parts.append(
                from_byte_buffer(
                    numbers(ids.values).view(np.uint8), 4 * numbers(ids.offsets)
                )
            )
        self.known, self.known_ids = pa.concat_arrays(
            [self.known, unknown]
        ), pa.concat_arrays(parts)
        return self.known_ids.take(entry[:-1])


def _ends_letter(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether these bytes surely end a letter: an ASCII one, or a Latin or Cyrillic one of two bytes."""
    last, lead = data[at], data[at - 1]
    plain = (last | 0x20) - np.uint8(ord("a")) < 26
    # C3 97 and C3 B7 are the signs for times and divided by.
    latin = (lead >= 0xC3) & (lead <= 0xC9) & ((lead != 0xC3) | (last | 0x20 != 0xB7))
    return plain | latin | (lead | 1 == 0xD1)


def _safe_word_starts(definition: dict) -> np.ndarray:
    """Which bytes surely begin no white space and split no added token. None, unless texts may be cut into words."""
    splitter = definition.get("pre_tokenizer") or {}
    added = definition.get("added_tokens") or []
    by_words = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
    rewrites = definition.get("normalizer") or splitter.get("add_prefix_space")
    spaced = any(
        token["lstrip"] or token["rstrip"] or {" ", "\n"} & set(token["content"])
        for token in added
    )
    safe = np.zeros(256, bool)
    if by_words and not rewrites and not spaced:
        # Outside ASCII, white space begins with C2, E1, E2 or E3 in UTF-8.
        safe[0x21:0x7F] = safe[0xC3:0xE1] = safe[0xE4:0xF5] = True
        for content in (token["content"].encode() for token in added):
            safe[[content[0], *(byte for byte in content if _BYTE_CLASSES[byte])]] = (
                False
            )
    return safe


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    special_tokens_as_text: bool = False,
) -> DataFrame:
    """Each row's token ids, then ``end_id``, in pieces of ``max_tokens``; only the first piece may be shorter.

    Returns doc_id, piece (from 0), start (the document's ids before it), length and ids (little-endian unsigned
    32-bit numbers). A null or empty text is the one id ``end_id``. Every row is encoded, repeated or not. The
    tokenizer file is read where the job is submitted and sent to the executors.
    """
    # One vocabulary is of fixed size, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    schema = arrow_schema(PIECE_SCHEMA)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps its copy of a broadcast value from task to task, and with it the words it has encoded.
        if "encoder" not in shared.value:
            shared.value["encoder"] = Encoder(
                shared.value["definition"], special_tokens_as_text
            )
        for batch in batches:
            for rows in text_chunks(batch["text"], _CHUNK_BYTES):
                ids, bounds = shared.value["encoder"].encode(batch["text"][rows])
                ended = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
                sizes = np.diff(bounds) + 1
                counts = -(-sizes // max_tokens)
                doc = np.repeat(np.arange(len(sizes)), counts)
                piece = concat_ranges(0, counts)
                stop = sizes[doc] - (counts[doc] - 1 - piece) * max_tokens
                start = np.maximum(stop - max_tokens, 0)
                packed = from_byte_buffer(
                    ended.view(np.uint8), 4 * sizes_to_offsets(stop - start)
                )
                columns = [
                    batch["doc_id"][rows].take(doc),
                    piece,
                    start,
                    stop - start,
                    packed,
                ]
                yield pa.record_batch(columns, names=schema.names).cast(schema)
                # The known words move whenever they grow, and the allocator would keep the places that they leave.
                pa.default_memory_pool().release_unused()

    return docs.selectExpr("bigint(doc_id) AS doc_id", "text AS text").mapInArrow(
        cut, PIECE_SCHEMA
    )
