"""Quality filtering: text statistics, two fixed rules, and a decision list learned from labelled documents."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import numbers, unnest
from playlens.functions.draws import random_bits
from playlens.llm.batches import (
    run_start_mask,
    dictionary_encode,
    chunked_text_udf,
    to_byte_buffer,
    explode_words,
)
from playlens.llm.corpus import WORD, random_sample, checkpoint_stage, with_fields
from playlens.llm.decision_list import DecisionList, learn_rules

SYMBOLS = "#*$%&|<>"
# Maps each character count column to the ASCII characters it counts.
CHARACTER_COUNTS = {
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_COUNTS,
]
# Ratio features as (numerator, denominator) columns. The learned rules can use these and the word count.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class BaseRules:
    """Fixed rejection rules that always apply: too few words, or too many words in repeated trigrams."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, computed over each document's full text. All are 0 for null or empty text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts lines containing a word, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a repeated word trigram.
    """
    return with_fields(
        docs,
        chunked_text_udf(
            count_texts, ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS)
        )("text"),
    )


def fit_rules(
    stats_df: DataFrame,
    labels: DataFrame,
    base_rules: BaseRules = BaseRules(),
    max_rows: int = 50_000,
    seed: int = 0,
) -> DecisionList:
    """Learn rejection rules from ``labels`` (doc_id, quality; 0 is bad) and the output of :func:`with_statistics`.

    The rules are fitted on a random sample of at most ``max_rows`` labelled documents that pass the base rules.
    Null labels are ignored, and conflicting labels resolve to the lowest quality. Without labels, no rules are learned.
    """
    binary_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("bad")).dropna()
    )
    features = _feature_columns()
    features_df = stats_df.filter(~base_rules.failed()).select(
        "doc_id", *(column.alias(name) for name, column in features.items())
    )
    labelled_df = checkpoint_stage(features_df.distinct().join(binary_labels, "doc_id"))
    sample = random_sample(
        labelled_df, random_bits("quality", seed, "doc_id"), max_rows
    ).toArrow()
    return learn_rules(
        {name: numbers(sample[name]) for name in features},
        numbers(sample["bad"]),
        seed=seed,
    )


def apply_rules(
    stats_df: DataFrame, rules: DecisionList, base_rules: BaseRules = BaseRules()
) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` (the first matching learned rule, or null) and ``kept``."""
    rejected_by = rules.first_match(_feature_columns())
    return stats_df.withColumns(
        {
            "base_failed": base_rules.failed(),
            "kept": ~base_rules.failed() & rejected_by.isNull(),
            "rejected_by": rejected_by,
        }
    )


def _feature_columns() -> dict[str, Column]:
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return ratios | {"n_words": F.col("n_words").cast("double")}


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for a batch of texts within a single task."""

    def count_per_row(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    word_rows, words = explode_words(texts)
    word_codes, vocabulary = dictionary_encode(words)
    line_rows, lines = unnest(pc.split_pattern(texts, "\n"))
    has_word = numbers(pc.match_substring_regex(lines, WORD))
    line_rows = line_rows[has_word]
    line_codes = dictionary_encode(lines)[0][has_word]
    counts = {
        "n_words": count_per_row(word_rows),
        "word_chars": count_per_row(
            word_rows, numbers(pc.utf8_length(vocabulary))[word_codes]
        ),
        "n_distinct_words": count_per_row(_distinct_code_rows(word_rows, word_codes)),
        "n_repeat_words": count_per_row(
            word_rows[_in_repeated_window(word_rows, word_codes)]
        ),
        "n_lines": count_per_row(line_rows),
        "n_dup_lines": count_per_row(line_rows)
        - count_per_row(_distinct_code_rows(line_rows, line_codes)),
    }
    data, offsets = to_byte_buffer(texts)
    for name, characters in CHARACTER_COUNTS.items():
        char_mask = data.tobytes().translate(
            bytes(chr(byte) in characters for byte in range(256))
        )
        counts[name] = np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(char_mask, bool)), offsets)
        )
    return counts


def _distinct_code_rows(row_idx: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the row index of each distinct (row, code) pair."""
    pairs = np.sort(row_idx << 32 | codes)
    return pairs[run_start_mask(pairs)] >> 32


def _in_repeated_window(row_idx: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    starts = np.flatnonzero(row_idx[:-2] == row_idx[2:])
    group_ids = row_idx[starts]
    # Refine the groups by the first, second and third word in turn, dropping unique trigrams at each step.
    for shift in range(3):
        keys = group_ids << 32 | codes[starts + shift]
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        is_repeated = ~(is_run_start & np.roll(is_run_start, -1))
        starts = starts[order[is_repeated]]
        group_ids = np.cumsum(is_run_start)[is_repeated]
    is_covered = np.zeros(len(row_idx), bool)
    is_covered[starts] = is_covered[starts + 1] = is_covered[starts + 2] = True
    return is_covered
