"""Language identification with a byte-level recurrent network whose predictions are mean-pooled per document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import numbers
from playlens.functions.draws import random_bits
from playlens.llm.adam import Adam
from playlens.llm.batches import (
    chunked_text_udf,
    concat_ranges,
    find_runs,
    to_byte_buffer,
)
from playlens.llm.corpus import sample_prefilter, checkpoint_stage, with_fields
from playlens.llm.gru import PAD, ByteTagger

UNDETERMINED = "und"

# Window length in bytes, and number of windows per batch.
_WINDOW, _LANES = 128, 512
_TRAINING_WINDOW, _TRAINING_LANES = 48, 96


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...] = ()
    tagger: ByteTagger | None = None

    def label_bytes(self, text: str) -> list[str]:
        """Predict the language of each UTF-8 byte, showing where a mixed-language text switches language."""
        data = np.frombuffer(text.encode(), np.uint8)
        if not self.languages or not len(data):
            return [UNDETERMINED] * len(data)
        starts = np.arange(0, len(data), _WINDOW)
        predictions = self.tagger.probabilities(
            _padded_windows(data, starts, len(data), _WINDOW)
        ).argmax(axis=0)
        return [self.languages[label] for label in predictions.T.ravel()[: len(data)]]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte probability for each text and language, or 0 for an empty text."""
        data, offsets = to_byte_buffer(texts)
        sizes = np.diff(offsets)
        window_counts = -(-sizes // _WINDOW)
        row_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[row_indices] + _WINDOW * concat_ranges(0, window_counts)
        stops = offsets[row_indices + 1]
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(row_indices), _LANES):
            batch = slice(batch_start, batch_start + _LANES)
            probs = self.tagger.probabilities(
                _padded_windows(data, starts[batch], stops[batch], _WINDOW)
            )
            np.add.at(prob_sums, row_indices[batch], probs.sum(axis=1).T)
        return prob_sums / np.maximum(sizes, 1)[:, None]


def fit_languages(
    labelled_docs: DataFrame,
    max_rows: int = 4000,
    excerpt_chars: int = 1000,
    units: int = 8,
    steps: int = 300,
    balance: float = 0.5,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, ignoring documents with a null ``lang`` or no letters.

    The training sample has one random excerpt of up to ``excerpt_chars`` from each of at most ``max_rows`` documents,
    and is roughly balanced across languages. Increase ``units`` for more than a handful of languages.

    Training batches sample languages in proportion to their document counts at ``balance=0``, and uniformly at 1.
    Values in between learn low-resource languages without letting a stray label on a few documents displace the real one.
    """
    sample = _sample_excerpts(labelled_docs, max_rows, excerpt_chars, seed)
    if not len(sample):
        return LanguageModel()
    languages = numbers(sample["lang"])
    lang_starts, row_counts = find_runs(languages)
    data, offsets = to_byte_buffer(sample["excerpt"])
    sampling_weights = numbers(sample["count"])[lang_starts] ** (1.0 - balance)
    rng = np.random.default_rng(seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.choice(
            len(lang_starts),
            _TRAINING_LANES,
            p=sampling_weights / sampling_weights.sum(),
        )
        row_indices = lang_starts[labels] + rng.integers(row_counts[labels])
        starts = rng.integers(offsets[row_indices], offsets[row_indices + 1])
        return (
            _padded_windows(data, starts, offsets[row_indices + 1], _TRAINING_WINDOW),
            labels,
        )

    tagger = ByteTagger.untrained(len(lang_starts), units, rng)
    optimizer = Adam(tagger, rate=0.05, steps=steps)
    for _ in range(steps):
        # Splice two samples into some windows, so the network learns to label positions rather than whole windows.
        (head, head_labels), (tail, tail_labels) = sample_batch(), sample_batch()
        in_head = np.arange(_TRAINING_WINDOW)[:, None] < rng.integers(
            4 * _TRAINING_WINDOW, size=_TRAINING_LANES
        )
        _, gradients = tagger.gradients(
            np.where(in_head, head, tail), np.where(in_head, head_labels, tail_labels)
        )
        optimizer.step(gradients)
    return LanguageModel(tuple(languages[lang_starts]), tagger)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its mean-pooled probability ``score``, computed from the full text and no other column.

    Text that is null or has no letters gets ``und`` and 0, as does all text if the model has no languages.
    Ties are broken by language name, in ascending order.
    """

    def predict(texts: pa.Array) -> dict[str, np.ndarray]:
        probs = np.zeros((len(texts), len(model.languages) + 1))
        if model.languages:
            probs[:, 1:] = model.probabilities(texts)
        languages = np.array([UNDETERMINED, *model.languages], object)
        return {
            "lang_pred": languages[probs.argmax(axis=1)],
            "score": probs.max(axis=1).round(5).clip(0, 1),
        }

    return with_fields(
        docs,
        chunked_text_udf(predict, "lang_pred STRING, score DOUBLE")(
            F.when(_has_letter(), F.col("text"))
        ),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose language is identified with a score of at least ``min_score``. Columns are unchanged.

    A model with no languages cannot score text, so in that case every document containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    scored = with_language(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("document.*")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _padded_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray | int, length: int
) -> np.ndarray:
    """Return bytes of shape (position, window), padding each window from its stop offset onwards."""
    indices = starts + np.arange(length)[:, None]
    return np.where(indices < stops, data.take(indices, mode="clip"), np.uint8(PAD))


def _sample_excerpts(
    labelled_docs: DataFrame, max_rows: int, excerpt_chars: int, seed: int
) -> pa.Table:
    """Sample excerpts, sorted by language. Random keys are scaled by each language's ``count`` to balance the classes."""
    lang = F.col("lang").cast("string").alias("lang")
    random_key = random_bits("language", seed, "doc_id", "text")
    with_lang = labelled_docs.select(lang, "text", random_key.alias("bits")).filter(
        F.col("lang").isNotNull()
    )
    with_counts = with_lang.join(
        checkpoint_stage(with_lang.groupBy("lang").count()), "lang"
    )
    candidates = with_counts.filter(
        sample_prefilter(F.col("bits"), max_rows, F.col("count")) & _has_letter()
    )
    start = (
        F.pmod("bits", F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    scaled_key = (F.col("bits") / 2.0**64 + 0.5) * F.col("count")
    excerpt = F.substring("text", start, excerpt_chars)
    excerpts = candidates.select(
        "lang", "count", scaled_key.alias("draw"), excerpt.alias("excerpt")
    ).distinct()
    return (
        excerpts.orderBy("draw", "lang")
        .limit(max_rows)
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
