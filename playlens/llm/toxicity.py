"""Toxicity classifier with a counterfactual fairness penalty.

The model is a logistic regression on words and word prefixes. Abuse often names its target, so an unconstrained model
learns to treat identity terms as toxic. To counter this, each labelled sentence containing an identity term is paired
with copies that name another group, and score differences are penalised (counterfactual logit pairing; Garg et al.,
2019). Weights are non-negative, so padding an insult with benign text cannot lower its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.arrays import (
    combine_chunks,
    join_indices,
    numbers,
    index_in,
    unnest,
)
from playlens.functions.draws import random_bits
from playlens.llm.adam import Adam
from playlens.llm.batches import (
    run_start_mask,
    dictionary_encode,
    chunked_text_udf,
    text_chunks,
    explode_words,
)
from playlens.llm.corpus import random_sample, checkpoint_stage, with_fields

# Terms within each tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "american",
        "arab",
        "hispanic",
        "indian",
        "chinese",
        "mexican",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("old", "young", "elderly", "teenage"),
    ("blind", "deaf", "disabled", "autistic"),
)
# Word prefixes of these lengths are also used as features, to match inflected forms.
STEM_LENGTHS = (4, 5, 6, 7)


class _BinaryFeatureMatrix(NamedTuple):
    """A sparse binary document-feature matrix in coordinate (COO) format."""

    row: np.ndarray
    feature: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.feature], self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.feature, values[self.row], self.shape[1])


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model whose features are lowercase words and word prefixes (marked by a trailing ``-``)."""

    features: pa.Array
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            self.bias + _build_feature_matrix(texts, self.features).times(self.weights)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    fairness_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_rows: int = 4000,
    max_bytes: int = 12_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the documents in ``labels`` (doc_id, toxic). ``fairness_weight`` scales the counterfactual penalty.

    The training sample consists of deduplicated, untruncated texts, capped at ``max_rows`` and ``max_bytes`` per
    class. Null labels are ignored, and texts with conflicting labels are treated as toxic.
    """
    sample = _sample_training_data(docs, labels, max_rows, max_bytes, seed)
    return train(
        combine_chunks(sample["text"]),
        numbers(sample["toxic"]),
        fairness_weight,
        identity_terms,
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a document-level ``score`` in [0, 1] and a ``predicted`` column that is 1 if ``score >= threshold``.

    Null and empty texts score the same as texts with no known features. A model fit without labels always scores 0.5.
    """
    scored = with_fields(
        docs,
        chunked_text_udf(lambda texts: {"score": model.scores(texts)}, "score DOUBLE")(
            "text"
        ),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train(
    texts: pa.Array,
    is_toxic: np.ndarray,
    fairness_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    reg_strength: float = 1.0,
    steps: int = 400,
) -> ToxicityModel:
    """Minimise regularised log loss plus ``fairness_weight`` times the squared logit gaps of counterfactual pairs.

    The regulariser is an elastic net that is weaker for features with stronger evidence of toxicity. Class weights
    are balanced, so scores do not depend on the class ratio of the sample.
    """
    features, llr = _select_features(texts, is_toxic)
    x_train = _build_feature_matrix(texts, features)
    pairs = list(generate_counterfactuals(texts.to_pylist(), identity_terms))
    x_orig, x_swapped = (
        _build_feature_matrix(
            pa.array([pair[i] for pair in pairs], pa.string()), features
        )
        for i in range(2)
    )

    weights = np.zeros(len(features))
    bias = np.zeros(1)
    penalty = reg_strength * (4 / llr) ** 2
    sample_weights = np.where(
        is_toxic, (~is_toxic).sum() / max(is_toxic.sum(), 1) or 1, 1
    )
    optimizer = Adam([weights, bias], rate=0.2, steps=steps)
    for _ in range(steps):
        errors = sample_weights * (_sigmoid(bias + x_train.times(weights)) - is_toxic)
        logit_gap_grad = (
            2 * fairness_weight * (x_orig.times(weights) - x_swapped.times(weights))
        )
        fairness_grad = x_orig.transposed_times(
            logit_gap_grad
        ) - x_swapped.transposed_times(logit_gap_grad)
        weight_grad = (
            x_train.transposed_times(errors) + fairness_grad + penalty * (1 + weights)
        )
        optimizer.step([weight_grad, errors.sum(keepdims=True) + 0.1 * bias])
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(
        features.filter(weights > 0), weights[weights > 0], float(bias[0])
    )


def generate_counterfactuals(
    texts: Sequence[str | None],
    identity_terms: Sequence[Sequence[str]],
    max_variants: int = 3,
) -> Iterator[tuple[str, str]]:
    """Yield lowercase (sentence, counterfactual) pairs for each sentence that contains an identity term.

    Each sentence gets up to ``max_variants`` counterfactuals, with substitute terms chosen round-robin.
    """
    substitutes = {
        term: [t for t in group if t != term]
        for group in identity_terms
        for term in group
        if group[1:]
    }
    offset = 0
    for text in filter(None, texts):
        for sentence in re.split(r"[.!?\n]+", text.lower()):
            if substitutes.keys().isdisjoint(re.findall(r"\w+", sentence)):
                continue
            tokens = re.split(r"(\w+)", sentence)
            variants = (
                "".join(
                    (
                        substitutes[tok][i % len(substitutes[tok])]
                        if tok in substitutes
                        else tok
                    )
                    for tok in tokens
                )
                for i in range(offset, offset + max_variants)
            )
            yield from ((sentence, variant) for variant in dict.fromkeys(variants))
            offset += max_variants


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_features(
    texts: pa.Array, features: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return distinct (row, feature) index pairs and the feature names, restricted to ``features`` if given."""
    row_idx, words = explode_words(texts)
    codes, vocabulary = dictionary_encode(words)
    vocab_idx, terms = unnest(
        pc.split_pattern_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+")
    )
    lengths = numbers(pc.utf8_length(terms))
    vocab_idx_chunks = [vocab_idx[lengths > 0]]
    name_chunks = [terms.filter(lengths > 0)]
    for stem_length in STEM_LENGTHS:
        vocab_idx_chunks.append(vocab_idx[lengths >= stem_length])
        stems = pc.utf8_slice_codeunits(
            terms.filter(lengths >= stem_length), 0, stem_length
        )
        name_chunks.append(pc.utf8_rpad(stems, stem_length + 1, "-"))
    vocab_idx = np.concatenate(vocab_idx_chunks)
    names = pa.concat_arrays(name_chunks).cast(pa.string())
    feature_idx, features = (
        dictionary_encode(names)
        if features is None
        else (index_in(names, features), features)
    )

    matched = np.flatnonzero(feature_idx >= 0)
    matched = matched[np.argsort(vocab_idx[matched])]
    words_with_features = np.flatnonzero(
        np.bincount(vocab_idx[matched], minlength=len(vocabulary))[codes]
    )
    word_idx, match_idx = join_indices(codes[words_with_features], vocab_idx[matched])
    pairs = np.sort(
        row_idx[words_with_features[word_idx]] << 32 | feature_idx[matched[match_idx]]
    )
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF, features


def _build_feature_matrix(texts: pa.Array, features: pa.Array) -> _BinaryFeatureMatrix:
    coords = [np.empty((2, 0), np.int64)]
    for rows in text_chunks(texts):
        row_idx, feature_idx, _ = _extract_features(texts[rows], features)
        coords.append(np.stack([row_idx + rows.start, feature_idx]))
    return _BinaryFeatureMatrix(*np.hstack(coords), (len(texts), len(features)))


def _select_features(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the features associated with toxic texts and the log-likelihood ratio (LLR) of each one's class counts."""
    if is_toxic.all() or not is_toxic.any():
        return pa.array([], pa.string()), np.empty(0)
    counts = []
    for rows in text_chunks(texts):
        row_idx, feature_idx, names = _extract_features(texts[rows])
        n_pos, n_docs = (
            np.bincount(feature_idx, w, len(names)).astype(float)
            for w in (is_toxic[rows][row_idx], None)
        )
        counts.append(pa.table({"name": names, "hits": n_pos, "seen": n_docs}))
    totals = (
        pa.concat_tables(counts)
        .group_by("name", use_threads=False)
        .aggregate([("hits", "sum"), ("seen", "sum")])
    )
    n_pos, n_docs = numbers(totals["hits_sum"]), numbers(totals["seen_sum"])
    n_neg, base_rate = n_docs - n_pos, is_toxic.mean()
    llr = sum(
        n * np.log(np.maximum(n, 1) / (n_docs * p))
        for n, p in ((n_pos, base_rate), (n_neg, 1 - base_rate))
    )
    is_selected = (n_pos >= 2) & (n_pos * (1 - base_rate) > 2 * n_neg * base_rate)
    return combine_chunks(totals["name"]).filter(is_selected), llr[is_selected]


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample on text hashes and sizes first, so that only the selected texts are shuffled and collected."""
    text_col = F.coalesce("text", F.lit(""))
    texts = docs.select(
        "doc_id",
        text_col.alias("text"),
        random_bits("toxicity", seed, text_col).alias("draw"),
    )
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
    )
    sizes = texts.select("doc_id", "draw", F.octet_length("text").alias("size")).filter(
        F.col("size") <= max_bytes
    )
    labelled = checkpoint_stage(
        sizes.join(doc_labels, "doc_id")
        .groupBy("draw", "size")
        .agg(F.max("toxic").alias("toxic"))
    )

    benign, toxic = (
        random_sample(labelled.filter(cond), F.col("draw"), max_rows)
        for cond in ("NOT toxic", "toxic")
    )
    cum_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    keys = (
        benign.union(toxic)
        .withColumn("total", cum_bytes)
        .filter(F.col("total") <= max_bytes)
        .select("draw", "toxic")
    )
    # Safe to broadcast: there are at most 2 * max_rows sampled hashes.
    sample = (
        texts.join(F.broadcast(keys), "draw").select("draw", "text", "toxic").distinct()
    )
    return sample.toArrow().sort_by("draw")
