"""Topic modeling of store descriptions with online latent Dirichlet allocation (LDA)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.text import tokens
from playlens.operators import text
from playlens.operators.relational import create_literal_table
from playlens.operators.tiles import compute_block_count
from playlens.scratch import materialize

PASSES = 5
LEARNING_OFFSET = 50
LEARNING_DECAY = 0.7
DOCUMENTS_PER_UPDATE = 10_000
MAX_UPDATES = 500
DOCUMENTS_PER_TASK = 20_000


@dataclass(frozen=True)
class Topics:
    """A fitted topic model. ``documents`` holds the input rows with ``text`` replaced by an array of topic ``weights``."""

    k: int
    vocabulary: list[str]
    model: LDAModel | None
    documents: DataFrame

    def weights(self) -> DataFrame:
        """Return one row per document and ``topic``. Each document's weights sum to 1."""
        return self.documents.selectExpr(
            "*", "posexplode_outer(weights) AS (topic, weight)"
        ).drop("weights")

    def dominant(self) -> DataFrame:
        """Return each document's topics with a weight above ``1 / k``, ranked from 1."""
        sort_expr = "sort_array(transform(weights, (weight, topic) -> struct(-weight AS lightness, topic AS topic)))"
        ranked = self.documents.selectExpr(
            "appid", f"posexplode({sort_expr}) AS (place, entry)"
        ).selectExpr(
            "appid", "entry.topic", "-entry.lightness AS weight", "place + 1 AS rank"
        )
        return ranked.filter(f"round(weight, 9) > round(1D / {self.k}, 9)")

    def top_words(self, n: int = 20) -> DataFrame:
        """Return each topic's ``n`` most probable terms."""
        rows = []
        for topic, counts in enumerate(
            self.model.topicsMatrix().toArray().T if self.model else []
        ):
            probs = counts / counts.sum()
            top_terms = (-probs).argsort(kind="stable")[:n]
            rows += [
                (topic, rank, self.vocabulary[term], probs[term])
                for rank, term in enumerate(top_terms, 1)
            ]
        return create_literal_table(
            self.documents.sparkSession,
            rows,
            "topic INT, rank INT, term STRING, weight DOUBLE",
        )


def fit(
    documents: DataFrame,
    stop_words: DataFrame,
    k: int = 50,
    vocab_size: int = 1000,
    seed: int = 0,
) -> Topics:
    """Fit ``k`` topics over up to ``vocab_size`` terms. Documents with no in-vocabulary terms get uniform weights."""
    documents = materialize(documents.fillna({"text": ""}))
    passthrough_cols = [name for name in documents.columns if name != "text"]
    vocabulary = text.vocabulary(documents, stop_words, vocab_size)
    if not vocabulary:
        return Topics(
            k,
            vocabulary,
            None,
            documents.selectExpr(
                *passthrough_cols, f"array_repeat(1D / {k}, {k}) AS weights"
            ),
        )

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="tokens", outputCol="features"
    )
    vectorized = vectorizer.transform(
        documents.withColumn("tokens", tokens(F.lower("text")))
    ).select(*passthrough_cols, "features")
    # Mini-batches are sampled per partition, so partitioning and row order must depend only on the documents.
    n_documents = documents.count()
    n_partitions = compute_block_count(n_documents, DOCUMENTS_PER_TASK, at_least=8)
    corpus = (
        materialize(vectorized)
        .repartition(n_partitions, "appid")
        .sortWithinPartitions("appid")
    )

    n_updates = min(
        compute_block_count(
            PASSES * n_documents, DOCUMENTS_PER_UPDATE, at_least=2 * PASSES
        ),
        MAX_UPDATES,
    )
    model = LDA(
        k=k,
        optimizer="online",
        maxIter=n_updates,
        subsamplingRate=PASSES / n_updates,
        learningOffset=LEARNING_OFFSET,
        learningDecay=LEARNING_DECAY,
        docConcentration=[1 / k],
        topicConcentration=1 / k,
        optimizeDocConcentration=False,
        seed=seed,
    ).fit(corpus)
    weights = F.transform(
        vector_to_array("topicDistribution"),
        lambda weight: F.when(weight > 0, weight).otherwise(1 / k),
    )
    return Topics(
        k,
        vocabulary,
        model,
        model.transform(corpus).select(*passthrough_cols, weights.alias("weights")),
    )
