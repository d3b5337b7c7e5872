"""Classify documents as well-formed prose or low-quality text.

Word vectors are learned without labels by random indexing over the whole corpus, then pooled per document. A
two-layer network is trained on a bounded sample of labelled documents, and its output is calibrated into a
probability by temperature scaling on held-out examples. The model is about 8 MB regardless of corpus size, and
scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from samecar.llm import corpus, examples
from samecar.llm.kernels import network, random_indexing

THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the quality classifier trained on them."""

    vectors: np.ndarray
    classifier: network.Network

    def score(self, text: Column) -> Column:
        """Return the predicted probability of label 1. `text` must not be null."""
        return F.arrow_udf(
            network.make_scorer(self.vectors, self.classifier), "double"
        )(text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = examples.MAX_EXAMPLES,
    max_bytes: int = examples.MAX_EXAMPLE_BYTES,
    seed: int = 0,
) -> QualityModel:
    """Learn word vectors from all `docs`, and train the classifier on `examples.sample_labelled_documents`.

    `labels` has `doc_id` and `label` (1 is high quality). Text is the only feature. If the sample is missing a
    class, every text is scored with the smoothed fraction of positive examples, which is 0.5 for an empty sample.
    """
    vectors = learn_word_vectors(docs)
    sample = examples.sample_labelled_documents(docs, labels, max_examples, max_bytes)
    pooled = sample.mapInArrow(
        partial(network.pool_examples, vectors=vectors),
        from_arrow_schema(network.EXAMPLE_SCHEMA),
    )
    table = pooled.toArrow().sort_by("draw")
    features = np.frombuffer(b"".join(table["pooled"].to_pylist()), np.float32).reshape(
        -1, random_indexing.POOLED_SIZE
    )
    return QualityModel(
        vectors, network.fit_network(features, table["label"].to_numpy(), seed)
    )


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn word vectors from co-occurrences in `docs`. Integer sums make the result independent of partitioning."""
    schema = from_arrow_schema(random_indexing.CONTEXT_SUM_SCHEMA)
    partial_sums = (
        corpus.wrap_documents(docs)
        .select("text")
        .mapInArrow(random_indexing.sum_contexts, schema)
    )
    totals = partial_sums.groupBy("part").applyInArrow(
        random_indexing.add_parts, schema
    )
    return random_indexing.build_word_vectors(totals.toArrow())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score` (0 to 1) for every row. Null, empty and blank texts all get the same score."""
    return corpus.wrap_documents(docs).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, with all their columns."""
    return docs.where(model.score(corpus.text_or_empty()) >= threshold)
