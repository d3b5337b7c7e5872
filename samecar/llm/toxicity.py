"""Detect toxic documents and sentences using only document-level labels.

A single toxic sentence makes a document toxic, regardless of the surrounding text. This is modelled as
multiple-instance learning: each sentence gets a probability from its cue features, and the document score is the
noisy-OR of those probabilities. Fitting that score to the document labels trains the sentence model, which then
identifies the toxic sentences. There is no built-in word list, and scoring requires no shuffle.
"""

from __future__ import annotations

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from samecar.llm import corpus, examples
from samecar.llm.kernels import noisy_or, sentences
from samecar.llm.kernels.descent import logit, sigmoid

MAX_CUES = 30_000
THRESHOLD = 0.5
MIN_SENTENCE_SCORE = 0.25
# Prior probability that a feature is inherently toxic, and its rate in clean text relative to other features.
CUE_PRIOR = 1e-5
BENIGN_USE_RATE = 0.05
MIN_CUE_PROBABILITY = 0.01
# Word occurrences are bursty, so cap how many one document can contribute to a feature.
OCCURRENCES_PER_EXAMPLE = 2
# Neighbours are tracked in a 64-bit mask; a feature's context is diverse if at least this many bits are set.
CONTEXT_DIVERSITY_THRESHOLD = 32


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = examples.MAX_EXAMPLES,
    max_bytes: int = examples.MAX_EXAMPLE_BYTES,
    max_cues: int = MAX_CUES,
) -> noisy_or.NoisyOr:
    """Fit a model with at most `max_cues` weights on a sample from `examples.sample_labelled_documents`.

    `labels` has `doc_id` and `label` (1 is toxic). Features come from the text only. If the sample is missing a
    class, every document is scored with the smoothed fraction of toxic examples, which is 1/3 for an empty sample.
    """
    sample_df = corpus.materialize_and_release_shuffles(
        examples.sample_labelled_documents(docs, labels, max_examples, max_bytes)
    )
    candidates = _select_candidate_cues(sample_df, max_cues)
    cues = sentences.Cues(candidates["feature"].to_numpy())
    bags = sample_df.mapInArrow(
        partial(noisy_or.to_bags, cues=cues), from_arrow_schema(noisy_or.BAG_SCHEMA)
    )
    return noisy_or.fit_noisy_or(
        bags.toArrow().sort_by("draw"), cues, sigmoid(candidates["log_odds"].to_numpy())
    )


def score_toxicity(
    docs: DataFrame,
    model: noisy_or.NoisyOr,
    min_sentence_score: float = MIN_SENTENCE_SCORE,
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and the flagged `sentences` for every row, including duplicates.

    Each sentence has a `score`, a `start` and an exclusive `end`, in code points from its first to its last word.
    Null or empty text has no sentences and gets the same score as any other text without cues.
    """
    score_udf = F.arrow_udf(
        noisy_or.make_scorer(model, min_sentence_score),
        from_arrow_schema(noisy_or.PREDICTION_SCHEMA),
    )
    return (
        corpus.wrap_documents(docs)
        .select("doc_id", score_udf("text").alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def _select_candidate_cues(sample_df: DataFrame, max_cues: int) -> pa.Table:
    """Return each candidate `feature` with the `log_odds` that it is inherently toxic, in descending order.

    The null hypothesis is that it appears in toxic documents by chance. Occurrences with the same neighbours count
    once; otherwise every rare word in a heavily duplicated toxic document would look toxic.
    """
    feature_counts = sample_df.mapInArrow(
        sentences.count_features, from_arrow_schema(sentences.FEATURE_COUNT_SCHEMA)
    )
    observation = Observation()
    feature_totals = corpus.materialize_and_release_shuffles(
        feature_counts.groupBy("feature")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.least(
                F.bit_count(F.bit_or("before")), F.bit_count(F.bit_or("after"))
            ).alias("company"),
        )
        .observe(observation, F.expr("sum(toxic) / sum(toxic + clean) AS chance"))
        .where("toxic > 0")
    )
    base_rate = observation.get["chance"]
    if base_rate in (None, 0, 1):
        return pa.schema(
            {"feature": pa.int64(), "log_odds": pa.float64()}
        ).empty_table()
    toxic_count = F.col("toxic")
    context_diversity = F.col("company")
    effective_count = F.greatest(
        F.least(OCCURRENCES_PER_EXAMPLE * toxic_count, context_diversity),
        F.when(context_diversity >= CONTEXT_DIVERSITY_THRESHOLD, toxic_count),
    )
    log_odds = (
        effective_count * math.log((1 - BENIGN_USE_RATE * (1 - base_rate)) / base_rate)
        + F.col("clean") * math.log(BENIGN_USE_RATE)
        + logit(CUE_PRIOR)
    )
    candidates = feature_totals.select("feature", log_odds.alias("log_odds")).where(
        F.col("log_odds") >= logit(MIN_CUE_PROBABILITY)
    )
    return candidates.orderBy(F.desc("log_odds"), "feature").limit(max_cues).toArrow()
