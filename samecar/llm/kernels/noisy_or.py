"""Multiple-instance learning: score sentences with logistic regression and combine them with a leaky noisy-OR."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from samecar.llm.kernels.arrays import expand_counts, run_starts
from samecar.llm.kernels.descent import Adam, logit, sigmoid, softplus
from samecar.llm.kernels.sentences import Cues, Sentences
from samecar.llm.kernels.text import slice_batches

BAG_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "label": pa.int32(),
        "sentences": pa.list_(pa.int32()),
        "cues": pa.list_(pa.int32()),
    }
)
SENTENCE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
PREDICTION_SCHEMA = pa.schema(
    {"score": pa.float64(), "sentences": pa.list_(SENTENCE_TYPE)}
)

# Log-odds of a sentence before its cue weights are added.
SENTENCE_BIAS = -7.0
# Prior score of a sentence with one cue known to be toxic. It takes two such cues to flag a text.
SINGLE_CUE_SCORE = 0.35
# Regularization strength: the log-likelihood gain required per unit that a weight deviates from its prior.
PENALTY = 1.0
STEPS = 200


class NoisyOr(NamedTuple):
    """Leaky noisy-OR model: a text is toxic if any sentence is, or through an unmodeled cause (the `leak` term).

    Sentences with no `cues` score zero, so length alone never makes a text toxic.
    """

    cues: Cues
    weights: np.ndarray
    leak: float

    def judge(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        """Return each text's `score` and its `sentences` that score at least `min_score`."""
        sentences = Sentences(texts)
        sentence_ids, cue_ids = sentences.cue_pairs(self.cues)
        group_starts = run_starts(sentence_ids)
        sentence_ids = sentence_ids[group_starts]
        logits = SENTENCE_BIAS + np.add.reduceat(self.weights[cue_ids], group_starts)
        hazard = softplus(self.leak) + np.bincount(
            sentences.doc[sentence_ids], softplus(logits), len(texts)
        )
        scores = sigmoid(logits)
        is_flagged = scores >= min_score
        flagged = pa.StructArray.from_arrays(
            [*sentences.spans(sentence_ids[is_flagged]), scores[is_flagged]],
            type=SENTENCE_TYPE,
        )
        flagged_by_doc = pa.ListArray.from_arrays(
            sentences.doc[sentence_ids[is_flagged]].searchsorted(range(len(texts) + 1)),
            flagged,
        )
        return pa.record_batch(
            [-np.expm1(-hazard), flagged_by_doc], PREDICTION_SCHEMA
        ).to_struct_array()


def make_scorer(model: NoisyOr, min_score: float):
    """Return a function that applies the model to an Arrow text column."""

    def score(texts: pa.Array) -> pa.Array:
        predictions = (
            model.judge(batch["text"], min_score)
            for batch in slice_batches([pa.record_batch({"text": texts})])
        )
        return pa.concat_arrays(
            [pa.array([], pa.struct(PREDICTION_SCHEMA)), *predictions]
        )

    return score


def to_bags(batches: Iterator[pa.RecordBatch], cues: Cues) -> Iterator[pa.RecordBatch]:
    """Replace each example's `text` with its (sentence id, cue id) pairs, stored as two parallel lists."""
    for batch in slice_batches(batches):
        sentences = Sentences(batch["text"])
        sentence_ids, cue_ids = sentences.cue_pairs(cues)
        offsets = np.searchsorted(
            sentences.doc[sentence_ids], np.arange(batch.num_rows + 1)
        )
        columns = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (sentence_ids, cue_ids)
        )
        yield pa.record_batch([batch["draw"], batch["label"], *columns], BAG_SCHEMA)


def fit_noisy_or(bags: pa.Table, cues: Cues, cue_priors: np.ndarray) -> NoisyOr:
    """Fit the cue weights from bag-level labels. Individual sentences are unlabeled.

    `cue_priors` holds the prior probability that each cue is toxic on its own. Without it, one cue per example
    would explain all the labels, and rarer co-occurring words would never be learned.
    """
    labels = bags["label"].to_numpy()
    sentence_lists = bags["sentences"].combine_chunks()
    cue_ids = bags["cues"].combine_chunks().flatten().to_numpy()
    bag_ids = expand_counts(sentence_lists.value_lengths().to_numpy())[0]
    group_starts = run_starts((bag_ids << 32) + sentence_lists.flatten().to_numpy())
    sentence_ids = expand_counts(np.diff(group_starts, append=len(cue_ids)))[0]
    bag_ids = bag_ids[group_starts]
    prior_weights = logit(SINGLE_CUE_SCORE * cue_priors) - SENTENCE_BIAS
    weights = prior_weights.copy()
    leak = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 2)])
    optimizer = Adam([weights, leak], rate=0.3, steps=STEPS)
    for _ in range(STEPS):
        logits = SENTENCE_BIAS + np.add.reduceat(weights[cue_ids], group_starts)
        hazard = softplus(leak) + np.bincount(bag_ids, softplus(logits), len(labels))
        hazard_grad = 1 + labels / np.expm1(-hazard)
        weight_grad = np.bincount(
            cue_ids, (hazard_grad[bag_ids] * sigmoid(logits))[sentence_ids], cues.count
        )
        # Smooth the leak with pseudo-counts of one toxic and two clean examples that have no cues.
        optimizer.step(
            [
                weight_grad + PENALTY * np.tanh(weights - prior_weights),
                (hazard_grad.sum() + 3) * sigmoid(leak) - 1,
            ]
        )
        np.maximum(weights, 0, out=weights)
    return NoisyOr(cues, weights, float(leak[0]))
