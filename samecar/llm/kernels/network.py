"""A two-layer neural network over pooled word vectors, calibrated with temperature scaling."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from samecar.llm.kernels.descent import Adam, sigmoid, softplus
from samecar.llm.kernels.random_indexing import pool_word_vectors
from samecar.llm.kernels.text import slice_batches

EXAMPLE_SCHEMA = pa.schema(
    {"draw": pa.int64(), "label": pa.int32(), "pooled": pa.binary()}
)
HIDDEN_UNITS = 32
STEPS = 1500
BATCH_ROWS = 128
WEIGHT_DECAY = 1e-3
# Gaussian noise on the standardized inputs prevents overfitting when there are only a few hundred examples.
INPUT_NOISE = 0.5
CALIBRATION_EVERY = 5
TEMPERATURES = np.geomspace(0.1, 10, 201)


class Network(NamedTuple):
    """Standardizes its inputs, applies one hidden layer and divides the logit by `temperature`."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1 for each row."""
        return _forward((inputs - self.centre) / self.scale, self.layers)[1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.logits(inputs) / self.temperature)


def fit_network(inputs: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Train the layers on a stratified 80% split and fit the temperature on the holdout rows.

    If either class is missing, the network always predicts the smoothed positive rate.
    """
    num_features = inputs.shape[1]
    num_positives = int(labels.sum())
    if not 0 < num_positives < len(labels):
        prior = np.log([(num_positives + 1) / (len(labels) - num_positives + 1)])
        return Network(
            np.zeros(num_features),
            np.ones(num_features),
            [np.zeros((num_features, 1)), np.zeros(1), np.zeros(1), prior],
        )
    rank_in_class = np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
    is_holdout = rank_in_class % CALIBRATION_EVERY == 0
    train_inputs = inputs[~is_holdout]
    mean = train_inputs.mean(axis=0)
    scale = train_inputs.std(axis=0) + 1e-3
    network = Network(
        mean,
        scale,
        _fit_layers((train_inputs - mean) / scale, labels[~is_holdout], seed),
    )
    return network._replace(
        temperature=fit_temperature(
            network.logits(inputs[is_holdout]), labels[is_holdout]
        )
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if either class is missing.

    Targets are smoothed as in Platt scaling; otherwise perfect classification would drive the temperature to zero.
    """
    num_positives = labels.sum()
    if not 0 < num_positives < len(labels):
        return 1.0
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    return float(
        min(
            TEMPERATURES,
            key=lambda t: np.mean(softplus(logits / t) - targets * logits / t),
        )
    )


def pool_examples(
    batches: Iterator[pa.RecordBatch], vectors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replace each example's `text` with its `pooled` vector."""
    for batch in slice_batches(batches):
        pooled = [row.tobytes() for row in pool_word_vectors(batch["text"], vectors)]
        yield pa.record_batch([batch["draw"], batch["label"], pooled], EXAMPLE_SCHEMA)


def make_scorer(vectors: np.ndarray, network: Network):
    """Return a function that scores an Arrow text column by pooling word vectors and applying the network."""

    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        scores = (
            network.probabilities(pool_word_vectors(batch["text"], vectors))
            for batch in batches
        )
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score


def _forward(
    inputs: np.ndarray, layers: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _fit_layers(inputs: np.ndarray, labels: np.ndarray, seed: int) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    num_features = inputs.shape[1]
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS))
    output_weights = rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS)
    layers = [hidden_weights, np.zeros(HIDDEN_UNITS), output_weights, np.zeros(1)]
    optimizer = Adam(layers, rate=0.01, steps=STEPS)
    for batch_idx in rng.integers(len(labels), size=(STEPS, BATCH_ROWS)):
        noisy_inputs = inputs[batch_idx] + INPUT_NOISE * rng.standard_normal(
            (BATCH_ROWS, num_features)
        )
        hidden, logits = _forward(noisy_inputs, layers)
        logit_grad = (sigmoid(logits) - labels[batch_idx]) / BATCH_ROWS
        hidden_grad = np.outer(logit_grad, output_weights) * (hidden > 0)
        optimizer.step(
            [
                noisy_inputs.T @ hidden_grad + WEIGHT_DECAY * hidden_weights,
                hidden_grad.sum(axis=0),
                hidden.T @ logit_grad + WEIGHT_DECAY * output_weights,
                logit_grad.sum(keepdims=True),
            ]
        )
    return layers
