"""A character-level CNN, implemented in NumPy, that classifies candidates as secret or not.

A candidate and its context are embedded per character and convolved. The feature maps are
mean-pooled over the value, max-pooled before, within and after it, and fed to one hidden layer.
A holdout set is used to calibrate scores and choose per-kind thresholds that meet a target recall.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillstone.llm.arrays import offsets

BEFORE, VALUE, AFTER = 24, 48, 8
EMBEDDING, KERNEL, FILTERS, HIDDEN = 12, 5, 32, 32
# Cap on the decision threshold, applied even if a higher one would meet the target recall.
MAX_THRESHOLD = 0.9

_INPUT_SEGMENTS = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + VALUE),
    slice(BEFORE + VALUE, None),
)
# Small enough to keep BLAS matrix products single-threaded; threading only slows them down here.
_BATCH_SIZE = 64


class Example(NamedTuple):
    kind: str
    before: str
    value: str
    after: str


def encode(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return rows of character codes and each example's row count. Long values use several rows."""

    def to_bytes(text: str) -> bytes:
        return text.encode("latin-1", errors="replace")

    rows = []
    row_counts = []
    padding = bytes(KERNEL // 2)
    for example in examples:
        before = padding + to_bytes(example.before[-BEFORE:]).rjust(BEFORE, b"\0")
        after = to_bytes(example.after[:AFTER]).ljust(AFTER, b"\0") + padding
        value = to_bytes(example.value).ljust(VALUE, b"\0")
        starts = [*range(0, len(value) - VALUE, VALUE), len(value) - VALUE]
        rows += [before + value[start : start + VALUE] + after for start in starts]
        row_counts.append(len(starts))
    width = BEFORE + VALUE + AFTER + KERNEL - 1
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, width), np.array(
        row_counts, np.int64
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Network:
    """CNN weights with forward and backward passes."""

    def __init__(self, rng: np.random.Generator, dtype=np.float32):
        def init_he_normal(fan_in, fan_out):
            return rng.normal(0, math.sqrt(2 / fan_in), (fan_in, fan_out))

        embedding = rng.normal(0, 0.2, (256, EMBEDDING))
        # Initialize characters of the same class similarly, so training needs fewer examples.
        for dim, is_in_class in enumerate(
            (str.islower, str.isupper, str.isdigit, "aeiouAEIOU".__contains__)
        ):
            embedding[:, dim] = [is_in_class(chr(code)) for code in range(256)]
        weights = {
            "embedding": embedding,
            "filters": init_he_normal(KERNEL * EMBEDDING, FILTERS),
            "filter_bias": np.zeros(FILTERS),
            "hidden": init_he_normal(4 * FILTERS, HIDDEN),
            "hidden_bias": np.zeros(HIDDEN),
            "output": init_he_normal(HIDDEN, 1)[:, 0],
            "output_bias": np.zeros(1),
        }
        self.weights = {name: values.astype(dtype) for name, values in weights.items()}

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        w = self.weights
        embedded = w["embedding"].take(codes, axis=0).reshape(len(codes), -1)
        patches = sliding_window_view(embedded, KERNEL * EMBEDDING, axis=1)[
            :, ::EMBEDDING
        ]
        patches = np.ascontiguousarray(patches)
        features = np.maximum(patches @ w["filters"] + w["filter_bias"], 0)
        value_mask = codes[:, KERNEL // 2 :][:, _INPUT_SEGMENTS[1]] > 0
        pool_weights = (
            value_mask / np.maximum(value_mask.sum(axis=1, keepdims=True), 1)
        ).astype(features.dtype)
        mean = (pool_weights[:, None] @ features[:, _INPUT_SEGMENTS[1]])[:, 0]
        pooled = np.concatenate(
            [mean, *(features[:, segment].max(axis=1) for segment in _INPUT_SEGMENTS)],
            axis=1,
        )
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        return hidden @ w["output"] + w["output_bias"], (
            patches,
            features,
            pool_weights,
            pooled,
            hidden,
        )

    def logits(self, codes: np.ndarray) -> np.ndarray:
        starts = range(0, len(codes), _BATCH_SIZE)
        return np.concatenate(
            [self._forward(codes[start : start + _BATCH_SIZE])[0] for start in starts]
        )

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean logistic loss with respect to each weight array."""
        w = self.weights
        logits, (patches, features, pool_weights, pooled, hidden) = self._forward(codes)
        d_logits = (_sigmoid(logits) - labels) / len(codes)
        d_hidden = np.outer(d_logits, w["output"]) * (hidden > 0)
        d_mean, *d_maxima = np.split(d_hidden @ w["hidden"].T, 4, axis=1)
        d_features = np.zeros_like(features)
        for segment, d_maximum in zip(_INPUT_SEGMENTS, d_maxima):
            np.put_along_axis(
                d_features[:, segment],
                features[:, segment].argmax(axis=1)[:, None],
                d_maximum[:, None],
                1,
            )
        d_features[:, _INPUT_SEGMENTS[1]] += pool_weights[:, :, None] * d_mean[:, None]
        d_features *= features > 0
        d_embedded = np.zeros((*codes.shape, EMBEDDING), features.dtype)
        for offset, kernel_weights in enumerate(
            w["filters"].reshape(KERNEL, EMBEDDING, FILTERS)
        ):
            d_embedded[:, offset : offset + features.shape[1]] += (
                d_features @ kernel_weights.T
            )
        columns = d_embedded.reshape(-1, EMBEDDING).T
        return {
            "embedding": np.stack(
                [np.bincount(codes.ravel(), column, 256) for column in columns], axis=1
            ),
            "filters": (patches.transpose(0, 2, 1) @ d_features).sum(axis=0),
            "filter_bias": d_features.sum(axis=(0, 1)),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ hidden,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def fit(
        self,
        codes: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
        first_moment = dict.fromkeys(self.weights, 0.0)
        second_moment = dict.fromkeys(self.weights, 0.0)
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(codes), size=_BATCH_SIZE)
            learning_rate = (
                0.01 * (1 - step / steps) * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                codes[batch_indices], labels[batch_indices]
            ).items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
                self.weights[name] -= (
                    learning_rate
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )

    def scores(self, examples: Sequence[Example]) -> np.ndarray:
        """Return the maximum logit across each example's encoded rows."""
        if not examples:
            return np.zeros(0)
        codes, row_counts = encode(examples)
        return np.maximum.reduceat(self.logits(codes), offsets(row_counts)[:-1]).astype(
            np.float64
        )


def calibrate(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept for Platt scaling (Platt, 1999) using Newton's method."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs, coefficients = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

    def loss(candidate):
        return np.sum(
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        )

    for _ in range(50):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
        coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(8)), key=loss
        )
    return coefficients


def find_recall_threshold(probabilities: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold up to ``MAX_THRESHOLD`` that meets ``min_recall``.

    ``probabilities`` are the model's predictions for known secrets.
    """
    return min(
        float(np.sort(probabilities)[-math.ceil(min_recall * len(probabilities))]),
        MAX_THRESHOLD,
    )


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its calibration coefficients and per-kind decision thresholds."""

    network: Network
    calibration: np.ndarray
    thresholds: dict[str, float]
    default_threshold: float

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        labels: np.ndarray,
        min_recall: float,
        steps: int,
        seed: int = 0,
    ) -> SecretModel:
        """Train on a stratified 75% split and calibrate on the remaining holdout set."""
        if min(labels.sum(), (~labels).sum()) < 2 or not 0 < min_recall <= 1:
            raise ValueError(
                "training needs two examples of each class, and a recall above 0 up to 1"
            )
        rng = np.random.default_rng(seed)
        is_holdout = np.zeros(len(labels), np.bool_)
        for class_indices in (np.flatnonzero(labels), np.flatnonzero(~labels)):
            is_holdout[rng.permutation(class_indices)[::4]] = True
        network = Network(rng)
        codes, row_counts = encode([examples[i] for i in np.flatnonzero(~is_holdout)])
        network.fit(codes, np.repeat(labels[~is_holdout], row_counts), steps, rng)

        holdout = [examples[i] for i in np.flatnonzero(is_holdout)]
        is_secret = labels[is_holdout]
        scores = network.scores(holdout)
        kinds = np.array([example.kind for example in holdout])[is_secret]
        calibration = calibrate(scores, is_secret)
        probabilities = _sigmoid(np.polyval(calibration, scores[is_secret]))
        thresholds = {
            str(kind): find_recall_threshold(probabilities[kinds == kind], min_recall)
            for kind in set(kinds)
        }
        return cls(
            network,
            calibration,
            thresholds,
            find_recall_threshold(probabilities, min_recall),
        )

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        return _sigmoid(np.polyval(self.calibration, self.network.scores(examples)))

    def threshold(self, kind: str) -> float:
        return self.thresholds.get(kind, self.default_threshold)
