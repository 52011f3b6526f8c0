"""A single-layer causal self-attention language model over subword IDs, with backpropagation, in NumPy.

Each position attends to itself and earlier positions in its window. Attention scores are the dot product of a
learned query with their embeddings, plus a learned relative position bias. The position's embedding and context
vector predict the class of the next subword; within a class, subwords follow their corpus frequencies. This keeps
the softmax small while still giving a normalized distribution over the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tracklake.llm.arrays import RaggedArray, concat_ranges, lengths_to_offsets

# Clip exponents to this magnitude so that a float32 softmax cannot overflow or have a zero denominator.
_MAX_EXPONENT = 40.0


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. With the defaults, training and scoring process about a million subwords per second per core.

    A window has ``overlap`` context positions followed by ``stride`` positions that each predict the next subword.
    The ``embedded`` most frequent subwords have their own embedding; the rest share their class embedding.
    """

    width: int = 8
    classes: int = 16
    overlap: int = 4
    stride: int = 12
    embedded: int = 2048

    @property
    def window(self) -> int:
        return self.overlap + self.stride

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.width, self.embedded + self.classes),
            "query": (self.width, self.width),
            "distance_bias": (self.window,),
            "output": (self.classes, 2 * self.width),
        }

    def unpack(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector into views shaped like the model's parameter matrices."""
        ends = lengths_to_offsets([np.prod(shape) for shape in self.shapes.values()])
        return {
            name: vector[a:b].reshape(shape)
            for (name, shape), a, b in zip(self.shapes.items(), ends, ends[1:])
        }


@dataclass(frozen=True)
class Windows:
    """Sliding windows over tokenized documents.

    Every subword and each document's end-of-sequence (EOS) token is a target in exactly one window.
    Each row of ``spans`` holds a window plus the next subword.
    """

    spans: np.ndarray
    target_counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def over(cls, token_ids: RaggedArray, eos_id: int, config: Architecture) -> Windows:
        """Split documents into windows, padding the initial context and the last window with EOS tokens."""
        window_counts = token_ids.lengths // config.stride + 1
        doc_offsets = lengths_to_offsets(
            window_counts * config.stride + config.overlap + 1
        )
        padded_ids = np.full(doc_offsets[-1] + config.window + 1, eos_id, np.int32)
        for doc_index, (start, length) in enumerate(
            zip(doc_offsets + config.overlap + 1, token_ids.lengths)
        ):
            padded_ids[start : start + length] = token_ids[doc_index]
        doc_indices = np.repeat(np.arange(len(token_ids)), window_counts)
        window_offsets = (
            concat_ranges(np.zeros_like(window_counts), window_counts) * config.stride
        )
        spans = sliding_window_view(padded_ids, config.window + 1)[
            doc_offsets[doc_indices] + window_offsets
        ]
        return cls(
            spans,
            np.minimum(
                token_ids.lengths[doc_indices] + 1 - window_offsets, config.stride
            ),
            doc_indices,
        )

    def __len__(self) -> int:
        return len(self.owners)

    def batches(
        self, batch_size: int, rng: np.random.Generator | None = None
    ) -> Iterator[Windows]:
        order = rng.permutation(len(self)) if rng else np.arange(len(self))
        for start in range(0, len(self), batch_size):
            indices = order[start : start + batch_size]
            yield Windows(
                self.spans.take(indices, axis=0),
                self.target_counts[indices],
                self.owners[indices],
            )


@dataclass(frozen=True)
class AttentionModel:
    """Learned weights, plus each subword's embedding index, class and within-class log probability."""

    sizes: Architecture
    rows: np.ndarray
    classes: np.ndarray
    log_within_class: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, config: Architecture, counts: np.ndarray, classes: np.ndarray, seed: int
    ) -> AttentionModel:
        """Initialize a model with random weights from subword counts and classes. The last ID is the EOS token."""
        embedding_indices = config.embedded + classes
        frequent_ids = np.argsort(-counts, kind="stable")[: config.embedded]
        embedding_indices[frequent_ids] = np.arange(len(frequent_ids))
        smoothed_counts = counts + 0.1
        log_within_class = np.log(
            smoothed_counts / np.bincount(classes, smoothed_counts)[classes]
        )
        param_count = sum(np.prod(shape) for shape in config.shapes.values())
        weights = (
            np.random.default_rng(seed).normal(0, 0.1, param_count).astype(np.float32)
        )
        return cls(config, embedding_indices, classes, log_within_class, weights)

    @property
    def end_id(self) -> int:
        return len(self.rows) - 1

    @cached_property
    def matrices(self) -> dict[str, np.ndarray]:
        return self.sizes.unpack(self.weights)

    def with_weights(self, weights: np.ndarray) -> AttentionModel:
        return replace(self, weights=weights.astype(self.weights.dtype))

    def log_probabilities(
        self, token_ids: RaggedArray, batch_windows: int = 1000
    ) -> np.ndarray:
        """Return the natural log probability of each document, including its EOS token."""
        windows = Windows.over(token_ids, self.end_id, self.sizes)
        window_logp = [
            _ForwardPass(self, batch).log_class_probabilities()
            for batch in windows.batches(batch_windows)
        ]
        class_logp = np.bincount(
            windows.owners, np.concatenate(window_logp), len(token_ids)
        )
        return (
            class_logp
            + token_ids.sums(self.log_within_class[token_ids.values])
            + self.log_within_class[self.end_id]
        )

    def gradient(self, windows: Windows) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood of the windows' targets."""
        return _ForwardPass(self, windows).gradient()


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weight vector in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)


class _ForwardPass:
    """Forward pass over a batch of windows that caches activations for the backward pass.

    The batch dimension is the last axis of every array, so operations vectorize over long rows. The causal mask
    is applied by slicing: attention weights for future positions are never computed and stay zero.
    """

    def __init__(self, model: AttentionModel, windows: Windows):
        config = model.sizes
        params = model.matrices
        batch_size = len(windows)
        spans = windows.spans.T.astype(np.intp, order="C")
        dtype = model.weights.dtype
        self.model = model
        self.rows = model.rows.take(spans[:-1])
        self.is_target = (
            np.arange(config.stride)[:, None] < windows.target_counts
        ).astype(dtype)

        # Stack the embeddings of all positions (`seen`) on the context vectors of the query positions (`gathered`).
        state = np.empty((2 * config.width, config.window, batch_size), dtype)
        self.seen = params["embedding"].take(
            self.rows, axis=1, out=state[: config.width], mode="clip"
        )
        self.gathered = state[config.width :, config.overlap :]
        self.features = state[:, config.overlap :].reshape(2 * config.width, -1)
        self.queries = (params["query"] @ self.features[: config.width]).reshape(
            self.gathered.shape
        )

        self.attention = np.zeros((config.stride, config.window, batch_size), dtype)
        for step, key_count in self._steps():
            scores = np.einsum(
                "dw,djw->jw", self.queries[:, step], self.seen[:, :key_count]
            )
            scores += params["distance_bias"][key_count - 1 :: -1, None]
            exp_scores = _clipped_exp(scores)
            attention = np.multiply(
                exp_scores,
                1 / exp_scores.sum(axis=0),
                out=self.attention[step, :key_count],
            )
            np.einsum(
                "jw,djw->dw",
                attention,
                self.seen[:, :key_count],
                out=self.gathered[:, step],
            )

        self.odds = _clipped_exp(params["output"] @ self.features)
        self.totals = self.odds.sum(axis=0)
        target_classes = model.classes.take(spans[config.overlap + 1 :]).ravel()
        self.right = target_classes * len(self.totals) + np.arange(len(self.totals))

    def log_class_probabilities(self) -> np.ndarray:
        logp = np.log(self.odds.take(self.right) / self.totals).reshape(
            self.is_target.shape
        )
        return (logp * self.is_target).sum(axis=0, dtype=np.float64)

    def gradient(self) -> np.ndarray:
        config = self.model.sizes
        params = self.model.matrices
        target_mask = self.is_target.ravel()
        gradient = np.zeros_like(self.model.weights)
        d_params = config.unpack(gradient)

        d_logits = np.multiply(self.odds, target_mask / self.totals, out=self.odds)
        d_logits.ravel()[self.right] -= target_mask
        d_params["output"][:] = d_logits @ self.features.T
        d_query_inputs, d_context = (params["output"].T @ d_logits).reshape(
            2, *self.gathered.shape
        )

        d_scores = np.empty_like(self.attention)
        d_queries = np.empty_like(self.queries)
        mean_d_attn = np.einsum("diw,diw->iw", d_context, self.gathered)
        for step, key_count in self._steps():
            d_attn = np.einsum(
                "dw,djw->jw",
                d_context[:, step],
                self.seen[:, :key_count],
                out=d_scores[step, :key_count],
            )
            d_attn -= mean_d_attn[step]
            d_attn *= self.attention[step, :key_count]
            d_params["distance_bias"][key_count - 1 :: -1] += np.einsum("jw->j", d_attn)
            np.einsum(
                "jw,djw->dw", d_attn, self.seen[:, :key_count], out=d_queries[:, step]
            )
        d_queries = d_queries.reshape(config.width, -1)
        d_params["query"][:] = d_queries @ self.features[: config.width].T

        d_inputs = np.empty_like(self.seen)
        for position in range(config.window):
            steps = slice(max(position - config.overlap, 0), None)
            np.einsum(
                "iw,diw->dw",
                self.attention[steps, position],
                d_context[:, steps],
                out=d_inputs[:, position],
            )
            d_inputs[:, position] += np.einsum(
                "iw,diw->dw", d_scores[steps, position], self.queries[:, steps]
            )
        d_query_inputs += (params["query"].T @ d_queries).reshape(d_query_inputs.shape)
        d_inputs[:, config.overlap :] += d_query_inputs
        for d_embedding, d_input in zip(d_params["embedding"], d_inputs):
            d_embedding[:] = np.bincount(
                self.rows.ravel(), d_input.ravel(), len(d_embedding)
            )
        return gradient

    def _steps(self) -> Iterator[tuple[int, int]]:
        """Iterate over query indices, each paired with the number of window positions it can attend to."""
        return enumerate(
            range(self.model.sizes.overlap + 1, self.model.sizes.window + 1)
        )


def _clipped_exp(values: np.ndarray) -> np.ndarray:
    if values.max() > _MAX_EXPONENT or values.min() < -_MAX_EXPONENT:
        np.clip(values, -_MAX_EXPONENT, _MAX_EXPONENT, out=values)
    return np.exp(values, out=values)
