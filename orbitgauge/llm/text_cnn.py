"""A NumPy text CNN classifier, based on Kim, *Convolutional Neural Networks for Sentence Classification*.

Each word is hashed to two rows of an embedding table, so a single collision cannot make two words
identical. Its prefix is hashed to a third row, shared with its inflected forms. Filters of several
widths are convolved over a text's embeddings and max-pooled, and a logistic layer converts the
pooled activations to a probability.

Max pooling propagates gradients to only a few words per text, so rare features are slow to learn.
One embedding channel is therefore computed from counts instead: the log-count ratio of the row's
occurrences in positive versus negative texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from orbitgauge.llm.words import ALPHANUMERIC, Words

_NUM_HASHES = 3
_CHUNK_WORDS = 4096


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters.

    Attributes:
        bucket_bits: Each hash addresses ``2**bucket_bits`` embedding rows.
        stem_bytes: Length in bytes of the word prefix used as a stem.
        channels: Embedding dimension.
        widths: Filter widths in words; there are ``filters`` filters of each width.
        smoothing: Additive smoothing for the log-count ratio channel, as a pseudocount of average texts per row.
        spread: Standard deviation used to initialise the embeddings of frequent words.
    """

    bucket_bits: int = 18
    stem_bytes: int = 5
    channels: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 16
    smoothing: float = 4.0
    spread: float = 0.3
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.3
    seed: int = 0

    def rows(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the embedding indices of each text's words, right-padded with 0 to fit the widest filter."""
        words = Words.of(texts, ALPHANUMERIC)
        word_hash = words.hashes()
        stem_hash = replace(
            words, lengths=np.minimum(words.lengths, self.stem_bytes)
        ).hashes()
        hashes = np.stack([word_hash, word_hash >> 32, stem_hash], axis=1).astype(
            np.uint32
        )
        indices = (
            1
            + (hashes >> 32 - self.bucket_bits)
            + (np.arange(_NUM_HASHES, dtype=np.uint32) << self.bucket_bits)
        )
        padded = np.insert(
            indices, np.repeat(words.offsets[1:], max(self.widths)), 0, axis=0
        )
        offsets = words.offsets + max(self.widths) * np.arange(len(words.offsets))
        return [padded[start:end] for start, end in zip(offsets, offsets[1:])]


class TextCnn:
    """Text CNN model and its weights. Narrow filters are zero-padded to the maximum width and masked."""

    def __init__(self, config: NetworkConfig = NetworkConfig()):
        self.network = config
        self._random = np.random.default_rng(config.seed)
        self._span = np.arange(max(config.widths))
        fan_in = (
            np.repeat(config.widths, config.filters)[:, None]
            * _NUM_HASHES
            * config.channels
        )
        self._mask = np.arange(fan_in.max()) < fan_in

        self.embeddings = np.zeros(
            (1 + (_NUM_HASHES << config.bucket_bits), config.channels), np.float32
        )
        self.kernels = (
            self._random.normal(0, fan_in**-0.5, self._mask.shape).astype(np.float32)
            * self._mask
        )
        self.biases = np.zeros(len(fan_in), np.float32)
        self.output = (self._random.standard_normal(len(fan_in)) / len(fan_in)).astype(
            np.float32
        )
        self.intercept = np.zeros(1, np.float32)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        logits = [
            self._hidden(self._pool(indices)[0]) @ self.output
            for indices in self.network.rows(texts)
        ]
        return _sigmoid(np.array(logits, np.float64) + self.intercept)

    def fit(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> "TextCnn":
        """Minimise log loss on texts encoded by ``NetworkConfig.rows``, using Adam for layers and SGD for embeddings."""
        config = self.network
        self.intercept[:] = np.log(
            (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
        )
        if len(np.unique(labels)) < 2:
            return self

        counts = np.zeros((2, len(self.embeddings)), np.float32)
        for indices, label in zip(texts, labels):
            counts[label, indices] += 1
        # Random initialisation lets filters distinguish words; rare words start near zero, like unseen words.
        doc_freq = counts.sum(axis=0)[1:, None]
        self._random.standard_normal(dtype=np.float32, out=self.embeddings[1:])
        self.embeddings[1:] *= config.spread * doc_freq / (doc_freq + 100)
        # Leave-one-out counts treat each training text as unseen, which prevents label leakage.
        loo_ratios = [
            self._log_ratios(np.maximum(counts - one_hot[:, None], 0), counts)
            for one_hot in np.eye(2)
        ]

        params = [self.kernels, self.biases, self.output, self.intercept]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, config.steps + 1):
            batch = self._random.integers(len(texts), size=config.batch_size)
            pooled, windows, inputs = map(
                np.stack,
                zip(*(self._pool(texts[i], loo_ratios[labels[i]]) for i in batch)),
            )
            *grads, grad_inputs = self.gradients(pooled, inputs, labels[batch])

            grad_embeddings = grad_inputs.reshape(windows.size, -1)
            np.subtract.at(
                self.embeddings,
                windows.ravel(),
                config.embedding_rate * grad_embeddings,
            )
            self.embeddings[0] = 0
            for param, grad, m, v in zip(params, grads, first_moments, second_moments):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                param -= (
                    config.learning_rate
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)
                )
        self.embeddings[:, 0] = self._log_ratios(counts, counts)
        return self

    def gradients(
        self, pooled: np.ndarray, inputs: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return mean log loss gradients for the kernels, biases, output weights, intercept and max-pooled inputs."""
        hidden = self._hidden(pooled)
        grad_logits = (
            (_sigmoid(hidden @ self.output + self.intercept) - labels) / len(labels)
        ).astype(np.float32)
        grad_pooled = grad_logits[:, None] * self.output * (hidden > 0)
        grad_kernels = np.einsum("bf,bfi->fi", grad_pooled, inputs) * self._mask
        grad_inputs = grad_pooled[..., None] * self.kernels
        return [
            grad_kernels,
            grad_pooled.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum(),
            grad_inputs,
        ]

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.biases, 0)

    def _pool(
        self, indices: np.ndarray, log_ratios: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each filter's maximum activation over a text, with that window's embedding indices and inputs."""
        num_windows = max(len(indices) - len(self._span), 1)
        pooled = np.full(len(self.kernels), -np.inf, np.float32)
        argmax = np.zeros(len(self.kernels), np.int64)
        for start in range(0, num_windows, _CHUNK_WORDS):
            chunk_size = min(_CHUNK_WORDS, num_windows - start)
            embedded = self._embed(
                indices[start : start + chunk_size + len(self._span)], log_ratios
            )
            activations = (
                self.kernels
                @ np.hstack(
                    [embedded[shift : shift + chunk_size] for shift in self._span]
                ).T
            )
            chunk_argmax = activations.argmax(axis=1)
            chunk_max = activations[np.arange(len(chunk_argmax)), chunk_argmax]
            pooled, argmax = np.maximum(chunk_max, pooled), np.where(
                chunk_max > pooled, start + chunk_argmax, argmax
            )
        windows = indices[argmax[:, None] + self._span]
        return pooled, windows, self._embed(windows, log_ratios)

    def _embed(self, indices: np.ndarray, log_ratios: np.ndarray | None) -> np.ndarray:
        embedded = self.embeddings.take(indices, axis=0)
        if log_ratios is not None:
            embedded[..., 0] = log_ratios.take(indices)
        return embedded.reshape(len(indices), -1)

    def _log_ratios(self, counts: np.ndarray, all_counts: np.ndarray) -> np.ndarray:
        class_fractions = all_counts.sum(axis=1, keepdims=True) / all_counts.sum()
        negative, positive = np.log(counts / class_fractions + self.network.smoothing)
        return np.append(0, (positive - negative)[1:]).astype(np.float32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
