"""A convolutional text classifier (Kim, 2014) over hashed word embeddings.

Each word vector is the sum of the embeddings of the word's hash and its stem hashes. The network
applies convolution filters of several widths, pools each filter's top activations, and maps them
to a logit with a linear layer. Keeping the top two activations (k-max pooling, Kalchbrenner et
al., 2014) lets it distinguish an isolated word from a repeated pattern when the labels do.

With max pooling, a single word can determine the prediction, so harmless and offensive words must
not collide in a hash bucket. Hashes therefore keep all 64 bits, and the embedding table stores only
buckets seen repeatedly in training. All other buckets map to the zero vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from quoteladder.llm.batches import iter_chunks
from quoteladder.llm.learning import Adam, log_loss, sigmoid, train_with_early_stopping
from quoteladder.llm.words import (
    SPLIT_DROP_SYMBOLS,
    WordSpans,
    splitmix64_mix,
    split_words,
)

WORDS_AT_ONCE = 4_096
DENSE_LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.01

# z-score for the Wilson lower bound on a bucket's positive rate.
EVIDENCE_DISCOUNT = 3.0


@dataclass(frozen=True)
class Architecture:
    """Network hyperparameters. ``buckets`` caps the embedding table sent to every task."""

    dimensions: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 16
    peaks_per_filter: int = 2
    stem_bytes: tuple[int, ...] = (4, 6)
    buckets: int = 1 << 16


class TextCnn:
    """Text CNN weights with their forward and backward passes."""

    def __init__(
        self,
        arch: Architecture,
        buckets: np.ndarray,
        bucket_weights: np.ndarray,
        rng: np.random.Generator,
    ):
        self._shape, self._span = arch, max(arch.widths)
        self._buckets = pd.Index(buckets)
        widths = np.repeat(arch.widths, arch.filters_per_width)
        # Pad all filters to the maximum width and mask the extra taps so they stay zero.
        self._taps = (np.arange(self._span) < widths[:, None])[:, :, None]

        # The last row (index -1) is the zero vector used for unknown buckets and padding.
        self.embeddings = np.zeros(
            (len(buckets) + 1, arch.dimensions), dtype=np.float32
        )
        self.embeddings[:-1] = rng.normal(0, 0.01, (len(buckets), arch.dimensions))
        self.embeddings[:-1, 0] = bucket_weights
        filters = rng.normal(0, 0.1, (len(widths), self._span, arch.dimensions))
        filters[::2, 0, 0] = 1
        self.filters = (filters * self._taps).astype(np.float32)
        self.filter_bias = np.zeros(
            (len(widths), arch.peaks_per_filter), dtype=np.float32
        )
        self.output = np.full_like(self.filter_bias, 0.1)
        self.output_bias = np.zeros(1, dtype=np.float32)

    @property
    def dense_weights(self) -> list[np.ndarray]:
        """All weights except the embeddings."""
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def look_up(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text as padded embedding indices: a row per hash, a column per word."""
        words, hashes = _hashed_words(texts, self._shape)
        rows = (
            self._buckets.get_indexer(hashes.ravel())
            .astype(np.int32)
            .reshape(hashes.shape)
        )
        padding = np.full((len(rows), self._span), -1, dtype=np.int32)
        return [
            np.hstack([rows[:, start:end], padding])
            for start, end in pairwise(words.offsets)
        ]

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        """Return the logit for each text encoded by ``look_up``."""
        pooled = (
            np.maximum(self._pool(rows)[0] + self.filter_bias, 0) for rows in texts
        )
        return (
            np.array([np.vdot(hidden, self.output) for hidden in pooled])
            + self.output_bias
        )

    def learn(
        self, texts: list[np.ndarray], labels: np.ndarray, optimiser: Adam
    ) -> None:
        """Run one gradient step on the log loss, backpropagating through the pooled windows."""
        top_values, positions = zip(*map(self._pool, texts))
        hidden = np.maximum(np.stack(top_values) + self.filter_bias, 0)
        logits = np.tensordot(hidden, self.output) + self.output_bias
        logit_grad = (sigmoid(logits) - labels) / len(labels)
        pooled_grad = logit_grad[:, None, None] * self.output * (hidden > 0)

        taps = np.arange(self._span)
        rows = np.stack(
            [text[:, pos[..., None] + taps] for text, pos in zip(texts, positions)],
            axis=1,
        )
        windows = self.embeddings.take(rows, axis=0).sum(axis=0)
        filter_grad = np.einsum("nfk,nfktd->ftd", pooled_grad, windows) * self._taps
        updates = EMBEDDING_LEARNING_RATE * np.einsum(
            "nfk,ftd->dnfkt", pooled_grad, self.filters
        )
        for dimension, update in zip(self.embeddings.T, updates):
            np.subtract.at(
                dimension, rows.ravel(), np.broadcast_to(update, rows.shape).ravel()
            )
        self.embeddings[-1] = 0
        output_grad = np.tensordot(logit_grad, hidden, axes=1)
        optimiser.step(
            [
                filter_grad,
                pooled_grad.sum(axis=0),
                output_grad,
                logit_grad.sum(keepdims=True),
            ]
        )

    def _pool(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k activations over a text and their starting word positions."""
        blocks = self._pool_blocks(rows)
        top_values, positions = next(blocks)
        for block_values, block_positions in blocks:
            merged = np.hstack([top_values, block_values]), np.hstack(
                [positions, block_positions]
            )
            top_k = np.argsort(-merged[0], axis=1, kind="stable")[
                :, : top_values.shape[1]
            ]
            top_values, positions = (
                np.take_along_axis(values, top_k, axis=1) for values in merged
            )
        return top_values, positions

    def _pool_blocks(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        filters = self.filters.reshape(len(self.filters), -1)
        overlap = self._span - 1
        for start in range(0, rows.shape[1] - overlap, WORDS_AT_ONCE):
            block = rows[:, start : start + WORDS_AT_ONCE + overlap]
            vectors = self.embeddings.take(block, axis=0).sum(axis=0)
            num_windows = len(vectors) - overlap
            windows = np.hstack(
                [vectors[tap : tap + num_windows] for tap in range(self._span)]
            )
            top_values, positions = _pop_top_k(
                filters @ windows.T, self._shape.peaks_per_filter
            )
            yield top_values, positions + start


def train_cnn(
    texts: pa.Array,
    labels: np.ndarray,
    split: tuple[np.ndarray, np.ndarray],
    arch: Architecture,
    seed: int,
) -> tuple[TextCnn, np.ndarray]:
    """Train on a (train, validation) index split; return the network and its validation logits."""
    train_idx, val_idx = split
    rng = np.random.default_rng(seed)
    network = TextCnn(
        arch,
        *_compute_bucket_weights(texts.take(train_idx), labels[train_idx], arch),
        rng,
    )
    encoded = [rows for chunk in iter_chunks(texts) for rows in network.look_up(chunk)]
    val_encoded = [encoded[row] for row in val_idx]
    optimiser = Adam(network.dense_weights, DENSE_LEARNING_RATE)
    train_with_early_stopping(
        [network.embeddings, *network.dense_weights],
        lambda batch: network.learn(
            [encoded[row] for row in batch], labels[batch], optimiser
        ),
        lambda: log_loss(network.logits(val_encoded), labels[val_idx]),
        train_idx,
        rng,
    )
    return network, network.logits(val_encoded)


def _pop_top_k(activations: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pop each row's top ``count`` values in place, with their columns; pad values with -inf."""
    row_idx = np.arange(len(activations))
    top_values = np.empty((len(row_idx), count), dtype=activations.dtype)
    positions = np.empty((len(row_idx), count), dtype=np.int64)
    for rank in range(count):
        positions[:, rank] = col_idx = activations.argmax(axis=1)
        top_values[:, rank] = activations[row_idx, col_idx]
        activations[row_idx, col_idx] = -np.inf
    return top_values, positions


def _hashed_words(texts: pa.Array, arch: Architecture) -> tuple[WordSpans, np.ndarray]:
    words = split_words(pc.utf8_lower(texts), SPLIT_DROP_SYMBOLS)
    stem_hashes = (
        words.hashes(length) + np.uint64(length) for length in arch.stem_bytes
    )
    return words, np.stack([words.hashes(), *stem_hashes])


def _compute_bucket_weights(
    texts: pa.Array, labels: np.ndarray, arch: Architecture
) -> tuple[np.ndarray, np.ndarray]:
    """Select the buckets to embed and score their association with the positive class (0 to 1).

    Max pooling passes a gradient to one word in thousands, so a randomly initialised network
    would overfit the sample before finding the rare predictive words. These weights initialise
    one embedding dimension instead (as in Li et al., 2017).
    """
    buckets, counts = _bucket_document_frequencies(texts, arch)
    buckets = buckets[counts > 1]
    counts = counts[counts > 1]
    positive_doc_freq = pd.Series(
        *reversed(_bucket_document_frequencies(texts.filter(labels == 1), arch))
    )
    positives = positive_doc_freq.reindex(buckets, fill_value=0).to_numpy()

    # Measure how far the Wilson lower bound on the positive rate exceeds the base rate.
    z_squared = EVIDENCE_DISCOUNT**2
    base_rate = labels.mean()
    margin = np.sqrt(
        z_squared * (positives * (counts - positives) / counts + z_squared / 4)
    )
    lower_bound = (positives + z_squared / 2 - margin) / (counts + z_squared)
    weights = np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
    top_idx = np.lexsort((-counts, -weights))[: arch.buckets]
    return buckets[top_idx], weights[top_idx]


def _bucket_document_frequencies(
    texts: pa.Array, arch: Architecture
) -> tuple[np.ndarray, np.ndarray]:
    deduplicated_hashes = []
    for chunk in iter_chunks(texts):
        words, hashes = _hashed_words(chunk, arch)
        doc_hash_keys = hashes ^ splitmix64_mix(words.owners().view(np.uint64))
        deduplicated_hashes.append(
            hashes.ravel()[~pd.Index(doc_hash_keys.ravel()).duplicated()]
        )
    return np.unique(np.concatenate(deduplicated_hashes), return_counts=True)
