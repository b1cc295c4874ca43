"""Random indexing word vectors (Kanerva et al., 2000) and per-text pooling.

Each word has a fixed sparse index vector with a few +1 and -1 entries, derived from its hash. Its
word vector is the sum of the index vectors of its context words across the corpus. These are
integer sums, so tasks can aggregate them independently and the result doesn't depend on
partitioning. Symbol runs are treated as words and case is preserved, since both help distinguish
prose from low-quality text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.llm.batches import iter_chunks, map_batches, sanitize_text
from quoteladder.llm.words import SPLIT_ISOLATE_SYMBOLS, splitmix64_mix, split_words

WORDS_AT_ONCE = 4_096
SIMILARITY_WINDOW = 4
INDEX_SIGNS = (1, -1, 1, -1)


@dataclass(frozen=True)
class WordVectorConfig:
    """Hash bucket count, vector dimensionality and context window size."""

    buckets: int = 1 << 15
    dimensions: int = 48
    window: int = 2


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one unit vector per hash bucket (zero for buckets with no context)."""

    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text into a row: vector mean, std, neighbour similarities, log word count."""
        words = split_words(texts, SPLIT_ISOLATE_SYMBOLS)
        buckets = _buckets(words.hashes(), len(self.table))
        return np.stack(
            [self._pool(buckets[start:end]) for start, end in pairwise(words.offsets)]
        )

    def group_sizes(self) -> np.ndarray:
        """Return the feature group size for each output column of ``pool``."""
        sizes = [self.table.shape[1], self.table.shape[1], SIMILARITY_WINDOW, 1]
        return np.repeat(sizes, sizes)

    def _pool(self, buckets: np.ndarray) -> np.ndarray:
        sums, sum_squares = np.zeros((2, self.table.shape[1]))
        similarity_sums = np.zeros(SIMILARITY_WINDOW)
        for start in range(0, len(buckets), WORDS_AT_ONCE):
            block = self.table.take(
                buckets[start : start + WORDS_AT_ONCE + SIMILARITY_WINDOW], axis=0
            )
            vectors = block[:WORDS_AT_ONCE]
            sums += np.einsum("wd->d", vectors)
            sum_squares += np.einsum("wd,wd->d", vectors, vectors)
            for gap in range(SIMILARITY_WINDOW):
                shifted = block[gap + 1 :][:WORDS_AT_ONCE]
                similarity_sums[gap] += np.vdot(vectors[: len(shifted)], shifted)
        count = max(len(buckets), 1)
        mean = sums / count
        std = np.sqrt(np.maximum(sum_squares / count - mean**2, 0))
        return np.concatenate([mean, std, similarity_sums / count, [np.log(count)]])


def learn_word_vectors(
    docs: DataFrame, space: WordVectorConfig = WordVectorConfig()
) -> WordVectors:
    """Learn word vectors by summing contexts. Each task emits at most one table of partial sums."""
    axes = [f"axis_{i}" for i in range(space.dimensions)]
    schema = ", ".join(f"{name} long" for name in ("bucket", *axes))
    texts = docs.select(sanitize_text("text").alias("text"))
    partial_sums = map_batches(texts, partial(_sum_contexts, space, axes), schema)
    sums = (
        partial_sums.groupBy("bucket")
        .agg(*(F.sum(axis).alias(axis) for axis in axes))
        .toArrow()
    )

    table = np.zeros((space.buckets, space.dimensions))
    table[sums["bucket"].to_numpy()] = np.column_stack(
        [sums[axis].to_numpy() for axis in axes]
    )
    # Frequent words have similar contexts, so project out the common component to distinguish them.
    common = table.sum(axis=0)
    table -= np.outer(table @ common / max(common @ common, 1), common)
    norms = np.linalg.norm(table, axis=1, keepdims=True)
    return WordVectors((table / np.maximum(norms, 1)).astype(np.float32))


def _buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def _sum_contexts(
    space: WordVectorConfig, axes: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Word pairs that cross a text boundary go to an extra last row, which is discarded.
    sums = np.zeros((space.buckets + 1) * space.dimensions, dtype=np.int64)
    discard_offset = space.buckets * space.dimensions
    for texts in (chunk for batch in batches for chunk in iter_chunks(batch["text"])):
        words = split_words(texts, SPLIT_ISOLATE_SYMBOLS)
        hashes = words.hashes()
        text_indices = words.owners()
        row_offsets = _buckets(hashes, space.buckets) * space.dimensions
        random_bits = (
            splitmix64_mix(hashes).view(np.uint16).reshape(-1, len(INDEX_SIGNS))
        )
        index_axes = random_bits.T.astype(np.int64, order="C") * space.dimensions >> 16
        for distance in range(1, space.window + 1):
            left = slice(None, -distance)
            right = slice(distance, None)
            same_text = text_indices[left] == text_indices[right]
            for target, context in ((left, right), (right, left)):
                target_offsets = np.where(
                    same_text, row_offsets[target], discard_offset
                )
                for index_axis, sign in zip(index_axes, INDEX_SIGNS):
                    np.add.at(sums, target_offsets + index_axis[context], sign)
    table = sums[:discard_offset].reshape(space.buckets, space.dimensions)
    nonzero_buckets = np.flatnonzero(table.any(axis=1))
    yield pa.record_batch(
        [nonzero_buckets, *table[nonzero_buckets].T], names=["bucket", *axes]
    )
