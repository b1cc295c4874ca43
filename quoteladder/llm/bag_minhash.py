"""Word shingle multisets (bags), weighted Jaccard similarity, and BagMinHash signatures.

BagMinHash (Ertl, 2018) runs an independent Poisson process for each (element, weight level) pair,
seeded by the element. Each point is assigned to a random signature component, which keeps the
minimum point over the levels covered by the bag's weights. The probability that two bags match in
a component then equals their weighted Jaccard similarity.

Weights here are counts, so the levels 1, 2, 3, ... discretise them exactly. The levels form a
binary tree whose subtrees [1], [2], [3, 4], [5, 8], ... each run one process at the summed rate,
and random bits select the level of each point. A weight w therefore needs log w processes. A
process stops once it exceeds the largest component, which usually happens at its first point.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quoteladder.llm.batches import lengths_to_offsets, positions_in_runs, run_starts
from quoteladder.llm.words import (
    SPLIT_ON_WHITESPACE,
    GOLDEN_GAMMA,
    splitmix64_mix,
    split_words,
)

POINT_BATCH_SIZE = 64
CELLS_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class Bags:
    """Concatenated shingle hashes, sorted per text with duplicates kept, and the count per text."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Bags":
        """Build bags of lowercased ``width``-word shingles. A shorter text yields one shingle."""
        words = split_words(pc.utf8_lower(texts), SPLIT_ON_WHITESPACE)
        word_counts = np.diff(words.offsets)
        padding = np.maximum(width - word_counts, 0)
        hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        shingles = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
        for offset in range(width):
            shingles = shingles * GOLDEN_GAMMA + hashes[offset : offset + len(shingles)]
        shingles, sizes = splitmix64_mix(shingles), word_counts + padding - width + 1
        starts = lengths_to_offsets(word_counts + padding)
        by_text = [
            np.sort(shingles[start : start + size])
            for start, size in zip(starts, sizes)
        ]
        return cls(np.concatenate(by_text), sizes)

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bag index, element and count for each distinct element of each bag."""
        offsets = lengths_to_offsets(self.sizes)
        is_start = np.zeros(len(self.shingles), dtype=bool)
        is_start[run_starts(self.shingles)] = is_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        bag_ids = np.repeat(
            np.arange(len(self.sizes)), np.diff(np.searchsorted(starts, offsets))
        )
        return (
            bag_ids,
            self.shingles[starts],
            np.diff(starts, append=len(self.shingles)),
        )

    def as_sets(self) -> np.ndarray:
        """Return shingles with duplicates made unique, so set overlap equals multiset overlap."""
        occurrences = positions_in_runs(self.weighted()[2])
        return (self.shingles + occurrences.view(np.uint64) * GOLDEN_GAMMA).view(
            np.int64
        )


def compute_signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Compute BagMinHash signatures, with one row of minimum points per bag."""
    minima = np.full((len(bags.sizes), num_components), np.inf)
    bag_ids, seeds, covered, rates = _init_subtree_processes(*bags.weighted())
    times, num_drawn = np.zeros(len(bag_ids)), 0
    while len(bag_ids):
        # Use the same batch sizes for all bags so that equal elements get bit-identical points.
        batch_size = min(num_drawn + 1, POINT_BATCH_SIZE)
        counters = np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[
            :, None
        ]
        bits = splitmix64_mix(seeds + counters * GOLDEN_GAMMA)
        gaps = -np.log(((bits >> 11).view(np.int64) + 1) * 2.0**-53) / rates
        points = times + (gaps.cumsum(axis=0) if batch_size > 1 else gaps)

        # The high bits select a point's component, and the low bits select its weight level.
        bits = splitmix64_mix(bits)
        component = (bits >> 32).view(np.int64) * num_components >> 32
        accepted = (bits.view(np.int64) & (rates - 1)) < covered
        cells = bag_ids * num_components + component
        np.minimum.at(
            minima.reshape(-1),
            cells.ravel(),
            np.where(accepted, points, np.inf).ravel(),
        )

        active = np.flatnonzero(points[-1] < minima.max(axis=1)[bag_ids])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        covered = covered[active]
        rates = rates[active]
        times = points[-1, active]
        num_drawn = num_drawn + batch_size
    return minima


def band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Different bands collide only by chance."""
    components = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    return splitmix64_mix(components).sum(axis=2).view(np.int64)


def pairwise_jaccard(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the exact Jaccard similarity between every left set and every right set."""
    sizes = [np.array([len(members) for members in side]) for side in (left, right)]
    encoded = pc.dictionary_encode(np.concatenate([*left, *right]))
    codes = np.split(encoded.indices.to_numpy(), [sizes[0].sum()])
    left_freq, right_freq = (
        np.bincount(side, minlength=len(encoded.dictionary)) for side in codes
    )
    is_shared = (left_freq > 0) & (right_freq > 0)
    code_to_column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)

    def build_incidence(side: int, start: int, count: int) -> np.ndarray:
        columns = code_to_column[codes[side]] - start
        in_range = (columns >= 0) & (columns < count)
        matrix = np.zeros((len(sizes[side]), count), dtype=np.float32)
        matrix[
            np.repeat(np.arange(len(matrix)), sizes[side])[in_range], columns[in_range]
        ] = 1
        return matrix

    intersections = np.zeros((len(left), len(right)))
    num_shared = int(is_shared.sum())
    step = CELLS_AT_ONCE // max(len(left), len(right))
    for start in range(0, num_shared, step):
        count = min(step, num_shared - start)
        intersections += (
            build_incidence(0, start, count) @ build_incidence(1, start, count).T
        )
    return intersections / (sizes[0][:, None] + sizes[1] - intersections)


def _init_subtree_processes(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the bag index, seed, covered levels and total levels per subtree a weight overlaps."""
    subtrees, level_offset = [], 0
    while len(bag_ids):
        num_levels = max(level_offset, 1)
        seeds = splitmix64_mix(elements + np.uint64(level_offset))
        subtrees.append(
            (bag_ids, seeds, weights - level_offset, np.full(len(bag_ids), num_levels))
        )
        level_offset += num_levels
        remaining = np.flatnonzero(weights > level_offset)
        bag_ids = bag_ids[remaining]
        elements = elements[remaining]
        weights = weights[remaining]
    return tuple(map(np.concatenate, zip(*subtrees)))
