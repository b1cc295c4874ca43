"""Vectorized word tokenization and hashing over raw UTF-8 bytes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quoteladder.llm.batches import lengths_to_offsets, positions_in_runs

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_GAP, _WORD, _SYMBOL = range(3)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)

# UTF-8 lead byte and sequence length for U+0080 to U+00BF and U+2000 to U+2FFF, the blocks
# containing typographic punctuation and symbols.
_SYMBOL_LEAD_BYTES = {0xC2: 2, 0xE2: 3}


def _build_byte_class_table(symbol_class: int) -> bytes:
    byte_classes = np.full(256, _WORD, dtype=np.uint8)
    byte_classes[[*string.punctuation.encode(), *_SYMBOL_LEAD_BYTES]] = symbol_class
    byte_classes[list(string.whitespace.encode())] = _GAP
    return byte_classes.tobytes()


# Tokenization modes: treat symbols as word characters, as delimiters, or as separate tokens.
SPLIT_ON_WHITESPACE = _build_byte_class_table(_WORD)
SPLIT_DROP_SYMBOLS = _build_byte_class_table(_GAP)
SPLIT_ISOLATE_SYMBOLS = _build_byte_class_table(_SYMBOL)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of words. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    eights: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, using only its first ``stem_bytes`` bytes if set."""
        lengths = (
            self.lengths if stem_bytes is None else np.minimum(self.lengths, stem_bytes)
        )
        sums = self._up_to_eight(self.starts, lengths)
        if (long_words := np.flatnonzero(lengths > 8)).size:
            n_blocks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_blocks)
            byte_offsets = 8 * positions_in_runs(n_blocks) + 8
            tail = self._up_to_eight(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            )
            tail += byte_offsets.view(np.uint64) * GOLDEN_GAMMA
            sums[long_words] += np.add.reduceat(
                splitmix64_mix(tail), lengths_to_offsets(n_blocks)[:-1]
            )
        return splitmix64_mix(sums + GOLDEN_GAMMA)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def _up_to_eight(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def split_words(texts: pa.Array, class_table: bytes) -> WordSpans:
    """Tokenize texts using one of the ``SPLIT_*`` tables. ``texts`` must not contain nulls."""
    data, text_offsets = text_bytes(texts)
    classes = np.frombuffer(bytearray(data).translate(class_table), dtype=np.uint8)
    for lead, length in _SYMBOL_LEAD_BYTES.items():
        if class_table[lead] != _WORD:
            classes[np.flatnonzero(data == lead)[:, None] + np.arange(1, length)] = (
                class_table[lead]
            )
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = np.flatnonzero(classes[boundaries[:-1]] != _GAP)
    starts = boundaries[runs]
    return WordSpans(
        eights(data),
        starts,
        boundaries[runs + 1] - starts,
        np.searchsorted(starts, text_offsets),
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def eights(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
