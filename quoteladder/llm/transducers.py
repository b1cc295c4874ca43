"""Streaming byte-level BPE encoder and decoder, implemented as transducers with bounded state.

Later input can change earlier tokens only through a chain of merges of increasing rank, each
consuming the token to its left. The longest such chain in the merge list bounds the lookahead, so a
token is final once that many bytes follow it (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Tokens are final immediately at a pre-tokenizer piece boundary.
"""

import codecs
import heapq
import json
import re
from array import array
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa

from quoteladder.llm.pieces import pretokenize
from quoteladder.llm.words import text_bytes

MAX_SHORT_PIECE_LENGTH = 48
PIECE_CACHE_SIZE = 1 << 18

_NO_RANK = 1 << 29

Merge = tuple[int, int, int]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the bytes of each token id, the merges and the required lookahead in bytes.

    ``ranks[left][right]`` is a pair's index in the merge list, and ``merged[rank]`` is its token.
    """

    token_bytes: list[bytes]
    byte_tokens: list[int]
    ranks: list[dict[int, int]]
    merged: list[int]
    special: dict[str, int]
    lookahead: int

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a byte-level BPE from a ``tokenizers`` JSON file, rejecting other model types."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        byte_to_char = _bytes_to_unicode()
        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        id_to_bytes = {token_id: text.encode() for text, token_id in special.items()}
        for token, token_id in ids.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.__getitem__, token))
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

        raw_merges = config["model"]["merges"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return cls.of(
            token_bytes, [ids[char] for char in byte_to_char], merges, special
        )

    @classmethod
    def of(
        cls,
        token_bytes: list[bytes],
        byte_tokens: list[int],
        merges: Sequence[Merge],
        special: dict[str, int],
    ) -> "Vocabulary":
        """Build a vocabulary from merges given as (left, right, result) token ids."""
        ranks: list[dict[int, int]] = [{} for _ in token_bytes]
        for rank, (left, right, _) in enumerate(merges):
            ranks[left][right] = rank
        merged = [result for _, _, result in merges]
        lookahead = sufficient_lookahead(merges, token_bytes)
        return cls(token_bytes, byte_tokens, ranks, merged, special, lookahead)

    def merge(self, piece: bytes) -> list[int]:
        """Tokenize a piece, merging the lowest-ranked pair first and the leftmost on ties."""
        tokens = list(map(self.byte_tokens.__getitem__, piece))
        if len(tokens) > MAX_SHORT_PIECE_LENGTH:
            return self._merge_by_heap(tokens)
        table, merged = self.ranks, self.merged
        ranks = list(
            map(dict.get, map(table.__getitem__, tokens), tokens[1:], repeat(_NO_RANK))
        )
        while ranks and (rank := min(ranks)) != _NO_RANK:
            pos = ranks.index(rank)
            tokens[pos] = token = merged[rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = table[tokens[pos - 1]].get(token, _NO_RANK)
            if pos < len(ranks):
                ranks[pos] = table[token].get(tokens[pos + 1], _NO_RANK)
        return tokens

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge using a heap and a linked list, for pieces too long to rescan on every merge."""
        tokens: list[int | None] = [None, *symbols, None]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))
        heap: list[tuple[int, int]] = []

        def get_rank(pos: int) -> int | None:
            return (
                None
                if tokens[pos] is None
                else self.ranks[tokens[pos]].get(tokens[next_pos[pos]])
            )

        def push_candidates(positions: Iterable[int]) -> None:
            for pos in positions:
                if (rank := get_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(range(1, len(symbols)))
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = self.merged[rank], None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidates((prev_pos[pos], pos))
        return [token for token in tokens if token is not None]


def sufficient_lookahead(merges: Sequence[Merge], token_bytes: list[bytes]) -> int:
    """Return how many trailing bytes of a piece can be retokenized when more input is appended.

    ``max_distance[t]`` is the farthest from the end that token t can start and still change. Each
    merge propagates this distance from its right token to its left token and its result.
    """
    max_distance = [0] * len(token_bytes)
    merge_inputs = set()
    for left, right, result in merges:
        if result in merge_inputs:
            raise ValueError(
                "a token is merged before it is made, so no lookahead is sufficient"
            )
        merge_inputs.update((left, right))
        max_distance[left] = max(
            max_distance[left], max_distance[right] + len(token_bytes[left])
        )
        max_distance[result] = max(max_distance[result], max_distance[left])
    return max(max_distance)


class Encoder:
    """Streaming encoder that accepts arbitrary text chunks and emits each token once it is final.

    Between calls it buffers a possible special token prefix, a few characters not yet assigned to
    a piece, and the bytes of the current piece that are within the lookahead.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._special_starts = {
            text[:end] for text in longest_first for end in range(1, len(text))
        }
        self._longest_special = max(map(len, longest_first), default=0)
        self._short_pieces = _ShortPieceCache(vocabulary)
        self._maybe_special = self._undecided = ""
        self._open_piece = b""

    def feed(self, text: str, *, last: bool = False) -> array:
        """Encode a chunk and return the finalized tokens. ``last`` flushes and resets the state."""
        text = self._maybe_special + text
        tokens = array("i")
        consumed = 0
        for match in self._special.finditer(text):
            if not last and match.start() >= self._start_of_doubt(text, consumed):
                break
            tokens += self._feed_plain(text[consumed : match.start()], last=True)
            tokens.append(self._vocabulary.special[match[0]])
            consumed = match.end()
        safe_end = len(text) if last else self._start_of_doubt(text, consumed)
        self._maybe_special = text[safe_end:]
        tokens += self._feed_plain(text[consumed:safe_end], last)
        return tokens

    @property
    def bytes_held(self) -> int:
        """The number of buffered input bytes not yet emitted as tokens."""
        return len((self._maybe_special + self._undecided).encode()) + len(
            self._open_piece
        )

    def _start_of_doubt(self, text: str, min_start: int) -> int:
        """Return the start of a trailing partial special token, or ``len(text)`` if none."""
        starts = range(max(len(text) - self._longest_special, min_start), len(text))
        return next(
            (start for start in starts if text[start:] in self._special_starts),
            len(text),
        )

    def _feed_plain(self, text: str, last: bool) -> array:
        pieces = pretokenize(self._undecided + text)
        stable_prefix, self._undecided = (
            ("", "") if last or not pieces else _pop_incomplete_pieces(pieces)
        )
        tokens = self._stream(
            pieces.pop(0) if self._open_piece and pieces else "", ends=True
        )
        try:
            tokens.frombytes(b"".join(map(self._short_pieces.__getitem__, pieces)))
        except KeyError:
            for piece in pieces:
                if len(piece) <= MAX_SHORT_PIECE_LENGTH:
                    tokens.frombytes(self._short_pieces[piece])
                else:
                    tokens += self._stream(piece, ends=True)
        return tokens + self._stream(stable_prefix, ends=False)

    def _stream(self, text: str, ends: bool) -> array:
        """Continue encoding the current piece in windows several times the lookahead size."""
        vocabulary, tokens = self._vocabulary, array("i")
        step = max(8 * vocabulary.lookahead, MAX_SHORT_PIECE_LENGTH)
        for start in range(0, len(text), step):
            window = self._open_piece + text[start : start + step].encode()
            lookahead = (
                0 if ends and start + step >= len(text) else vocabulary.lookahead
            )
            emitted_bytes = 0
            for token in vocabulary.merge(window):
                if (
                    emitted_bytes + len(vocabulary.token_bytes[token])
                    > len(window) - lookahead
                ):
                    break
                emitted_bytes += len(vocabulary.token_bytes[token])
                tokens.append(token)
            self._open_piece = window[emitted_bytes:]
        return tokens


class Decoder:
    """Streaming decoder that accepts chunks of token ids and emits each character once complete.

    It buffers up to three bytes of an incomplete UTF-8 sequence. Invalid bytes are replaced with
    U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._token_bytes = pa.array(vocabulary.token_bytes, pa.large_binary())
        self._unfinished = b""

    def feed(self, tokens: Sequence[int], *, last: bool = False) -> str:
        """Decode a chunk and return the finalized text. ``last`` flushes and resets the state."""
        ids = np.asarray(tokens, dtype=np.int64)
        token_bytes = self._token_bytes.take(
            ids[(ids >= 0) & (ids < len(self._token_bytes))]
        )
        data = self._unfinished + text_bytes(token_bytes)[0].tobytes()
        text, consumed = codecs.utf_8_decode(data, "replace", last)
        self._unfinished = data[consumed:]
        return text


class _ShortPieceCache(dict[str, bytes]):
    """Bounded cache of packed token ids for short pieces. Long pieces raise ``KeyError``."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._merge = vocabulary.merge

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > MAX_SHORT_PIECE_LENGTH:
            raise KeyError(piece)
        if len(self) >= PIECE_CACHE_SIZE:
            self.clear()
        packed = self[piece] = array("i", self._merge(piece.encode())).tobytes()
        return packed


def _pop_incomplete_pieces(pieces: list[str]) -> tuple[str, str]:
    """Pop trailing pieces that more input could change; return their stable prefix and remainder.

    The pre-tokenizer finds the same boundary from a piece's last two characters as from its start.
    """
    piece = pieces.pop()
    if len(piece) > len("'ll"):
        return piece[:-2], piece[-2:]
    return "", (pieces.pop() if pieces[-1:] == ["'"] else "") + piece


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: visible Latin-1 to itself, the rest to U+0100 and above."""
    fallback_chars = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in chars
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(map(model.get, model_options))
        or any(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
