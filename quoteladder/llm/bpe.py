"""Encode documents to BPE token ids and decode them back to text, without a shuffle.

Rows are processed independently, so duplicate rows produce duplicate results. Null text encodes to
no tokens, and null ids decode to an empty string. A special token that appears literally in a text
is encoded as that token. Texts of any length are streamed through the transducers in chunks.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.llm.batches import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    sanitize_text,
    transform_column,
)
from quoteladder.llm.transducers import Decoder, Encoder, Vocabulary

PART_LENGTH = 1 << 14


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document's full text into a ``token_ids`` column."""
    token_ids = transform_column(
        sanitize_text("text"), _Codec(vocabulary).encode, "array<int>"
    )
    return docs.withColumn("token_ids", token_ids)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column."""
    ids = F.array_compact(F.col("token_ids").try_cast("array<int>"))
    return encoded.withColumn(
        "decoded", transform_column(ids, _Codec(vocabulary).decode, "string")
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` then ``decode`` in one Python worker, to verify ids before they are stored."""
    data_type = "struct<token_ids: array<int>, decoded: string>"
    result = transform_column(
        sanitize_text("text"), _Codec(vocabulary).encode_and_decode, data_type
    )
    return docs.withColumns({"token_ids": result.token_ids, "decoded": result.decoded})


class _Codec:
    """Applies the transducers to Arrow arrays. Each task builds its own from the vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.Array:
        encoded = [self._encode_text(text) for text in texts.to_pylist()]
        return list_array(
            np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        flat_ids, lengths = flatten_lists(encoded)
        ids_by_text = np.split(flat_ids, lengths_to_offsets(lengths)[1:-1])
        return pa.array([self._decode_ids(ids) for ids in ids_by_text], pa.string())

    def encode_and_decode(self, texts: pa.Array) -> pa.Array:
        encoded = self.encode(texts)
        return pa.StructArray.from_arrays(
            [encoded, self.decode(encoded)], ["token_ids", "decoded"]
        )

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(self._vocabulary)

    @cached_property
    def _decoder(self) -> Decoder:
        return Decoder(self._vocabulary)

    def _encode_text(self, text: str) -> np.ndarray:
        chunks = (
            self._encoder.feed(text[part], last=last)
            for part, last in _parts(len(text))
        )
        return np.concatenate([np.asarray(ids) for ids in chunks])

    def _decode_ids(self, ids: np.ndarray) -> str:
        parts = _parts(len(ids))
        return "".join(self._decoder.feed(ids[part], last=last) for part, last in parts)


def _parts(length: int) -> Iterator[tuple[slice, bool]]:
    """Yield (slice, is_last) for each chunk. Empty input still yields one chunk."""
    for start in range(0, max(length, 1), PART_LENGTH):
        yield slice(start, start + PART_LENGTH), start + PART_LENGTH >= length
