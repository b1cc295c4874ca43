"""Tests for vectorised word tokenisation and hashing against a per-text reference."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from quoteladder.llm.batches import iter_chunks
from quoteladder.llm.words import (
    SPLIT_ON_WHITESPACE,
    SPLIT_ISOLATE_SYMBOLS,
    SPLIT_DROP_SYMBOLS,
    split_words,
)


def extract_word_spans(texts, split_mode):
    tokens = split_words(pa.array(["cut off", *texts])[1:], split_mode)
    text_bytes = "".join(texts).encode()
    spans = [
        text_bytes[start : start + length].decode()
        for start, length in zip(tokens.starts, tokens.lengths)
    ]
    return list(zip(tokens.owners(), spans)), tokens


@given(st.lists(st.text("abé在 \n\t,", max_size=60), max_size=5))
def test_splits_on_whitespace_and_hashes_words_consistently(texts):
    words, tokens = extract_word_spans(texts, SPLIT_ON_WHITESPACE)
    assert words == [
        (i, word) for i, text in enumerate(texts) for word in re.findall(r"\S+", text)
    ]
    pairs = {(word, word_hash) for (_, word), word_hash in zip(words, tokens.hashes())}
    assert len(pairs) == len(dict(pairs)) == len(set(tokens.hashes()))


def test_split_mode_drops_or_isolates_symbols():
    texts = ["“tare”, «mi»!! sö"]
    assert [word for _, word in extract_word_spans(texts, SPLIT_DROP_SYMBOLS)[0]] == [
        "tare",
        "mi",
        "sö",
    ]
    assert [
        word for _, word in extract_word_spans(texts, SPLIT_ISOLATE_SYMBOLS)[0]
    ] == "“ tare ”, « mi »!! sö".split()


def test_words_with_same_prefix_share_stem_hash():
    tokens = split_words(pa.array(["taremiso taremila tarekuso"]), SPLIT_ON_WHITESPACE)
    first, second, third = tokens.hashes(stem_bytes=6)
    assert first == second != third


def test_chunking_preserves_values_and_order():
    texts = ["a" * size for size in (0, 5000, 10, 10, 900, 900, 0)]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts), 1000)]
    assert sum(chunks, []) == texts and len(chunks) > 2
