"""Tests that streaming BPE matches the tokenizers library regardless of chunk boundaries."""

import sys
from itertools import pairwise
from random import Random

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quoteladder.llm import bpe
from quoteladder.llm.pieces import pretokenize
from quoteladder.llm.transducers import (
    Decoder,
    Encoder,
    Vocabulary,
    sufficient_lookahead,
)
from tests.building import create_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    tokenizer_path,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\u00a0\u0085\x1c'rvelsta1٣!=é在😀\u0301<|",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "'ll",
]
FRAGMENTS += [" the", "a" * 70, " " * 60, "=" * 200, "𝒵", "\u088f", "\U000323b0"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_path()))


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return Decoder(vocabulary)


def feed_in_chunks(transducer, sequence, chunk_size):
    outputs = [
        transducer.feed(sequence[start : start + chunk_size])
        for start in range(0, len(sequence), chunk_size)
    ]
    return [
        item
        for output in (*outputs, transducer.feed(sequence[:0], last=True))
        for item in output
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), st.integers(1, 30)
)
def test_token_ids_are_independent_of_chunk_boundaries(
    vocabulary, library, text, chunk_size
):
    expected = library.encode(text, add_special_tokens=False).ids
    assert feed_in_chunks(Encoder(vocabulary), text, chunk_size) == expected
    assert Encoder(vocabulary).feed(text, last=True).tolist() == expected


def test_pretokenize_matches_reference_for_all_assigned_characters(library):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned = regex.sub(
        r"[\p{Unassigned}\p{Private_Use}\p{Surrogate}]+", "", all_chars
    )
    for start in range(0, len(assigned), 512):
        text = "".join(f"a{char}1{char}!" for char in assigned[start : start + 512])
        expected = [
            text[slice(*span)]
            for _, span in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert pretokenize(text) == expected


def test_apostrophe_after_unrecognized_letter_matches_reference(vocabulary, library):
    text = "\u088f's \U000323b0'll 😀's"
    assert (
        Encoder(vocabulary).feed(text, last=True).tolist() == library.encode(text).ids
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(90, 260) | st.integers(50_000, 50_300), max_size=20),
    st.integers(1, 5),
)
def test_decoder_matches_reference_for_arbitrary_ids(decoder, library, ids, chunk_size):
    assert "".join(feed_in_chunks(decoder, ids, chunk_size)) == library.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize(
    "letters", ["a", "abcdefghij", "0123456789", "=-", " ", "\n ", "在庫é"]
)
def test_encoder_buffer_is_bounded_for_long_pretokens(vocabulary, library, letters):
    text = "".join(Random(1).choices(letters, k=20_000))
    encoder = Encoder(vocabulary)
    ids = []
    for start in range(0, len(text), 500):
        ids += encoder.feed(text[start : start + 500])
        assert encoder.bytes_held <= 2 * vocabulary.lookahead
    assert [*ids, *encoder.feed("", last=True)] == library.encode(
        text, add_special_tokens=False
    ).ids


def test_lookahead_covers_longest_merge_chain():
    # With the merges d+e, c+d, b+c and a+b, appending e to abcd changes even the first token.
    pairs = list(pairwise(b"abcde"))[::-1]
    token_bytes = [bytes([byte]) for byte in range(256)] + list(map(bytes, pairs))
    merges = [(*pair, 256 + rank) for rank, pair in enumerate(pairs)]
    assert sufficient_lookahead(merges, token_bytes) == 4
    assert sufficient_lookahead(merges[::-1], token_bytes) == 1
    with pytest.raises(ValueError, match="before it is made"):
        sufficient_lookahead([(256, 97, 257), merges[0]], token_bytes)


def test_lookahead_is_sufficient_for_random_merge_lists():
    random = Random(2)
    for _ in range(300):
        token_bytes, merges, candidate_ids = (
            [bytes([byte]) for byte in range(256)],
            [],
            list(b"abc"),
        )
        for left, right in (random.choices(candidate_ids[:8], k=2) for _ in range(20)):
            if (merged := token_bytes[left] + token_bytes[right]) not in token_bytes:
                merges.append((left, right, len(token_bytes)))
                candidate_ids.append(len(token_bytes))
                token_bytes.append(merged)
        small_vocabulary = Vocabulary.of(token_bytes, list(range(256)), merges, {})
        text = "".join(random.choices("abc", k=120))
        assert feed_in_chunks(
            Encoder(small_vocabulary), text, 1
        ) == small_vocabulary.merge(text.encode())


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    )
    two_step_result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    for result in (two_step_result, bpe.encode_and_decode(docs, vocabulary)):
        assert result.columns == docs.columns
        rows = result.collect()
        assert [row.decoded for row in rows] == [
            row[1] or "" for row in make_edge_case_rows()
        ]
        assert all(
            row.token_ids == library.encode(row.decoded, add_special_tokens=False).ids
            for row in rows
        )
    assert bpe.encode_and_decode(docs.limit(0), vocabulary).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded = create_df(
        spark, "token_ids array<long>", [(None,), ([],), ([64, None, -1, 99_999, 65],)]
    )
    assert [row.decoded for row in bpe.decode(encoded, vocabulary).collect()] == [
        "",
        "",
        "ab",
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="only plain byte-level"):
        Vocabulary.from_file(tokenizer_path().with_name("word_bpe_49k.json"))
