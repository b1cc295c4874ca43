"""Tests for language identification, with code lengths checked against a reference PPM coder."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quoteladder.llm import language_id
from quoteladder.llm.language_id import fit_languages, identify_languages
from tests.building import create_df
from tests.checking import assert_same_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)

SYLLABLES = {"aa": "ta re mi so", "bb": "tä ré mi 在", "cc": "sch ung ta ei"}


def generate_multilingual_rows(seed, count):
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        (n, " ".join(words(rng, 15, SYLLABLES[lang])), lang, "web")
        for n, lang in enumerate(languages)
    ]


def reference_ppm_bits(training_texts, text, order):
    """Return the code length in bits using naive bytewise PPM with escape method C and exclusion."""
    padding = b"\xff" * order
    context_counts = defaultdict(Counter)
    for data in (padding + training_text.encode() for training_text in training_texts):
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1
    data, bits = padding + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            if counts := context_counts.get(data[pos - length : pos]):
                total = sum(counts[byte] for byte in counts.keys() - excluded) + len(
                    counts
                )
                bits -= math.log2((counts[data[pos]] or len(counts)) / total)
                if data[pos] in counts:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        create_df(spark, DOCUMENTS_SCHEMA, generate_multilingual_rows(1, 90))
    )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_ppm(spark, monkeypatch, order):
    training_rows = [
        *generate_multilingual_rows(1, 30),
        (50, "", "aa", "web"),
        (51, "ignored", None, "web"),
    ]
    model = fit_languages(
        create_df(spark, DOCUMENTS_SCHEMA, training_rows).repartition(3), order
    )
    texts = [
        "",
        "t",
        *(row[1] for row in generate_multilingual_rows(2, 4)),
        "",
        "unseen bytes: 𝒵\x00!",
        "",
    ]
    expected = [
        [
            reference_ppm_bits(
                [row[1] for row in training_rows if row[2] == lang], text, order
            )
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    for batch_bytes in (language_id.BYTES_AT_ONCE, 5):
        monkeypatch.setattr(language_id, "BYTES_AT_ONCE", batch_bytes)
        assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("order, most_grams", [(0, 10), (3, 180), (6, 180)])
def test_model_exceeding_in_memory_limit_retains_all_ngrams(
    spark, monkeypatch, order, most_grams
):
    monkeypatch.setattr(language_id, "BYTES_AT_ONCE", 300)
    training_rows = [*generate_multilingual_rows(1, 90), (90, "q", "rare", "web")]
    model = fit_languages(
        create_df(spark, DOCUMENTS_SCHEMA, training_rows), order, most_grams
    )
    texts = [
        "t",
        "q",
        "q",
        *(row[1] for row in generate_multilingual_rows(2, 9)),
        "unseen: 𝒵\x00!",
        "tami " * 300,
    ]
    predictions = identify_languages(
        create_documents_df(spark, texts).repartition(2), model
    ).collect()
    assert sorted(row.text for row in predictions) == sorted(texts)
    for row in predictions:
        bits = {
            lang: reference_ppm_bits(
                [doc[1] for doc in training_rows if doc[2] == lang], row.text, order
            )
            for lang in (*SYLLABLES, "rare")
        }
        best_lang = min(bits, key=bits.get)
        probability = 1 / sum(
            2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()
        )
        assert row.identified == (
            best_lang,
            pytest.approx(probability),
            pytest.approx(bits[best_lang]),
        )
    assert model.entries.filter("entry > 0").count() > most_grams


def test_stored_model_matches_in_memory_model_on_edge_cases_and_ties(spark):
    tied_rows = [
        (1, "schei", "b", "web"),
        (2, "schei", "a", "web"),
        (3, "12 €!", "en", "web"),
    ]
    # Use enough distinct n-grams that one language's entries for this text span multiple batches.
    high_entropy_text = "".join(
        map(chr, Random(4).choices(range(0x4E00, 0x9FFF), k=10_000))
    )
    rows = [*make_edge_case_rows(), *tied_rows, (4, high_entropy_text, "zh", "web")]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    stored_model = fit_languages(docs, most_grams=0)
    expected = dict(
        identify_languages(docs, fit_languages(docs))
        .select("text", "identified")
        .collect()
    )
    predictions_df = identify_languages(docs, stored_model)
    assert predictions_df.columns == docs.columns
    for row in (predictions := predictions_df.collect()):
        assert row.identified.language == expected[row.text].language
        assert row.identified[1:] == pytest.approx(expected[row.text][1:])
    assert Counter(row[:4] for row in predictions) == Counter(rows)
    assert (
        identify_languages(create_documents_df(spark, []), stored_model).collect() == []
    )


def test_next_byte_probabilities_sum_to_one(model):
    tree = model.trees["cc"]
    for context in (b"sch", b" ta", b"???"):
        windows = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(windows, 3)).sum() == pytest.approx(1)


def test_identifies_language_of_held_out_texts(spark, model):
    predictions_df = identify_languages(
        create_df(spark, DOCUMENTS_SCHEMA, generate_multilingual_rows(3, 100)), model
    )
    assert (
        predictions_df.filter(
            "identified.language = lang AND identified.probability > 0.99"
        ).count()
        == 100
    )


def test_only_texts_without_letters_are_undetermined(spark):
    docs = with_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, [*make_edge_case_rows(), (1, "12 €!", "en", "web")]
        )
    )
    predictions_df = identify_languages(docs, fit_languages(docs))
    assert predictions_df.columns == docs.columns
    for row in (rows := predictions_df.collect()):
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.identified.language == row.lang
                and 0.5 <= row.identified.probability <= 1
            )
        else:
            assert row.identified == ("und", 0.0, None)
    assert len(rows) == len(make_edge_case_rows()) + 1


def test_breaks_language_ties_alphabetically(spark):
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, "tare", "b", "web"), (2, "tare", "a", "web")]
    )
    predictions_df = (
        identify_languages(docs, fit_languages(docs))
        .select("identified.*")
        .drop("bits")
    )
    assert_same_rows(predictions_df, [("a", 0.5)] * 2)


def test_handles_empty_input_and_empty_training_data(spark, model):
    empty_df = create_documents_df(spark, [])
    assert identify_languages(empty_df, model).collect() == []
    predictions_df = identify_languages(
        create_documents_df(spark, ["tare"]), fit_languages(empty_df)
    )
    assert predictions_df.first().identified.language == "und"


def test_fit_rejects_too_many_distinct_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError, match="over 2 values"):
        fit_languages(
            create_df(spark, DOCUMENTS_SCHEMA, generate_multilingual_rows(1, 30))
        )
