"""Tests for the toxicity and quality classifiers: held-out data, edge cases and missing labels."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quoteladder.llm import quality, text_cnn, toxicity, word_vectors
from quoteladder.llm.labelled import SampleLimits, draw_sample, labelled_texts
from quoteladder.llm.learning import fit_temperature, log_loss, sigmoid
from quoteladder.llm.word_vectors import WordVectorConfig, learn_word_vectors
from tests.building import create_df
from tests.checking import assert_same_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"

# Made-up words used as placeholders for insults.
INSULTS = ("grumbuck", "snarfle", "blightwit")


def insulting(random, count):
    tokens = words(random, count)
    tokens.insert(random.randrange(count), random.choice(INSULTS))
    return " ".join(tokens)


def junk(random, count):
    """Generate low-quality text using one of three deliberate corruptions."""
    tokens = words(random, count)
    repeated = " ".join(word for word in tokens[:4] for _ in range(count // 4))
    return random.choice(["!! ".join(tokens).upper(), " | ".join(tokens), repeated])


def generate_labeled_documents(spark, seed, count, make_negative, make_positive):
    """Generate documents and their labels: 0 for even IDs and 1 for odd IDs."""
    random = Random(seed)
    docs = create_documents_df(
        spark,
        [
            (make_negative, make_positive)[n % 2](random, random.randint(20, 200))
            for n in range(count)
        ],
    )
    return docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS label")


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return toxicity.fit_toxicity(
        *generate_labeled_documents(spark, 1, 400, prose, insulting)
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    return quality.fit_quality(
        *generate_labeled_documents(spark, 1, 400, junk, prose),
        space=WordVectorConfig(buckets=4096),
    )


@pytest.fixture(params=["toxicity_model", "quality_model"])
def model(request):
    return request.getfixturevalue(request.param)


def test_drops_held_out_toxic_documents(spark, toxicity_model):
    docs, _ = generate_labeled_documents(spark, 2, 200, prose, insulting)
    assert_same_rows(
        toxicity.drop_toxic(docs, toxicity_model),
        docs.filter("doc_id % 2 = 0").collect(),
    )


def test_drops_held_out_low_quality_documents(spark, quality_model):
    docs, _ = generate_labeled_documents(spark, 2, 200, junk, prose)
    assert_same_rows(
        quality.filter_by_quality(docs, quality_model),
        docs.filter("doc_id % 2 = 1").collect(),
    )


def test_detects_single_insult_at_end_of_long_text(spark, toxicity_model):
    text = prose(Random(3), 3 * text_cnn.WORDS_AT_ONCE)
    scored = toxicity.score_toxicity(
        create_documents_df(spark, [text, f"{text} “SNARFLE!”"]), toxicity_model
    )
    assert_same_rows(scored.select("doc_id", "is_toxic"), [(0, False), (1, True)])


def test_wider_filters_learn_toxic_phrase_of_benign_words(spark):
    def make_text_without_phrase(random, count):
        return f"{prose(random, 3)} wet {prose(random, 3)} sock {prose(random, 3)}"

    def make_text_with_phrase(random, count):
        return f"{prose(random, 4)} wet sock {prose(random, 5)}"

    model = toxicity.fit_toxicity(
        *generate_labeled_documents(
            spark, 4, 1000, make_text_without_phrase, make_text_with_phrase
        )
    )
    scored = toxicity.score_toxicity(
        generate_labeled_documents(
            spark, 5, 200, make_text_without_phrase, make_text_with_phrase
        )[0],
        model,
    )
    assert scored.filter("is_toxic = (doc_id % 2 = 1)").count() >= 190


def test_learns_to_distinguish_single_from_repeated_insults(spark):
    def make_repeated_insult_text(random, count):
        insult = random.choice(INSULTS)
        return f"{prose(random, 5)} {insult} {prose(random, count)} {insult} {prose(random, 5)}"

    model = toxicity.fit_toxicity(
        *generate_labeled_documents(spark, 8, 600, insulting, make_repeated_insult_text)
    )
    scored = toxicity.score_toxicity(
        generate_labeled_documents(spark, 9, 200, insulting, make_repeated_insult_text)[
            0
        ],
        model,
    )
    assert scored.filter("is_toxic = (doc_id % 2 = 1)").count() >= 190


def test_language_thresholds_minimize_classification_errors(spark):
    scores = {
        "low": (0.1, 0.4),
        "high": (0.855, 0.95),
        "usual": (0.1, 0.9),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, label, pair[label]) for lang, pair in scores.items() for label in (0, 1)
    ] * 20
    rows += [("rare", 0, 0.1), ("rare", 1, 0.2), ("low", 0, 0.99)]
    scored = create_df(spark, "lang string, label int, score double", rows)
    thresholds = toxicity.fit_language_thresholds(scored, 0.7)
    assert thresholds == {"low": 0.4, "high": 0.86, "usual": 0.7}

    model = toxicity.ToxicityModel(None, None, 0.7, thresholds)
    applied = scored.select("lang", model.threshold("lang")).distinct()
    assert_same_rows(applied, [*thresholds.items(), ("rare", 0.7), (None, 0.7)])


def test_edge_case_scores_are_probabilities_and_depend_only_on_text(spark, model):
    docs = create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    scored = docs.select(F.coalesce("text", F.lit("")), model.score("text")).collect()
    assert len(scored) == len(make_edge_case_rows())
    assert all(
        0 <= score <= 1 and score == pytest.approx(dict(scored)[text])
        for text, score in scored
    )
    assert docs.limit(0).select(model.score("text")).collect() == []
    # Deliberately invalid UTF-8.
    assert (
        0
        <= spark.range(1).select(model.score(F.expr("string(x'61ffc2')"))).first()[0]
        <= 1
    )


def test_preserves_extra_columns_and_overwrites_output_columns(
    spark, toxicity_model, quality_model
):
    docs = with_conflicting_columns(create_documents_df(spark, [prose(Random(6), 100)]))
    filtered = quality.filter_by_quality(
        toxicity.drop_toxic(docs, toxicity_model), quality_model
    )
    assert filtered.collect() == docs.collect()
    scored = quality.score_quality(
        toxicity.score_toxicity(docs, toxicity_model), quality_model
    )
    assert scored.columns == [*docs.columns, "toxicity_threshold", "is_toxic"]
    assert scored.filter("quality > 0.5 AND toxicity < 0.5").count() == 1


@pytest.mark.parametrize("fit", [toxicity.fit_toxicity, quality.fit_quality])
@pytest.mark.parametrize(
    ("texts", "labels", "expected"),
    [
        ([], [], 0.5),
        (["ta", "re"], [(0, 1), (1, 1)], 0.75),
        (["ta"], [(0, None), (None, 1), (7, 1)], 0.5),
    ],
)
def test_falls_back_to_smoothed_prior_without_both_classes(
    spark, fit, texts, labels, expected
):
    model = fit(
        with_conflicting_columns(create_documents_df(spark, texts)),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    assert_same_rows(
        create_documents_df(spark, ["mi"]).select(model.score("text")), [(expected,)]
    )


@pytest.mark.parametrize("fit", [toxicity.fit_toxicity, quality.fit_quality])
def test_fits_on_small_edge_case_dataset(spark, fit):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    )
    model = fit(
        docs,
        create_df(
            spark,
            LABELS_SCHEMA,
            [(doc_id, doc_id % 2) for doc_id in range(9001, 9008) if doc_id != 9005],
        ),
    )
    assert all(
        0 <= score <= 1 for (score,) in docs.select(model.score("text")).collect()
    )


def test_sample_has_distinct_untruncated_texts_with_consistent_labels_within_limits(
    spark,
):
    texts = [
        *(f"text {n:05d}" for n in range(40)),
        "text 00000",
        "x" * 999,
        None,
        "torn",
    ]
    labels = [(n, int(n >= 30 and n != 40)) for n in range(44)] * 2 + [(43, 0)]
    labeled = labelled_texts(
        create_documents_df(spark, texts), create_df(spark, LABELS_SCHEMA, labels)
    )
    for limits, per_class in [
        (SampleLimits(8, 10_000), 4),
        (SampleLimits(100, 120), 6),
    ]:
        sample = draw_sample(labeled, limits)
        assert sample.available == (30, 11)
        assert (
            len(set(sample.fetch(F.col("text")).to_pylist()) & set(texts))
            == 2 * per_class
        )
        assert sample.labels.sum() == per_class


def test_temperature_scaling_corrects_overconfidence():
    random = np.random.default_rng(0)
    logits = random.normal(0, 2, 20_000)
    labels = random.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_two_layer_network_gradients_match_finite_differences():
    random = np.random.default_rng(0)
    features = random.normal(size=(9, 4))
    labels = random.integers(0, 2, 9)
    network = quality.TwoLayerNetwork(
        features.mean(axis=0), features.std(axis=0), 5, random
    )
    for weights, gradient in zip(network.weights, network.gradients(features, labels)):
        initial_loss = log_loss(network.logits(features), labels)
        step = random.normal(0, 1e-8, weights.shape)
        weights += step
        loss_delta = log_loss(network.logits(features), labels) - initial_loss
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3, abs=0)


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    texts = ["one red car", "one blue car", "she sings loudly", None, "", "alone"] * 3
    docs = create_documents_df(spark, texts)
    config = WordVectorConfig(buckets=4096)
    vectors = learn_word_vectors(docs.coalesce(1), config)
    assert np.array_equal(
        vectors.table, learn_word_vectors(docs.repartition(5), config).table
    )
    pooled = vectors.pool(pa.array(["red", "blue", "sings", "alone"]))
    red, blue, sings, alone = pooled[:, : config.dimensions]
    assert red @ blue == pytest.approx(1) and red @ sings < 0.5 and not alone.any()


def test_pooling_is_independent_of_chunk_size(
    quality_model, toxicity_model, monkeypatch
):
    texts = pa.array([insulting(Random(7), 100)])
    network = toxicity_model.network
    pooled = quality_model.vectors.pool(texts)
    logits = network.logits(network.look_up(texts))
    monkeypatch.setattr(word_vectors, "WORDS_AT_ONCE", 3)
    monkeypatch.setattr(text_cnn, "WORDS_AT_ONCE", 3)
    assert quality_model.vectors.pool(texts) == pytest.approx(pooled, abs=1e-5)
    assert network.logits(network.look_up(texts)) == pytest.approx(logits, abs=1e-4)
