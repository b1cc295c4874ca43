"""Toxicity detection with a convolutional classifier and per-language thresholds.

A score depends only on the full text; the language only selects the threshold. Null texts are
scored as empty, and identical texts get identical scores. If the training data lacks either class,
every text gets the smoothed rate of toxic labels (0.5 if there are no labels).
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quoteladder.llm.batches import sanitize_text, transform_column
from quoteladder.llm.labelled import SampleLimits, draw_sample, labelled_texts
from quoteladder.llm.learning import Calibration, fit_temperature
from quoteladder.llm.text_cnn import Architecture, TextCnn, train_cnn
from quoteladder.operators.staging import scratch_scope

DEFAULT_THRESHOLD = 0.7
SCORE_STEPS = 100

# Minimum examples per class required to fit a language-specific threshold.
MIN_EXAMPLES = 20
MOST_LANGUAGES = 2_000


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with its score calibration and per-language thresholds."""

    network: TextCnn | None
    calibration: Calibration
    usual_threshold: float = DEFAULT_THRESHOLD
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic."""
        if self.network is None:
            return F.lit(float(self.calibration.probabilities(0)))
        return transform_column(sanitize_text(text), self._scores, "double")

    def threshold(self, lang_col: str) -> Column:
        """Return the language's toxicity threshold, or the default for a null or rare language."""
        if not self.thresholds:
            return F.lit(self.usual_threshold)
        threshold_map = F.create_map(
            *map(F.lit, chain.from_iterable(self.thresholds.items()))
        )
        return F.coalesce(
            F.try_element_at(threshold_map, lang_col), F.lit(self.usual_threshold)
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        logits = self.network.logits(self.network.look_up(texts))
        return pa.array(self.calibration.probabilities(logits))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    usual_threshold: float = DEFAULT_THRESHOLD,
    bound: SampleLimits = SampleLimits(),
    shape: Architecture = Architecture(),
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on documents with ``lang`` and their ``labels`` (doc_id, label; 1 is toxic).

    The network is trained on a sample limited by ``bound``. The thresholds are calibrated on all
    labelled documents held out from training.
    """
    with scratch_scope():
        labelled = labelled_texts(docs, labels, "lang")
        sample = draw_sample(labelled, bound)
        if not sample.has_both_classes:
            return ToxicityModel(
                None, Calibration(shift=sample.log_odds), usual_threshold
            )
        train_idx, val_idx = sample.split()
        texts = sample.fetch(F.col("text"))
        network, logits = train_cnn(
            texts, sample.labels, (train_idx, val_idx), shape, seed
        )
        calibration = Calibration(
            fit_temperature(logits, sample.labels[val_idx]), sample.shift
        )
        model = ToxicityModel(network, calibration, usual_threshold)

        holdout = labelled.filter(sample.is_unseen())
        scored = holdout.select("lang", "label", model.score("text").alias("score"))
        return replace(
            model, thresholds=fit_language_thresholds(scored, usual_threshold)
        )


def fit_language_thresholds(
    scored: DataFrame, usual_threshold: float
) -> dict[str, float]:
    """Find the threshold with the fewest errors per language from (lang, label, score) rows.

    Ties are broken by choosing the threshold closest to ``usual_threshold``.
    """
    histograms = (
        scored.filter("lang IS NOT NULL")
        .groupBy("lang", F.floor(F.col("score") * SCORE_STEPS).alias("step"))
        .agg(
            F.expr("count_if(label = 1) AS toxic"),
            F.expr("count_if(label = 0) AS clean"),
        )
        .groupBy("lang")
        .agg(
            F.collect_list(F.array("step", "toxic", "clean")).alias("steps"),
            F.least(F.sum("toxic"), F.sum("clean")).alias("examples"),
        )
        .filter(F.col("examples") >= MIN_EXAMPLES)
        .orderBy("lang")
        .take(MOST_LANGUAGES + 1)
    )
    if len(histograms) > MOST_LANGUAGES:
        raise ValueError(
            f"lang has over {MOST_LANGUAGES} frequent values; is it a language code?"
        )
    return {row.lang: _find_best_threshold(row, usual_threshold) for row in histograms}


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, ``toxicity_threshold`` and ``is_toxic`` columns to the documents."""
    scores = {
        "toxicity": model.score("text"),
        "toxicity_threshold": model.threshold("lang"),
    }
    return docs.withColumns(scores).withColumn(
        "is_toxic", F.expr("toxicity >= toxicity_threshold")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return documents scoring below their language's threshold, unchanged and with no shuffle."""
    return docs.filter(model.score("text") < model.threshold("lang"))


def _find_best_threshold(histogram: Row, usual_threshold: float) -> float:
    bins, toxic_counts, clean_counts = np.array(histogram.steps).T

    def compute_cost(cutoff: int) -> tuple[int, float]:
        errors = toxic_counts[bins < cutoff].sum() + clean_counts[bins >= cutoff].sum()
        return errors, abs(cutoff / SCORE_STEPS - usual_threshold)

    return min(range(1, SCORE_STEPS), key=compute_cost) / SCORE_STEPS
