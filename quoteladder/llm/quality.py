"""Classify document quality with a two-layer network over pooled word vectors.

A score depends only on the document's full text, so identical texts get identical scores. Null
text is scored as empty. If the training data lacks either class, every text gets the smoothed
fraction of positive labels (0.5 when there are no labels, so that nothing is dropped).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.llm.batches import list_array, sanitize_text, transform_column
from quoteladder.llm.labelled import SampleLimits, draw_sample, labelled_texts
from quoteladder.llm.learning import (
    Adam,
    Calibration,
    fit_temperature,
    log_loss,
    sigmoid,
    train_with_early_stopping,
)
from quoteladder.llm.vectors import as_matrix
from quoteladder.llm.word_vectors import (
    WordVectorConfig,
    WordVectors,
    learn_word_vectors,
)
from quoteladder.operators.staging import scratch_scope

THRESHOLD = 0.5
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.1

# Noise on the scaled inputs prevents overfitting to the words in the few low-quality examples.
INPUT_NOISE = 0.3


class TwoLayerNetwork:
    """A binary classifier with centred, scaled inputs, one hidden ReLU layer and a logit output."""

    def __init__(
        self,
        centre: np.ndarray,
        scale: np.ndarray,
        hidden_units: int,
        rng: np.random.Generator,
    ):
        self._centre, self._scale = centre, scale
        self.weights = [
            rng.normal(0, 0.1, (len(centre), hidden_units)),
            np.zeros(hidden_units),
            rng.normal(0, hidden_units**-0.5, hidden_units),
            np.zeros(1),
        ]

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the logit for each row."""
        return self._layers(features)[-1]

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each weight array."""
        inputs, hidden, logits = self._layers(features)
        errors = (sigmoid(logits) - labels) / len(labels)
        hidden_grad = np.outer(errors, self.weights[2]) * (hidden > 0)
        return [
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        ]

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self._centre) / self._scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier: word vectors, network and score calibration."""

    vectors: WordVectors | None
    network: TwoLayerNetwork | None
    calibration: Calibration

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is high quality."""
        if self.network is None:
            return F.lit(float(self.calibration.probabilities(0)))
        return transform_column(sanitize_text(text), self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        logits = self.network.logits(self.vectors.pool(texts))
        return pa.array(self.calibration.probabilities(logits))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    bound: SampleLimits = SampleLimits(rows=12_000, text_bytes=32 << 20),
    space: WordVectorConfig = WordVectorConfig(),
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on ``docs`` and ``labels`` (doc_id, label), where 1 is high quality.

    Word vectors are learned from all documents. The network is trained on a labelled sample
    limited by ``bound``, with 20% held out for early stopping and temperature scaling.
    """
    with scratch_scope():
        sample = draw_sample(labelled_texts(docs, labels), bound)
        if not sample.has_both_classes:
            return QualityModel(None, None, Calibration(shift=sample.log_odds))
        vectors = learn_word_vectors(docs, space)
        pooled = transform_column(
            F.col("text"), partial(_pool_embeddings, vectors), "array<float>"
        )
        features = as_matrix(sample.fetch(pooled))

    rng = np.random.default_rng(seed)
    train_idx, val_idx = sample.split()
    # Give each feature group the same total variance so high-dimensional groups don't dominate.
    scale = np.maximum(features[train_idx].std(axis=0), 1e-3) * np.sqrt(
        vectors.group_sizes()
    )
    network = TwoLayerNetwork(
        features[train_idx].mean(axis=0), scale, hidden_units, rng
    )
    optimiser = Adam(network.weights, LEARNING_RATE, WEIGHT_DECAY)

    def train_step(batch: np.ndarray) -> None:
        noisy_features = rng.normal(features[batch], INPUT_NOISE * scale)
        optimiser.step(network.gradients(noisy_features, sample.labels[batch]))

    def compute_val_loss() -> float:
        return log_loss(network.logits(features[val_idx]), sample.labels[val_idx])

    train_with_early_stopping(
        network.weights, train_step, compute_val_loss, train_idx, rng
    )
    temperature = fit_temperature(
        network.logits(features[val_idx]), sample.labels[val_idx]
    )
    return QualityModel(vectors, network, Calibration(temperature, sample.shift))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` score column to the documents."""
    return docs.withColumn("quality", model.score("text"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents scoring at least ``threshold``, without modifying or shuffling rows."""
    return docs.filter(model.score("text") >= threshold)


def _pool_embeddings(vectors: WordVectors, texts: pa.Array) -> pa.Array:
    pooled = vectors.pool(texts).astype(np.float32)
    return list_array(pooled.ravel(), np.full(len(pooled), pooled.shape[1]))
