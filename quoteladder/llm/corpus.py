"""Table readers and default processing settings for a corpus directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteladder.llm.mixing import Budget, assign_schedules_round_robin, plan_mix
from quoteladder.llm.quality import QualityModel, fit_quality
from quoteladder.llm.toxicity import ToxicityModel, fit_toxicity
from quoteladder.llm.transducers import Vocabulary

# (start, end) training weights: decreasing, increasing and constant, with means of 3, 1 and 2.
CURRICULUM = ((4, 2), (0, 2), (2, 2))
BUDGET = Budget(share=1.5, most_epochs=2.0)

TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, such as documents, labels, embeddings, pages or conversations."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_label_holdout() -> Column:
    """Return whether a document is in the one-third holdout for classifier evaluation."""
    return _in_fold(1, 3)


def is_language_holdout() -> Column:
    """Return whether a document is in the 25% holdout for evaluating language identification."""
    return _in_fold(2, 4)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the corpus documents and training labels."""
    return fit_quality(
        read(spark, data_dir, "documents"), _load_labels(spark, data_dir, "quality")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the corpus documents and training labels."""
    return fit_toxicity(
        read(spark, data_dir, "documents"), _load_labels(spark, data_dir, "toxic")
    )


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan the mix with the default budget, assigning the curriculum to sources round-robin."""
    return plan_mix(docs, assign_schedules_round_robin(docs, CURRICULUM), BUDGET)


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _load_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read(spark, data_dir, "labels").filter(~is_label_holdout())
    return labels.select("doc_id", F.col(column).alias("label"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
