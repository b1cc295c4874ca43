"""Preprocess raw documents into token IDs in training order.

    spark-submit --py-files quoteladder.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes a session, the previous stage's output, and the data directory, whose labelled
documents are used to train the two classifiers. All stages but the last return document rows.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from quoteladder.llm import bpe, corpus, mixing, quality, text_dedup, toxicity
from quoteladder.operators.memory import release_driver_memory
from quoteladder.operators.staging import create_scratch_folder, scratch_scope
from quoteladder.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_cleanup(apply: Stage) -> Stage:
    """Release driver memory before a stage, and again afterwards to clean up after fitting."""

    @wraps(apply)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_driver_memory(spark)
        result = apply(spark, docs, sf_dir)
        release_driver_memory(spark)
        return result

    return wrapper


@_with_memory_cleanup
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality."""
    return quality.filter_by_quality(docs, corpus.quality_model(spark, sf_dir))


@_with_memory_cleanup
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return toxicity.drop_toxic(docs, corpus.toxicity_model(spark, sf_dir))


@_with_memory_cleanup
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return text_dedup.drop_duplicates(docs)


@_with_memory_cleanup
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the target source mix and sort them for training."""
    return mixing.training_order(docs, corpus.plan_default_mix(docs), position=None)


@_with_memory_cleanup
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token IDs decode back to the original text."""
    return bpe.encode_and_decode(
        mixing.with_stored_order(docs), corpus.load_vocabulary()
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "stored_order",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = coalesce(text, '') AS round_trip",
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes a new Parquet table named after it, which the next stage reads. The tables
    go to ``output_dir``, or to the shared scratch directory by default.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = corpus.read(spark, sf_dir, "documents")
    for name, apply in STAGES:
        with scratch_scope():
            apply(spark, docs, sf_dir).write.parquet(path := f"{output_dir}/{name}")
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.data, arguments.output)
