"""Queries that run each corpus operator on its full table in ``data_dir`` with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteladder.llm import (
    bpe,
    corpus,
    embedding_dedup,
    graph_search,
    language_id,
    main_text,
    nn_descent,
    quality,
    text_dedup,
    toxicity,
)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the mix, ordered by first occurrence."""
    plan = corpus.plan_default_mix(corpus.read(spark, data_dir, "documents"))
    ordered = plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")
    return ordered.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    model = corpus.toxicity_model(spark, data_dir)
    scored = toxicity.score_toxicity(corpus.read(spark, data_dir, "documents"), model)
    prediction_cols = _prediction_columns("toxicity", model.usual_threshold)
    return scored.select(*prediction_cols, "toxicity_threshold", "is_toxic")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate links, connected component and keep flag."""
    return embedding_dedup.find_duplicate_vectors(
        corpus.read(spark, data_dir, "embeddings")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and other boilerplate."""
    pages = corpus.read(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(pages, main_text.fit_block_tree())
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    model = corpus.quality_model(spark, data_dir)
    scored = quality.score_quality(corpus.read(spark, data_dir, "documents"), model)
    return scored.select(*_prediction_columns("quality", quality.THRESHOLD))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    clusters = text_dedup.find_duplicate_clusters(
        corpus.read(spark, data_dir, "documents")
    )
    return clusters.select("doc_id", "class_id", "kept")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    docs = corpus.read(spark, data_dir, "documents")
    return bpe.encode_and_decode(
        docs, corpus.load_vocabulary(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by minimum code length, with its probability and bits."""
    docs = corpus.read(spark, data_dir, "documents")
    held_out = corpus.is_language_holdout()
    model = language_id.fit_languages(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("identified.language").alias("lang_pred"),
        F.col("identified.probability").alias("score"),
        "identified.bits",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Run approximate k-NN search by inner product for each vec_id divisible by ``query_every``."""
    embeddings = corpus.read(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return graph_search.approximate_knn(nn_descent.build_graph(embeddings), queries, k)


def _prediction_columns(score_col: str, threshold: float) -> list[Column]:
    return [
        F.col("doc_id"),
        corpus.is_label_holdout().alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
    ]
