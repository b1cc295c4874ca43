"""Tests for the corpus queries and pipeline on sample and empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quoteladder.llm import corpus, queries
from quoteladder.statements import build_statement
from tests.checking import assert_same_rows
from tests.llm.corpora import tokenizer_path, with_conflicting_columns

TABLES = ("documents", "labels", "embeddings", "pages")
SCORES_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    queries.curriculum_mix: (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint"
    ),
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.quality_scores: SCORES_SCHEMA,
    queries.text_duplicates: "doc_id:bigint,class_id:bigint,kept:boolean",
    queries.token_round_trip: (
        "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string"
    ),
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
}


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def copy_tables_with_changes(source, target, **transforms):
    """Copy the tables from source to target, applying optional per-table row transforms."""
    target.mkdir(exist_ok=True)
    for table in TABLES:
        rows = transforms.get(table, list)(read_table_rows(source, table))
        schema = pq.read_schema(f"{source}/{table}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), target / f"{table}.parquet")
    return str(target)


def run_reference_sql(name, data_dir):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(build_statement(name)).fetchall()


def assign_fold(row, num_folds):
    return zlib.crc32(str(row["doc_id"]).encode()) % num_folds


@pytest.fixture(scope="module")
def no_rows_dir(sample_dir, tmp_path_factory):
    return copy_tables_with_changes(
        sample_dir,
        tmp_path_factory.mktemp("none"),
        **dict.fromkeys(TABLES, lambda _: []),
    )


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(
            zip(
                EXPECTED_SCHEMAS,
                pool.map(
                    lambda query: query(spark, sample_dir).collect(), EXPECTED_SCHEMAS
                ),
            )
        )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_tables_return_expected_schema_and_no_rows(spark, no_rows_dir, query):
    result = query(spark, no_rows_dir)
    assert result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
    assert result.collect() == []


def test_mix_sizes_and_targets_match_reference_sql(results, sample_dir):
    mix = results[queries.curriculum_mix]
    assert_same_rows(
        [row[:4] for row in mix], run_reference_sql("mix_targets", sample_dir)
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix)


def test_embedding_duplicates_match_reference_sql(spark, sample_dir, tmp_path):
    def add_near_duplicates(rows):
        rng = np.random.default_rng(0)
        noisy_rows = [
            row | {"embedding": rng.normal(row["embedding"], 0.04).tolist()}
            for row in rows[:30] * 4
        ]
        return rows + [row | {"vec_id": -i} for i, row in enumerate(noisy_rows, 1)]

    data_dir = copy_tables_with_changes(
        sample_dir, tmp_path, embeddings=add_near_duplicates
    )
    expected = run_reference_sql("embedding_duplicates", data_dir)
    assert sum(not kept for *_, kept in expected) > 100
    assert_same_rows(queries.embedding_duplicates(spark, data_dir), expected)


def test_nearest_embeddings_have_high_recall_against_reference_sql(results, sample_dir):
    exact = {
        (row[0], row[2])
        for row in run_reference_sql("exact_nearest_embeddings", sample_dir)
    }
    approximate = {
        (row.query_id, row.vec_id) for row in results[queries.nearest_embeddings]
    }
    assert len(approximate) == len(exact) and len(approximate & exact) >= 0.98 * len(
        exact
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, results, sample_dir, tmp_path, query, label
):
    true_labels = {
        row["doc_id"]: row[label]
        for row in read_table_rows(sample_dir, "labels")
        if assign_fold(row, 3) == 1
    }
    assert all(row.held_out == (assign_fold(row, 3) == 1) for row in results[query])
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in results[query]
                if row.doc_id in true_labels
            ]
        )
        > 0.95
    )

    perturbed_dir = copy_tables_with_changes(
        sample_dir,
        tmp_path,
        labels=lambda rows: [
            row | {label: row[label] ^ (assign_fold(row, 3) == 1)} for row in rows
        ],
        documents=lambda rows: [
            row | {"lang": "xx", "source": None} for row in reversed(rows)
        ],
    )
    scores = dict(query(spark, perturbed_dir).select("doc_id", "score").collect())
    assert scores == pytest.approx({row.doc_id: row.score for row in results[query]})


def test_held_out_languages_are_identified(results, sample_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = results[queries.document_languages]
    assert all(row.held_out == (assign_fold(row, 4) == 2) for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_token_digests_match_tokenizers_library(results, sample_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(row["text"]),
        )
        for row in read_table_rows(sample_dir, "documents")
        for ids in [
            reference_tokenizer.encode(row["text"], add_special_tokens=False).ids
        ]
    ]
    assert_same_rows(results[queries.token_round_trip], expected)


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, results, sample_dir, tmp_path
):
    output_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    tokenized_rows = output_df.orderBy("stored_order").collect()
    docs_by_id = {
        row["doc_id"]: row for row in read_table_rows(sample_dir, "documents")
    }
    stage_outputs = {
        name: pq.read_table(tmp_path / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(
        row == docs_by_id[row["doc_id"]]
        for rows in stage_outputs.values()
        for row in rows
    )
    quality_ids, non_toxic_ids, deduped_ids, mixed_ids = (
        [row["doc_id"] for row in rows] for rows in stage_outputs.values()
    )

    assert set(quality_ids) == {
        row.doc_id for row in results[queries.quality_scores] if row.predicted
    }
    assert set(non_toxic_ids) == set(quality_ids) - {
        row.doc_id for row in results[queries.toxicity_scores] if row.is_toxic
    }
    cluster_by_doc = {
        row.doc_id: row.class_id for row in results[queries.text_duplicates]
    }
    assert sorted(map(cluster_by_doc.get, deduped_ids)) == sorted(
        set(map(cluster_by_doc.get, non_toxic_ids))
    )
    assert (
        len(docs_by_id)
        > len(quality_ids)
        > len(non_toxic_ids)
        > len(deduped_ids)
        > len(set(mixed_ids))
    )

    word_counts = [
        sum(len(docs_by_id[doc_id]["text"].split()) for doc_id in ids)
        for ids in (deduped_ids, mixed_ids)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02) and set(
        mixed_ids
    ) < set(deduped_ids)
    assert [row.doc_id for row in tokenized_rows] == mixed_ids and all(
        row.round_trip for row in tokenized_rows
    )


@pytest.mark.parametrize("apply", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_case_rows_extra_columns_and_empty_labels(
    spark, no_rows_dir, apply
):
    empty_df = corpus.read(spark, no_rows_dir, "documents")
    rows = [
        (None,) * 5,
        (1, "", "en", "web", 0),
        *[(2, "ta re " * 50_000, None, None, None)] * 2,
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, empty_df.schema))
    result = apply(spark, docs, no_rows_dir)
    assert apply is corpus_pipeline.tokenize or result.dtypes == docs.dtypes
    assert 2 in {row.doc_id for row in result.collect()}
    assert apply(spark, empty_df, no_rows_dir).collect() == []
