"""Test the predefined queries and the pipeline stages from raw documents to packed sequences."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from termwatch.llm import queries
from tests.colleges import table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    words,
)

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
QUERIES = [
    queries.packed_pieces,
    queries.benchmark_contamination,
    queries.page_texts,
    queries.top_inner_products,
    queries.deduplicated_lines,
    queries.simhash_groups,
    queries.deduplicated_bytes,
    queries.toxicity_scores,
    queries.deduplicated_passages,
    queries.document_languages,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.top_inner_products, queries.TOP_INNER_PRODUCTS_SQL),
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL),
    ],
    ids=["inner products", "lines"],
)
def test_query_matches_sql_definition(spark, sample_folder, query, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{sample_folder}/{name}.parquet"))
        assert_same_rows(
            query(spark, sample_folder), connection.sql(sql).to_arrow_table()
        )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, small_folder, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(Path(small_folder) / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(12)

    def make_text(word_count):
        return words(rng, word_count, "abcdefghi")

    boilerplate = make_text(8)
    question = make_text(30)
    body = make_text(3000)
    texts = {
        1: None,
        2: "",
        3: "12 345",
        4: f"{body}\n{boilerplate}",
        5: f"{body.upper()} abc",
        6: f"{boilerplate}\n{make_text(50)} {question}",
        7: f"{make_text(50_000)}\n{boilerplate}",
        8: words(rng, 500, "rstuvwxyz"),
        None: make_text(20),
    }
    rows = [
        (n, text, {7: None, 8: "zz"}.get(n, "aa"), None, -1)
        for n, text in texts.items()
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = add_conflicting_columns(table(spark, schema, *rows, rows[7])).selectExpr(
        "*", "'own' AS n_lines"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = table(spark, "item_id long, text string", (1, question))
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [None, 4, 5, 6, 7, 8, 8],
        [4, 5, 6, 7, 8, 8],
        [4, 6, 7, 8],
        [4, 7, 8],
    ]
    expected = [(4, body), (7, texts[7]), (8, texts[8])]
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected
    ]
    assert_conflicting_columns_preserved(docs_df.collect())

    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert collect_sorted_rows(token_counts_df) == collect_sorted_rows(
        packed_df.select("doc_id", "doc_tokens").distinct()
    )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("line_dedup", [1, 2, 3, 3]),
        ("simhash_near_dedup", [1, 3]),
        ("decontamination", [1, 2, 3, 3]),
    ],
)
def test_downstream_stages_handle_unfiltered_rows(spark, small_folder, stage, expected):
    rows = [(1, None), (2, ""), (3, "twice"), (3, "twice"), (None, None)]
    docs_df = table(spark, "doc_id long, text string", *rows)
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, small_folder)
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    ] == expected
