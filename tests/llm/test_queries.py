"""Tests for the queries and corpus pipeline on sample, synthetic and empty tables."""

import os
import random
from functools import partial
from hashlib import sha256
from statistics import fmean

import duckdb
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from postmood.llm import queries, queries_sql
from postmood.session import run_concurrently
from postmood.sources.tables import table_path
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    list_scratch_entries,
    collect_tuples,
    write_rows,
)

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def write_tables(data_dir, **tables):
    """Write all tables, adding columns with conflicting names. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [(*row, *CONFLICTING_COLUMNS) for row in tables.get(name, [])]
        extra_fields = "".join(f", `{column}` string" for column in CONFLICTING_COLUMNS)
        write_rows(table_path(str(data_dir), name), schema + extra_fields, rows)
    return str(data_dir)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


@pytest.fixture(scope="module")
def library():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return SentencePieceProcessor(os.path.join(tokenizer_dir, queries.PIECE_MODEL_FILE))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["groups", "passages", "benchmark", "archives"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    actual = query(spark, sample_dir).toArrow()
    expected = run_sql(sample_dir, statement)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def test_round_trip_digests_match_sentencepiece(spark, sample_dir, library):
    expected = []
    for doc_id, text in collect_tuples(
        run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    ):
        ids = library.encode(text)
        hash_inputs = ",".join(map(str, ids)), library.decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *[sha256(value.encode()).hexdigest() for value in hash_inputs],
            )
        )
    assert_same_rows(queries.piece_round_trip(spark, sample_dir), expected)


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(
        collect_tuples(run_sql(sample_dir, "SELECT doc_id, lang FROM documents"))
    )
    held_out = (
        queries.predicted_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert fmean(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    held_out = (
        queries.language_model_scores(spark, sample_dir).filter("held_out").collect()
    )
    assert fmean(row.score > row.base_score for row in held_out) >= 0.9


def test_quality_verdicts_match_labels(spark, sample_dir):
    labels = dict(
        collect_tuples(run_sql(sample_dir, "SELECT doc_id, quality FROM labels"))
    )
    verdicts = (
        queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed").collect()
    )
    low_quality_kept, high_quality_kept = (
        [row.kept for row in verdicts if labels.get(row.doc_id) == n] for n in (0, 1)
    )
    assert fmean(high_quality_kept) >= 0.98 and fmean(low_quality_kept) <= 0.1


def test_pipeline_removes_only_injected_noise(spark, tmp_path, library):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 200) for _ in range(60)]
    benchmark_text = generate_text(rng, 30)
    footer = "\nShare this"
    texts = [text + footer for text in clean_texts]
    texts += [
        texts[1],
        f"Also {texts[2]}",
        generate_text(rng, 200).upper(),
        generate_text(rng, 200) + benchmark_text,
    ]
    rows = [
        (n, text, "aa", None, None) for n, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    rows += [rows[5], (None, null_id_text := generate_text(rng, 200), None, None, None)]
    data_dir = write_tables(
        tmp_path, documents=rows, benchmark=[(1, benchmark_text), (None, None)]
    )

    entries_before = list_scratch_entries(spark)
    encoded_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert len(list_scratch_entries(spark) - entries_before) == 1
    expected = [
        *enumerate([texts[0], *clean_texts[1:]]),
        (5, clean_texts[5]),
        (None, null_id_text),
    ]
    assert_same_rows(
        [(row.doc_id, library.decode(row.ids)) for row in encoded_rows], expected
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    docs_df = queries.read_table(spark, data_dir, "documents")
    all_queries = (
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.language_model_scores,
        queries.texts_without_boilerplate,
        queries.quality_verdicts,
        queries.predicted_languages,
        queries.benchmark_overlap,
        queries.archived_pages,
        queries.url_verdicts,
        queries.piece_round_trip,
    )
    stages = [
        partial(stage, spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    results = run_concurrently(
        spark, stages + [partial(query, spark, data_dir) for query in all_queries]
    )
    assert [result.collect() for result in results] == [[]] * 15
    assert [result.schema for result in results[:4]] == [docs_df.schema] * 4
