"""Test the report queries against brute-force SQL and on empty tables."""

import zlib

import duckdb
import pytest

from tagtide.llm import __main__ as command
from tagtide.llm import queries, queries_sql
from tagtide.sources.tables import table_path
from tests.comparing import assert_same_table
from tests.llm.corpora import SCHEMAS


def _assert_query_matches_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).select(
                *SCHEMAS[name].names
            ).create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(
        query(spark, data_dir).toArrow().select(expected.column_names), expected
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["scores", "copies", "passages", "contamination"],
)
def test_report_matches_reference_sql(spark, request, tables, query, sql):
    _assert_query_matches_sql(spark, request.getfixturevalue(tables), query, sql)


def test_cli_writes_report(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    command.main(
        ["exact_copies", "--tables", small_dir, "--output", str(tmp_path / "report")]
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 200


def test_near_duplicates_match_pairwise_sql(spark, medium_dir):
    _assert_query_matches_sql(
        spark, medium_dir, queries.near_copies, queries_sql.NEAR_DUPLICATES
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.chat_transcripts,
        queries.exact_copies,
        queries.near_copies,
        queries.document_languages,
        queries.token_round_trip,
        queries.repeated_passages,
        queries.benchmark_contamination,
        queries.document_licenses,
    ],
)
def test_empty_tables_produce_empty_report(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
