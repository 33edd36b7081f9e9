"""Tests that each query matches its reference SQL, where one exists."""

import importlib
import importlib.util

import pytest

from tagtide.plans.catalog import all_queries
from tests.comparing import assert_matches_sql


def _get_reference_sql(name: str, query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(query, sql, id=name)
        for name, query in all_queries().items()
        if (sql := _get_reference_sql(name, query))
    ],
)


@parametrize_queries
def test_on_edge_case_tables(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.thorough
@parametrize_queries
def test_on_sample_tables(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize(
    ("name", "query"), all_queries().items(), ids=list(all_queries())
)
def test_on_empty_tables(spark, empty_dir, name, query):
    result = query(spark, empty_dir)
    if sql := _get_reference_sql(name, query):
        assert_matches_sql(result, empty_dir, sql)
    else:
        assert result.isEmpty()
