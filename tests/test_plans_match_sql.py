"""Compare each query that has reference SQL against that SQL on typical, edge-case and empty tables."""

import importlib

import pytest

from clickwise.plans.catalog import get_named_queries
from tests.support import assert_matches_sql, max_generated_method_bytes, physical_plan

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


def queries_with_reference_sql():
    for name, query in get_named_queries().items():
        if sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        ):
            yield pytest.param(query, sql, id=name)


def assert_scalable(executed_df):
    plan = physical_plan(executed_df)
    assert [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ] == []
    assert max_generated_method_bytes(executed_df) <= MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(("query", "sql"), list(queries_with_reference_sql()))
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_query_matches_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql)
    assert_scalable(result_df)
