"""Check that approximate reports match exact results within their error bounds."""

import pytest

from clickwise.plans import evaluation, profiling
from clickwise.plans.evaluation_sql import ROC_AUC
from clickwise.plans.shared_sql import LOG
from clickwise.schema import ROLES
from tests.support import connect_duckdb


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def merge_in_two_levels(monkeypatch):
    monkeypatch.setattr("clickwise.operators.sketches.MERGE_FAN_IN", 2)


@pytest.fixture
def exact(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield lambda sql, *params: connection.execute(sql, params).fetchall()


def test_approx_cardinality(spark, data_dir, exact):
    rows = profiling.approx_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(ROLES.indexed)
    for column, estimate, needs_capping in rows:
        [(exact_count,)] = exact(f"SELECT count(DISTINCT {column}) FROM {LOG}")
        assert abs(estimate - exact_count) <= 0.05 * exact_count and needs_capping == (
            estimate > 100
        )


def test_approx_quartiles(spark, data_dir, exact):
    rows = profiling.approx_quartiles(spark, data_dir).collect()
    assert len(rows) == 39
    for column, percentile, count, estimate in rows:
        values_sql = f"SELECT {column}::DOUBLE AS v FROM {'stored_predictions' if column == 'y_score' else 'impressions'}"
        count_exprs = "count(*), count(*) FILTER (v < $1), count(*) FILTER (v <= $1)"
        ranks_sql = f"SELECT {count_exprs} FROM ({values_sql}) WHERE NOT isnan(v)"
        [(total, count_lt, count_le)] = exact(ranks_sql, estimate)
        assert count == total and (count_le > count_lt if total else estimate is None)
        assert (
            count_lt <= (percentile / 100 + 0.001) * total + 1
            and count_le >= (percentile / 100 - 0.001) * total - 1
        )


def test_approx_top_categories(spark, data_dir, exact):
    rows = profiling.approx_top_categories(spark, data_dir).collect()
    [(total,)] = exact("SELECT count(*) FROM impressions")
    for column in profiling.SKEWED_COLUMNS:
        exact_counts = dict(
            exact(
                f"SELECT {column}, count(*) FROM impressions WHERE {column} IS NOT NULL GROUP BY ALL"
            )
        )
        estimates = {
            row.category: row.approx_rows for row in rows if row.column_name == column
        }
        assert {
            value for value in exact_counts if exact_counts[value] > 0.005 * total
        } <= estimates.keys()
        assert all(
            exact_counts[value] >= 0.004 * total
            and abs(n - exact_counts[value]) <= 0.001 * total
            for value, n in estimates.items()
        )


def test_approx_roc_auc(spark, data_dir, exact):
    actual = sorted(evaluation.approx_roc_auc(spark, data_dir).collect())
    expected = sorted(exact(ROC_AUC))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=0.002
    )
