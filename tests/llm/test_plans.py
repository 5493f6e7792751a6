"""Tests common to all corpus queries: parity with reference SQL, edge-case and empty inputs, and Python UDF usage."""

import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from clickwise.llm import plans, plans_sql
from clickwise.llm.__main__ import main
from tests.llm.corpus import documents
from tests.support import assert_rows_equal, physical_plan

NATIVE_PLANS = [
    plans.texts_without_repeated_lines,
    plans.quality_ratings,
    plans.exact_copies,
    plans.source_mix,
]
NON_NATIVE_PLANS = [
    plans.token_block_digests,
    plans.language_model_scores,
    plans.document_languages,
    plans.near_copy_components,
    plans.toxicity_scores,
    plans.byte_bpe_round_trip,
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def awkward(request, spark, odd, tmp_path_factory):
    rows = odd if request.param == "odd" else []
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, rows, clashing=True)
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels = docs.selectExpr("doc_id", "INT(lang = 'ka') AS toxic", "'mine' AS text")
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return rows, str(data_dir)


@pytest.mark.parametrize("query", NATIVE_PLANS + NON_NATIVE_PLANS)
def test_query_returns_one_row_per_input_row(spark, awkward, query):
    rows, data_dir = awkward
    assert sorted(
        repr(row.doc_id) for row in query(spark, data_dir).collect()
    ) == sorted(repr(row[0]) for row in rows)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (plans.exact_copies, plans_sql.EXACT_DUPLICATES),
        (plans.quality_ratings, plans_sql.QUALITY_BASE_COUNTS),
        (plans.language_model_scores, plans_sql.ADD_ONE_UNIGRAM_SCORES),
    ],
    ids=["copies", "quality", "scores"],
)
def test_sql_expressible_columns_match_duckdb(spark, medium_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(Path(medium_dir) / "documents.parquet")
        ).create_view("documents")
        expected = connection.sql(sql)
        assert_rows_equal(
            query(spark, medium_dir).select(expected.columns), expected.fetchall()
        )


@pytest.mark.parametrize("query", NATIVE_PLANS + NON_NATIVE_PLANS)
def test_plans_avoid_cross_joins_and_native_plans_avoid_python_udfs(
    spark, small_dir, query, monkeypatch
):
    physical_plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan(writer, *args, **kwargs):
        physical_plans.append(physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    physical_plans.append(physical_plan(query(spark, small_dir)))
    banned_nodes = ["CartesianProduct", "NestedLoopJoin", "BatchEvalPython"] + [
        "Python",
        "Arrow",
    ] * (query in NATIVE_PLANS)
    assert [
        node for node in banned_nodes if any(node in plan for plan in physical_plans)
    ] == []


def test_query_runs_from_cli(spark, small_dir, tmp_path):
    main(["exact_copies", small_dir, str(tmp_path / "copies")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "copies")),
        plans.exact_copies(spark, small_dir).collect(),
    )


def test_readme_example_runs(spark, small_dir, tmp_path, capsys):
    readme = Path(plans.__file__).with_name("README.md").read_text(encoding="utf-8")
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    paths = {
        "stream_dir": str(tmp_path),
        "tokenizer_file": plans.vocabulary_path(plans.TOKENIZER_FILE),
    }
    exec(example, {"spark": spark, "data_dir": small_dir, **paths})
    assert "1024|" in capsys.readouterr().out
