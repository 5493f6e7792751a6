import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import count

from clickwise.llm import groups
from clickwise.llm.exact_dedup import drop_exact_duplicates, find_duplicates
from clickwise.llm.groups import with_group_totals
from tests.llm.corpus import documents, fold
from tests.support import assert_rows_equal, broadcast_plans, largest_task_share


def brute_force_exact_dedup(rows, choose, normalise):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[normalise(text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = choose(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for doc_id in ids:
            yield doc_id, canonical_id, len(
                ids
            ), doc_id == canonical_id, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("keep", "choose", "fold_case"), [("smallest", min, False), ("largest", max, True)]
)
def test_edge_cases_match_brute_force(odd, odd_docs, keep, choose, fold_case):
    assert_rows_equal(
        find_duplicates(odd_docs, keep, fold_case),
        brute_force_exact_dedup(odd, choose, fold if fold_case else str),
    )


def test_hash_collisions_do_not_merge_different_texts(spark):
    rows = [(i, f"text {i % 700}") for i in range(1000)]
    assert_rows_equal(
        find_duplicates(documents(spark, rows), hash_bytes=1),
        brute_force_exact_dedup(rows, min, str),
    )


@pytest.mark.parametrize(
    "filter_bits", [groups.FILTER_BITS, 16, 1], ids=["sharp", "crowded", "full"]
)
def test_keeps_exactly_one_unmodified_row_per_text(
    odd, odd_docs, filter_bits, monkeypatch
):
    monkeypatch.setattr(groups, "FILTER_BITS", filter_bits)
    deduped_df = drop_exact_duplicates(odd_docs, fold_case=True)
    assert deduped_df.dtypes == odd_docs.dtypes
    actual = deduped_df.collect()
    assert sorted(fold(row.text) for row in actual) == sorted(
        {fold(row[1]) for row in odd}
    )
    assert set(actual) <= set(odd_docs.collect())


def test_deduplicates_case_variants_with_same_id(spark):
    assert (
        drop_exact_duplicates(
            documents(spark, [(1, "abc"), (1, "ABC"), (2, "Abc")]), fold_case=True
        ).count()
        == 1
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_duplicates(no_docs).count() == drop_exact_duplicates(no_docs).count() == 0
    )


def test_skewed_key_is_distributed_across_tasks(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(8000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    result_df = with_group_totals(df, ["key"], [count("*").alias("size")], ["id"])
    assert largest_task_share(result_df) < 0.2
    assert_rows_equal(result_df.groupBy("size").count(), [(1, 4000), (4000, 4000)])


def test_rows_and_group_totals_are_not_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "10m")
    df = spark.range(900).selectExpr("id", "id % 300 AS key")
    result_df = with_group_totals(df, ["key"], [count("*").alias("size")], ["id"])
    assert [row.size for row in result_df.collect()] == [3] * 900
    assert broadcast_plans(result_df) == []
