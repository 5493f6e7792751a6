import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length

from clickwise.errors import InputError
from clickwise.llm import mixing, plans
from clickwise.llm.mixing import mix_sources, explode_copies, allocate_budget
from tests.llm.corpus import documents, read_table_rows, words
from tests.support import physical_plan, collect_sorted_rows


def compute_expected_targets(sizes, weights, budget, max_repeats):
    capped = {}
    while uncapped := [name for name in sizes if name not in capped]:
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: max_repeats * sizes[name]
            for name in uncapped
            if budget_per_weight * weights[name] > max_repeats * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: budget_per_weight * weights[name] for name in uncapped
            }
        capped |= newly_capped
    return capped


def assert_mix_matches_targets(mixed_df, rows):
    sizes, max_doc_sizes = Counter(), Counter()
    for (_, text, _, source), repeats in Counter(rows).items():
        sizes[source] += repeats * len(words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], repeats * len(words(text)))
    weights = plans.rotating_weights(
        sorted(sizes, key=lambda name: (name is None, name or ""))
    )
    targets = compute_expected_targets(sizes, weights, sizes.total(), 3)
    actual = mixed_df.collect()
    sampled_sizes = Counter()
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    for row in actual:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


@given(
    st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 9)), max_size=8),
    st.floats(0, 4),
)
def test_single_pass_allocation_matches_iterative_redistribution(sources, share):
    sizes, weights = (
        {name: source[field] for name, source in enumerate(sources)} for field in (0, 1)
    )
    budget = share * sum(sizes.values())
    expected = compute_expected_targets(sizes, weights, budget, 3)
    assert allocate_budget(sizes, weights, budget, 3) == pytest.approx(
        expected, abs=0.01
    )


def test_edge_case_mix_is_within_half_a_document_of_targets(odd, odd_docs):
    assert_mix_matches_targets(mix_sources(odd_docs, plans.rotating_weights), odd)


def test_query_meets_targets_without_sorting_or_shuffling_documents(spark, medium_dir):
    mixed_df = plans.source_mix(spark, medium_dir)
    assert_mix_matches_targets(mixed_df, read_table_rows(medium_dir))
    assert "Sort" not in physical_plan(
        mixed_df
    ) and "partitioning" not in physical_plan(mixed_df)


@pytest.fixture(scope="module")
def many(spark):
    """Return a skewed corpus with one source large enough that its boundary bucket must be split."""
    rng = random.Random(1)
    return documents(
        spark,
        [
            (n, "w " * rng.randint(1, 9), None, "hot" if n % 9 else "rare")
            for n in range(40_000)
        ],
    )


def test_mix_is_monotonic_in_budget_and_deterministic(many):
    mixes = [
        mix_sources(many, {"hot": 3, "rare": 1}, share).orderBy("doc_id").toPandas()
        for share in (0.2, 0.21, 1.1)
    ]
    assert (mixes[0].copies <= mixes[1].copies).all() and (
        mixes[1].copies <= mixes[2].copies
    ).all()
    for mix in mixes:
        by_source = mix.groupby("source")
        assert ((by_source.taken.sum() - by_source.target.max()).abs() <= 4.5).all()
    rerun_df = mix_sources(many.repartition(7), {"hot": 3, "rare": 1}, 1.1)
    assert rerun_df.orderBy("doc_id").toPandas().equals(mixes[2])
    assert explode_copies(rerun_df).count() == mixes[2].copies.sum()


def test_excludes_unweighted_sources_and_accepts_custom_size(spark):
    docs = documents(
        spark, [(1, "abcd", None, "a"), (2, "ab", None, "b"), (3, None, None, "a")]
    )
    mixed_df = mix_sources(
        docs, {"a": 1}, budget_share=5, max_repeats=2, size=length("text")
    )
    assert collect_sorted_rows(mixed_df.select("doc_id", "size", "taken")) == [
        (1, 4, 8),
        (2, 2, 0),
        (3, 0, 0),
    ]


def test_rejects_too_many_sources(odd_docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(InputError, match="more than 3 sources"):
        mix_sources(odd_docs, plans.rotating_weights)


def test_empty_input_returns_no_rows(no_docs):
    assert explode_copies(mix_sources(no_docs, plans.rotating_weights)).collect() == []
