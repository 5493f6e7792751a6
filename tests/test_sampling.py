import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickwise.errors import InputError
from clickwise.functions.hashing import random_draw
from clickwise.operators import sampling
from clickwise.operators.random_order import RandomOrder
from clickwise.plans import preparation
from clickwise.sources.tables import load
from tests.support import assert_rows_equal, run_sql, physical_plan, collect_sorted_rows

SAMPLERS = {
    "stratified sample": lambda df: sampling.stratified_sample(df, 100),
    "quick sample": lambda df: sampling.approx_stratified_sample(df, 0.1),
    "uniform sample": lambda df: sampling.uniform_sample(df, 100),
    "random split": lambda df: sampling.random_split(df).distinct(),
    "stratified split": lambda df: sampling.stratified_split(df).distinct(),
    "folds": lambda df: sampling.assign_stratified_folds(df).distinct(),
}


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_distinct_impressions(data_dir, labelled=True):
    return run_sql(
        data_dir,
        f"SELECT DISTINCT * FROM impressions WHERE {'click IN (0, 1)' if labelled else 'true'}",
    )


def assert_unbiased(population, sampled_ids, fraction):
    """Assert that the sampled row count for each class, day and site is close to its expected value."""
    is_sampled = population.id.isin(set(sampled_ids))
    for group_key in (population.click, population.hour.str[:6], population.site_id):
        counts = is_sampled.groupby(group_key).agg(["sum", "size"])
        expected = counts["size"] * fraction
        assert ((counts["sum"] - expected).abs() <= 5 * expected**0.5 + 5).all()


def assert_proportional(population, sampled_labels):
    for label, class_size in population.click.value_counts().items():
        assert (
            abs(
                list(sampled_labels).count(label)
                - len(sampled_labels) * class_size / len(population)
            )
            <= 1
        )


def assert_distinct_log_rows(spark, data_dir, sample):
    assert len(set(sample)) == len(sample) and set(sample) <= set(
        load(spark, data_dir, "impressions").collect()
    )


def test_stratified_sample(spark, data_dir):
    population = fetch_distinct_impressions(data_dir)
    sample = preparation.stratified_sample(spark, data_dir).collect()
    assert len(sample) == math.ceil(len(population) / 40)
    assert_distinct_log_rows(spark, data_dir, sample)
    assert_proportional(population, [row.click for row in sample])
    assert_unbiased(population, [row.id for row in sample], 1 / 40)


def test_approx_stratified_sample(spark, data_dir):
    sample = preparation.approx_stratified_sample(spark, data_dir).collect()
    assert_distinct_log_rows(spark, data_dir, sample)
    assert {row.click for row in sample} == {0, 1}
    assert_unbiased(
        fetch_distinct_impressions(data_dir), [row.id for row in sample], 1 / 40
    )


def test_fixed_size_sample(spark, data_dir):
    population = fetch_distinct_impressions(data_dir, labelled=False)
    sample = preparation.fixed_size_sample(spark, data_dir).collect()
    assert len(sample) == min(1500, len(population))
    assert_distinct_log_rows(spark, data_dir, sample)
    assert_unbiased(
        population, [row.id for row in sample], len(sample) / len(population)
    )


def test_stratified_split(spark, data_dir):
    population = fetch_distinct_impressions(data_dir)
    split = preparation.stratified_split(spark, data_dir).toPandas()
    test = split[split.split == "test"]
    assert sorted(split.id) == sorted(population.id)
    assert len(test) == math.ceil(len(population) / 5)
    assert_proportional(population, test.click)
    assert_unbiased(population, test.id, 0.2)


def test_random_split_keeps_all_rows_and_assigns_duplicates_to_same_split(
    spark, data_dir
):
    split = preparation.random_split(spark, data_dir).toPandas()
    assert len(split) == load(spark, data_dir, "impressions").count()
    assert split.groupby("id").split.nunique().max() == 1
    assert_unbiased(
        fetch_distinct_impressions(data_dir, labelled=False),
        split.id[split.split == "test"],
        0.2,
    )


def test_split_balance_summarises_random_and_stratified_splits(spark, odd_dir):
    expected = []
    for method, query in (
        ("random", preparation.random_split),
        ("stratified", preparation.stratified_split),
    ):
        rows = (
            query(spark, odd_dir).toPandas().drop_duplicates().query("click in (0, 1)")
        )
        for split, clicks in rows.groupby("split").click:
            size, positives = len(clicks), int(clicks.sum())
            expected.append(
                (
                    method,
                    split,
                    size,
                    positives,
                    size - positives,
                    positives / size,
                    size / positives - 1,
                )
            )
    assert_rows_equal(preparation.split_balance(spark, odd_dir), expected)


def test_stratified_folds(spark, data_dir):
    folds = preparation.stratified_folds(spark, data_dir).toPandas()
    assert sorted(folds.id) == sorted(fetch_distinct_impressions(data_dir).id)
    for subset in (folds, folds[folds.click == 0], folds[folds.click == 1]):
        fold_sizes = subset.fold.value_counts()
        assert (
            sorted(fold_sizes.index) == [0, 1, 2]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )


@pytest.mark.parametrize("name", SAMPLERS)
def test_sampling_is_invariant_to_row_order_partitioning_and_duplicates(
    spark, odd_dir, name
):
    df = load(spark, odd_dir, "impressions").select("id", "click")
    assert collect_sorted_rows(SAMPLERS[name](df)) == collect_sorted_rows(
        SAMPLERS[name](df.distinct().repartition(13))
    )


def test_multi_pass_split_boundaries_match_full_sort(spark, monkeypatch):
    monkeypatch.setattr("clickwise.operators.random_order.BITS_PER_PASS", 3)
    monkeypatch.setattr("clickwise.operators.random_order.MAX_FETCHED_KEYS", 5)
    df = spark.range(1000).selectExpr(
        "id", "INT(id % 7 = 0) AS click", f"{random_draw('id', 1, 'test')} AS draw"
    )
    splits = (
        RandomOrder(df, "id", "click", 1, "test")
        .cut({0: [0, 300, 1], 1: [100, 43, 0]}, "part")
        .toPandas()
    )
    assert (
        list(splits.sort_values(["click", "draw"]).part)
        == [1] * 300 + [2] + [3] * 556 + [0] * 100 + [1] * 43
    )


def test_split_sizes_are_exact_despite_hash_collisions(spark, monkeypatch):
    def colliding_draw(key, seed, purpose):
        return random_draw(key, seed, purpose) + (
            "" if purpose.endswith("ties") else " % 3"
        )

    monkeypatch.setattr("clickwise.operators.random_order.random_draw", colliding_draw)
    splits_df = RandomOrder(spark.range(500), "id", None, 1, "test").cut(
        {0: [7, 250]}, "part"
    )
    assert Counter(row.part for row in splits_df.collect()) == {0: 7, 1: 250, 2: 243}


def test_stratified_split_avoids_shuffle(spark, small_dir):
    assert "Exchange" not in physical_plan(
        sampling.stratified_split(load(spark, small_dir, "impressions"))
    )


def test_stratified_samples_include_rare_class(spark):
    df = spark.range(2000).selectExpr("id", "INT(id = 5) AS click")
    assert Counter(
        row.click for row in sampling.stratified_sample(df, 10).collect()
    ) == {0: 9, 1: 1}
    assert {
        row.click for row in sampling.approx_stratified_sample(df, 1e-6).collect()
    } == {0, 1}


def test_stratified_sample_keeps_label_and_is_capped_at_input_size(spark):
    df = spark.range(30).selectExpr("id", "1 AS x", "id % 2 AS click")
    sample_df = sampling.stratified_sample(df, 99, columns=["x"])
    assert sample_df.columns == ["x", "click"] and sample_df.count() == 30


def test_uniform_sample_reaches_requested_size_when_most_rows_are_duplicates(spark):
    assert (
        sampling.uniform_sample(
            spark.range(50_000).selectExpr("least(id, 60) AS id"), 50
        ).count()
        == 50
    )


def test_empty_input(spark, empty_dir):
    with pytest.raises(InputError, match="no row has click 0 or 1"):
        preparation.stratified_sample(spark, empty_dir)
    for name in SAMPLERS.keys() - {"stratified sample"}:
        assert SAMPLERS[name](load(spark, empty_dir, "impressions")).count() == 0


@settings(database=None)
@given(
    st.integers(0, 10**12),
    st.integers(1, 10**12),
    st.integers(0, 10**6),
    st.integers(2, 10),
)
def test_class_quotas_are_proportional_and_fold_sizes_are_balanced(
    negatives, positives, size, num_folds
):
    counts = Counter({0: negatives, 1: positives})
    quotas, size = sampling.allocate_class_quotas(
        counts, size, represent_all=True
    ), min(size, counts.total())
    assert sum(quotas.values()) == size
    assert all(
        quotas[c] <= counts[c]
        and abs(quotas[c] - size * counts[c] / counts.total()) <= 1
        for c in counts
    )
    fold_sizes = sampling.allocate_fold_sizes(counts, num_folds)
    assert all(
        max(sizes) - min(sizes) <= 1
        for sizes in (
            fold_sizes[0],
            fold_sizes[1],
            list(map(sum, zip(*fold_sizes.values()))),
        )
    )
