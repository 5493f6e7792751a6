from dataclasses import replace

import numpy as np
import pytest
from clickwise.encoding.indexing import CategoryIndexer
from clickwise.encoding.scaling import StdDevScaler
from clickwise.plans import features, features_sql
from clickwise.schema import ROLES
from clickwise.sources.tables import load, create_small_df
from tests.support import assert_matches_sql, assert_rows_equal, run_sql, physical_plan


def values(spark, *items, dtype="string"):
    return create_small_df(spark, [(item,) for item in items], f"x {dtype}")


def collect_feature_vectors(df):
    return np.array(
        [
            row.features.toArray()
            for row in df.orderBy("id").select("features").collect()
        ]
    )


def test_indexing_by_frequency(spark):
    indexer = CategoryIndexer(["x"]).fit(values(spark, "c", "c", "a", "b", None))
    expected = {"c": 0, "a": 1, "b": 2, None: 3, "z": 3}
    assert_rows_equal(indexer.transform(values(spark, *expected)), expected.items())


@pytest.mark.parametrize(
    ("convention", "expected"),
    [
        ("sample", [(2**-0.5, 0.0), (3 * 2**-0.5, 0.0)]),
        ("population", [(1.0, 5.0), (3.0, 5.0)]),
    ],
)
def test_scaling_conventions(spark, convention, expected):
    df = create_small_df(spark, [(1, 5), (3, 5)], "x int, flat int")
    assert_rows_equal(
        StdDevScaler(["x", "flat"], convention).fit(df).transform(df).drop("x", "flat"),
        expected,
    )


def test_cross_fit_target_encoding_uses_out_of_fold_statistics(spark, odd_dir):
    encoded_pdf = features.target_encode_cross_fit(spark, odd_dir).toPandas()
    impressions_pdf = run_sql(
        odd_dir,
        "SELECT DISTINCT * EXCLUDE (click) FROM impressions WHERE click IN (0, 1)",
    )
    assert sorted(encoded_pdf.id) == sorted(impressions_pdf.id)
    assert all(
        np.ptp(group.fold.value_counts()) <= 1
        for _, group in encoded_pdf.groupby("click")
    )
    impressions_pdf = impressions_pdf.astype(
        dict.fromkeys(ROLES.target_encoded, str)
    ).merge(encoded_pdf, on="id")
    for fold in range(5):
        in_fold = impressions_pdf[impressions_pdf.fold == fold]
        out_of_fold = impressions_pdf[impressions_pdf.fold != fold]
        prior = out_of_fold.click.mean()
        for column in ROLES.target_encoded:
            count = out_of_fold.groupby(column).click.size()
            rate = out_of_fold.groupby(column).click.mean()
            weight = (
                count
                * prior
                * (1 - prior)
                / (count * prior * (1 - prior) + rate * (1 - rate))
            )
            expected = (
                in_fold[column].map(weight * rate + (1 - weight) * prior).fillna(prior)
            )
            np.testing.assert_allclose(in_fold[f"{column}_enc"], expected, atol=1e-12)


@pytest.mark.parametrize("threshold", ["-1", "20k"])
def test_lookups_too_large_to_broadcast_give_the_same_result(
    spark, odd_dir, setting, threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    encoded_df = features.target_encode_devices(spark, odd_dir)
    assert "_salt" in physical_plan(encoded_df) and (
        "Broadcast" in physical_plan(encoded_df)
    ) == (threshold != "-1")
    assert_matches_sql(encoded_df, odd_dir, features_sql.TARGET_ENCODE_DEVICES)
