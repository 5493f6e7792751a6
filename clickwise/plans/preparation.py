"""Data preparation queries: time features, type casting, null filtering, sampling, splits and folds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clickwise.execution import checkpoint_frame, new_run_dir
from clickwise.functions.calendar import TIME_COLUMNS, add_time_features
from clickwise.jobs.common import report, summarize_splits
from clickwise.jobs.sample import stored_sample
from clickwise.operators import columns, sampling
from clickwise.schema import IMPRESSIONS, ROLES
from clickwise.sources.tables import load, table_path

SAMPLE_FRACTION = 1 / 40
BACKGROUND_ROWS = 1500


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a timestamp, calendar fields, flags and a time-of-day bucket from each impression's hour code."""
    time_columns = [name for name in TIME_COLUMNS if name != "event_date"]
    return add_time_features(
        load(spark, data_dir, "impressions").select("id", "hour"), time_columns
    )


def cast_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the label and the indexed feature set, casting each column according to its role."""
    return columns.cast_by_role(
        add_time_features(load(spark, data_dir, "impressions")),
        ROLES.indexed,
        ROLES.numeric,
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the label and feature columns, excluding row and device identifiers."""
    return columns.select_features(load(spark, data_dir, "impressions"))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id, label and mixed feature set, dropping impressions where any of them is missing."""
    required_columns = [
        name
        for name in IMPRESSIONS
        if name in ("id", "click", *ROLES.one_hot, *ROLES.target_encoded)
    ]
    required_columns += ["time_bucket", *ROLES.numeric]
    return add_time_features(
        columns.drop_incomplete_rows(
            load(spark, data_dir, "impressions"), required_columns
        )
    ).select(required_columns)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 2.5% of the distinct labelled impressions, preserving class proportions."""
    return sampling.stratified_sample(
        load(spark, data_dir, "impressions"), fraction=SAMPLE_FRACTION
    )


def approx_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample approximately 2.5% of each class. Use when an exact sample size is not required."""
    return sampling.approx_stratified_sample(
        load(spark, data_dir, "impressions"), SAMPLE_FRACTION
    )


def fixed_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,500 distinct impressions uniformly, e.g. as background data for model explanations."""
    return sampling.uniform_sample(
        load(spark, data_dir, "impressions"), BACKGROUND_ROWS
    )


def training_sample_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw and store the training sample of up to a million impressions, with their time features."""
    return stored_sample(
        spark, table_path(data_dir, "impressions"), new_run_dir(spark, "sample")
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split impressions by id into 'train' and 'test' (about 20%), and report the split sizes."""
    split_df = sampling.random_split(
        load(spark, data_dir, "impressions").select("id", "click")
    )
    report(
        spark, new_run_dir(spark, "split"), splits=summarize_splits(split_df, "click")
    )
    return split_df


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled ids into 'train' and 'test' (exactly 20%), preserving class proportions."""
    return sampling.stratified_split(
        load(spark, data_dir, "impressions").select("id", "click")
    ).distinct()


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled id to one of three equal-sized folds, preserving class proportions."""
    return sampling.assign_stratified_folds(
        load(spark, data_dir, "impressions").select("id", "click")
    ).distinct()


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and class balance of both sets under a random and a stratified split, to show what stratifying gains."""
    labelled_df = checkpoint_frame(
        columns.filter_labelled(load(spark, data_dir, "impressions"))
        .select("id", "click")
        .distinct()
    )
    splits = {
        "random": sampling.random_split(labelled_df),
        "stratified": sampling.stratified_split(labelled_df, distinct_keys=True),
    }
    combined_df = reduce(
        DataFrame.union,
        (
            split_df.selectExpr(f"'{method}' AS method", "*")
            for method, split_df in splits.items()
        ),
    )
    return sampling.compute_class_balance(combined_df, by=["method", "split"])
