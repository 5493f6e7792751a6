"""Profiling queries for the impression log: missing values, cardinalities, distributions and click-through rates."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from clickwise.execution import run_concurrently, new_run_dir
from clickwise.functions.calendar import LABELLED_TIME_FEATURES, add_time_features
from clickwise.jobs import profile
from clickwise.operators import profiling, sketches, statistics
from clickwise.operators.counts import log_value_counts, value_counts
from clickwise.schema import CODE_COLUMNS, REQUESTS, ROLES, TEXT_COLUMNS
from clickwise.sources.tables import load, table_path

SKEWED_COLUMNS = ("device_id", "device_ip", "device_model", "site_id", "app_id")


def _load_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "impressions")


def log_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profiling report and return its counts and rates in long format."""
    return profile.profile_log(
        spark, table_path(data_dir, "impressions"), new_run_dir(spark, "profile")
    )


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log column's type, missing count and distinct count, ranked by descending missing rate."""
    return profiling.schema_report(_load_impressions(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and table for impressions, ad requests and stored predictions."""

    def count_missing(table_name: str) -> DataFrame:
        return profiling.missing_values(load(spark, data_dir, table_name)).selectExpr(
            f"'{table_name}' AS table_name", "*"
        )

    tables = ("impressions", "ad_requests", "stored_predictions")
    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(count_missing, name) for name in tables]),
    )


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for the label and code columns."""
    counts = value_counts(_load_impressions(spark, data_dir), profile.NUMBER_COLUMNS)
    return statistics.describe_numbers(counts, profile.NUMBER_COLUMNS)


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and most frequent value of each text column."""
    return profiling.describe_text(_load_impressions(spark, data_dir), TEXT_COLUMNS)


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicked, non-clicked and unlabelled impressions."""
    return profiling.target_distribution(_load_impressions(spark, data_dir))


def categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all columns except the label by exact distinct count."""
    return profiling.cardinality(_load_impressions(spark, data_dir), list(REQUESTS))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 25-bin histograms for hour, day and the low-cardinality code columns."""
    counts = log_value_counts(
        _load_impressions(spark, data_dir), profile.HISTOGRAM_COLUMNS
    )
    return statistics.histograms(counts, profile.HISTOGRAM_BINS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the label, the numeric time features and two code columns."""
    return profile.correlations(_load_impressions(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the log with its time features: size, CTR, column counts by type and missing values."""
    return profiling.dataset_summary(
        add_time_features(_load_impressions(spark, data_dir), LABELLED_TIME_FEATURES)
    )


def ctr_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click rate in each hour of the day, all dates together."""
    rates = profiling.click_rates(
        log_value_counts(
            _load_impressions(spark, data_dir), ["event_hour"], ROLES.label
        )
    )
    return rates.selectExpr("INT(category) AS event_hour", "volume", "ctr")


def ctr_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and rank CTR by time-of-day bucket, device type, banner position and connection type."""
    return profiling.ranked_click_rates(
        log_value_counts(
            _load_impressions(spark, data_dir), profile.RATE_COLUMNS, ROLES.label
        )
    )


def records_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions per day of month and per time-of-day bucket."""
    return log_value_counts(
        _load_impressions(spark, data_dir), ["event_day", "time_bucket"]
    ).filter("category IS NOT NULL")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most frequent values of each site, app, domain and device model column."""
    return profiling.top_categories(
        value_counts(_load_impressions(spark, data_dir), profile.TOP_COLUMNS),
        profile.TOP_VALUES,
    )


def top_volume_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR for the top 10 sites and top 10 apps by impression volume."""
    counts = value_counts(
        _load_impressions(spark, data_dir), profile.VOLUME_COLUMNS, ROLES.label
    )
    return profiling.top_volume_rates(counts, profile.VOLUME_VALUES)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each indexed column's distinct count and flag columns that need cardinality capping."""
    return sketches.approx_cardinality(
        add_time_features(_load_impressions(spark, data_dir)), ROLES.indexed
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the code columns and all stored scores, with at most 0.1% rank error."""
    code_quartiles = sketches.approx_percentiles(
        _load_impressions(spark, data_dir), CODE_COLUMNS, statistics.QUARTILES
    )
    predictions = load(spark, data_dir, "stored_predictions")
    return code_quartiles.union(
        sketches.approx_percentiles(predictions, ["y_score"], statistics.QUARTILES)
    )


def approx_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: devices, IP addresses, device models, sites and apps with over 0.5% of impressions."""
    return sketches.find_heavy_hitters(
        _load_impressions(spark, data_dir), SKEWED_COLUMNS
    )
