"""Queries that run each streaming job until it has processed all available data in the standard tables."""

from pyspark.sql import DataFrame, SparkSession

from clickwise.execution import new_run_dir
from clickwise.models.saved import load_model
from clickwise.schema import TABLES
from clickwise.sources.tables import table_path
from clickwise.streaming.jobs import (
    HourlyClickRates,
    LogIngest,
    ModelMonitor,
    RequestScoring,
    TargetLookup,
)
from clickwise.streaming.runtime import await_all, read_stream


def _load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), TABLES[name])


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the input files into typed, deduplicated records and quarantine malformed lines."""
    job = LogIngest(spark, new_run_dir(spark, "log-ingest"))
    await_all(job.start(_load_stream(spark, data_dir, "log_lines")))
    return job.read()


def stream_hourly_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and CTR per hour and banner position over deduplicated impressions."""
    job = HourlyClickRates(spark, new_run_dir(spark, "hourly-ctr"))
    await_all(job.start(_load_stream(spark, data_dir, "impressions")))
    return job.read()


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ad requests with the saved model, returning one prediction per id."""
    job = RequestScoring(spark, new_run_dir(spark, "request-scoring"))
    await_all(
        job.start(
            _load_stream(spark, data_dir, "ad_requests"), load_model(spark, data_dir)
        )
    )
    return job.read()


def stream_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed CTR per category of the high-cardinality anonymized columns, merging counts per micro-batch."""
    job = TargetLookup(spark, new_run_dir(spark, "target-lookup"))
    await_all(job.start(_load_stream(spark, data_dir, "impressions")))
    return job.read()


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily confusion counts and metrics per model, using logged clicks as ground truth."""
    job = ModelMonitor(spark, new_run_dir(spark, "model-monitor"))
    await_all(
        job.start(
            _load_stream(spark, data_dir, "stored_predictions"),
            _load_stream(spark, data_dir, "impressions"),
        )
    )
    return job.read()
