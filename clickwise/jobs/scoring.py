"""Batch scoring of an unlabelled log with a saved model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickwise.execution import run_timed
from clickwise.jobs.common import open_log, report
from clickwise.models.saved import load_model
from clickwise.schema import REQUESTS
from clickwise.sources.log_files import LineFormat
from clickwise.sources.tables import write_parquet


def score_requests(
    spark: SparkSession, source: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score all requests at ``source``, overwrite ``predictions`` in ``output_dir`` and return the saved table.

    The input can be Parquet, CSV or gzipped CSV. Reports the number of rows scored and the elapsed seconds.
    """
    scored_df = load_model(spark, model_dir).transform(
        open_log(spark, source, LineFormat(REQUESTS))
    )
    saved_df, seconds = run_timed(
        partial(
            write_parquet,
            scored_df.select("id", "score", "prediction"),
            f"{output_dir}/predictions",
        )
    )
    report(spark, output_dir, rows_scored=saved_df.count(), seconds=seconds)
    return saved_df
