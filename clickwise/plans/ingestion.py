"""Queries that ingest log files and export results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickwise.execution import run_concurrently, new_run_dir
from clickwise.jobs.comparison import export_search_results
from clickwise.jobs.ingest import ImpressionTable
from clickwise.operators import columns, log_quality
from clickwise.operators.evaluation import compute_control_totals
from clickwise.sources.log_files import get_malformed_lines
from clickwise.sources.predictions import read_predictions, write_predictions
from clickwise.sources.tables import load, create_small_df, table_path, write_parquet

PREVIEW_ROWS = 150_000


def log_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's lines by parse status to identify files with data quality issues."""
    return log_quality.summarize_file_quality(load(spark, data_dir, "log_lines"))


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines with file name, line number and rejection reason, for reporting upstream."""
    return get_malformed_lines(
        load(spark, data_dir, "log_lines"), keep=["file_name", "line_no"]
    )


def typed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, typed preview of the first 150,000 well-formed records in the input files."""
    return log_quality.preview_records(load(spark, data_dir, "log_lines"), PREVIEW_ROWS)


def log_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the input files into a new table in three runs and return the latest record for each id."""
    table = ImpressionTable(spark, new_run_dir(spark, "impression-table"))
    table.merge_new_files(table_path(data_dir, "log_lines"), runs=3)
    return table.read()


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predictions partitioned by model, read them back and return control totals."""
    output_dir = new_run_dir(spark, "predictions")
    write_predictions(load(spark, data_dir, "stored_predictions"), output_dir)
    return compute_control_totals(read_predictions(spark, output_dir))


def metrics_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all search runs and the best run per search to CSV, then read back the best runs."""
    return export_search_results(
        load(spark, data_dir, "search_runs"), new_run_dir(spark, "search-results")
    )


def narrow_numeric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write impressions and search runs with downcast numeric types; return each column's type, min and max."""
    output_dir = new_run_dir(spark, "narrow-tables")

    def downcast_and_write(table_name: str) -> list[tuple]:
        df = load(spark, data_dir, table_name)
        downcast_types = columns.find_downcast_types(df)
        write_parquet(
            columns.downcast_columns(df, downcast_types),
            table_path(output_dir, table_name),
        )
        return [(table_name, *type_info) for type_info in downcast_types]

    impression_types, run_types = run_concurrently(
        spark,
        [
            partial(downcast_and_write, "impressions"),
            partial(downcast_and_write, "search_runs"),
        ],
    )
    schema = "table_name string, column_name string, narrow_type string, min_value double, max_value double"
    return create_small_df(spark, impression_types + run_types, schema)
