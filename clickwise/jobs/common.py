"""Shared job utilities for loading logs, writing reports and saving model artifacts."""

import logging
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from clickwise.execution import run_concurrently, new_run_dir
from clickwise.functions.sql import to_ddl, literal
from clickwise.models.classifier import ClickModel
from clickwise.operators.sampling import compute_class_balance
from clickwise.schema import CONFUSION_COUNTS, TABLES
from clickwise.sources.files import is_parquet_source, write_note
from clickwise.sources.log_files import (
    FEED_FORMAT,
    LineFormat,
    get_malformed_lines,
    read_lines,
    parse_valid_records,
    validate_headers,
)
from clickwise.sources.tables import (
    read_csv,
    read_table,
    write_metrics_csv,
    write_parquet,
)

logger = logging.getLogger("clickwise")

METRICS_SCHEMA = {
    **TABLES["model_metrics"],
    **dict.fromkeys(CONFUSION_COUNTS, "bigint"),
}


def ensure_parquet_log(
    spark: SparkSession, path: str, form: LineFormat = FEED_FORMAT
) -> str:
    """Return the path to a Parquet version of the log at ``path``.

    CSV is validated and converted into the shared directory. Malformed lines are quarantined with a warning.
    """
    if is_parquet_source(spark, path):
        return path
    staging_dir = new_run_dir(spark, "log")
    lines_df = validate_headers(read_lines(spark, path), form)
    tables = write_tables(
        spark,
        staging_dir,
        {
            "rows": parse_valid_records(lines_df, form=form),
            "quarantine": get_malformed_lines(lines_df, form=form),
        },
    )
    if malformed_count := tables["quarantine"].count():
        logger.warning(
            "%d malformed line(s) of %s are in %s/quarantine",
            malformed_count,
            path,
            staging_dir,
        )
    return f"{staging_dir}/rows"


def open_log(
    spark: SparkSession, path: str, form: LineFormat = FEED_FORMAT
) -> DataFrame:
    """Load a log as Parquet, converting it if needed, so that repeated scans do not reparse text."""
    return read_table(spark, ensure_parquet_log(spark, path, form), form.layout)


def report(spark: SparkSession, output_dir: str, **stats: Any) -> None:
    """Log a job's summary statistics and write them to ``report.json`` in ``output_dir``."""
    logger.info("%s: %s", output_dir, stats)
    write_note(spark, f"{output_dir}/report.json", stats)


def summarize_splits(df: DataFrame, label: str) -> dict[str, dict[str, Any]]:
    """Return the row count and click rate of each split for reporting."""
    class_balance = compute_class_balance(df, label=label).collect()
    return {
        row.split: {"rows": row.row_count, "click_rate": row.positive_rate}
        for row in sorted(class_balance)
    }


def write_tables(
    spark: SparkSession, output_dir: str, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write independent tables concurrently to ``<output_dir>/<name>`` and return the saved tables."""
    write_tasks = [
        partial(write_parquet, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks), strict=True))


@dataclass(frozen=True)
class ModelFolder:
    """Artifact directory for a training job's best model, its test predictions and its metrics."""

    spark: SparkSession
    path: str
    model_name: str

    def save_model(self, model: ClickModel) -> None:
        model.write().session(self.spark).overwrite().save(f"{self.path}/model")

    def model(self) -> ClickModel:
        return ClickModel.read().session(self.spark).load(f"{self.path}/model")

    def save_predictions(self, predictions_df: DataFrame) -> DataFrame:
        output_df = predictions_df.selectExpr(
            f"{literal(self.model_name)} AS model_name", "*"
        )
        return write_parquet(output_df, f"{self.path}/predictions")

    def predictions(self) -> DataFrame:
        return read_table(
            self.spark, f"{self.path}/predictions", TABLES["stored_predictions"]
        )

    def save_metrics(self, metrics: Row, **run_stats: float) -> None:
        """Write ``metrics`` with ``run_stats``, the timings and data size that ``binary_metrics`` does not provide."""
        values = {**metrics.asDict(), **run_stats, "model_name": self.model_name}
        row = [values[name] for name in METRICS_SCHEMA]
        write_metrics_csv(
            self.spark, [row], to_ddl(METRICS_SCHEMA), f"{self.path}/metrics"
        )

    def metrics(self) -> DataFrame:
        return read_csv(self.spark, f"{self.path}/metrics", METRICS_SCHEMA)
