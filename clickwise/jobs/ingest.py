"""Full and incremental ingestion of raw log files into a typed impression table."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from clickwise.execution import cached, checkpoint_frame
from clickwise.functions.sql import aggregate, with_column_exprs, names
from clickwise.jobs.common import write_tables
from clickwise.schema import IMPRESSIONS
from clickwise.sources.incremental import IncrementalTable
from clickwise.sources.log_files import (
    FEED_FORMAT,
    LineFormat,
    list_files,
    get_malformed_lines,
    read_lines,
    parse_valid_records,
    with_status,
)
from clickwise.sources.tables import create_small_df, write_parquet

MAX_FILES_PER_RUN = 10_000

# Deduplication order: for each id, keep the record that sorts last by these columns.
_PRECEDENCE_SCHEMA = {
    "received_at": "timestamp_ntz",
    "file_name": "string",
    "line_no": "bigint",
}
_HISTORY_SCHEMA = {
    "versions": "bigint",
    "lowest_click": "tinyint",
    "highest_click": "tinyint",
}


def ingest_files(
    spark: SparkSession, source: str, output_dir: str, form: LineFormat = FEED_FORMAT
) -> DataFrame:
    """Load all files at ``source``, overwriting ``impressions`` and ``quarantine`` in ``output_dir``.

    Every line is skipped, accepted or quarantined. Returns the saved impressions, each with its
    source file name.
    """
    lines_df = read_lines(spark, source)
    tables = {
        "impressions": parse_valid_records(lines_df, ["file_name"], form),
        "quarantine": get_malformed_lines(lines_df, form=form),
    }
    return write_tables(spark, output_dir, tables)["impressions"]


def _get_latest_per_id(rows: DataFrame) -> DataFrame:
    record_cols = [name for name in (*_PRECEDENCE_SCHEMA, *IMPRESSIONS) if name != "id"]
    agg_exprs = {
        "winner": f"max(struct({names(record_cols)}))",
        "versions": "sum(versions)",
        "lowest_click": "min(lowest_click)",
        "highest_click": "max(highest_click)",
    }
    return aggregate(rows, ["id"], agg_exprs).select("id", "winner.*", *_HISTORY_SCHEMA)


class ImpressionTable:
    """Maintains the latest record per id by upserting files that may contain duplicate or corrected rows.

    A run reads only its own files and writes only their ids. Its rows, file manifest and quarantine become
    visible atomically when the rows are committed, so an interrupted run has no visible effect. The
    result is independent of file order and of how files are batched into runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        schema = {**IMPRESSIONS, **_PRECEDENCE_SCHEMA, **_HISTORY_SCHEMA}
        self._rows = IncrementalTable(
            spark, f"{path}/rows", schema, _get_latest_per_id, bucketed_by="id"
        )

    def read(self) -> DataFrame:
        """Return the latest record per id with its source file, version count and whether ``click`` changed."""
        click_changed_expr = "lowest_click != highest_click AS click_changed"
        return self._rows.read().selectExpr(
            *IMPRESSIONS, "file_name", "versions", click_changed_expr
        )

    def applied_files(self) -> DataFrame:
        """Return the name of each merged file and the ``run`` that merged it."""
        return self._committed("files", "file_name string")

    def quarantine(self) -> DataFrame:
        """Return the malformed lines from merged files, each with its rejection reason."""
        return self._committed(
            "quarantine", "file_name string, raw_line string, reason string"
        )

    def merge_new_files(self, source: str, runs: int = 1) -> int:
        """Merge unprocessed files at ``source``, identified by name, oldest first, and return the file count.

        The backlog is split into at least ``runs`` runs to limit the work lost on interruption.
        """
        if runs < 1:
            raise ValueError(f"The number of runs must be positive, not {runs}")
        pending_df = checkpoint_frame(
            list_files(self.spark, source).join(
                self.applied_files(), "file_name", "left_anti"
            )
        )
        file_count = pending_df.count()
        if file_count:
            pending_files = (
                row.file_name
                for row in pending_df.orderBy(
                    "received_at", "file_name"
                ).toLocalIterator()
            )
            for file_names in batched(
                pending_files, min(math.ceil(file_count / runs), MAX_FILES_PER_RUN)
            ):
                self._apply(source, file_names)
        return file_count

    def _apply(self, source: str, file_names: Sequence[str]) -> None:
        run_id = self._rows.version() + 1
        manifest_df = create_small_df(
            self.spark, [(name,) for name in file_names], "file_name string"
        ).coalesce(1)
        history_exprs = {
            "versions": "1L",
            "lowest_click": "click",
            "highest_click": "click",
        }
        with cached(
            with_status(read_lines(self.spark, source, file_names))
        ) as lines_df:
            audit_tables = {
                "files": manifest_df,
                "quarantine": get_malformed_lines(lines_df),
            }
            write_tasks = [
                partial(write_parquet, df, f"{self.path}/{name}/run={run_id}")
                for name, df in audit_tables.items()
            ]
            self._rows.update(
                run_id,
                _get_latest_per_id(
                    with_column_exprs(
                        parse_valid_records(lines_df, keep=tuple(_PRECEDENCE_SCHEMA)),
                        history_exprs,
                    )
                ),
                write_tasks,
            )

    def _committed(self, table_name: str, schema: str) -> DataFrame:
        schema = f"{schema}, run int"
        version = self._rows.version()
        if not version:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/{table_name}")
            .filter(f"run <= {version}")
        )
