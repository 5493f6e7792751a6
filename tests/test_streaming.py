"""Check that streaming jobs match batch results across micro-batches and restarts."""

import gzip
import os
import time

import pytest

from clickwise.cli import main
from clickwise.plans import streams_sql
from clickwise.plans.shared_sql import LOG
from clickwise.schema import TABLES
from clickwise.sources.tables import table_path
from clickwise.streaming.jobs import (
    HourlyClickRates,
    LogIngest,
    ModelMonitor,
    RequestScoring,
    TargetLookup,
)
from clickwise.streaming.runtime import await_all, read_line_stream, read_stream
from tests import made_up
from tests.support import assert_matches_sql, assert_rows_equal, run_sql

JOBS = {
    LogIngest: (["log_lines"], streams_sql.STREAM_LOG_INGEST),
    HourlyClickRates: (["impressions"], streams_sql.STREAM_HOURLY_CTR),
    RequestScoring: (["ad_requests"], streams_sql.STREAM_REQUEST_SCORING),
    TargetLookup: (["impressions"], streams_sql.STREAM_TARGET_ENCODING),
    ModelMonitor: (
        ["stored_predictions", "impressions"],
        streams_sql.STREAM_MODEL_MONITOR,
    ),
}


def delete_last_commit(job_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def test_model_monitor_stores_one_state_row_per_labelled_impression(
    spark, odd_dir, empty_dir, tmp_path
):
    sources = {"stored_predictions": empty_dir, "impressions": odd_dir}
    streams = [
        read_stream(spark, table_path(data_dir, name), TABLES[name])
        for name, data_dir in sources.items()
    ]
    await_all(queries := ModelMonitor(spark, str(tmp_path)).start(*streams))
    state_row_count = sum(
        op.numRowsUpdated
        for progress in queries[0].recentProgress
        for op in progress.stateOperators
    )
    valid_rows_clause = f"FROM {LOG} WHERE click IN (0, 1) AND event_date IS NOT NULL"
    assert state_row_count == len(
        run_sql(odd_dir, f"SELECT DISTINCT id {valid_rows_clause}")
    )


def test_running_job_ingests_plain_and_gzip_files_and_preserves_session_config(
    spark, tmp_path
):
    landing_dir = tmp_path / "inbox"
    job = LogIngest(spark, str(tmp_path / "job"))
    original_conf = spark.conf.getAll
    first, second = (made_up.line(made_up.make_impression(i)) for i in (1, 2))
    files = {
        "a.csv": f"{first}\noops".encode(),
        "b.csv.gz": gzip.compress(f"{first}\n{second}".encode()),
    }
    landing_dir.mkdir()
    queries = job.start(
        read_line_stream(spark, str(landing_dir), files_per_batch=1),
        interval="100 milliseconds",
    )
    try:
        for name, content in files.items():
            (tmp_path / name).write_bytes(content)
            (tmp_path / name).rename(landing_dir / name)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_rows_equal(job.read().select("id"), [("1",), ("2",)])
    assert_rows_equal(job.quarantine(), [("a.csv", "oops", "bad_width")])
    assert spark.conf.getAll == original_conf


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, odd_dir, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "2k")
    main(["stream-encoding", table_path(odd_dir, "impressions"), str(tmp_path)])
    assert len(list(tmp_path.glob("checkpoints/counts/commits/[0-9]*"))) == 3
    assert_matches_sql(
        TargetLookup(spark, str(tmp_path)).read(),
        odd_dir,
        streams_sql.STREAM_TARGET_ENCODING,
    )
