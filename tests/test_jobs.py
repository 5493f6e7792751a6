import gzip
import json
import os

import pytest

from clickwise.cli import main
from clickwise.errors import InputError
from clickwise.jobs.ingest import ImpressionTable, ingest_files
from clickwise.operators.columns import filter_labelled
from clickwise.plans import ingestion_sql, preparation
from clickwise.plans.shared_sql import LOG, LOG_COLUMNS, RECORDS
from clickwise.sources.tables import load
from tests import made_up
from tests.support import (
    write_gzip_csv,
    assert_matches_sql,
    physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def deliveries():
    """Map each edge-case log file name to its arrival time and content bytes."""
    files = {}
    for row in sorted(
        made_up.make_edge_case_tables()["log_lines"], key=lambda row: row["line_no"]
    ):
        files.setdefault(row["file_name"], (row["received_at"], []))[1].append(
            row["raw_line"]
        )
    return {
        name: (
            received_at,
            (gzip.compress if name.endswith(".gz") else bytes)(
                "\n".join(lines).encode()
            ),
        )
        for name, (received_at, lines) in files.items()
    }


def write_deliveries(directory, deliveries, file_names):
    directory.mkdir(exist_ok=True)
    for name in file_names:
        received_at, content = deliveries[name]
        (directory / name).write_bytes(content)
        os.utime(directory / name, (0, received_at.hour * 3600))
    return str(directory)


def test_ingest_loads_or_quarantines_every_line_and_overwrites_outputs(
    spark, odd_dir, deliveries, tmp_path
):
    source = write_deliveries(tmp_path / "inbox", deliveries, deliveries)
    output = str(tmp_path / "out")
    main(["ingest", source, output])
    assert_matches_sql(
        ingest_files(spark, source, output),
        odd_dir,
        f"SELECT file_name, {LOG_COLUMNS} FROM {RECORDS}",
    )
    assert_matches_sql(
        spark.read.parquet(f"{output}/quarantine"),
        odd_dir,
        ingestion_sql.MALFORMED_LINES,
    )


def test_merge_is_order_independent_atomic_and_idempotent(
    spark, odd_dir, deliveries, tmp_path, monkeypatch
):
    def interrupt_commit(*_):
        raise InterruptedError

    table = ImpressionTable(spark, str(tmp_path / "table"))
    file_names = sorted(deliveries)
    source = write_deliveries(tmp_path / "inbox", deliveries, file_names[3:])
    assert table.merge_new_files(source) == 3
    snapshot = collect_sorted_rows(table.read()), collect_sorted_rows(
        table.quarantine()
    )

    write_deliveries(tmp_path / "inbox", deliveries, file_names[:3])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("clickwise.sources.incremental.write_note", interrupt_commit)
        table.merge_new_files(source)
    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(table.quarantine()),
    ) == snapshot

    assert table.merge_new_files(source, runs=2) == 3
    assert table.merge_new_files(source) == 0
    assert (
        sorted(row.file_name for row in table.applied_files().collect()) == file_names
    )
    assert_matches_sql(table.read(), odd_dir, ingestion_sql.LOG_INCREMENTAL_UPSERT)
    assert_matches_sql(
        table.quarantine().drop("run"), odd_dir, ingestion_sql.MALFORMED_LINES
    )


def test_files_with_same_basename_are_merged_and_read_without_shuffle(
    spark, tmp_path, setting
):
    table = ImpressionTable(spark, str(tmp_path / "it's a table"))
    landing_dir = tmp_path / "in box"
    for subdir, ids in {
        "day=1": range(2000),
        "day=2": [5, 2000],
        "late/again": [5],
    }.items():
        (landing_dir / subdir).mkdir(parents=True)
        (landing_dir / subdir / "log.csv").write_text(
            "\n".join(made_up.line(made_up.make_impression(n)) for n in ids)
        )
        assert table.merge_new_files(str(landing_dir)) == 1
        setting("spark.sql.shuffle.partitions", "99")
    merged_df = table.read()
    actual = {row.id: (row.file_name, row.versions) for row in merged_df.collect()}
    assert len(actual) == 2001 and (actual["5"], actual["6"]) == (
        ("late/again/log.csv", 3),
        ("day=1/log.csv", 1),
    )
    assert "Exchange" not in physical_plan(merged_df)


def test_training_sample_keeps_all_labelled_rows_of_small_log(spark, odd_dir):
    sample_df = preparation.training_sample_build(spark, odd_dir)
    assert len(sample_df.columns) == 24
    assert_matches_sql(
        sample_df,
        odd_dir,
        f"SELECT DISTINCT {', '.join(sample_df.columns)} FROM {LOG} WHERE click IN (0, 1)",
    )


def test_training_sample_rejects_empty_log(spark, empty_dir):
    with pytest.raises(InputError, match="Cannot sample"):
        preparation.training_sample_build(spark, empty_dir)


def test_profiling_gzip_log_writes_all_tables(spark, small_dir, tmp_path):
    log_df = load(spark, small_dir, "impressions")
    main(["profile", write_gzip_csv(log_df, tmp_path / "log"), str(tmp_path / "out")])
    counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in (tmp_path / "out").iterdir()
    }
    assert (
        counts.items()
        >= {
            "missing": 24,
            "distinct": 24,
            "top": 60,
            "histograms": 150,
            "correlations": 36,
        }.items()
    )
    assert (
        counts.items()
        >= {
            "numeric_statistics": 13,
            "text_statistics": 11,
            "top_volume_ctr": 20,
        }.items()
    )
    assert (
        spark.read.parquet(str(tmp_path / "out" / "summary")).first().row_count
        == filter_labelled(log_df).count()
    )


def test_scoring_gzip_log_reports_row_count(spark, small_dir, tmp_path):
    requests_df = load(spark, small_dir, "ad_requests")
    main(
        [
            "score",
            write_gzip_csv(requests_df, tmp_path / "requests"),
            small_dir,
            str(tmp_path / "out"),
        ]
    )
    assert (
        json.loads((tmp_path / "out" / "report.json").read_text())["rows_scored"]
        == requests_df.count()
    )


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["profile", str(tmp_path / "absent"), str(tmp_path / "out")])
    assert "There is no input at" in capsys.readouterr().err


def test_cli_runs_named_query_and_lists_queries_in_help(
    spark, small_dir, tmp_path, capsys
):
    main(["query", "log_quarantine", small_dir, "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out" / "log_quarantine"))
    assert_matches_sql(output_df, small_dir, ingestion_sql.LOG_QUARANTINE)
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "The click rate in each hour of the day" in capsys.readouterr().out
