import json
from dataclasses import replace

import pytest

from clickwise.cli import main
from clickwise.operators.columns import filter_labelled
from clickwise.sources.tables import load, table_path

QUICK_SETTINGS = """
[general]
sample_size = 1000
folds = 2
[sampled_search]
hidden_layers = [[4]]
alpha = [0.001, 1.0]
max_iter = [2]
[full_search]
hidden_layers = [[3], [5]]
step_size = [0.1]
max_iter = [2]
"""


def write_settings_file(tmp_path, settings_toml, log_path="log.parquet"):
    path = tmp_path / "study.toml"
    path.write_text(
        f"[paths]\nlog = '{log_path}'\noutput = '{tmp_path / 'study'}'\n{settings_toml}"
    )
    return str(path)


def test_profile_uses_configured_column_roles(spark, small_dir, tmp_path):
    for numeric_column in ("event_day", "c15"):
        path = write_settings_file(
            tmp_path,
            f"[columns]\nnumeric = ['{numeric_column}']",
            table_path(small_dir, "impressions"),
        )
        main(["study", path, "--stage", "profile"])
        correlations_df = spark.read.parquet(
            str(tmp_path / "study/profile/correlations")
        )
        assert {row[0] for row in correlations_df.collect()} == {
            "click",
            numeric_column,
            "c1",
            "banner_pos",
        }


def test_cli_search_saves_model_and_skips_training_on_rerun(
    spark, small_dir, tmp_path, monkeypatch
):
    path = write_settings_file(
        tmp_path, QUICK_SETTINGS, table_path(small_dir, "impressions")
    )
    search_dir = tmp_path / "study/search"
    main(["search", path, "--metric", "accuracy"])
    first_report = (search_dir / "report.json").read_text()
    monkeypatch.delattr("clickwise.models.classifier.train_networks")
    main(["search", path, "--metric", "accuracy"])
    assert (search_dir / "report.json").read_text() == first_report
    main(
        [
            "score",
            table_path(small_dir, "ad_requests"),
            str(search_dir / "model"),
            str(tmp_path / "scored"),
        ]
    )
