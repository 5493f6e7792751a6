import re
from pathlib import Path


def test_readme_example_runs(spark, small_dir, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(
        example,
        {"spark": spark, "data_dir": small_dir, "model_dir": str(tmp_path / "model")},
    )
    spark.catalog.clearCache()
    stdout = capsys.readouterr().out
    assert "roc_auc" in stdout and "weight_rank" in stdout
