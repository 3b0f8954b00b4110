import os

from ratecraft.__main__ import available_jobs, main


def test_cli_lists_and_runs_a_job(spark, data_dir, tmp_dir, capsys):
    assert {"feature_table", "batch_score", "stream_score", "model_tree_validation"} <= set(available_jobs())
    assert main(["--list"]) == 0
    assert "batch_score" in capsys.readouterr().out
    out = os.path.join(tmp_dir, "features")
    assert main(["feature_table", f"{data_dir}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).columns[0] == "uuid"
