"""The command-line runner lists jobs and writes a job's result to a new location."""

import pytest

from topicflow.__main__ import jobs, main


def test_cli_lists_and_runs_a_job(spark, data_dir, scratch, capsys):
    assert "top_terms_by_prediction" in jobs() and "ensure_model" not in jobs()
    main(["--list"])
    assert "category_share:" in capsys.readouterr().out
    out = f"{scratch}/share"
    main(["category_share", f"{data_dir}/sf0.001", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["category_share", f"{data_dir}/sf0.001", out])
