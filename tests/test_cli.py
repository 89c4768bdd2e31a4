"""The command line runs a job and writes its result."""

import pytest

from fareline.__main__ import job_names, main


def test_every_job_is_offered():
    names = job_names()
    assert "latest_day_revenue" in names and "pricing_stream" in names
    assert all(not n.startswith("_") for n in names)


def test_cli_writes_the_result(spark, odd_dir, scratch, capsys):
    out = f"{scratch}/report"
    main(["revenue_by_comfort", odd_dir, "--output", out, "--show", "3"])
    assert spark.read.parquet(out).count() == 13
    assert "confort" in capsys.readouterr().out


def test_only_jobs_that_continue_take_a_state(capsys):
    with pytest.raises(SystemExit):
        main(["lake_rides", "/data/tables", "--state", "/data/state"])
    assert "keeps no state" in capsys.readouterr().err
