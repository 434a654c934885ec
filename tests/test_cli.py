"""The command-line runner writes a job's result."""

from reelrank.__main__ import find_job, main
from tests.conftest import data_dir

import pytest


def test_cli_writes_job_output(spark, tmp_path):
    out = str(tmp_path / "hist")
    main(["age_histogram", data_dir("sf0.001"), "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 17


def test_cli_rejects_unknown_job():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
