"""The command-line runner."""

import os
import tempfile

from tablelens.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "vaccination_coverage" in listed and "clean_housing" in listed
    assert set(listed) == set(available_jobs())


def test_runs_a_job_into_a_new_folder(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="tablelens-cli-"), "result")
    assert main(["peak_deaths_by_country", small, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(small, "deaths.parquet")
    ).where("continent IS NOT NULL").select("location").distinct().count()
