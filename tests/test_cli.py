"""The command-line runner lists the jobs and writes a job's result."""

import os

from deskmetrics import storage
from deskmetrics.__main__ import main
from deskmetrics.plans import jobs


def test_run_writes_the_result(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    out = storage.new_run_folder(spark, "test_cli") + "/out"
    assert main(["run", "recent_tickets", "--tables", location, "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.recent_tickets(spark, location).count()
