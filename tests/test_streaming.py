"""Streams resume after a stop, skip replayed rows and end equal to the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest

from deskmetrics import storage
from deskmetrics.streaming.versioned import latest_version
from tests.builders import rows


def _pieces(table, parts):
    """A table cut into ``parts`` consecutive slices, landed one after another."""
    data = pq.read_table(table)
    n = data.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    return [data.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]


def _landing(spark, name):
    run = storage.new_run_folder(spark, name)
    os.makedirs(f"{run}/landing")
    return run, f"{run}/landing"


def test_an_unreadable_log_fails_instead_of_looking_empty(spark):
    run, landing = _landing(spark, "test_unreadable")
    os.makedirs(f"{run}/_manifest")
    with open(f"{run}/_manifest/part-0.parquet", "w") as file:
        file.write("made-up text that is no Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        latest_version(spark, run)
