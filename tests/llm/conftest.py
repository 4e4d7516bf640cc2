import os

import pytest

# Python workers import the library's helpers, so they need to find it as this process does.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds documents from (id, text) pairs, with extra columns whose names the operators use inside."""
    spark.sparkContext.environment["PYTHONPATH"] = os.environ["PYTHONPATH"]

    def build(rows):
        full = [(i, text, "x", 0, None) for i, text in rows]
        return spark.createDataFrame(full, "doc_id BIGINT, text STRING, id STRING, block INT, ids ARRAY<INT>")

    return build
