"""Every stage of the corpus pipeline on odd rows; all texts here are made up."""

import random

import pytest

import corpus_pipeline
from deskmetrics import storage

STAGES = dict(corpus_pipeline.STAGES)


def _prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join(f"word{rng.randint(0, 9999)}" for _ in range(words)) + "."


@pytest.fixture(scope="module")
def folder(spark):
    """A folder with a benchmark of two items, one of them empty."""
    path = storage.new_run_folder(spark, "test-pipeline")
    spark.createDataFrame([(1, _prose(1, 30)), (2, None)], "item_id BIGINT, text STRING").write.parquet(f"{path}/benchmark.parquet")
    return path


def _left(spark, corpus, folder, stage, rows):
    result = STAGES[stage](spark, corpus(rows), folder)
    assert result.columns == corpus([]).columns
    return sorted(((row.doc_id, row.text) for row in result.collect()), key=str)


def test_quality_judges_each_row(spark, corpus, folder):
    good, bad = _prose(2), "$$$ " * 80
    rows = [(1, good), (1, good), (2, good), (2, bad), (None, good), (None, bad), (3, None), (4, "")]
    assert _left(spark, corpus, folder, "quality rules", rows) == sorted([(1, good), (1, good), (2, good), (None, good)], key=str)


def test_one_of_similar_rows_stays(spark, corpus, folder):
    a, b, c, d = (_prose(seed) for seed in range(3, 7))
    rows = [(1, a), (1, a), (2, a), (3, b), (None, c), (None, c), (7, c), (8, d), (9, None), (10, "")]
    assert _left(spark, corpus, folder, "near-duplicates", rows) == sorted([(1, a), (3, b), (None, c), (8, d), (9, None)], key=str)


def test_leaks_go_whatever_their_id(spark, corpus, folder):
    clean, leak = _prose(8), f"{_prose(9)} {_prose(1, 30)} {_prose(10)}"
    rows = [(1, clean), (1, leak), (None, leak), (None, clean), (3, None), (4, ""), (5, clean), (5, clean)]
    assert _left(spark, corpus, folder, "benchmark leaks", rows) == sorted([row for row in rows if row[1] != leak], key=str)


def test_masking_keeps_all_rows(spark, corpus, folder):
    rows = [(1, "write to a.b@example.com"), (1, "write to a.b@example.com"), (None, "clean"), (3, None), (4, "")]
    left = _left(spark, corpus, folder, "personal data", rows)
    assert len(left) == 5 and left.count((1, "write to [EMAIL]")) == 2 and (None, "clean") in left


def test_empty_tables_pass_every_stage(spark, corpus, folder):
    for name, stage in STAGES.items():
        assert stage(spark, corpus([]), folder).count() == 0, name
