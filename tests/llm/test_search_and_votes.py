"""Ranked search and quality votes; all texts here are made up."""

import math
import random
import re
from collections import Counter

import pytest

from deskmetrics.llm.lexical_search import rank_documents
from deskmetrics.llm.neighbour_vote import score_by_neighbours

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [(1, None), (2, ""), (3, " ,;\n"), (4, "one two"), (4, "one two"), (None, "One, two three"), (5, "x " * 30_000 + "one"), (6, "É é one_two 中文")]


def _terms(text):
    return TERMS.findall((text or "").translate(LOWER))


def _ranked(documents, items, best):
    """The score as defined, for every pair."""
    counted = [(i, len(_terms(text)), Counter(_terms(text))) for i, text in documents]
    held = Counter(term for _, _, terms in counted for term in terms)
    n_texts, n_terms = sum(n > 0 for _, n, _ in counted), sum(n for _, n, _ in counted)
    ranked = []
    for item, query in dict.fromkeys(items):
        scores = []
        for i, n, terms in counted:
            score = 0
            for term in _terms(query) if n else []:
                m = 100 - 25 + (25 * n * n_texts) // n_terms
                weight = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * held[term] + 1)))
                score += weight * ((1_000_000_000 * terms[term]) // (1000 * terms[term] + 12 * m))
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        ranked += [(item, rank + 1, row[3], -row[0]) for rank, row in enumerate(sorted(scores)[:best])]
    return ranked


@pytest.mark.parametrize("settings", [{}, {"cells": 4}, {"items_at_once": 2}])
def test_search_matches_brute_force(spark, corpus, settings):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(40)] + ["One", "two", "É"]
    documents = ODD + [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(100, 300)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 8)))) for i in range(9)] + [(9, None), (10, "?"), (11, "absent"), (12, "one One"), (12, "one One")]
    queries = spark.createDataFrame([(i, text, 0) for i, text in items], "item_id INT, text STRING, score INT")
    found = [tuple(row) for row in rank_documents(corpus(documents), queries, best=5, **settings).collect()]
    assert sorted(found, key=str) == sorted(_ranked(documents, items, 5), key=str)


def test_search_of_empty_tables(spark, corpus):
    queries = spark.createDataFrame([(1, "one")], "item_id INT, text STRING")
    assert rank_documents(corpus([]), queries).count() == 0
    assert rank_documents(corpus(ODD), queries.limit(0)).count() == 0


def _labelled(rng, count, first=0):
    """Prose with label 1, and shouted or symbol-ridden prose with label 0."""
    rows = []
    for i in range(first, first + count):
        words = [f"w{rng.randint(0, 400)}x" for _ in range(60)]
        kind = rng.choice(["good", "good", "shout", "symbols"])
        text = {"good": " ".join(words), "shout": " ".join(w.upper() + "!!" for w in words), "symbols": " ".join(w + "$$$" for w in words)}[kind]
        rows.append((i, text, int(kind == "good")))
    return rows


def test_votes_predict_held_out_labels(spark, corpus):
    rows = _labelled(random.Random(12), 600)
    labels = spark.createDataFrame([(i, label, "x") for i, _, label in rows if i % 5], "doc_id BIGINT, quality INT, text STRING")
    scores = {row.doc_id: row.score for row in score_by_neighbours(corpus([row[:2] for row in rows]), labels).collect()}
    held_out = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows if i % 5 == 0]
    assert len(scores) == 600 and sum(held_out) >= 0.97 * len(held_out)


def test_votes_do_not_depend_on_ids_or_bounded_samples(spark, corpus):
    rows = _labelled(random.Random(13), 200)
    labels = spark.createDataFrame([(i, label) for i, _, label in rows], "doc_id BIGINT, quality INT")
    again = [(i + 1000, text) for i, text, _ in rows]
    scores = {row.doc_id: row.score for row in score_by_neighbours(corpus([row[:2] for row in rows] + again), labels, most_labelled=100).collect()}
    assert all(abs(scores[i] - scores[i + 1000]) < 1e-6 for i, _, _ in rows)


def test_votes_on_odd_rows(spark, corpus):
    labels = spark.createDataFrame([(4, 1), (4, None), (None, 0), (5, 0), (77, 1)], "doc_id BIGINT, quality INT")
    scores = [(row.doc_id, row.score) for row in score_by_neighbours(corpus(ODD), labels).collect()]
    assert sorted((i for i, _ in scores), key=str) == sorted((i for i, _ in ODD), key=str)
    assert all(0 <= score <= 1 for _, score in scores)
    assert {row.score for row in score_by_neighbours(corpus(ODD), labels.limit(0)).collect()} == {0.5}
    assert score_by_neighbours(corpus([]), labels).count() == 0
