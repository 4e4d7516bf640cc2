"""Duplicate removal and grouping against brute force, on made-up words, repeats, nulls and empty tables."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from deskmetrics.llm.components import smallest_reachable
from deskmetrics.llm.repeated_windows import level_lengths, remove_repeated
from deskmetrics.llm.simhash import fingerprint, near_duplicates
from deskmetrics.llm.suffix_index import Levels, remove_earlier

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["ab", "é", "c.", "中文", "d", "longer"]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = make(30)
    rows = [(i, f"{make(rng.randint(0, 25))} {shared[rng.randint(0, 20) :]}\n{make(5)}") for i in range(30)]
    odd = [(40, None), (41, ""), (42, " \t\n"), (43, "a" * 3000), (44, "a" * 200), (45, rows[3][1]), (45, rows[3][1]), (None, rows[4][1]), (None, None)]
    return rows + odd + [(50, make(20_000))]


def test_repeated_windows_match_brute_force(corpus, texts):
    window, split = 7, [(i, WORD.findall(text or "")) for i, text in texts]
    seen = Counter(tuple(words[j : j + window]) for _, words in split for j in range(len(words) - window + 1))
    want = []
    for i, words in split:
        kept = [True] * len(words)
        for j in range(len(words) - window + 1):
            if seen[tuple(words[j : j + window])] > 1:
                kept[j : j + window] = [False] * window
        want.append((i, len(words), kept.count(False), " ".join(w for w, k in zip(words, kept) if k)))
    got = remove_repeated(corpus(texts).repartition(3), window=window, first_level=2)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert level_lengths(35) == [18, 35] and level_lengths(7, 2) == [2, 4, 7]


def test_earlier_strings_match_brute_force(corpus, texts):
    length, split = 25, [(i, (text or "").encode()) for i, text in texts]
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, data in split:
        for j in range(len(data) - length + 1):
            first[data[j : j + length]] = min(first.get(data[j : j + length], float("inf")), order(i))
    want = []
    for i, data in split:
        gone = bytearray(len(data))
        for j in range(len(data) - length + 1):
            if first[data[j : j + length]] < order(i):
                gone[j : j + length] = b"\1" * length
        runs = len([run for run in bytes(gone).split(b"\0") if run])
        want.append((i, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    got = remove_earlier(corpus(texts).repartition(3), length=length, gram=8).collect()
    assert sorted([(*row[:4], bytes(row[4])) for row in got], key=str) == sorted(want, key=str)


def test_levels_hold_the_smallest_value_of_every_key():
    rng, levels, want = np.random.default_rng(1), Levels(fan_out=2), {}
    for _ in range(9):
        keys, values = rng.integers(0, 500, 100).astype(np.uint64), rng.integers(0, 10**6, 100)
        levels.add(keys, values)
        for key, value in zip(keys.tolist(), values.tolist()):
            want[key] = min(want.get(key, value), value)
    assert levels.smallest(np.array(list(want), np.uint64)).tolist() == list(want.values())
    assert max(map(len, levels.levels)) < 2


def test_near_duplicates_match_all_pairs(corpus, texts):
    rows = [(i, text) for i, text in texts if i is not None and i != 45]
    rng = random.Random(2)
    long = [f"w{rng.randint(0, 9999)}" for _ in range(800)]
    for i in range(60, 75):  # copies that drift apart word by word
        long[rng.randrange(800)] = "edited"
        rows.append((i, " ".join(long)))
    codes = {i: fingerprint(text) for i, text in rows}
    parent = {i: i for i in codes}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in codes:
        for b in codes:
            if (codes[a] ^ codes[b]).bit_count() <= 2:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    want = [(i, f"{code:016x}", root(i)) for i, code in sorted(codes.items())]
    assert sorted(map(tuple, near_duplicates(corpus(rows)).collect())) == want
    assert len({root(i) for i in codes}) < len(codes)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 240)] + [(rng.randint(300, 360), rng.randint(300, 360)) for _ in range(40)]
    parent = {}
    root = lambda i: i if parent.setdefault(i, i) == i else root(parent[i])
    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    got = dict(map(tuple, smallest_reachable(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()))
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert got == {i: root(i) for i in linked}


def test_empty_tables_give_no_rows(corpus):
    for operator in (remove_repeated, remove_earlier, near_duplicates):
        assert operator(corpus([])).collect() == []
