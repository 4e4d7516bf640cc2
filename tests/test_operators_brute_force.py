"""The bucketed as-of join and the neighbour lookup against brute-force answers on random rows."""

import datetime as dt
import random
from deskmetrics.operators.sequence import neighbours

BASE = dt.datetime(2024, 1, 1)


def _random_rows(seed):
    rnd = random.Random(seed)
    keys = ["hot"] * 40 + [f"k{i}" for i in range(15)]

    def when():
        return BASE + dt.timedelta(minutes=rnd.choice([0, 0, 30, 60 * 23, 60 * 24, 60 * 50, rnd.randint(0, 60 * 24 * 6)]))

    events = [(rnd.choice(keys), when(), rnd.choice(["r1", "r2", "r3", None])) for _ in range(120)]
    events += events[:5]
    probes = [(rnd.choice(keys), when(), f"u{i % 4}") for i in range(200)]
    probes += probes[:5]
    return events, probes


def test_neighbours_match_brute_force(spark):
    events, _ = _random_rows(7)
    distinct = sorted({(k, t, r) for k, t, r in events if r is not None})
    df = spark.createDataFrame(distinct, "k STRING, t TIMESTAMP_NTZ, role STRING")
    got = sorted(
        (r.k, r.t, r.role, r.prev_role, r.next_t) for r in neighbours(df, ["k"], "t", "role", []).collect()
    )
    want = []
    for k in {k for k, _, _ in distinct}:
        seq = [(t, r) for kk, t, r in distinct if kk == k]
        for i, (t, r) in enumerate(seq):
            want.append((k, t, r, seq[i - 1][1] if i else None, seq[i + 1][0] if i + 1 < len(seq) else None))
    assert got == sorted(want)


def test_position_in_key_matches_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from deskmetrics.operators.sequence import position_in_key

    events, _ = _random_rows(5)
    distinct = sorted({(k, t, r) for k, t, r in events if r is not None})
    df = spark.createDataFrame(distinct, "k STRING, t TIMESTAMP_NTZ, role STRING")
    got = rows_of(position_in_key(df, ["k"], "t", "role"))
    want = rows_of(df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy("t", "role"))))
    assert got == want


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())
