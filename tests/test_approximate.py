"""Approximate queries checked against exact answers computed here, within their stated error."""

import math
import os

from pyspark.sql import functions as F

from deskmetrics.operators import journal as jr
from deskmetrics.plans import analytics, reports
from deskmetrics.sources.tables import DeskTables


def test_distinct_agents_per_day_within_tolerance(spark, data_dir):
    tables = DeskTables(spark, os.path.join(data_dir, "sf0.01"))
    approx = dict(analytics.distinct_agents_daily_approx(tables).collect())
    exact = dict(
        jr.distinct_interactions(tables.journal, tables.tickets)
        .groupBy(F.to_date("at"))
        .agg(F.count_distinct("user_id"))
        .collect()
    )
    assert set(approx) == set(exact)
    errors = []
    for day, n in exact.items():
        if n <= 100:
            assert abs(approx[day] - n) <= 1, (day, n, approx[day])
        errors.append(abs(approx[day] - n) / n)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_turnaround_quantiles_are_actual_values_near_the_exact_rank(spark, data_dir):
    tables = DeskTables(spark, os.path.join(data_dir, "sf0.01"))
    got = {r["sla_id"]: r for r in analytics.turnaround_quantiles_approx(tables).collect()}
    ta = reports.ticket_turnaround(tables).join(tables.tickets.select("id", "sla_id"), "id")
    values = {}
    for r in ta.select("sla_id", F.col("net_hours").cast("double").alias("h")).collect():
        values.setdefault(r["sla_id"], []).append(r["h"])
    assert set(got) == set(values)
    for sla, hs in values.items():
        hs.sort()
        n = len(hs)
        assert got[sla]["n_tickets"] == n
        for q, col in [(0.25, "p25_hours"), (0.5, "p50_hours"), (0.75, "p75_hours"), (0.9, "p90_hours")]:
            v = got[sla][col]
            assert v in hs
            target = math.ceil(q * n)
            lo = hs.index(v) + 1
            hi = n - hs[::-1].index(v)
            slack = math.ceil(0.01 * n)
            assert lo - slack <= target <= hi + slack, (sla, q, v)


def test_busiest_tickets_bounds(spark, data_dir):
    tables = DeskTables(spark, os.path.join(data_dir, "odd"))
    got = dict(analytics.busiest_tickets(tables.journal, 0.001).collect())
    counts = dict(tables.journal.groupBy("object_id").count().collect())
    total = sum(counts.values())
    for ticket, n in counts.items():
        if n > 0.001 * total:
            assert ticket in got and n <= got[ticket] <= n + 0.0005 * total
        if n < 0.0005 * total:
            assert ticket not in got
