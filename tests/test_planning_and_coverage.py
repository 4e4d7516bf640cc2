"""Gaps and losses of the export, agents' load, intake forecasts and the archive, on made-up rows and by brute force."""

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deskmetrics import storage
from deskmetrics.config import DeskConfig
from deskmetrics.operators.sequence import earlier_rows
from deskmetrics.plans import archiving, export_coverage, planning, reports
from deskmetrics.sources.tables import DeskTables, read_raw
from tests.builders import T0, entry, g, rows, tables, ticket

PAGES = "batch_id STRING, page INT, fetched_at TIMESTAMP_NTZ, range_start TIMESTAMP_NTZ, range_end TIMESTAMP_NTZ, body STRING"
HOUR = dt.timedelta(hours=1)


def test_totals_of_earlier_rows_match_plain_python(spark):
    rng = random.Random(2)
    data = [(rng.choice("ab"), T0 + rng.randint(0, 400) * HOUR / 60, i, rng.randint(0, 9)) for i in range(300)]
    frame = spark.createDataFrame(data, "k STRING, at TIMESTAMP_NTZ, i INT, v INT")
    for total, plain in ((F.sum, sum), (F.max, max)):
        got = {r.i: r.before_v for r in earlier_rows(frame, ["k"], "at", ["i"], ["v"], total).collect()}
        for k, at, i, _ in data:
            earlier = [v for k2, at2, i2, v in data if k2 == k and (at2, i2) < (at, i)]
            assert got[i] == (plain(earlier) if earlier else None)


@pytest.mark.parametrize("seed", range(4))
def test_gaps_match_hour_by_hour_coverage(spark, seed):
    rng = random.Random(seed)
    runs = [(a := rng.randint(0, 60), a + rng.randint(1, 8), rng.random() < 0.4) for _ in range(14)]
    frame = spark.createDataFrame([(T0 + a * HOUR, T0 + b * HOUR, cut) for a, b, cut in runs], "start TIMESTAMP_NTZ, end TIMESTAMP_NTZ, truncated BOOLEAN")
    want, hour, last = [], min(a for a, _, _ in runs), max(b for _, b, _ in runs)
    covered = {h for a, b, cut in runs if not cut for h in range(a, b)}
    while hour < last:
        end = hour
        while end < last and end not in covered:
            end += 1
        if end > hour:
            want.append((T0 + hour * HOUR, T0 + end * HOUR, sum(cut and a < end and b > hour for a, b, cut in runs)))
        hour = end + 1
    assert rows(export_coverage.refresh_gaps(frame)) == want


def test_no_runs_have_no_gaps_losses_or_vanished_tickets(spark):
    pages = spark.createDataFrame([], PAGES)
    assert rows(export_coverage.refresh_gaps(export_coverage.run_windows(pages))) == []
    assert rows(export_coverage.lost_values(pages)) == rows(export_coverage.vanished_tickets(pages)) == []


def test_only_values_beyond_their_type_are_lost(spark):
    good = {"CreatedDate": "2024-02-29T10:00:00.1234567+01:00", "SolutionTimeEscalated": "TRUE", "State_Value": "204", "Sys-EntityState": 2**63 - 1, "ClosedDate": None, "SLA": {"a": 1}}
    bad = {"CreatedDate": "2023-02-29T10:00:00Z", "ClosedDate": "10:30", "LastChangeDate": 2024, "SolutionTimeEscalated": "maybe", "State_Value": 204.5, "Sys-EntityState": 2**63}
    pages = spark.createDataFrame([("b", 0, T0, T0, T0, json.dumps([good, bad, None])), ("b", 1, T0, T0, T0, "[]"), ("b", 2, T0, T0, T0, json.dumps([bad]))], PAGES)
    assert rows(export_coverage.lost_values(pages)) == sorted(("b", 0, 1, field, str(value)) for field, value in bad.items())


def test_tickets_missing_from_later_complete_runs_have_vanished(spark):
    def run(name, hours, ids, complete=True):
        body = json.dumps([{"Id": i, "LastChangeDate": "2024-01-01T00:00:00Z", **more} for i, more in ids.items()])
        return [(name, 0, T0 + hours * HOUR, T0, T0, body), (name, 1, T0 + hours * HOUR, T0, T0, "[]" if complete else None)]

    closed = {"ClosedDate": "2024-01-01T00:00:00Z"}
    pages = run("a", 0, {"gone": {}, "done": closed, "kept": {}, "late": {}}) + run("b", 1, {"KEPT": {}}, complete=False)
    pages += run("c", 2, {"kept": {}, "late": {}}) + run("d", 3, {"kept": {}})
    found = export_coverage.vanished_tickets(spark.createDataFrame(pages, PAGES))
    assert rows(found) == [("gone", T0, T0 + 2 * HOUR, 2), ("late", T0 + 2 * HOUR, T0 + 3 * HOUR, 1)]


def test_agents_hold_accepted_tickets_until_they_are_given_up(spark):
    ann, bob = g("ann"), g("bob")
    end = dt.datetime(2024, 1, 31, 23)
    desk = tables(
        spark,
        tickets=[ticket("1", closed=T0 + 5 * HOUR), ticket("2"), ticket("3", closed=end + 2 * HOUR)],
        journal=[
            entry("1", T0, 7, ann), entry("1", T0 + 9 * HOUR, 7, ann),  # the second accept comes after closure
            entry("2", T0 + HOUR, 7, ann), entry("2", T0 + 2 * HOUR, 3, ann), entry("2", T0 + 3 * HOUR, 7, ann), entry("2", T0 + 3 * HOUR, 84, ann),
            entry("3", T0 + 5 * HOUR, 7, ann), entry("3", end, 7, bob), entry("4", T0, 7, bob),
        ],
    )
    hours = (end - T0) / HOUR - 5
    assert rows(planning.agent_parallel_load(desk)) == sorted([
        (ann, dt.date(2024, 1, 1), 2, T0 + HOUR, 5 + 1 + hours),
        (bob, dt.date(2024, 1, 1), 1, end, 1.0), (bob, dt.date(2024, 2, 1), 1, dt.datetime(2024, 2, 1), 1.0),
    ])


def test_intake_forecast_beats_the_last_four_weekdays(spark, data_dir):
    desk = DeskTables(spark, f"{data_dir}/sf0.1")
    counts = Counter({(r.sla_id, r.day): r["count"] for r in desk.tickets.groupBy("sla_id", F.to_date("created_at").alias("day")).count().collect()})
    ours = simple = 0.0
    for month in range(3, 9):
        start = dt.datetime(2024, month, 1)
        forecast = planning.intake_forecast(desk, DeskConfig(as_of=start)).collect()
        assert len(forecast) == 28 * len({sla for sla, day in counts if day < start.date()}) and min(r.expected_tickets for r in forecast) >= 0
        for r in forecast:
            weeks = (r.date - start.date()).days // 7 + 1
            mean = sum(counts[r.sla_id, r.date - dt.timedelta(weeks=w)] for w in range(weeks, weeks + 4)) / 4
            ours += (r.expected_tickets - counts[r.sla_id, r.date]) ** 2
            simple += (mean - counts[r.sla_id, r.date]) ** 2
    assert ours < 0.9 * simple


def test_archive_splits_every_row_once_and_keeps_the_reports(spark, data_dir):
    source = {name: read_raw(spark, f"{data_dir}/odd", name) for name in archiving.SPLIT_TABLES}
    folder = storage.new_run_folder(spark, "test-archive-tickets")
    moved = archiving.archive_old_tickets(source, folder).count()
    live = {name: archiving.live_table(spark, folder, name) for name in source}
    for name, before in source.items():
        after = live[name].unionByName(archiving.archived_table(spark, folder, name))
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    assert moved == archiving.archived_table(spark, folder, "tickets").count() > 0

    # A run that stopped before it was recorded changes nothing for readers.
    source["tickets"].limit(3).withColumn("archived", F.lit(True)).write.partitionBy("archived").parquet(f"{folder}/tickets/version=1")
    assert archiving.live_table(spark, folder, "tickets").count() == source["tickets"].count() - moved
    assert archiving.archived_table(spark, folder, "tickets").count() == moved

    desk = DeskTables(spark, f"{data_dir}/odd")
    after = desk.with_tables(**DeskTables.from_frames(spark, **live)._frames)
    for report in (reports.active_agents, reports.first_level_resolution, reports.single_contact_resolution, reports.ticket_turnaround):
        assert rows(report(desk)) == rows(report(after))
    assert archiving.archive_old_tickets(live, folder).isEmpty()
    assert archiving.archived_table(spark, folder, "tickets").count() == moved
