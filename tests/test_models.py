"""Predictions: held-out accuracy of the escalation model, brute-force medians of the forecast."""

import datetime as dt
import os

from deskmetrics import storage
from deskmetrics.plans import models
from deskmetrics.sources.tables import DeskTables
from tests.builders import entry, g, rows, tables, ticket

SLA, SLA_OBJ, PROFILE, PROFILE_OBJ = g("sla"), g("slaobj"), g("prof"), g("profobj")


def test_escalation_model_beats_chance_on_later_tickets(spark, data_dir):
    feats = models.first_day_features(DeskTables(spark, os.path.join(data_dir, "sf0.01")))
    scores = models.escalation_risk(storage.write_table(feats, storage.new_run_folder(spark, "test_features")))
    splits = dict(rows(scores.groupBy("split").count()))
    assert splits.get("train", 0) > splits.get("test", 0) > 0
    auc = models.held_out_auc(scores)
    assert auc is not None and auc > 0.6


def test_forecast_is_the_median_of_similar_closed_tickets(spark):
    day = dt.datetime(2024, 1, 8, 8, 0, 0)
    closed = [
        ticket(f"c{i}", created=day, closed=day + dt.timedelta(minutes=m), sla=SLA, priority=1)
        for i, m in enumerate([30, 60, 90, 120, 600])
    ] + [ticket("d0", created=day, closed=day + dt.timedelta(minutes=240), sla=SLA, priority=2, kind="incident")]
    open_rows = [
        ticket("o1", created=day, sla=SLA, priority=1),
        ticket("o2", created=day, sla=SLA, priority=2, kind="ticket"),
        ticket("o3", created=day, sla=SLA, priority=3),
    ]
    t = tables(
        spark,
        tickets=closed + open_rows,
        slas=[(SLA, SLA_OBJ, "gold")],
        sla_levels=[(SLA_OBJ, 1, PROFILE), (SLA_OBJ, 2, PROFILE)],
        time_profiles=[(PROFILE, PROFILE_OBJ, 1, "day")],
        time_zones=[(1, "UTC", "UTC")],
        working_slots=[(PROFILE_OBJ, d, 0, 1439) for d in range(1, 8)],
    )
    got = rows(models.turnaround_forecast(t), "id", "forecast_hours", "basis", "n_similar")
    # Brute force: the medians of 0.5, 1, 1.5, 2, 10 hours; of 4 hours alone; of all six values.
    assert got == [
        (g("to1"), 1.5, "sla_priority_kind", 5),
        (g("to2"), 4.0, "sla_priority", 1),
        (g("to3"), 1.5, "sla", 6),
    ]


def test_forecast_prefers_tickets_of_the_same_channel(spark):
    day = dt.datetime(2024, 1, 8, 8, 0, 0)
    closed = [ticket(f"c{i}", created=day, closed=day + dt.timedelta(hours=i + 1), sla=SLA, priority=1) for i in range(4)]
    waiting = [ticket(name, created=day, sla=SLA, priority=1) for name in ("o1", "o2", "o3")]
    channels = {"c0": 18, "c1": 18, "c2": 18, "c3": 19, "o1": 18, "o2": 1}
    t = tables(
        spark,
        tickets=closed + waiting,
        journal=[entry(name, day, action) for name, action in channels.items()],
        slas=[(SLA, SLA_OBJ, "gold")],
        sla_levels=[(SLA_OBJ, 1, PROFILE)],
        time_profiles=[(PROFILE, PROFILE_OBJ, 1, "day")],
        time_zones=[(1, "UTC", "UTC")],
        working_slots=[(PROFILE_OBJ, d, 0, 1439) for d in range(1, 8)],
    )
    forecast = models.turnaround_forecast(t)
    assert rows(forecast, "id", "channel", "forecast_hours", "basis", "n_similar") == [
        (g("to1"), "mail", 2.0, "sla_priority_kind_channel", 3),
        (g("to2"), "desk", 2.0, "sla_priority_kind", 4),
        (g("to3"), None, 2.0, "sla_priority_kind", 4),
    ]
