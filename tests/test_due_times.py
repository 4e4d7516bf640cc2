"""Due times and working time without holidays against minute-by-minute and day-by-day counting, on made-up schedules."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from deskmetrics.operators import business_time as bt
from tests.builders import g, rows, tables

SLOTS = "object_id STRING, weekday INT, start_min INT, end_min INT"
HOLIDAYS = "object_id STRING, holiday_date DATE, name STRING"


def _schedules(spark, rnd, profiles=6):
    slots, holidays = [], []
    for p in range(profiles):
        for weekday in range(1, 8):
            if rnd.random() < 0.35:
                continue  # a day off
            start = rnd.choice([0, 480, 540, 1320])
            slots.append((f"p{p}", weekday, start, rnd.choice([600, 1020, 1439, 1440, 120])))  # 120 after 1320 is overnight
        days = [dt.date(2024, 3, 1) + dt.timedelta(rnd.randint(0, 120)) for _ in range(rnd.choice([0, 5, 25]))]
        holidays += [(f"p{p}", day, None) for day in days + days[:2]]  # some are listed twice
    known = spark.createDataFrame([(f"p{p}",) for p in range(profiles)] + [("p-none",)], "object_id STRING")
    return known, slots, holidays


def _walk(start, minutes, windows, holidays):
    """The first time by which that many minutes lay inside a window."""
    now = start.replace(second=0, microsecond=0)
    if minutes <= 0:
        return now
    for _ in range(400 * 1440):
        opened, closed = windows.get(now.isoweekday(), (0, 0))
        minutes -= now.date() not in holidays and opened <= now.hour * 60 + now.minute < closed
        now += dt.timedelta(minutes=1)
        if minutes == 0:
            return now
    return None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_due_time_equals_a_minute_by_minute_walk(spark, seed):
    rnd = random.Random(seed)
    known, slots, holidays = _schedules(spark, rnd)
    windows = {row.profile_object_id: {} for row in known.select(F.col("object_id").alias("profile_object_id")).collect()}
    for row in bt.working_hours(known, spark.createDataFrame(slots, SLOTS)).collect():
        windows[row.profile_object_id][row.weekday] = (row.from_min, row.until_min)
    tasks = []
    for i in range(60):
        start = dt.datetime(2024, 3, 5) + dt.timedelta(seconds=rnd.randint(0, 60 * 86400))
        tasks.append((i, rnd.choice(sorted(windows)), start, rnd.choice([0, 1, 60, 480, 481, 540, 2400, rnd.randint(1, 6000)])))
    schedules = bt.due_schedules(known, spark.createDataFrame(slots, SLOTS), spark.createDataFrame(holidays, HOLIDAYS))
    frame = spark.createDataFrame(tasks, "id INT, profile_object_id STRING, start_local TIMESTAMP_NTZ, target_min INT")
    found = {row.id: row.due_local for row in bt.due_time(frame, schedules).collect()}
    for i, profile, start, minutes in tasks:
        works = any(closed > opened for opened, closed in windows[profile].values())
        off = {day for name, day, _ in holidays if name == profile}
        assert found[i] == (_walk(start, minutes, windows[profile], off) if works else None), (profile, start, minutes)


def test_working_time_without_holidays_equals_day_by_day_sum(spark):
    rnd = random.Random(4)
    known, slots, holidays = _schedules(spark, rnd)
    slots, off = spark.createDataFrame(slots, SLOTS), spark.createDataFrame(holidays, HOLIDAYS)
    spans = []
    for i in range(300):
        start = dt.datetime(2024, 2, 20) + dt.timedelta(seconds=rnd.randint(0, 90 * 86400))
        spans.append((i, f"p{rnd.randint(0, 6)}", start, start + dt.timedelta(minutes=rnd.choice([-3000, 30, 600, 3000, 90_000]) * rnd.random())))
    local = spark.createDataFrame(spans, "id INT, profile_object_id STRING, start_local TIMESTAMP_NTZ, end_local TIMESTAMP_NTZ")
    days = bt.daily_working_span(bt.scheduled_days(bt.ticket_days(local), bt.working_hours(known, slots)))
    marked = days.join(off.select(F.col("object_id").alias("profile_object_id"), F.col("holiday_date").alias("date"), F.lit(1).alias("off")).distinct(), ["profile_object_id", "date"], "left")
    by_day = marked.groupBy("id").agg(
        F.coalesce(F.sum(F.when(F.col("off").isNull(), F.col("minutes"))), F.lit(0)).cast("bigint").alias("m"),
        F.count(F.when(F.col("off").isNull(), F.col("minutes"))).alias("d"),
    )
    windows = bt.with_holidays(bt.weekly_windows(known, slots), off)
    assert rows(bt.working_time(local, windows).select("id", "minutes", "days")) == rows(by_day)


def _desk(spark, tickets, **more):
    """One service level in Berlin, nine to five from Monday to Friday, with a target of 480 minutes."""
    fixed = dict(
        slas=[(g("s"), g("os"), "gold")], sla_levels=[(g("os"), 1, g("p")), (g("os"), 1, g("p"))], time_profiles=[(g("p"), g("op"), 1, "office")],
        time_zones=[(1, "W. Europe Standard Time", "Europe/Berlin")], working_slots=[(g("op"), day, 540, 1020) for day in range(1, 6)],
        sla_targets=[(g("os").upper(), 1, 480, 60)], holidays=[(g("op").upper(), dt.date(2024, 4, 1), "Easter Monday")],
    )
    return tables(spark, tickets=tickets, **{**fixed, **more})
