"""Working time counted per weekday equals the sum over generated days, on made-up schedules."""

import datetime as dt
import random

from pyspark.sql import functions as F

from deskmetrics.operators import business_time as bt
from tests.builders import rows


def test_weekday_counting_equals_day_by_day_sum(spark):
    rnd = random.Random(11)
    slots = []
    for p in range(6):
        for wd in range(1, 8):
            if rnd.random() < 0.25:
                continue  # a day off
            for _ in range(rnd.choice([1, 1, 2])):
                start = rnd.choice([0, 360, 480, 540, 780, 1320, None])
                end = rnd.choice([600, 720, 1020, 1439, 1440, 120, None])  # 120 after 1320 is an overnight slot
                slots.append((f"p{p}", wd, start, end))
    profiles = spark.createDataFrame([(f"p{p}",) for p in range(6)], "object_id STRING")
    slots_df = spark.createDataFrame(slots, "object_id STRING, weekday INT, start_min INT, end_min INT")
    hours = bt.working_hours(profiles, slots_df)
    base = dt.datetime(2024, 3, 20)
    tickets = []
    for i in range(300):
        start = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 30), microseconds=rnd.randint(0, 999999))
        end = start + dt.timedelta(minutes=rnd.randint(-60 * 24 * 3, 60 * 24 * 60), seconds=rnd.randint(0, 59))
        tickets.append((f"t{i}", f"p{rnd.randint(0, 6)}", start, end))
    local = spark.createDataFrame(tickets, "id STRING, profile_object_id STRING, start_local TIMESTAMP_NTZ, end_local TIMESTAMP_NTZ")
    by_day = (
        bt.daily_working_span(bt.scheduled_days(bt.ticket_days(local), hours))
        .groupBy("id", "profile_object_id")
        .agg(F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("m"), F.count("minutes").alias("d"))
    )
    windows = bt.weekly_windows(profiles, slots_df)
    by_weekday = bt.working_time(local, windows).select("id", "profile_object_id", "minutes", "days")
    assert rows(by_weekday) == rows(by_day)
