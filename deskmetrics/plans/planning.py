"""Reports for planning staff: how many tickets agents hold at once, how long tickets stay open, how many will come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics import config as codes
from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions.columns import ntz_literal
from deskmetrics.operators.scope import recent_rows
from deskmetrics.operators.sequence import earlier_rows, neighbours
from deskmetrics.sources.tables import DeskTables

#: Entries after which a ticket has another holder or none.
GIVES_UP = (codes.FORWARD_TO_USER, codes.FORWARD_TO_ROLE, codes.FORWARD_TO_ROLE_AND_USER, codes.RESOLVE, codes.CLOSE)

#: Days of the recent intake level, and of the weekday profile and the service levels' shares.
LEVEL_DAYS, PROFILE_DAYS = 56, 364


def held_tickets(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """``(id, user_id, start, end)``: who held each ticket from when to when.

    A ticket is held by who accepted it last, until the next accept, forward, resolve or close,
    its closure or ``as_of``. If an instant has several entries, any but an accept ends the
    holding, and of several accepts the greatest user id counts.
    """
    as_of = ntz_literal(config.as_of)
    entries = tables.journal.where((F.col("created_at") < as_of) & F.col("action").isin(codes.ACCEPT, *GIVES_UP))
    instants = entries.groupBy("object_id", F.col("created_at").alias("at")).agg(
        F.max("creator").alias("_user"), F.max(F.col("action") != codes.ACCEPT).alias("_given_up")
    ).select("object_id", "at", F.when(~F.col("_given_up"), F.col("_user")).alias("user_id"))
    held = neighbours(instants, ["object_id"], "at", "user_id", []).where(F.col("user_id").isNotNull())
    end = F.least("next_at", "closed_at", as_of)
    spans = held.join(tables.tickets.select("id", "object_id", "closed_at"), "object_id").select("id", "user_id", F.col("at").alias("start"), end.alias("end"))
    return spans.where(F.col("start") < F.col("end"))


def agent_parallel_load(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Per agent and month: most tickets held at one instant, the first such instant, and the hours held in all.

    Spans are cut at month ends. The number held follows from a running sum of tickets taken less
    tickets given up; what happens at one instant is netted first.
    """
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    months = F.sequence(F.trunc(F.to_date("start"), "month"), F.trunc(last_day, "month"), F.expr("INTERVAL 1 MONTH"))
    cut = held_tickets(tables, config).withColumn("month", F.explode(months)).select(
        "user_id", "month",
        F.greatest(F.col("start"), F.col("month").cast("timestamp_ntz")).alias("start"),
        F.least(F.col("end"), F.add_months("month", 1).cast("timestamp_ntz")).alias("end"),
    )
    taken = F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end")).alias("micros"))
    given = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("micros"))
    changes = cut.select("user_id", "month", F.inline(F.array(taken, given)))
    netted = changes.groupBy("user_id", "month", "at").agg(F.sum("change").alias("change"), F.sum("micros").alias("micros"))
    counted = earlier_rows(netted, ["user_id", "month"], "at", [], ["change"])
    held = F.coalesce("before_change", F.lit(0)) + F.col("change")
    # The least of the negated counts is the peak, and of several peaks the first.
    return counted.groupBy("user_id", "month").agg(F.min(F.struct((-held).alias("held"), "at")).alias("peak"), F.sum("micros").alias("micros")).select(
        "user_id", "month", (-F.col("peak.held")).alias("peak_tickets"), F.col("peak.at").alias("peak_at"),
        (F.col("micros").cast("double") / F.lit(3_600_000_000.0)).alias("ticket_hours"),
    )


def open_share_by_age(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Share of tickets still open after each day since creation, per SLA and priority (Kaplan-Meier estimate).

    Tickets still open at ``as_of`` count among those at risk up to their present age. Days
    are complete periods of 24 hours; only days on which a ticket closed have a row.
    """
    as_of = ntz_literal(config.as_of)
    recent = recent_rows(tables.tickets, "created_at", config).where(F.col("created_at") < as_of)
    sane = recent.where(F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("created_at")))
    closed = F.coalesce(F.col("closed_at") <= as_of, F.lit(False))
    micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.when(closed, F.col("closed_at")).otherwise(as_of))
    aged = sane.select("sla_id", "priority", F.floor(micros / 86_400_000_000).cast("int").alias("day"), closed.alias("closed"))
    per_day = aged.groupBy("sla_id", "priority", "day").agg(F.count("*").alias("n"), F.count(F.when(F.col("closed"), 1)).alias("n_closed"))
    # From here on a group has at most a row per day of the look-back.
    group = Window.partitionBy("sla_id", "priority")
    at_risk = per_day.withColumn("n_at_risk", F.sum("n").over(group.orderBy(F.desc("day")))).where("n_closed > 0")
    share = F.product(1 - F.col("n_closed") / F.col("n_at_risk")).over(group.orderBy("day"))
    return at_risk.select("sla_id", "priority", "day", "n_at_risk", "n_closed", share.alias("share_open"))


def intake_forecast(tables: DeskTables, config: DeskConfig = DEFAULT, days: int = 28) -> DataFrame:
    """``(sla_id, date, expected_tickets)`` for ``days`` dates from ``as_of`` on.

    Expected are the mean daily intake of the last ``LEVEL_DAYS`` days, times the weekday's
    weight and the SLA's share over the last ``PROFILE_DAYS`` days. Single SLAs have too few tickets a day for
    levels and weekdays of their own. An SLA without tickets in that time is expected to stay without.
    """
    today = F.lit(config.as_of.date())
    daily = tables.tickets.where(F.col("created_at") < ntz_literal(config.as_of)).groupBy("sla_id", F.to_date("created_at").alias("date")).agg(F.count("*").alias("n"))
    age = F.date_diff(today, F.col("date"))
    profiled, recent = F.when(age <= PROFILE_DAYS, F.col("n")), F.when(age <= LEVEL_DAYS, F.col("n"))
    weekdays = daily.groupBy(F.weekday("date").alias("weekday")).agg(F.sum(profiled).alias("on_weekday"))
    every = Window.partitionBy()  # over one row per SLA
    shares = daily.groupBy("sla_id").agg(F.sum(profiled).alias("of_sla"), F.sum(recent).alias("lately")).select(
        "sla_id", "of_sla", F.sum("of_sla").over(every).alias("in_all"), (F.sum("lately").over(every) / LEVEL_DAYS).alias("level")
    )
    dates = F.sequence(today, F.date_add(today, days - 1))
    asked = shares.withColumn("date", F.explode(dates)).withColumn("weekday", F.weekday("date"))
    weight = F.try_divide(7 * F.col("on_weekday"), F.col("in_all"))
    expected = F.col("level") * weight * F.try_divide("of_sla", "in_all")
    return asked.join(weekdays, "weekday", "left").select("sla_id", "date", F.coalesce(expected, F.lit(0.0)).alias("expected_tickets"))
