"""Analytics built on the reports: backlogs, workloads, rates, lifecycles and
quarantines of rows the reports silently lose.

Every function takes the tables and a config and returns a lazy DataFrame.
Per-ticket work is grouped on ``object_id`` with map-side partial
aggregation; per-day series come from per-day aggregates, never from a
ticket-by-day product over all time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics import config as codes
from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions.columns import hours_between, month_start, ntz_literal
from deskmetrics.operators import business_time as bt
from deskmetrics.operators import journal as jr
from deskmetrics.operators import roles as rl
from deskmetrics.operators.asof import asof_forward
from deskmetrics.operators.scope import is_reportable, recent_rows, ticket_kind
from deskmetrics.operators.sequence import neighbours
from deskmetrics.plans import reports
from deskmetrics.sources.tables import DeskTables


# --- backlogs ----------------------------------------------------------------------------


def open_backlog_daily(tables: DeskTables, start: dt.date, end: dt.date) -> DataFrame:
    """Per UTC day in ``start``..``end``: tickets created, closed and still open at the day's end.

    A ticket is open from its creation day until the day before its closure
    day; each contributes +1 and -1 to a per-day delta, and a running sum over
    the days gives the backlog, starting from the sum of all earlier deltas
    (a scalar subquery). Tickets closed before they were created count as
    created and closed but are never open. The running sum is one ordered
    window over the requested days only.
    """
    t = tables.tickets.select(F.to_date("created_at").alias("c"), F.to_date("closed_at").alias("x"), "created_at", "closed_at")
    forward = (F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("created_at"))).cast("int")
    # One event per creation and per closure, each carrying its three counters; one aggregate.
    events = t.select(
        F.explode(
            F.array(
                F.struct(F.col("c").alias("date"), F.lit(1).alias("cr"), F.lit(0).alias("cl"), forward.alias("d")),
                F.struct(F.col("x").alias("date"), F.lit(0).alias("cr"), F.lit(1).alias("cl"), (-forward).alias("d")),
            )
        ).alias("e")
    ).where(F.col("e.date").isNotNull())
    deltas = events.groupBy(F.col("e.date").alias("date")).agg(
        F.sum("e.cr").alias("created"), F.sum("e.cl").alias("closed"), F.sum("e.d").alias("delta")
    )
    opening = deltas.where(F.col("date") < F.lit(start)).select(F.coalesce(F.sum("delta"), F.lit(0))).scalar()
    days = bt.calendar_from_bounds(
        deltas.sparkSession.range(1).select(F.lit(start).alias("start"), F.lit(end).alias("end"))
    ).select("date")
    series = days.join(deltas, "date", "left")
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select(
        "date",
        F.coalesce("created", F.lit(0)).cast("bigint").alias("created"),
        F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"),
        (opening + F.sum(F.coalesce("delta", F.lit(0))).over(running)).cast("bigint").alias("open_at_end"),
    )


def role_backlog_daily(tables: DeskTables, start: dt.date, end: dt.date) -> DataFrame:
    """Open tickets per role at the end of each UTC day in ``start``..``end``.

    The role is the ticket's last timeline entry before the next midnight (a
    ticket without role events takes its current role from creation). Each
    timeline segment -- from one entry to the next, cut to the ticket's open
    interval -- covers a run of day ends; it adds +1 to its role on the first
    and -1 after the last, and a running sum per role over the change dates
    gives the counts. The work grows with segments, not with tickets x days.
    """
    t = tables.tickets
    timeline = rl.timeline_with_fallback(jr.role_timeline(tables.journal), t)
    segments = neighbours(timeline, ["object_id"], "valid_from", "role_id", []).select(
        "object_id", "valid_from", "role_id", F.col("next_valid_from").alias("_until")
    )
    forward = F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("created_at"))
    life = t.where(forward).select("object_id", "created_at", "closed_at")
    # Day d counts when valid_from and created_at are before d + 1 day, and the next entry and the
    # closure (when present) are at or after it.
    lo = F.greatest("valid_from", "created_at")
    hi = F.least(F.col("_until"), F.col("closed_at"))
    first = F.greatest(F.to_date(lo), F.lit(start))
    last = F.least(F.coalesce(F.date_sub(F.to_date(hi), 1), F.lit(end)), F.lit(end))
    spans = segments.join(life, "object_id").select("role_id", first.alias("first"), last.alias("last")).where(
        F.col("first") <= F.col("last")
    )
    deltas = spans.select(
        "role_id",
        F.explode(
            F.array(
                F.struct(F.col("first").alias("date"), F.lit(1).alias("d")),
                F.struct(F.date_add("last", 1).alias("date"), F.lit(-1).alias("d")),
            )
        ).alias("e"),
    ).groupBy("role_id", F.col("e.date").alias("date")).agg(F.sum("e.d").alias("delta"))
    by_role = Window.partitionBy("role_id").orderBy("date")
    levels = deltas.select(
        "role_id",
        "date",
        F.sum("delta").over(by_role.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n_open"),
        F.lead("date").over(by_role).alias("_next"),
    ).where((F.col("n_open") > 0) & (F.col("date") <= F.lit(end)))
    until = F.least(F.coalesce(F.date_sub("_next", 1), F.lit(end)), F.lit(end))
    return levels.select(F.explode(F.sequence("date", until)).alias("date"), "role_id", F.col("n_open").cast("bigint"))


# --- first level -------------------------------------------------------------------------


def fls_rates_by_role(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Resolution and escalation rates of tickets created for first level, per first relevant role."""
    flags = reports.first_level_flags_by_ticket(tables, config).where(F.col("is_created_for_fls") == 1)
    g = flags.groupBy(F.col("first_role").alias("role_id")).agg(
        F.count(F.lit(1)).alias("n_created_for_fls"),
        F.sum("is_fls_resolution").cast("bigint").alias("n_resolved"),
        F.sum("is_escalated").cast("bigint").alias("n_escalated"),
    )
    return g.select(
        "*",
        (F.col("n_resolved") / F.col("n_created_for_fls")).alias("resolution_rate"),
        (F.col("n_escalated") / F.col("n_created_for_fls")).alias("escalation_rate"),
    )


def escalation_details(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Per escalated ticket: its first relevant role, the first non-first-level role, and the hours between."""
    escalated = reports.first_level_flags_by_ticket(tables, config).where(F.col("is_escalated") == 1)
    return escalated.select(
        "id",
        F.col("first_role").alias("first_fls_role"),
        "first_at",
        "escalated_role",
        "escalated_at",
        hours_between(F.col("first_at"), F.col("escalated_at")).alias("hours_to_escalation"),
    )


def escalation_paths(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Role sequences of closed escalated tickets, with their number and median working hours.

    A path joins the ticket's relevant roles up to its closure by ``>``, repeats in a row
    merged. Only paths that begin in first level and leave it count. ``n_timed`` tickets have
    a turnaround; ``median_net_hours`` is their lower median. The most frequent paths come first.
    """
    closed = tables.tickets.where(F.col("closed_at").isNotNull()).select("object_id", "closed_at")
    scope = reports.report_scope(tables.tickets, tables.ticket_states, config).select("id", "object_id")
    events = reports.relevant_role_events(tables, config).join(closed, "object_id").where(F.col("valid_from") <= F.col("closed_at"))
    seq = neighbours(events.select("object_id", "valid_from", "role_id", "is_first_level"), ["object_id"], "valid_from", "role_id", [])
    turn = F.struct("valid_from", "role_id", "is_first_level")
    per_ticket = (
        seq.where(F.col("prev_role_id").isNull() | (F.col("prev_role_id") != F.col("role_id")))
        .groupBy("object_id")
        .agg(F.array_sort(F.collect_list(turn)).alias("_turns"), F.min("is_first_level").alias("_inside"))
        .where((F.col("_turns")[0]["is_first_level"] == 1) & (F.col("_inside") == 0))
        .select("object_id", F.array_join("_turns.role_id", ">").alias("path"))
    )
    hours = reports.ticket_turnaround(tables, config).select("id", "net_hours")
    timed = scope.join(per_ticket, "object_id").join(hours, "id", "left")

    # The median comes from counts per distinct value, so no window runs over the tickets of a path.
    hist = timed.groupBy("path", "net_hours").agg(F.count(F.lit(1)).alias("_c"), F.count("net_hours").alias("_t"))
    upto = Window.partitionBy("path").orderBy(F.asc_nulls_last("net_hours")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumns({"_cum": F.sum("_t").over(upto), "_n": F.sum("_t").over(Window.partitionBy("path"))})
    return ranked.groupBy("path").agg(
        F.sum("_c").alias("n_tickets"),
        F.sum("_t").alias("n_timed"),
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") / 2), F.col("net_hours"))).alias("median_net_hours"),
    ).orderBy(F.desc("n_tickets"), "path")


# --- single contact ----------------------------------------------------------------------


def _single_contact_rates(flags: DataFrame, *more_keys: str) -> DataFrame:
    """Counts and single-contact rate per month of creation and ``more_keys``."""
    g = flags.groupBy(month_start(F.col("created_at")).alias("month"), *more_keys).agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.sum("is_closed").cast("bigint").alias("n_closed"),
        F.sum("is_single_contact_resolution").cast("bigint").alias("n_single"),
    )
    return g.withColumn(
        "single_contact_rate", F.try_divide(F.col("n_single").cast("double"), F.col("n_closed").cast("double"))
    )


def single_contact_rate_by_month(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Share of closed tickets resolved by a single contact, per month of creation."""
    return _single_contact_rates(reports.single_contact_flags(tables, config))


def single_contact_rate_by_channel(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Share of closed tickets resolved by a single contact, per month of creation and intake channel."""
    flags = reports.single_contact_flags(tables, config).join(jr.intake_channels(tables.journal), "object_id", "left")
    return _single_contact_rates(flags.withColumn("channel", F.coalesce("channel", F.lit("unknown"))), "channel")


# --- agent workload ----------------------------------------------------------------------


def agent_weekly_workload(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Per agent and ISO week (Monday): interactions, distinct tickets and active days."""
    ia = jr.distinct_interactions(tables.journal, tables.tickets, config)
    return ia.groupBy("user_id", F.to_date(F.date_trunc("week", "at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_interactions"),
        F.count_distinct("object_id").alias("n_tickets"),
        F.count_distinct(F.to_date("at")).alias("n_active_days"),
    )


def interactions_per_ticket(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Per ticket: interactions, distinct agents, first and last interaction."""
    ia = jr.distinct_interactions(tables.journal, tables.tickets, config)
    per = ia.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n_interactions"),
        F.count_distinct("user_id").alias("n_agents"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )
    return tables.tickets.select("id", "object_id").join(per, "object_id").drop("object_id")


def top_agents_by_month(tables: DeskTables, config: DeskConfig = DEFAULT, k: int = 10) -> DataFrame:
    """The ``k`` busiest agents of each month by interactions (ties by user id)."""
    ia = jr.distinct_interactions(tables.journal, tables.tickets, config)
    per = ia.groupBy(month_start(F.col("at")).alias("month"), "user_id").agg(F.count(F.lit(1)).alias("n_interactions"))
    w = Window.partitionBy("month").orderBy(F.desc("n_interactions"), "user_id")
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "user_id", "n_interactions")
    )


def distinct_agents_daily(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Exact distinct agents and interactions per day and (current) role."""
    rows = reports.active_agents(tables, config, mode="current", ordered=False)
    return rows.groupBy("date", "role_id").agg(
        F.count_distinct("user_id").alias("n_agents"),
        F.sum("journal_interactions").cast("bigint").alias("n_interactions"),
    )


def distinct_agents_daily_approx(tables: DeskTables, config: DeskConfig = DEFAULT, precision: int = 14) -> DataFrame:
    """Estimated distinct agents per UTC day, from HyperLogLog sketches of 2 ** ``precision`` registers."""
    ia = jr.distinct_interactions(tables.journal, tables.tickets, config)
    return ia.groupBy(F.to_date("at").alias("date")).agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(precision))).alias("approx_agents"))


def role_activity_monthly(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Interactions per role (held at the instant) and month, with distinct agents and tickets."""
    rows = reports.role_as_of(tables, config)
    return rows.groupBy(month_start(F.col("at")).alias("month"), "role_id").agg(
        F.count(F.lit(1)).alias("n_interactions"),
        F.count_distinct("user_id").alias("n_agents"),
        F.count_distinct("object_id").alias("n_tickets"),
    )


# --- ticket mix and lifecycle ------------------------------------------------------------


def ticket_type_mix_monthly(tables: DeskTables) -> DataFrame:
    """Tickets created per month, kind and intake channel (desk, portal, mail, unknown)."""
    t = tables.tickets.join(jr.intake_channels(tables.journal), "object_id", "left")
    return t.groupBy(
        month_start(F.col("created_at")).alias("month"),
        F.coalesce(ticket_kind(), F.lit("other")).alias("kind"),
        F.coalesce("channel", F.lit("unknown")).alias("channel"),
    ).agg(F.count(F.lit(1)).alias("n_tickets"))


def reopened_tickets(tables: DeskTables) -> DataFrame:
    """Tickets closed at two or more distinct instants, with the span between first and last close."""
    closes = tables.journal.where(F.col("action") == codes.CLOSE).select("object_id", "created_at").distinct()
    per = closes.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n_closes"), F.min("created_at").alias("first_close_at"), F.max("created_at").alias("last_close_at")
    ).where(F.col("n_closes") >= 2)
    return tables.tickets.select("id", "object_id").join(per, "object_id").select(
        "id", "n_closes", "first_close_at", "last_close_at",
        hours_between(F.col("first_close_at"), F.col("last_close_at")).alias("reopen_hours"),
    )


def ticket_lifecycle(tables: DeskTables) -> DataFrame:
    """Per ticket: first accept, first resolve, last close, journal rows and forwards."""
    j = tables.journal.dropDuplicates(["id"])
    per = j.groupBy("object_id").agg(
        F.min(F.when(F.col("action") == codes.ACCEPT, F.col("created_at"))).alias("first_accept_at"),
        F.min(F.when(F.col("action") == codes.RESOLVE, F.col("created_at"))).alias("first_resolve_at"),
        F.max(F.when(F.col("action") == codes.CLOSE, F.col("created_at"))).alias("last_close_at"),
        F.count(F.lit(1)).alias("n_actions"),
        F.count(F.when(F.col("action").isin(*codes.FORWARD_ACTIONS), 1)).alias("n_forwards"),
    )
    return tables.tickets.select("id", "object_id", "created_at", "closed_at").join(per, "object_id", "left").select(
        "id", "created_at", "closed_at", "first_accept_at", "first_resolve_at", "last_close_at",
        F.coalesce("n_actions", F.lit(0)).cast("bigint").alias("n_actions"),
        F.coalesce("n_forwards", F.lit(0)).cast("bigint").alias("n_forwards"),
    )


# --- role sequences ----------------------------------------------------------------------


def _ordered_timeline(tables: DeskTables) -> DataFrame:
    return jr.role_timeline(tables.journal).select("object_id", "valid_from", "role_id")


def role_handoffs(tables: DeskTables) -> DataFrame:
    """How often tickets pass from one role to the next, from consecutive known-role events."""
    seq = neighbours(_ordered_timeline(tables), ["object_id"], "valid_from", "role_id", [])
    hand = seq.where(F.col("prev_role_id").isNotNull() & (F.col("prev_role_id") != F.col("role_id")))
    return hand.groupBy(F.col("prev_role_id").alias("from_role"), F.col("role_id").alias("to_role")).agg(
        F.count(F.lit(1)).alias("n_handoffs"), F.count_distinct("object_id").alias("n_tickets")
    )


def role_dwell_hours(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Calendar hours each ticket spent with each role; the last role holds until closure or ``as_of``."""
    seq = neighbours(_ordered_timeline(tables), ["object_id"], "valid_from", "role_id", [])
    # Whole microseconds are summed exactly and divided once, so the hours do not depend on
    # the order in which partial sums meet. Events are summed before they meet their ticket,
    # so a busy ticket joins with one row per role.
    spells = seq.groupBy("object_id", "role_id").agg(
        F.sum(F.timestamp_diff("MICROSECOND", F.col("valid_from"), F.col("next_valid_from"))).alias("_ended"),
        F.max(F.when(F.col("next_valid_from").isNull(), F.col("valid_from"))).alias("_open_from"),
        F.count(F.lit(1)).alias("n_spells"),
    )
    t = tables.tickets.select("object_id", F.coalesce("closed_at", ntz_literal(config.as_of)).alias("_end"))
    last = F.greatest(F.timestamp_diff("MICROSECOND", F.col("_open_from"), F.col("_end")), F.lit(0))
    micros = F.coalesce("_ended", F.lit(0)) + F.coalesce(last, F.lit(0)) * F.col("_open_from").isNotNull().cast("int")
    return spells.join(t, "object_id").select(
        "object_id", "role_id", (micros.cast("double") / F.lit(3_600_000_000.0)).alias("hours"), "n_spells"
    )


def reassignment_counts(tables: DeskTables) -> DataFrame:
    """Per ticket: role events, changes between consecutive roles, distinct roles, and whether
    the ticket came back to its first role after leaving it.
    """
    seq = neighbours(_ordered_timeline(tables), ["object_id"], "valid_from", "role_id", [])
    changed = F.col("prev_role_id").isNotNull() & (F.col("prev_role_id") != F.col("role_id"))
    by_role = seq.groupBy("object_id", "role_id").agg(
        F.count(F.lit(1)).alias("_events"), F.count(F.when(changed, 1)).alias("_changes"),
        F.min("valid_from").alias("_from"), F.max("valid_from").alias("_until"),
    )
    # A ticket has at most one entry per role, in order of first sight: it left the first role when
    # it met the second, and came back if the first was seen after that.
    span = F.struct(F.struct("_from", "role_id").alias("first"), F.struct("_until", "role_id").alias("last"))
    per = by_role.groupBy("object_id").agg(
        F.sum("_events").alias("n_role_events"), F.sum("_changes").alias("n_changes"),
        F.count(F.lit(1)).alias("n_distinct_roles"), F.sort_array(F.collect_list(span)).alias("_roles"),
    )
    returned = F.when(F.get("_roles", F.lit(0))["last"] > F.get("_roles", F.lit(1))["first"], 1).otherwise(0)
    return tables.tickets.select("id", "object_id").join(per, "object_id", "left").select(
        "id",
        F.coalesce("n_role_events", F.lit(0)).cast("bigint").alias("n_role_events"),
        F.coalesce("n_changes", F.lit(0)).cast("bigint").alias("n_changes"),
        F.coalesce("n_distinct_roles", F.lit(0)).cast("bigint").alias("n_distinct_roles"),
        returned.cast("int").alias("returned_to_first"),
    )


# --- turnaround rollups and quarantine ---------------------------------------------------


def _lower_median(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """Exact lower median (the value at position ceil(n/2)) per group.

    Values are first counted per distinct value, so the ordering window runs
    over distinct values of a group, not over its rows.
    """
    hist = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(
        *group, value, F.sum("_c").over(w).alias("_cum"), F.sum("_c").over(Window.partitionBy(*group)).alias("_n")
    )
    return cum.where(F.col("_cum") >= F.ceil(F.col("_n") / 2)).groupBy(*group).agg(F.min(value).alias("median"))


def turnaround_by_sla_priority(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Turnaround statistics per SLA and priority: count, mean, max, lower median and working days."""
    ta = reports.ticket_turnaround(tables, config).join(tables.tickets.select("id", "sla_id", "priority"), "id")
    stats = ta.groupBy("sla_id", "priority").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        (F.sum("net_hours").cast("double") / F.count(F.lit(1))).alias("avg_net_hours"),
        F.max("net_hours").alias("max_net_hours"),
        F.sum("net_days").cast("bigint").alias("sum_net_days"),
    )
    med = _lower_median(ta, ["sla_id", "priority"], "net_hours").withColumnRenamed("median", "median_net_hours")
    return stats.join(med, ["sla_id", "priority"], "left").select(
        "sla_id", "priority", "n_tickets", "avg_net_hours", "max_net_hours", "median_net_hours", "sum_net_days"
    )


def turnaround_quantiles_approx(tables: DeskTables, config: DeskConfig = DEFAULT, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of turnaround hours per SLA (Greenwald-Khanna
    sketches; each value is an actual turnaround with rank error about ``n / accuracy``).
    """
    ta = reports.ticket_turnaround(tables, config).join(tables.tickets.select("id", "sla_id"), "id")
    q = F.percentile_approx(F.col("net_hours").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    g = ta.groupBy("sla_id").agg(F.count(F.lit(1)).alias("n_tickets"), q.alias("_q"))
    return g.select(
        "sla_id", "n_tickets", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25_hours", "p50_hours", "p75_hours", "p90_hours"])]
    )


def first_response_hours(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Working hours from creation to the first acceptance, in the service level's local schedule."""
    accepts = tables.journal.where(F.col("action") == codes.ACCEPT).groupBy("object_id").agg(F.min("created_at").alias("end_at"))
    ends = tables.tickets.select("id", "object_id").join(accepts, "object_id").select("id", "end_at")
    totals = reports.working_totals(tables, config, end_times=ends)
    return totals.groupBy("id").agg(bt.hours_decimal(F.sum("minutes")).alias("response_hours"))


def open_ticket_aging(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Working hours each open recent ticket has waited so far, in its service level's schedule.

    The clock runs from creation to ``as_of`` with the turnaround rules (local
    days, daily window, first and last day clamped); several matching service
    levels are summed. ``age_band`` groups the hours for a backlog report.
    """
    open_t = tables.tickets.where(F.col("closed_at").isNull()).select("id", ntz_literal(config.as_of).alias("end_at"))
    totals = reports.working_totals(tables, config, end_times=open_t)
    per = totals.groupBy("id").agg(
        bt.hours_decimal(F.sum("minutes")).alias("working_hours_open"),
        F.sum("days").alias("working_days_open"),
    )
    hours = F.col("working_hours_open")
    band = (
        F.when(hours < 8, "under 1 day")
        .when(hours < 40, "1-5 days")
        .when(hours < 160, "1-4 weeks")
        .otherwise("over 4 weeks")
    )
    return per.join(tables.tickets.select("id", "sla_id", "priority"), "id").select(
        "id", "sla_id", "priority", "working_hours_open", "working_days_open", band.alias("age_band")
    )


def agent_handle_time(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Working time from each agent's accept to the ticket's next forward, close or resolve,
    in the service level's local schedule, per agent and month of the accept.

    Accepts are distinct per ticket, instant and agent, recent, on reportable
    tickets with an SLA. The next ending action at or after the accept is
    found with a forward as-of match; accepts with none (still in hand) count
    in ``n_accepts`` but not in the hours.
    """
    reportable = tables.tickets.where(is_reportable() & F.col("sla_id").isNotNull()).select("object_id")
    accepts = (
        recent_rows(tables.journal, "created_at", config)
        .where((F.col("action") == codes.ACCEPT) & F.col("creator").isNotNull())
        .join(reportable, "object_id", "left_semi")
        .select("object_id", F.col("created_at").alias("at"), F.col("creator").alias("user_id"))
        .distinct()
    )
    endings = tables.journal.where(F.col("action").isin(*codes.FORWARD_ACTIONS, codes.CLOSE, codes.RESOLVE)).select(
        "object_id", F.col("created_at").alias("end_at")
    )
    handled = asof_forward(accepts, endings.withColumn("_t", F.col("end_at")), ["object_id"], "at", "_t", "end_at")
    t = tables.tickets.select("object_id", "sla_id", "priority")
    profiles = bt.sla_profiles(tables.slas, tables.sla_levels, tables.time_profiles, tables.time_zones)
    zone = bt.checked_zone(F.col("iana_id"), F.col("zone_name"))
    spans = (
        handled.where(F.col("end_at").isNotNull())
        .join(t, "object_id")
        .join(profiles, ["sla_id", "priority"])
        .select(
            F.concat_ws("|", "object_id", F.col("at").cast("string"), "user_id").alias("id"),
            "profile_object_id",
            F.inline(F.array(F.struct(bt.to_local(F.col("at"), zone).alias("start_local"), bt.to_local(F.col("end_at"), zone).alias("end_local")))),
        )
    )
    windows = bt.weekly_windows(tables.time_profiles, tables.working_slots, wrap_midnight=config.wrap_midnight)
    per_accept = bt.working_time(spans, windows, config.calendar_start, config.calendar_end).groupBy("id").agg(
        F.sum("minutes").alias("minutes")
    )
    keyed = handled.select(
        F.concat_ws("|", "object_id", F.col("at").cast("string"), "user_id").alias("id"), "user_id", "at"
    )
    return keyed.join(per_accept, "id", "left").groupBy("user_id", month_start(F.col("at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_accepts"),
        F.count("minutes").alias("n_handled"),
        # Wider than one ticket's hours: an automation account's month may hold millions of accepts.
        (F.coalesce(F.sum("minutes"), F.lit(0)).cast("decimal(20,0)") / F.lit(60).cast("decimal(20,0)")).cast("decimal(18,2)").alias("handle_hours"),
        F.try_divide(F.sum("minutes").cast("double"), F.count("minutes").cast("double") * F.lit(60.0)).alias("avg_handle_hours"),
    )


def turnaround_unmatched(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Closed recent tickets the turnaround report loses, with the first applicable reason."""
    t = recent_rows(tables.tickets, "created_at", config).where(F.col("closed_at").isNotNull())
    profiles = bt.sla_profiles(tables.slas, tables.sla_levels, tables.time_profiles, tables.time_zones)
    local = bt.local_ticket_times(t, profiles, config).groupBy("id").agg(
        F.count(F.lit(1)).alias("_levels"),
        F.max((F.to_date("end_local") >= F.to_date("start_local")).cast("int")).alias("_any_forward"),
    )
    reason = (
        F.when(F.col("sla_id").isNull(), F.lit("no_sla"))
        .when(F.col("priority").isNull(), F.lit("no_priority"))
        .when(F.col("_levels").isNull(), F.lit("no_service_level"))
        .when(F.col("_any_forward") == 0, F.lit("closed_before_created_day"))
    )
    return t.select("id", "sla_id", "priority").join(local, "id", "left").select("id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# --- one row per ticket ------------------------------------------------------------------


def ticket_report_mart(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Every recent reportable ticket with the measures of all ticket reports side by side.

    A measure is null where its report has no row for the ticket; ``is_closed`` is null for
    a ticket without a state row.
    """
    states = tables.ticket_states.select(
        "object_id", F.when(F.col("state") == config.closed_state, 1).otherwise(0).alias("is_closed")
    )
    t = recent_rows(tables.tickets, "created_at", config).where(is_reportable()).select(
        "id", "object_id", month_start(F.col("created_at")).alias("month"), ticket_kind().alias("kind"),
        "sla_id", "priority", "recipient_role",
    )
    by_id = [
        reports.first_level_resolution(tables, config).drop("is_closed"),
        reports.single_contact_resolution(tables, config).drop("is_closed"),
        reports.ticket_turnaround(tables, config).select("id", "net_hours", "net_days"),
        first_response_hours(tables, config),
    ]
    mart = t.join(states, "object_id", "left").join(jr.intake_channels(tables.journal), "object_id", "left")
    for measures in by_id:
        mart = mart.join(measures, "id", "left")
    return mart.select(
        "id", "month", "kind", F.coalesce("channel", F.lit("unknown")).alias("channel"), "sla_id", "priority", "recipient_role",
        "is_closed", "is_created_for_fls", "is_fls_resolution", "is_escalated", "is_single_contact_resolution",
        "net_hours", F.col("net_days").cast("bigint").alias("net_days"), "response_hours",
    )


# --- table checks ------------------------------------------------------------------------


def ticket_scan(tables: DeskTables) -> DataFrame:
    """Violation counts per table and check; checks without violations report zero."""
    t, s, j = tables.tickets, tables.ticket_states, tables.journal
    checks = [
        ("tickets", "closed_before_created", t.where(F.col("closed_at") < F.col("created_at"))),
        ("tickets", "no_state", t.select("object_id").join(s.select("object_id"), "object_id", "left_anti")),
        ("ticket_states", "null_state", s.where(F.col("state").isNull())),
        ("journal", "orphan_journal", j.select("object_id").join(t.select("object_id"), "object_id", "left_anti")),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(tn).alias("table_name"), F.lit(ck).alias("check"), "violations") for tn, ck, df in checks]
    # Exact repeats share the id and a SHA-256 of the whole row (its JSON form keeps nulls apart),
    # so only (id, digest) is shuffled, not the payloads.
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in j.columns])), 256)
    repeated = j.groupBy("id", digest.alias("_row")).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations")
    ).select(F.lit("journal").alias("table_name"), F.lit("repeated_rows").alias("check"), "violations")
    out = parts[0]
    for p in parts[1:] + [repeated]:
        out = out.unionByName(p)
    return out


def busiest_tickets(journal: DataFrame, share: float = 0.001) -> DataFrame:
    """Tickets carrying more than ``share`` of all journal rows, with their row counts.

    The counts are exact (a grouped count with a map-side partial step), which
    is within any allowed error and never below the true count; the total
    reaches the filter as a scalar subquery.
    """
    counts = journal.groupBy("object_id").agg(F.count(F.lit(1)).alias("approx_count"))
    total = journal.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_count") > total * F.lit(share))
