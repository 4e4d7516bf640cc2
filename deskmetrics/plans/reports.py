"""The desk's five reports: role history, active agents, first-level resolution,
single-contact resolution and working-hour turnaround, plus their rollups.

Each takes the tables (a :class:`~deskmetrics.sources.DeskTables`) and a
:class:`~deskmetrics.config.DeskConfig` and returns one lazy DataFrame. Facts
are joined and grouped on ``object_id``; dimensions are small and are
broadcast by Spark's size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions.columns import month_start, ntz_literal
from deskmetrics.operators import business_time as bt
from deskmetrics.operators import journal as jr
from deskmetrics.operators import roles as rl
from deskmetrics.operators.asof import asof_backward
from deskmetrics.operators.scope import report_scope
from deskmetrics.sources.tables import DeskTables


def role_history(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Each ticket's role events plus its current role dated at closure (or ``as_of`` when open).

    Null roles from the journal stay; there is no look-back or type filter.
    Ordered by ticket, then time.
    """
    events = jr.role_events(tables.journal)
    current = tables.tickets.where(F.col("recipient_role").isNotNull()).select(
        "object_id",
        F.coalesce(F.col("closed_at"), ntz_literal(config.as_of)).alias("valid_from"),
        F.col("recipient_role").alias("role_id"),
    )
    return events.unionByName(current).distinct().orderBy("object_id", "valid_from")


def role_as_of(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Distinct agent interactions with the role their ticket held at that instant.

    The role is the latest known-role event at or before the interaction (ties
    to the greatest role id); interactions before any role event drop out.
    """
    interactions = jr.distinct_interactions(tables.journal, tables.tickets, config)
    # The as-of join reads the timeline twice; both read this one shuffle, so payloads are parsed once.
    known = jr.role_events(tables.journal).where(F.col("role_id").isNotNull())
    timeline = known.repartition("object_id", "valid_from", "role_id").distinct()
    matched = asof_backward(interactions, timeline, ["object_id"], "at", "valid_from", "role_id", tiebreak="role_id")
    return matched.where(F.col("role_id").isNotNull())


def attributed_interactions(tables: DeskTables, config: DeskConfig = DEFAULT, mode: str = "current") -> DataFrame:
    """Distinct interactions ``(object_id, at, user_id, role_id)`` under a role attribution mode.

    ``current``: the ticket's current role, valid from its last role event;
    earlier interactions and tickets without a role event drop out.
    ``timeline``: the role held at the instant, from the known-role history; a
    ticket without any takes its current role from creation.
    """
    interactions = jr.distinct_interactions(tables.journal, tables.tickets, config)
    if mode == "current":
        padded = rl.padded_roles(jr.role_events(tables.journal), tables.tickets)
        joined = interactions.join(padded, "object_id", "inner").where(F.col("valid_from") <= F.col("at"))
        return joined.select("object_id", "at", "user_id", "role_id")
    if mode == "timeline":
        timeline = rl.timeline_with_fallback(jr.role_timeline(tables.journal), tables.tickets)
        matched = asof_backward(
            interactions, timeline, ["object_id"], "at", "valid_from", "role_id", tiebreak="role_id"
        )
        return matched.where(F.col("role_id").isNotNull())
    raise ValueError(f"unknown mode {mode!r}; use 'current' or 'timeline'")


def active_agents(
    tables: DeskTables, config: DeskConfig = DEFAULT, mode: str = "current", ordered: bool | None = None
) -> DataFrame:
    """Interactions per UTC day, user and role.

    ``ordered`` sorts newest day first, then user and role (a global sort: one
    sampling pass and a range shuffle); by default only the current-role
    report is sorted, as the desk's report is.
    """
    counted = attributed_interactions(tables, config, mode).groupBy(
        F.to_date("at").alias("date"), "user_id", "role_id"
    ).agg(F.count(F.lit(1)).alias("journal_interactions"))
    sort = mode == "current" if ordered is None else ordered
    return counted.orderBy(F.desc("date"), "user_id", "role_id") if sort else counted


def relevant_role_events(tables: DeskTables, config: DeskConfig = DEFAULT, distinct: bool = True) -> DataFrame:
    """Role events that count for first-level analysis, with ``is_first_level``.

    ``distinct=False`` keeps repeated events; callers that only take ``min`` or
    ``max`` per ticket use it to save the de-duplicating shuffle.
    """
    events = jr.role_assignments(tables.journal) if distinct else jr.role_events(tables.journal)
    return rl.relevant_roles(
        events,
        tables.support_roles,
        tables.desk_config,
        config,
        ignore_null_defaults=config.ignore_null_defaults,
    )


def first_level_flags_by_ticket(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """First-level flags per recent reportable ticket with a state row and a relevant role event,
    with the ticket's ``object_id``, ``created_at``, first relevant role and first role outside
    first level kept for rollups.

    ``is_created_for_fls``: the first relevant role is first-level.
    ``is_fls_resolution``: that, no relevant role outside first level, and closed.
    ``is_escalated``: created for first level and some relevant role is not (open or closed).
    """
    summary = rl.ticket_role_summary(relevant_role_events(tables, config, distinct=False))
    scope = report_scope(tables.tickets, tables.ticket_states, config)
    started = F.col("started_in_fls")
    return scope.join(summary, "object_id", "inner").select(
        "id",
        "object_id",
        "created_at",
        "is_closed",
        started.alias("is_created_for_fls"),
        F.when((started == 1) & (F.col("has_non_fls") == 0) & (F.col("is_closed") == 1), 1)
        .otherwise(0)
        .alias("is_fls_resolution"),
        F.when((started == 1) & (F.col("has_non_fls") == 1), 1).otherwise(0).alias("is_escalated"),
        "first_role",
        "first_at",
        "escalated_role",
        "escalated_at",
    )


def first_level_resolution(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """``(id, is_closed, is_created_for_fls, is_fls_resolution, is_escalated)``; see
    :func:`first_level_flags_by_ticket`."""
    return first_level_flags_by_ticket(tables, config).select(
        "id", "is_closed", "is_created_for_fls", "is_fls_resolution", "is_escalated"
    )


def resolution_rates(flags: DataFrame, by: list | None = None) -> DataFrame:
    """Rates per group of first-level flag rows; by default per month of ticket creation
    (the rows must then carry ``created_at``).

    ``by`` takes column names or expressions to group by instead. Both rates
    divide by the tickets created for first level and are null when there are none.
    """
    n_fls = F.sum("is_created_for_fls")
    keys = by if by is not None else [month_start(F.col("created_at")).alias("month")]
    return flags.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_tickets"),
        n_fls.cast("bigint").alias("n_created_for_fls"),
        F.try_divide(F.sum("is_fls_resolution").cast("double"), n_fls.cast("double")).alias("resolution_rate"),
        F.try_divide(F.sum("is_escalated").cast("double"), n_fls.cast("double")).alias("escalation_rate"),
    )


def single_contact_flags(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Single-contact flags with ``created_at`` kept: closed and handled by exactly one person."""
    counts = jr.participant_counts(jr.ticket_participants(tables.journal))
    scope = report_scope(tables.tickets, tables.ticket_states, config)
    single = F.when((F.col("is_closed") == 1) & (F.col("n_users") <= 1), 1).otherwise(0)
    return scope.join(counts, "object_id", "inner").select(
        "id", "object_id", "created_at", "is_closed", single.alias("is_single_contact_resolution")
    )


def single_contact_resolution(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """``(id, is_closed, is_single_contact_resolution)`` per recent reportable ticket with a participant."""
    return single_contact_flags(tables, config).select("id", "is_closed", "is_single_contact_resolution")


def _local_times(tables: DeskTables, config: DeskConfig, end_times: DataFrame | None) -> DataFrame:
    profiles = bt.sla_profiles(tables.slas, tables.sla_levels, tables.time_profiles, tables.time_zones)
    if end_times is None:
        return bt.local_ticket_times(tables.tickets, profiles, config, end_col="closed_at")
    return bt.local_ticket_times(tables.tickets.join(end_times, "id", "inner"), profiles, config, end_col="end_at")


def turnaround_days(tables: DeskTables, config: DeskConfig = DEFAULT, end_times: DataFrame | None = None) -> DataFrame:
    """Per ticket, profile and local day: the working window and the minutes worked.

    ``end_times`` optionally replaces closure with another end instant
    (``id, end_at``); by default the ticket's closure is used.
    """
    days = bt.ticket_days(_local_times(tables, config, end_times), config.calendar_start, config.calendar_end)
    hours = bt.working_hours(tables.time_profiles, tables.working_slots, wrap_midnight=config.wrap_midnight)
    return bt.daily_working_span(bt.scheduled_days(days, hours))


def working_totals(tables: DeskTables, config: DeskConfig = DEFAULT, end_times: DataFrame | None = None) -> DataFrame:
    """Per ticket and profile: working minutes and days from creation to closure (or ``end_at``),
    counted per weekday rather than per generated day (see
    :func:`~deskmetrics.operators.business_time.working_time`).
    """
    windows = bt.weekly_windows(tables.time_profiles, tables.working_slots, wrap_midnight=config.wrap_midnight)
    return bt.working_time(_local_times(tables, config, end_times), windows, config.calendar_start, config.calendar_end)


def ticket_turnaround(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Working hours and working days from creation to closure per closed recent ticket.

    Days without a window add nothing; a day with a window counts even with zero
    minutes. Several matching service levels are all summed, and the local
    times are the smallest. Tickets whose dates give no day have no row.
    """
    totals = working_totals(tables, config)
    return totals.groupBy("id").agg(
        F.min("start_local").alias("start_local"),
        F.min("end_local").alias("end_local"),
        bt.hours_decimal(F.sum("minutes")).alias("net_hours"),
        F.sum("days").alias("net_days"),
    )
