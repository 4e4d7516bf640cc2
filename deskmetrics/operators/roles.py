"""Support roles: first-level and default roles, relevant events, ranking, padding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.operators.sequence import position_in_key


def first_level_roles(support_roles: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """``(role_id)`` of the roles of the first-level type."""
    return support_roles.where(F.col("support_role_type") == config.first_level_role_type).select(
        F.col("id").alias("role_id")
    )


def default_roles(desk_config: DataFrame) -> DataFrame:
    """Distinct default (dispatcher) roles over all config rows; a null default stays as a row."""
    cols = ["default_ticket_role", "default_incident_role", "default_request_role"]
    return desk_config.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("role_id")).distinct()


def relevant_roles(
    assignments: DataFrame,
    support_roles: DataFrame,
    desk_config: DataFrame,
    config: DeskConfig = DEFAULT,
    ignore_null_defaults: bool = False,
) -> DataFrame:
    """Role events that count for first-level analysis, with ``is_first_level``.

    Keeps events whose role is known and either first-level or not a default
    role. "Not a default" follows SQL ``NOT IN``: a null among the defaults
    makes the test unknown, so then no non-first-level role is kept; an empty
    config excludes nothing. ``ignore_null_defaults`` drops null defaults first.

    The defaults reach the filter as one scalar subquery (the distinct set and
    whether it holds a null), evaluated once; the first-level roles are a
    left join that Spark broadcasts when the role table is small.
    """
    defaults = default_roles(desk_config)
    if ignore_null_defaults:
        defaults = defaults.where(F.col("role_id").isNotNull())
    summary = defaults.select(
        F.struct(
            F.collect_set("role_id").alias("roles"),
            F.coalesce(F.max(F.col("role_id").isNull()), F.lit(False)).alias("has_null"),
        )
    ).scalar()
    default_set, has_null_default = summary["roles"], summary["has_null"]
    fls = first_level_roles(support_roles, config).distinct().withColumn("is_first_level", F.lit(1))
    events = assignments.where(F.col("role_id").isNotNull()).join(fls, "role_id", "left")
    is_fls = F.col("is_first_level").isNotNull()
    not_default = ~F.array_contains(default_set, F.col("role_id")) & ~has_null_default
    return events.where(is_fls | not_default).select(
        "object_id",
        "valid_from",
        "role_id",
        F.when(is_fls, F.lit(1)).otherwise(F.lit(0)).alias("is_first_level"),
    )


def ranked_roles(relevant: DataFrame) -> DataFrame:
    """Number each ticket's relevant events by ``(valid_from, role_id)``, from 1.

    The numbering is computed per (ticket, hour) with offsets from the
    ticket's earlier hours, so a ticket with very many events is not ranked
    in one task.
    """
    events = relevant.select("object_id", "valid_from", "role_id")
    return position_in_key(events, ["object_id"], "valid_from", "role_id", out="rank")


def ticket_role_summary(relevant: DataFrame) -> DataFrame:
    """Per ticket with a relevant event: its first relevant event, its first event outside first
    level, and the two first-level indicators, all from one aggregate.

    Columns: ``object_id, started_in_fls, has_non_fls, first_role, first_at, escalated_role,
    escalated_at``. The first events are ``min`` of ``(valid_from, role_id)`` structs, so repeated
    events change nothing and no per-ticket sort is needed.
    """
    first = F.min(F.struct("valid_from", "role_id", "is_first_level"))
    outside = F.min(F.when(F.col("is_first_level") == 0, F.struct("valid_from", "role_id")))
    agg = relevant.groupBy("object_id").agg(
        first.alias("_first"), outside.alias("_out"), F.max(1 - F.col("is_first_level")).alias("has_non_fls")
    )
    return agg.select(
        "object_id",
        F.col("_first.is_first_level").alias("started_in_fls"),
        "has_non_fls",
        F.col("_first.role_id").alias("first_role"),
        F.col("_first.valid_from").alias("first_at"),
        F.col("_out.role_id").alias("escalated_role"),
        F.col("_out.valid_from").alias("escalated_at"),
    )


def ticket_role_stats(relevant: DataFrame) -> DataFrame:
    """``(object_id, started_in_fls, has_non_fls)`` per ticket with a relevant event."""
    return ticket_role_summary(relevant).select("object_id", "started_in_fls", "has_non_fls")


def padded_roles(assignments: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row per ticket with a current role and a role event: that role, dated at the last event.

    Null-role events count as events here. Repeated events change nothing (a
    ``max``), so the events need not be de-duplicated first.
    """
    last_event = assignments.groupBy("object_id").agg(F.max("valid_from").alias("valid_from"))
    current = tickets.where(F.col("recipient_role").isNotNull()).select(
        "object_id", F.col("recipient_role").alias("role_id")
    )
    return last_event.join(current, "object_id", "inner").select("object_id", "valid_from", "role_id")


def timeline_with_fallback(timeline: DataFrame, tickets: DataFrame) -> DataFrame:
    """Known-role timeline; a ticket without any gets ``(created_at, recipient_role)`` if set."""
    fallback = (
        tickets.where(F.col("recipient_role").isNotNull())
        .select("object_id", F.col("created_at").alias("valid_from"), F.col("recipient_role").alias("role_id"))
        .join(timeline.select("object_id"), "object_id", "left_anti")
    )
    return timeline.select("object_id", "valid_from", "role_id").unionByName(fallback)
