"""Report scope: look-back, reportable ticket types and the closed flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions.columns import ntz_literal


def lookback_bound(config: DeskConfig = DEFAULT) -> Column:
    """``as_of`` minus the look-back years, as a literal the scan can use."""
    return ntz_literal(config.lookback_start())


def recent_rows(df: DataFrame, col: str = "created_at", config: DeskConfig = DEFAULT) -> DataFrame:
    """Rows with ``col >= as_of - years``; no upper bound, so rows after ``as_of`` stay."""
    return df.where(F.col(col) >= lookback_bound(config))


def is_reportable(prefix: str = "") -> Column:
    """Tickets, incidents and service requests: any of the three type markers is set."""
    return (
        F.col(f"{prefix}as_ticket").isNotNull()
        | F.col(f"{prefix}as_incident").isNotNull()
        | F.col(f"{prefix}as_service_request").isNotNull()
    )


def ticket_kind() -> Column:
    """'ticket', 'incident' or 'service_request' by the first set marker; null when none."""
    return (
        F.when(F.col("as_ticket").isNotNull(), F.lit("ticket"))
        .when(F.col("as_incident").isNotNull(), F.lit("incident"))
        .when(F.col("as_service_request").isNotNull(), F.lit("service_request"))
    )


def reportable_tickets(tickets: DataFrame) -> DataFrame:
    """``(id, object_id, kind)`` of the tickets with a type marker."""
    return tickets.where(is_reportable()).select("id", "object_id", ticket_kind().alias("kind"))


def recent_tickets(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """``(id, object_id, created_at)`` of tickets created within the look-back."""
    return recent_rows(tickets, "created_at", config).select("id", "object_id", "created_at")


def ticket_status(tickets: DataFrame, ticket_states: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Tickets with a state row and ``is_closed`` (1 for the closed state, else 0, null included).

    Keeps every ticket column, so callers can filter and project further.
    """
    states = ticket_states.select("object_id", "state")
    return tickets.join(states, "object_id", "inner").withColumn(
        "is_closed", F.when(F.col("state") == config.closed_state, F.lit(1)).otherwise(F.lit(0))
    )


def report_scope(tickets: DataFrame, ticket_states: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Recent reportable tickets joined to their state: ``(id, object_id, created_at, is_closed)``."""
    scoped = recent_rows(tickets, "created_at", config).where(is_reportable())
    return ticket_status(scoped.select("id", "object_id", "created_at"), ticket_states, config).select(
        "id", "object_id", "created_at", "is_closed"
    )
