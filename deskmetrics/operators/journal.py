"""Journal steps: targets, role events, participants and agent interactions.

Every step filters on ``action`` before touching the XML payload, so the
parser runs only on entries whose targets matter; the filter also prunes
Parquet row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics import config as codes
from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions.xml import payload_problem, with_targets
from deskmetrics.operators.scope import is_reportable, recent_rows


def journal_targets(journal: DataFrame) -> DataFrame:
    """Journal rows plus ``fragment_1`` and ``fragment_2``; bad XML gives nulls and keeps the row."""
    return with_targets(journal)


def role_events(journal: DataFrame) -> DataFrame:
    """``(object_id, valid_from, role_id)`` of every role event, before de-duplication.

    Creation (1, 19) and forwards (3, 30) name the role in the first fragment,
    a role change (74) names the new role in the second. Null roles stay.
    """
    # object_id is never null; stating it keeps this subtree identical to the one a join
    # infers, so Spark reuses one shuffle (and one XML parse) for both.
    events = journal.where(F.col("action").isin(*codes.ROLE_EVENT_ACTIONS) & F.col("object_id").isNotNull()).select(
        "object_id", "created_at", "action", "solution_params"
    )
    role = F.when(F.col("action").isin(*codes.ROLE_FROM_SECOND_FRAGMENT), F.col("fragment_2")).otherwise(
        F.col("fragment_1")
    )
    return with_targets(events).select("object_id", F.col("created_at").alias("valid_from"), role.alias("role_id"))


def role_assignments(journal: DataFrame) -> DataFrame:
    """Distinct role events of each ticket; repeated journal rows add nothing."""
    return role_events(journal).distinct()


def role_timeline(journal: DataFrame) -> DataFrame:
    """Distinct role events with a known role: the ticket's role timeline."""
    return role_assignments(journal).where(F.col("role_id").isNotNull())


def intake_channels(journal: DataFrame) -> DataFrame:
    """``(object_id, channel)``: how each ticket came in (desk, portal, mail), by its earliest creation entry."""
    first = (
        journal.where(F.col("action").isin(*codes.CHANNELS))
        .groupBy("object_id")
        .agg(F.min(F.struct("created_at", "action")).alias("_first"))
    )
    names = F.create_map(*[F.lit(x) for pair in codes.CHANNELS.items() for x in pair])
    return first.select("object_id", F.element_at(names, F.col("_first.action")).alias("channel"))


def ticket_participants(journal: DataFrame) -> DataFrame:
    """Distinct ``(object_id, user_id)``: acting users and forward targets; null users stay."""
    acts = journal.where(
        F.col("action").isin(*codes.PARTICIPANT_CREATOR_ACTIONS, codes.FORWARD_TO_USER, codes.FORWARD_TO_ROLE_AND_USER)
    ).select("object_id", "action", "creator", "solution_params")
    user = (
        F.when(F.col("action") == codes.FORWARD_TO_USER, F.col("fragment_1"))
        .when(F.col("action") == codes.FORWARD_TO_ROLE_AND_USER, F.col("fragment_2"))
        .otherwise(F.col("creator"))
    )
    return with_targets(acts).select("object_id", user.alias("user_id")).distinct()


def participant_counts(participants: DataFrame) -> DataFrame:
    """``(object_id, n_users)``: exact distinct non-null users; tickets with only nulls have no row.

    Nulls are dropped before grouping, and the per-ticket count runs after a
    map-side partial aggregate, so a ticket with many rows does not pile up.
    """
    return (
        participants.where(F.col("user_id").isNotNull())
        .groupBy("object_id")
        .agg(F.count_distinct("user_id").alias("n_users"))
    )


def _manual_actions(journal: DataFrame, config: DeskConfig) -> DataFrame:
    acts = recent_rows(journal, "created_at", config).where(
        F.col("creator").isNotNull() & F.col("action").isin(*config.interaction_actions)
    )
    return acts.select("object_id", F.col("created_at").alias("at"), F.col("creator").alias("user_id"))


def agent_interactions(journal: DataFrame, tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """``(object_id, at, user_id)`` of recent manual actions on reportable tickets.

    One row per journal row; repeated journal rows repeat. The ticket side is a
    left-semi join, so a ticket is never multiplied.
    """
    reportable = tickets.where(is_reportable()).select("object_id")
    return _manual_actions(journal, config).join(reportable, "object_id", "left_semi")


def distinct_interactions(journal: DataFrame, tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Agent interactions with one row per ticket, instant and user (several actions count once)."""
    acts = _manual_actions(journal, config).distinct()  # before the join, so that a busy ticket is spread and shrunk first
    return acts.join(tickets.where(is_reportable()).select("object_id"), "object_id", "left_semi")


def journal_dedup(journal: DataFrame) -> DataFrame:
    """One row per entry id with ``n_copies``; copies of an id are identical, so any one is kept."""
    cols = ["object_id", "created_at", "creator", "action", "solution_params"]
    return journal.groupBy("id").agg(
        *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("n_copies")
    )


def payload_quarantine(journal: DataFrame) -> DataFrame:
    """Role and forward entries whose payload yields no usable target, with the reason.

    Actions 1, 19, 3 and 2 need the first fragment, 74 the second, 30 both.
    Entries are distinct by id.
    """
    needed = (*codes.ROLE_EVENT_ACTIONS, codes.FORWARD_TO_USER)
    action = F.col("action")
    needs_first = action.isin(1, 19, 3, 2, 30)
    needs_second = action.isin(74, 30)
    reason = payload_problem(F.col("solution_params"), needs_first, needs_second)
    # Judge each row where it is read, then de-duplicate the small result rows by id
    # (copies of an id are identical), so payloads are never shuffled.
    judged = journal.where(action.isin(*needed)).select("id", "object_id", "action", reason.alias("reason"))
    return judged.where(F.col("reason").isNotNull()).dropDuplicates(["id"])
