"""Runnable jobs: each takes a Spark session and the folder holding the desk
tables (``<location>/<table>.parquet``) and returns the job's DataFrame.

These are the entry points a scheduler or notebook calls; the work itself is
in :mod:`deskmetrics.plans.reports`, :mod:`deskmetrics.plans.analytics`,
:mod:`deskmetrics.plans.exports` and the operators.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics import storage
from deskmetrics.config import DEFAULT
from deskmetrics.operators import business_time as bt
from deskmetrics.operators import journal as jr
from deskmetrics.operators import roles as rl
from deskmetrics.operators import scope as sc
from deskmetrics.plans import analytics as an
from deskmetrics.plans import archiving, export_coverage, exports, follow_up, models, planning, reports, service_targets, sharing
from deskmetrics.sources import pages as pg
from deskmetrics.sources.tables import DeskTables, read_raw
from deskmetrics.streaming.versioned import commit_version, latest_version, next_version


def _tables(spark: SparkSession, location: str) -> DeskTables:
    return DeskTables(spark, location)


# --- scope and journal steps -------------------------------------------------------------


def recent_tickets(spark: SparkSession, location: str) -> DataFrame:
    """Tickets created within the three-year look-back before the reference time."""
    return sc.recent_tickets(_tables(spark, location).tickets)


def reportable_tickets(spark: SparkSession, location: str) -> DataFrame:
    """Tickets, incidents and service requests with their kind."""
    return sc.reportable_tickets(_tables(spark, location).tickets)


def ticket_status(spark: SparkSession, location: str) -> DataFrame:
    """Each ticket with a state row and its closed flag."""
    t = _tables(spark, location)
    return sc.ticket_status(t.tickets.select("id", "object_id"), t.ticket_states).select("id", "object_id", "is_closed")


def journal_targets(spark: SparkSession, location: str) -> DataFrame:
    """First and second target GUIDs of every journal entry."""
    j = _tables(spark, location).journal.select("id", "action", "solution_params")
    return jr.journal_targets(j).select("id", "action", "fragment_1", "fragment_2")


def role_assignments(spark: SparkSession, location: str) -> DataFrame:
    """Distinct role events of each ticket."""
    return jr.role_assignments(_tables(spark, location).journal)


def ticket_participants(spark: SparkSession, location: str) -> DataFrame:
    """Distinct users who acted on or were forwarded each ticket."""
    return jr.ticket_participants(_tables(spark, location).journal)


def participant_counts(spark: SparkSession, location: str) -> DataFrame:
    """Exact distinct non-null participants per ticket."""
    return jr.participant_counts(jr.ticket_participants(_tables(spark, location).journal))


def agent_interactions(spark: SparkSession, location: str) -> DataFrame:
    """Recent manual agent actions on reportable tickets."""
    t = _tables(spark, location)
    return jr.agent_interactions(t.journal, t.tickets)


def journal_dedup(spark: SparkSession, location: str) -> DataFrame:
    """One row per journal entry id with its number of copies."""
    return jr.journal_dedup(_tables(spark, location).journal)


# --- roles -------------------------------------------------------------------------------


def first_level_roles(spark: SparkSession, location: str) -> DataFrame:
    """Roles classified as first-level support."""
    return rl.first_level_roles(_tables(spark, location).support_roles)


def default_roles(spark: SparkSession, location: str) -> DataFrame:
    """The desk's default (dispatcher) roles, a null default kept."""
    return rl.default_roles(_tables(spark, location).desk_config)


def relevant_roles(spark: SparkSession, location: str) -> DataFrame:
    """Role events that count for first-level analysis."""
    return reports.relevant_role_events(_tables(spark, location))


def ranked_roles(spark: SparkSession, location: str) -> DataFrame:
    """Relevant role events numbered per ticket in time order."""
    return rl.ranked_roles(reports.relevant_role_events(_tables(spark, location)))


def ticket_role_stats(spark: SparkSession, location: str) -> DataFrame:
    """Whether each ticket started in first level and whether it left it."""
    return rl.ticket_role_stats(reports.relevant_role_events(_tables(spark, location)))


def padded_roles(spark: SparkSession, location: str) -> DataFrame:
    """Each ticket's current role dated at its last role event."""
    t = _tables(spark, location)
    return rl.padded_roles(jr.role_events(t.journal), t.tickets)


def role_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Agent interactions with the role held at that instant."""
    return reports.role_as_of(_tables(spark, location))


# --- reports -----------------------------------------------------------------------------


def role_history(spark: SparkSession, location: str) -> DataFrame:
    """Role timeline of each ticket plus its current role."""
    return reports.role_history(_tables(spark, location))


def active_agents(spark: SparkSession, location: str) -> DataFrame:
    """Interactions per day, user and the ticket's current role."""
    return reports.active_agents(_tables(spark, location), mode="current")


def active_agents_timeline(spark: SparkSession, location: str) -> DataFrame:
    """Interactions per day, user and the role held at that instant."""
    return reports.active_agents(_tables(spark, location), mode="timeline")


def first_level_resolution(spark: SparkSession, location: str) -> DataFrame:
    """First-level creation, resolution and escalation flags per ticket."""
    return reports.first_level_resolution(_tables(spark, location))


def single_contact_resolution(spark: SparkSession, location: str) -> DataFrame:
    """Closed tickets handled by exactly one person."""
    return reports.single_contact_resolution(_tables(spark, location))


def resolution_rates(spark: SparkSession, location: str) -> DataFrame:
    """First-level resolution and escalation rates per month of creation."""
    return reports.resolution_rates(reports.first_level_flags_by_ticket(_tables(spark, location)))


def ticket_turnaround(spark: SparkSession, location: str) -> DataFrame:
    """Working hours and days from creation to closure per closed ticket."""
    return reports.ticket_turnaround(_tables(spark, location))


# --- business time -----------------------------------------------------------------------


def calendar_series(spark: SparkSession, location: str) -> DataFrame:
    """Day calendar covering 2010-2099 and every ticket date."""
    t = _tables(spark, location)
    return bt.covering_calendar(t.tickets.select("created_at", "closed_at"), DEFAULT.calendar_start, DEFAULT.calendar_end)


def sla_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Service-time profile and zone of each SLA and priority."""
    t = _tables(spark, location)
    return bt.sla_profiles(t.slas, t.sla_levels, t.time_profiles, t.time_zones)


def local_ticket_times(spark: SparkSession, location: str) -> DataFrame:
    """Closed tickets' creation and closure in their profile's local time."""
    t = _tables(spark, location)
    return bt.local_ticket_times(t.tickets, bt.sla_profiles(t.slas, t.sla_levels, t.time_profiles, t.time_zones))


def ticket_days(spark: SparkSession, location: str) -> DataFrame:
    """Local calendar days of each closed ticket."""
    t = _tables(spark, location)
    local = bt.local_ticket_times(t.tickets, bt.sla_profiles(t.slas, t.sla_levels, t.time_profiles, t.time_zones))
    return bt.ticket_days(local).select("id", "profile_object_id", "date", "weekday")


def working_hours(spark: SparkSession, location: str) -> DataFrame:
    """Daily working window per profile and weekday."""
    t = _tables(spark, location)
    return bt.working_hours(t.time_profiles, t.working_slots)


def scheduled_days(spark: SparkSession, location: str) -> DataFrame:
    """Ticket days with their working window, days off kept."""
    spans = reports.turnaround_days(_tables(spark, location))
    return spans.select("id", "profile_object_id", "date", "weekday", "from_min", "until_min")


def daily_working_span(spark: SparkSession, location: str) -> DataFrame:
    """Effective working start, end and minutes of each ticket day."""
    spans = reports.turnaround_days(_tables(spark, location))
    return spans.select("id", "profile_object_id", "date", "effective_start_min", "effective_end_min", "minutes")


# --- export pages and the ticket-activity snapshot ----------------------------------------

def _pages(spark: SparkSession, location: str) -> DataFrame:
    return read_raw(spark, location, "api_pages")


def page_records(spark: SparkSession, location: str) -> DataFrame:
    """One row per JSON element of every landed page."""
    return pg.page_records(_pages(spark, location))


def page_cutoff(spark: SparkSession, location: str) -> DataFrame:
    """Pages each export run kept, up to its first empty, failed or missing page."""
    return pg.page_cutoff(_pages(spark, location))


def record_fields(spark: SparkSession, location: str) -> DataFrame:
    """Distinct field names of the export's records in order of first sighting."""
    return pg.record_fields(pg.kept_records(_pages(spark, location)))


def expand_records(spark: SparkSession, location: str) -> DataFrame:
    """Export records widened to one text column per field name."""
    records = pg.kept_records(_pages(spark, location))
    return pg.expand_records(records, pg.field_names(records))


def load_audit(spark: SparkSession, location: str) -> DataFrame:
    """Pages and records loaded per export run, and whether a failure cut it short."""
    return pg.load_audit(_pages(spark, location))


def ticket_activities(spark: SparkSession, location: str) -> DataFrame:
    """Typed ticket-activity rows of every export run; undeclared fields pass through as text."""
    pages = _pages(spark, location)
    return exports.ticket_activities(pages, exports.undeclared_fields(pages))


SNAPSHOT_COLUMNS = ["Id", "TicketNumber", "State", "State_Value", "LastChangeDate", "ClosedDate", "CreatedDate", "RefreshTimestampUTC"]


def _snapshot_columns(df: DataFrame) -> DataFrame:
    rest = [c for c in df.columns if c not in SNAPSHOT_COLUMNS]
    return df.select(*[F.col(f"`{c}`") for c in SNAPSHOT_COLUMNS + rest])


def snapshot(spark: SparkSession, location: str) -> DataFrame:
    """The merged ticket-activity snapshot over all landed runs (not stored), declared columns."""
    return _snapshot_columns(exports.merge_snapshot(exports.ticket_activities(_pages(spark, location))))


def refresh_merge(spark: SparkSession, location: str) -> DataFrame:
    """Merge all landed runs into the snapshot and store it (all typed columns) in a new folder.

    Returns the stored snapshot's main columns; the other typed columns stay in the stored table.
    """
    merged = snapshot(spark, location)
    stored = storage.write_table(merged, storage.new_run_folder(spark, "ticket_snapshot"))
    return stored.select(*SNAPSHOT_COLUMNS)


def category_routing(spark: SparkSession, location: str) -> DataFrame:
    """Final roles of each category's closed tickets, with detours and the hours they cost."""
    return follow_up.category_routing(snapshot(spark, location), _tables(spark, location).journal)


def repeat_contacts(spark: SparkSession, location: str) -> DataFrame:
    """Share of closed tickets whose initiator came back with the same category within a week."""
    return follow_up.repeat_contacts(snapshot(spark, location))


def refresh_window(spark: SparkSession, location: str) -> DataFrame:
    """Snapshot rows to reload for the window 2024-08-01 to 2024-09-01 (UTC, end excluded)."""
    kept = exports.refresh_window(snapshot(spark, location), dt.datetime(2024, 8, 1), dt.datetime(2024, 9, 1))
    return kept.select("Id", "LastChangeDate", "ClosedDate")


def activity_escalation_share(spark: SparkSession, location: str) -> DataFrame:
    """Share of solution- and reaction-time escalations per recipient role, on the snapshot."""
    return exports.escalation_share(snapshot(spark, location))


def activity_history(spark: SparkSession, location: str) -> DataFrame:
    """Version history of every exported ticket, stored and read back."""
    history = exports.activity_history(exports.ticket_activities(_pages(spark, location)))
    return storage.write_table(history, storage.new_run_folder(spark, "activity_history"))


def refresh_replay(spark: SparkSession, location: str) -> DataFrame:
    """What each export run changed, replayed in landing order."""
    pages = _pages(spark, location)
    return exports.refresh_replay(pages, exports.ticket_activities(pages))


def export_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Snapshot tickets that disagree with the ticket tables."""
    t = _tables(spark, location)
    return exports.export_reconciliation(snapshot(spark, location), t.tickets, t.ticket_states)


def export_lost_values(spark: SparkSession, location: str) -> DataFrame:
    """Exported values that their column's type can't hold, stored in a quarantine table."""
    lost = export_coverage.lost_values(_pages(spark, location))
    return storage.write_table(lost, storage.new_run_folder(spark, "export_lost_values"))


def refresh_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Time ranges that no complete export run has covered."""
    runs = storage.write_table(export_coverage.run_windows(_pages(spark, location)), storage.new_run_folder(spark, "run_windows"))
    return export_coverage.refresh_gaps(runs)


def vanished_tickets(spark: SparkSession, location: str) -> DataFrame:
    """Tickets last exported as open that later complete runs no longer hold."""
    return export_coverage.vanished_tickets(_pages(spark, location))


# --- analytics ---------------------------------------------------------------------------


def open_backlog_daily(spark: SparkSession, location: str) -> DataFrame:
    """Tickets created, closed and open at the end of each day, 2021-09-01 to 2024-08-31."""
    return an.open_backlog_daily(_tables(spark, location), dt.date(2021, 9, 1), dt.date(2024, 8, 31))


def role_backlog_daily(spark: SparkSession, location: str) -> DataFrame:
    """Open tickets per role at the end of each day, 2024-06-01 to 2024-08-31."""
    return an.role_backlog_daily(_tables(spark, location), dt.date(2024, 6, 1), dt.date(2024, 8, 31))


def fls_rates_by_role(spark: SparkSession, location: str) -> DataFrame:
    """First-level resolution and escalation rates per first relevant role."""
    return an.fls_rates_by_role(_tables(spark, location))


def escalation_details(spark: SparkSession, location: str) -> DataFrame:
    """Where each escalated ticket went after first level, and how long it took."""
    return an.escalation_details(_tables(spark, location))


def single_contact_rate_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Single-contact resolution rate per month of creation."""
    return an.single_contact_rate_by_month(_tables(spark, location))


def single_contact_rate_by_channel(spark: SparkSession, location: str) -> DataFrame:
    """Single-contact resolution rate per month of creation and intake channel."""
    return an.single_contact_rate_by_channel(_tables(spark, location))


def escalation_paths(spark: SparkSession, location: str) -> DataFrame:
    """Role sequences of closed escalated tickets, the most frequent first."""
    return an.escalation_paths(_tables(spark, location))


def ticket_report_mart(spark: SparkSession, location: str) -> DataFrame:
    """Store the dashboard's table, one folder per month, as a new version and read it back.

    Readers take the newest complete version (:func:`~deskmetrics.streaming.versioned.latest_version`),
    so a rerun replaces the mart without doubling rows or disturbing them.
    """
    return _store_version(an.ticket_report_mart(_tables(spark, location)), "ticket_report_mart", partition_by=["month"])


def agent_weekly_workload(spark: SparkSession, location: str) -> DataFrame:
    """Interactions, tickets and active days per agent and ISO week."""
    return an.agent_weekly_workload(_tables(spark, location))


def interactions_per_ticket(spark: SparkSession, location: str) -> DataFrame:
    """Interactions, agents and first and last interaction per ticket."""
    return an.interactions_per_ticket(_tables(spark, location))


def top_agents_by_month(spark: SparkSession, location: str) -> DataFrame:
    """The ten busiest agents of each month."""
    return an.top_agents_by_month(_tables(spark, location))


def distinct_agents_daily(spark: SparkSession, location: str) -> DataFrame:
    """Exact distinct agents per day and role."""
    return an.distinct_agents_daily(_tables(spark, location))


def distinct_agents_daily_approx(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct agents per day."""
    return an.distinct_agents_daily_approx(_tables(spark, location))


def role_activity_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Interactions, agents and tickets per role and month."""
    return an.role_activity_monthly(_tables(spark, location))


def ticket_type_mix_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Tickets created per month, kind and channel."""
    return an.ticket_type_mix_monthly(_tables(spark, location))


def reopened_tickets(spark: SparkSession, location: str) -> DataFrame:
    """Tickets closed more than once."""
    return an.reopened_tickets(_tables(spark, location))


def ticket_lifecycle(spark: SparkSession, location: str) -> DataFrame:
    """Milestones and action counts of every ticket."""
    return an.ticket_lifecycle(_tables(spark, location))


def role_handoffs(spark: SparkSession, location: str) -> DataFrame:
    """Counts of role-to-role handoffs."""
    return an.role_handoffs(_tables(spark, location))


def role_dwell_hours(spark: SparkSession, location: str) -> DataFrame:
    """Calendar hours per ticket and role."""
    return an.role_dwell_hours(_tables(spark, location))


def reassignment_counts(spark: SparkSession, location: str) -> DataFrame:
    """Role changes and distinct roles per ticket."""
    return an.reassignment_counts(_tables(spark, location))


def turnaround_by_sla_priority(spark: SparkSession, location: str) -> DataFrame:
    """Turnaround statistics per SLA and priority."""
    return an.turnaround_by_sla_priority(_tables(spark, location))


def turnaround_quantiles_approx(spark: SparkSession, location: str) -> DataFrame:
    """Approximate turnaround quantiles per SLA."""
    return an.turnaround_quantiles_approx(_tables(spark, location))


def agent_handle_time(spark: SparkSession, location: str) -> DataFrame:
    """Working hours from each accept to the ticket's next forward, close or resolve, per agent and month."""
    return an.agent_handle_time(_tables(spark, location))


def open_ticket_aging(spark: SparkSession, location: str) -> DataFrame:
    """Working hours open tickets have waited so far, with an age band."""
    return an.open_ticket_aging(_tables(spark, location))


def first_response_hours(spark: SparkSession, location: str) -> DataFrame:
    """Working hours to first acceptance per ticket."""
    return an.first_response_hours(_tables(spark, location))


def solution_due(spark: SparkSession, location: str) -> DataFrame:
    """When each open ticket's solution target falls due in local time, and whether that has passed."""
    return service_targets.solution_due(_tables(spark, location))


def sla_breach_rate(spark: SparkSession, location: str) -> DataFrame:
    """Share of tickets solved and first accepted too late, per SLA and month of creation."""
    return service_targets.sla_breach_rate(_tables(spark, location))


def agent_parallel_load(spark: SparkSession, location: str) -> DataFrame:
    """Most tickets each agent held at once, and the hours held, per month."""
    return planning.agent_parallel_load(_tables(spark, location))


def open_share_by_age(spark: SparkSession, location: str) -> DataFrame:
    """Share of tickets still open after each day since creation, per SLA and priority."""
    return planning.open_share_by_age(_tables(spark, location))


def intake_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Tickets expected per SLA on each of the next 28 days."""
    return planning.intake_forecast(_tables(spark, location))


def archive_old_tickets(spark: SparkSession, location: str) -> DataFrame:
    """Split the ticket tables into live and archived rows in a new folder and list the archived tickets."""
    live = {name: read_raw(spark, location, name) for name in archiving.SPLIT_TABLES}
    return archiving.archive_old_tickets(live, storage.new_run_folder(spark, "ticket_archive"))


def busiest_tickets_approx(spark: SparkSession, location: str) -> DataFrame:
    """Tickets carrying more than 0.1% of all journal rows."""
    return an.busiest_tickets(_tables(spark, location).journal, 0.001)


def turnaround_unmatched(spark: SparkSession, location: str) -> DataFrame:
    """Closed tickets the turnaround report loses, stored with their reason."""
    rows = an.turnaround_unmatched(_tables(spark, location))
    return storage.write_table(rows, storage.new_run_folder(spark, "turnaround_unmatched"))


def journal_payload_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Role and forward entries without a usable target, stored with their reason."""
    rows = jr.payload_quarantine(_tables(spark, location).journal)
    return storage.write_table(rows, storage.new_run_folder(spark, "journal_payload_quarantine"))


def pseudonymised_journal(spark: SparkSession, location: str, secret: str | None = None) -> DataFrame:
    """Store a journal copy that can be shared: users as tokens, no free text.

    The secret comes from the argument or the setting ``spark.deskmetrics.pseudonym.secret``,
    which Spark hides in its logs. Without one a random secret is drawn and forgotten, so the
    tokens of different runs can't be matched.
    """
    secret = secret or spark.conf.get("spark.deskmetrics.pseudonym.secret", None) or secrets.token_hex(32)
    shared = sharing.pseudonymised_journal(_tables(spark, location).journal, secret.encode())
    return storage.write_table(shared, storage.new_run_folder(spark, "pseudonymised_journal"))


def ticket_scan(spark: SparkSession, location: str) -> DataFrame:
    """Shape violations per table and check."""
    return an.ticket_scan(_tables(spark, location))


def _store_version(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the newest version of the shared table ``name`` and read it back; older versions stay."""
    spark = df.sparkSession
    base = f"{storage.shared_root(spark)}/{name}"
    commit_version(df, base, next_version(spark, base), partition_by)
    return latest_version(spark, base).select(df.columns)


def calendar_install(spark: SparkSession, location: str) -> DataFrame:
    """Store the 2010-2099 calendar (readers then take this copy) and read it back.

    Ticket dates outside the calendar are counted into a coverage table beside it.
    """
    stored = _store_version(bt.calendar_series(spark, DEFAULT.calendar_start, DEFAULT.calendar_end), "calendar")
    t = _tables(spark, location).tickets.select("created_at", "closed_at")
    _store_version(bt.calendar_coverage(t, DEFAULT.calendar_start, DEFAULT.calendar_end), "calendar_coverage")
    return stored


# --- predictions -------------------------------------------------------------------------


def escalation_risk_model(spark: SparkSession, location: str) -> DataFrame:
    """Risk that a ticket still in first level after its first day is escalated later, from that day.

    The features are stored once in the shared folder and the model trains
    and scores from that copy, so the journal is parsed once.
    """
    feats = models.first_day_features(_tables(spark, location))
    stored = storage.write_table(feats, storage.new_run_folder(spark, "escalation_features"))
    return models.escalation_risk(stored)


def turnaround_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast working-hour turnaround of open tickets."""
    return models.turnaround_forecast(_tables(spark, location))
