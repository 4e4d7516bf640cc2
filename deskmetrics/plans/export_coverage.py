"""What the ticket export missed: values lost to typing, time ranges never fetched, tickets that vanished."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.columns import utc_instant
from deskmetrics.operators.sequence import earlier_rows
from deskmetrics.plans.exports import BIGINT_FIELDS, BOOLEAN_FIELDS, TIMESTAMP_FIELDS, ticket_activities, typed_value
from deskmetrics.sources.pages import kept_records, load_audit


def lost_values(pages: DataFrame) -> DataFrame:
    """``(batch_id, page, pos, field, value)``: values of kept records that the typed load turns into null.

    Absent fields and JSON nulls are not losses. Text fields hold anything, so only the typed
    ones are looked at; the test is the load's own conversion.
    """
    records = kept_records(pages).select("batch_id", "page", "pos", F.from_json("record", "map<string,string>").alias("_m"))

    def checked(name: str) -> Column:
        raw = F.col("_m").getItem(name)
        lost = raw.isNotNull() & typed_value(name, raw).isNull()
        return F.struct(F.lit(name).alias("field"), raw.alias("value"), lost.alias("lost"))

    fields = [checked(name) for name in (*TIMESTAMP_FIELDS, *BOOLEAN_FIELDS, *BIGINT_FIELDS)]
    listed = records.select("batch_id", "page", "pos", F.inline(F.array(*fields)))
    return listed.where("lost").drop("lost")


def run_windows(pages: DataFrame) -> DataFrame:
    """``(start, end, truncated)`` of every run: the changes it asked for, and whether it was cut short.

    A run sees changes from its earliest range start up to its latest range end, but none after
    its first fetch. Windows that don't end after their start are left out.
    """
    seen = pages.groupBy("batch_id").agg(
        F.min("range_start").alias("start"), F.least(F.max("range_end"), F.min("fetched_at")).alias("end")
    )
    runs = seen.where(F.col("start") < F.col("end")).join(load_audit(pages), "batch_id")
    return runs.select("start", "end", "truncated")


def refresh_gaps(runs: DataFrame) -> DataFrame:
    """``(gap_start, gap_end, n_failed_runs)``: stretches of time that no complete run's window covers.

    ``runs`` are those of :func:`run_windows`, read several times, so pass a stored table. The stretches lie between the first start and the last end of all runs,
    failed ones included; ``n_failed_runs`` counts the cut-short runs that overlap the gap.
    """
    bounds = runs.agg(F.min("start").alias("first"), F.max("end").alias("last"))
    # Empty windows at both bounds turn the edges into ordinary gaps between windows.
    edges = bounds.select(F.explode(F.array("first", "last")).alias("start")).where("start IS NOT NULL").withColumn("end", F.col("start"))
    windows = runs.where(~F.col("truncated")).select("start", "end").unionByName(edges)
    reached = earlier_rows(windows, [], "start", ["end"], ["end"], F.max)
    gaps = reached.where(F.col("before_end") < F.col("start")).select(F.col("before_end").alias("gap_start"), F.col("start").alias("gap_end"))

    # Overlapping runs are those that started before the gap's end less those that ended by its start. At one
    # instant ends come first, then the gap's own bounds, then starts.
    failed = runs.where("truncated")

    def points(rows: DataFrame, at: Column, turn: int, *more: str) -> DataFrame:
        flags = [F.lit(int(turn == 2)).alias("started"), F.lit(int(turn == 0)).alias("ended")]
        return rows.select(at.alias("at"), F.lit(turn).alias("turn"), *flags, *more)

    marks = points(gaps, F.explode(F.array("gap_start", "gap_end")), 1, "gap_start", "gap_end")
    for column, turn in (("end", 0), ("start", 2)):
        marks = marks.unionByName(points(failed, F.col(column), turn), allowMissingColumns=True)
    counted = earlier_rows(marks, [], "at", ["turn"], ["started", "ended"]).where("turn = 1")
    started = F.max(F.when(F.col("at") == F.col("gap_end"), F.col("before_started")))
    ended = F.max(F.when(F.col("at") == F.col("gap_start"), F.col("before_ended")))
    overlapping = F.coalesce(started, F.lit(0)) - F.coalesce(ended, F.lit(0))
    return counted.groupBy("gap_start", "gap_end").agg(overlapping.cast("bigint").alias("n_failed_runs"))


def vanished_tickets(pages: DataFrame) -> DataFrame:
    """``(Id, last_seen_at, missing_since, n_runs_missed)``: tickets last exported as open that later complete runs lack.

    Every run asks for all open tickets, so a complete run without the ticket proves that it is
    no longer open. Runs that were cut short prove nothing, but what they hold counts as seen.
    """
    audit = load_audit(pages).groupBy("executed_at").agg(F.count(F.when(~F.col("truncated"), 1)).alias("complete"))
    # One row per run, never per ticket.
    later = Window.orderBy(F.desc("executed_at")).rowsBetween(Window.unboundedPreceding, -1)
    missed = audit.select(
        F.col("executed_at").alias("last_seen_at"),
        F.min(F.when(F.col("complete") > 0, F.col("executed_at"))).over(later).alias("missing_since"),
        F.sum("complete").over(later).alias("n_runs_missed"),
    ).where("n_runs_missed > 0")
    newest = F.max(F.struct("LastChangeDate", "RefreshTimestampUTC", "ClosedDate"))
    tickets = ticket_activities(pages).where(F.col("Id").isNotNull()).groupBy("Id").agg(
        newest.alias("newest"), F.max("RefreshTimestampUTC").alias("seen")
    )
    still_open = tickets.where(F.col("newest.ClosedDate").isNull()).select("Id", "seen")
    return still_open.join(missed.withColumn("seen", utc_instant(F.col("last_seen_at"))), "seen").select(
        "Id", "last_seen_at", "missing_since", "n_runs_missed"
    )
