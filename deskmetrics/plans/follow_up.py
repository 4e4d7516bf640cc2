"""What became of exported tickets: where their category ended up, and whether the solution held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.columns import guid, utc_month
from deskmetrics.operators import journal as jr
from deskmetrics.operators.asof import asof_backward
from deskmetrics.operators.sequence import neighbours


def category_routing(snapshot: DataFrame, journal: DataFrame) -> DataFrame:
    """Per category and final role: closed tickets, their share of the category, detours and hours lost.

    A detoured ticket was held by another role at some time. Its lost hours run from its first
    known role to the first time it reached the final one; detours that never name the final
    role in the journal have none. The journal is reduced to one row per ticket and role before
    it meets the tickets.
    """
    closed = snapshot.where(F.col("ClosedDate").isNotNull() & F.col("Category").isNotNull() & F.col("RecipientRole").isNotNull())
    tickets = closed.select("Id", guid("`Sys-ObjectId`").alias("object_id"), guid("Category").alias("category"), guid("RecipientRole").alias("final_role"))
    held = jr.role_events(journal).where(F.col("role_id").isNotNull()).groupBy("object_id", "role_id").agg(F.min("valid_from").alias("since"))
    is_final = F.col("role_id") == F.col("final_role")
    per_ticket = tickets.join(held, "object_id", "left").groupBy("Id", "category", "final_role").agg(
        F.coalesce(F.max((~is_final).cast("int")), F.lit(0)).alias("_detoured"),
        F.timestamp_diff("MICROSECOND", F.min("since"), F.min(F.when(is_final, F.col("since")))).alias("_lost"),
    )
    lost = F.when(F.col("_detoured") == 1, F.col("_lost"))
    routes = per_ticket.groupBy("category", "final_role").agg(
        F.count(F.lit(1)).alias("n_tickets"), F.sum("_detoured").alias("n_detoured"), F.sum(lost).alias("_micros"), F.count(lost).alias("_timed")
    )
    every = F.sum("n_tickets").over(Window.partitionBy("category"))
    return routes.select(
        "category", "final_role", "n_tickets", (F.col("n_tickets") / every).alias("share"), "n_detoured",
        F.try_divide(F.col("_micros").cast("double"), F.col("_timed") * F.lit(3_600_000_000.0)).alias("hours_lost"),
    )


def repeat_contacts(snapshot: DataFrame, within_hours: int = 168) -> DataFrame:
    """Per category and month of closure: closed tickets, and those whose initiator soon came back with the same category.

    A ticket is repeated when another one of the same initiator and category was created after
    it closed, at most ``within_hours`` later. Only the first later creation is looked up, so no
    pairs are listed however often somebody comes back.
    """
    keys = ["initiator", "category"]
    known = snapshot.where(F.col("Initiator").isNotNull() & F.col("Category").isNotNull()).select(
        "Id", guid("Initiator").alias("initiator"), guid("Category").alias("category"), "ClosedDate", "CreatedDate"
    )

    def backward(moment: Column) -> Column:
        return F.timestamp_micros(-moment)

    # One row per instant with its only ticket, if there is one, and the next instant: a ticket
    # dated as created after its own closure must not count as its own repeat.
    created = known.where(F.col("CreatedDate").isNotNull()).groupBy(*keys, F.unix_micros("CreatedDate").alias("at")).agg(
        F.when(F.min("Id") == F.max("Id"), F.min("Id")).alias("only")
    )
    ordered = neighbours(created.withColumn("time", F.timestamp_micros("at")), keys, "time", "at", [])
    later = ordered.select(*keys, backward(F.col("at")).alias("_t"), F.struct("at", "only", "next_at").alias("first"))
    closed = known.where(F.col("ClosedDate").isNotNull()).withColumn("closed", F.unix_micros("ClosedDate"))
    matched = asof_backward(closed.withColumn("_t", backward(F.col("closed") + 1)), later, keys, "_t", "_t", "first")
    is_self = F.coalesce(F.col("first.only") == F.col("Id"), F.lit(False))
    again = F.when(is_self, F.col("first.next_at")).otherwise(F.col("first.at"))
    repeated = again - F.col("closed") <= within_hours * 3_600_000_000
    counted = matched.groupBy("category", utc_month(F.col("ClosedDate")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_closed"), F.count(F.when(repeated, 1)).alias("n_repeated")
    )
    return counted.withColumn("repeat_rate", F.col("n_repeated") / F.col("n_closed"))
