"""Moving tickets beyond the look-back, with their states and journal, out of the live tables.

An archive folder holds one version per run. Each of the three tables is written once per
run, split into the rows that stay live and those archived; the run counts only when
the list of archived tickets is recorded after them. A run that was stopped leaves nothing
behind that readers see, and the next one writes the same version again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions.columns import guid, ntz_literal
from deskmetrics.sources.tables import SCHEMAS
from deskmetrics.streaming.versioned import commit_version, latest_version, next_version

#: The tables split by ticket; each has the ticket's ``object_id``.
SPLIT_TABLES = ("tickets", "ticket_states", "journal")


def old_tickets(tickets: DataFrame, journal: DataFrame, limit: dt.datetime) -> DataFrame:
    """``(id, object_id, closed_at, n_journal_rows)`` of tickets created, closed and last touched before ``limit``.

    Tickets that share an object are old only together, since their journal can't be divided.
    """
    bound = ntz_literal(limit)
    old = F.coalesce((F.col("created_at") < bound) & (F.col("closed_at") < bound), F.lit(False))
    objects = tickets.groupBy(guid("object_id").alias("object_id")).agg(F.min(old).alias("old")).where("old").drop("old")
    entries = journal.groupBy(guid("object_id").alias("object_id")).agg(F.count("*").alias("n_journal_rows"), F.max("created_at").alias("touched"))
    quiet = objects.join(entries, "object_id", "left").where(F.col("touched").isNull() | (F.col("touched") < bound))
    named = tickets.select(guid("id").alias("id"), guid("object_id").alias("object_id"), "closed_at")
    return named.join(quiet, "object_id").select("id", "object_id", "closed_at", F.coalesce("n_journal_rows", F.lit(0)).cast("bigint").alias("n_journal_rows"))


def archive_old_tickets(live: dict[str, DataFrame], folder: str, config: DeskConfig = DEFAULT) -> DataFrame:
    """Split the ``live`` tables into the next version under ``folder``; returns the tickets archived by this run.

    ``live`` maps the names in ``SPLIT_TABLES`` to the tables as stored: the source tables on the
    first run, those of :func:`live_table` afterwards. Rows are written unchanged.
    """
    listed = old_tickets(live["tickets"], live["journal"], config.lookback_start())
    spark = listed.sparkSession
    version = next_version(spark, f"{folder}/archived")
    # Stored first: the three splits must agree, and a busy ticket's rows can then be spread over tasks.
    listed.write.mode("overwrite").parquet(f"{folder}/listed/version={version}")
    stored = spark.read.schema(listed.schema).parquet(f"{folder}/listed/version={version}")
    moved = stored.select(F.col("object_id").alias("_moved")).distinct()
    for name in SPLIT_TABLES:
        rows = live[name].join(moved, guid("object_id") == F.col("_moved"), "left")
        split = rows.select(*live[name].columns, F.col("_moved").isNotNull().alias("archived"))
        split.write.mode("overwrite").partitionBy("archived").parquet(f"{folder}/{name}/version={version}")
    commit_version(stored, f"{folder}/archived", version)
    return latest_version(spark, f"{folder}/archived")


def _split_table(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, int]:
    stored = spark.read.schema(f"{SCHEMAS[name]}, version INT, archived BOOLEAN").parquet(f"{folder}/{name}")
    return stored, next_version(spark, f"{folder}/archived") - 1


def live_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows of a table that the last recorded run left live."""
    stored, last = _split_table(spark, folder, name)
    return stored.where(f"version = {last} AND NOT archived").drop("version", "archived")


def archived_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows of a table that all recorded runs together archived."""
    stored, last = _split_table(spark, folder, name)
    return stored.where(f"version <= {last} AND archived").drop("version", "archived")
