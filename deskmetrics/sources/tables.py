"""Declared-schema readers for the service-desk tables.

Every table is read from ``<location>/<name>.parquet`` with the schema below;
only the columns a job selects are read (Parquet column pruning), and filters
on them push into the scan. GUID columns are lower-cased on read, since GUID
equality ignores case and some sources send upper case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.columns import guid

SCHEMAS: dict[str, str] = {
    "tickets": (
        "id STRING, object_id STRING, created_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ, "
        "recipient_role STRING, sla_id STRING, priority INT, as_ticket STRING, "
        "as_incident STRING, as_service_request STRING"
    ),
    "ticket_states": "object_id STRING, state INT",
    "journal": (
        "id STRING, object_id STRING, created_at TIMESTAMP_NTZ, creator STRING, "
        "action INT, solution_params STRING"
    ),
    "support_roles": "id STRING, name STRING, support_role_type INT",
    "desk_config": "default_ticket_role STRING, default_incident_role STRING, default_request_role STRING",
    "slas": "id STRING, object_id STRING, name STRING",
    "sla_levels": "object_id STRING, priority INT, time_profile_id STRING",
    "time_profiles": "id STRING, object_id STRING, time_zone INT, name STRING",
    "time_zones": "value INT, zone_name STRING, iana_id STRING",
    "working_slots": "object_id STRING, weekday INT, start_min INT, end_min INT",
    "sla_targets": "object_id STRING, priority INT, solution_min INT, reaction_min INT",
    "holidays": "object_id STRING, holiday_date DATE, name STRING",
    "api_pages": (
        "batch_id STRING, page INT, fetched_at TIMESTAMP_NTZ, range_start TIMESTAMP_NTZ, "
        "range_end TIMESTAMP_NTZ, body STRING"
    ),
}

# Columns holding GUIDs, lower-cased on read.
GUID_COLUMNS: dict[str, tuple[str, ...]] = {
    "tickets": ("id", "object_id", "recipient_role", "sla_id", "as_ticket", "as_incident", "as_service_request"),
    "ticket_states": ("object_id",),
    "journal": ("id", "object_id", "creator"),
    "support_roles": ("id",),
    "desk_config": ("default_ticket_role", "default_incident_role", "default_request_role"),
    "slas": ("id", "object_id"),
    "sla_levels": ("object_id", "time_profile_id"),
    "time_profiles": ("id", "object_id"),
    "working_slots": ("object_id",),
    "sla_targets": ("object_id",),
    "holidays": ("object_id",),
}


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The table as stored, under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def normalise(df: DataFrame, name: str) -> DataFrame:
    """Lower-case the GUID columns of a desk table, keeping column order."""
    lowered = set(GUID_COLUMNS.get(name, ()))
    return df.select([guid(c).alias(c) if c in lowered else F.col(c) for c in df.columns])


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The table under its declared schema with GUID columns lower-cased."""
    return normalise(read_raw(spark, location, name), name)


class DeskTables:
    """Lazily opened desk tables of one location.

    ``tables.journal`` and friends are plain DataFrames; nothing is read until
    an action runs, and then only the selected columns.
    """

    def __init__(self, spark: SparkSession, location: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.location = location
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.location is None:
                raise AttributeError(f"table {name!r} was neither given nor has a location")
            self._frames[name] = read_table(self.spark, self.location, name)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "DeskTables":
        """A copy with some tables replaced by the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return DeskTables(self.spark, self.location, **merged)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "DeskTables":
        """Tables built in memory (already in the declared shape); GUIDs are lower-cased here."""
        return cls(spark, None, **{k: normalise(v, k) for k, v in frames.items()})
