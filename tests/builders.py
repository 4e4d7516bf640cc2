"""Small in-memory desk tables for worked cases.

All identifiers and payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from deskmetrics.sources.tables import SCHEMAS, DeskTables

T0 = dt.datetime(2024, 1, 8, 9, 0, 0)


def g(tag: str) -> str:
    """A made-up GUID derived from a short tag."""
    h = "".join(f"{ord(c):02x}" for c in tag)[:12].ljust(12, "0")
    return f"00000000-0000-0000-0000-{h}"


def payload(*fragments: str | None, separate: bool = True) -> str:
    """A journal payload naming ``fragments`` in order."""
    if separate:
        parts = "".join(
            f"<JournalEntryParameterBase><FragmentIds><fragmentId>{f}</fragmentId></FragmentIds></JournalEntryParameterBase>"
            for f in fragments
        )
    else:
        inner = "".join(f"<fragmentId>{f}</fragmentId>" for f in fragments)
        parts = f"<JournalEntryParameterBase><FragmentIds>{inner}</FragmentIds></JournalEntryParameterBase>"
    return f"<parameters>{parts}</parameters>"


def ticket(tid: str, created: dt.datetime = T0, closed: dt.datetime | None = None, role: str | None = None,
           sla: str | None = None, priority: int | None = None, kind: str = "ticket") -> tuple:
    oid = g("o" + tid)
    return (
        g("t" + tid), oid, created, closed, role, sla, priority,
        oid if kind == "ticket" else None, oid if kind == "incident" else None, oid if kind == "service_request" else None,
    )


_seq = [0]


def entry(tid: str, at: dt.datetime, action: int, creator: str | None = None, params: str | None = None,
          entry_id: str | None = None) -> tuple:
    _seq[0] += 1
    return (entry_id or g(f"j{_seq[0]}"), g("o" + tid), at, creator, action, params)


def state(tid: str, value: int | None) -> tuple:
    return (g("o" + tid), value)


def tables(spark: SparkSession, **rows: list[tuple]) -> DeskTables:
    """Desk tables from literal rows; tables not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}
    return DeskTables.from_frames(spark, **frames)


def rows(df, *cols) -> list[tuple]:
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))
