"""Readers for the desk tables and the landed export pages."""

from deskmetrics.sources.tables import SCHEMAS, DeskTables, read_table

__all__ = ["SCHEMAS", "DeskTables", "read_table"]
