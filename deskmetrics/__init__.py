"""Service-desk analytics on Spark DataFrames.

Ticket tables and their action journal go in; role timelines, first-level
resolution and escalation flags, single-contact resolution, agent activity and
working-hour turnaround come out. Paged JSON exports of the ticket list are
turned into a typed, incrementally refreshed snapshot.

Layout:

* ``sources``   -- declared-schema readers for the desk tables and the export pages
* ``functions`` -- column expressions (GUID normalisation, XML targets, look-back)
* ``operators`` -- reusable DataFrame -> DataFrame steps (journal, roles, schedules)
* ``plans``     -- end-to-end reports and analytics built from the operators
* ``streaming`` -- Structured Streaming jobs that keep tables up to date
"""

from deskmetrics.config import DeskConfig

__all__ = ["DeskConfig"]
