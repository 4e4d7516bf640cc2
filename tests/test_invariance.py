"""Reports do not change when journal rows are repeated or the input is reshuffled."""

import os

import pytest
from pyspark.sql import functions as F

from deskmetrics.plans import analytics, reports
from deskmetrics.sources.tables import DeskTables
from tests.builders import rows

REPORTS = {
    "role_history": lambda t: reports.role_history(t),
    "active_agents": lambda t: reports.active_agents(t, mode="current"),
    "active_agents_timeline": lambda t: reports.active_agents(t, mode="timeline"),
    "first_level_resolution": lambda t: reports.first_level_resolution(t),
    "single_contact_resolution": lambda t: reports.single_contact_resolution(t),
    "role_handoffs": lambda t: analytics.role_handoffs(t),
    "reassignment_counts": lambda t: analytics.reassignment_counts(t),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_repeats_and_reshuffling_change_nothing(spark, data_dir, name):
    tables = DeskTables(spark, os.path.join(data_dir, "odd"))
    journal = tables.journal
    doubled = tables.with_tables(journal=journal.unionByName(journal))
    shuffled = tables.with_tables(journal=journal.repartition(5, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4)))
    want = rows(REPORTS[name](tables))
    assert rows(REPORTS[name](doubled)) == want
    assert rows(REPORTS[name](shuffled)) == want
