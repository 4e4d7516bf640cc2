"""Jobs that store tables: reruns replace, merges are idempotent, stored rows read back whole."""

import datetime as dt
import os

from pyspark.sql import functions as F

from deskmetrics import storage
from deskmetrics.plans import jobs
from deskmetrics.streaming.versioned import latest_version
from tests.builders import rows


def test_calendar_install_replaces_and_reports_coverage(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    first = jobs.calendar_install(spark, location)
    assert first.count() == 32872
    second = jobs.calendar_install(spark, location)
    assert second.count() == 32872
    assert second.agg(F.min("date"), F.max("date")).first() == (dt.date(2010, 1, 1), dt.date(2099, 12, 31))
    assert rows(second.where(F.col("date") == dt.date(2024, 1, 8))) == [(5120, dt.date(2024, 1, 8), 1)]
    coverage = latest_version(spark, f"{storage.shared_root(spark)}/calendar_coverage").first()
    assert coverage["n_outside"] == 0


def test_rerun_of_the_report_table_keeps_one_row_per_ticket(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    first = rows(jobs.ticket_report_mart(spark, location))
    again = jobs.ticket_report_mart(spark, location)
    assert rows(again) == first
    assert again.count() == again.select("id").distinct().count() > 0


def test_quarantine_tables_read_back_whole(spark, data_dir):
    location = os.path.join(data_dir, "odd")
    stored = jobs.journal_payload_quarantine(spark, location)
    assert stored.count() == stored.select("id").distinct().count() > 0
    assert set(r[0] for r in stored.select("reason").distinct().collect()) <= {
        "null_payload", "malformed", "missing_target", "not_guid"
    }
    unmatched = jobs.turnaround_unmatched(spark, location)
    assert unmatched.count() == unmatched.select("id").distinct().count()


def test_calendar_series_bounds(spark):
    from deskmetrics.operators import business_time as bt

    assert bt.calendar_series(spark, dt.date(2024, 2, 1), dt.date(2024, 1, 31)).count() == 0
    days = rows(bt.calendar_series(spark, dt.date(2024, 2, 28), dt.date(2024, 3, 1)))
    assert days == [(0, dt.date(2024, 2, 28), 3), (1, dt.date(2024, 2, 29), 4), (2, dt.date(2024, 3, 1), 5)]
