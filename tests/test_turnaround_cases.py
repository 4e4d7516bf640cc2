"""Working-hour turnaround on a Berlin profile (08:00-12:00 and 13:00-17:00, Monday to Friday).

Times below are local; tickets store UTC. All identifiers are made up.
"""

import datetime as dt
from decimal import Decimal
from zoneinfo import ZoneInfo

from deskmetrics.plans import reports
from tests.builders import g, rows, tables, ticket

BERLIN = ZoneInfo("Europe/Berlin")
SLA, SLA_OBJ, PROFILE, PROFILE_OBJ = g("sla"), g("slaobj"), g("prof"), g("profobj")


def utc(*args):
    return dt.datetime(*args, tzinfo=BERLIN).astimezone(dt.timezone.utc).replace(tzinfo=None)


def run(spark, cases, slots=None):
    if slots is None:
        slots = [(PROFILE_OBJ, d, 480, 720) for d in range(1, 6)] + [(PROFILE_OBJ, d, 780, 1020) for d in range(1, 6)]
    t = tables(
        spark,
        tickets=[ticket(name, created=utc(*c), closed=utc(*x), sla=SLA, priority=1) for name, c, x in cases],
        slas=[(SLA, SLA_OBJ, "gold")],
        sla_levels=[(SLA_OBJ, 1, PROFILE)],
        time_profiles=[(PROFILE, PROFILE_OBJ, 110, "office hours")],
        time_zones=[(110, "W. Europe Standard Time", "Europe/Berlin")],
        working_slots=slots,
    )
    return {r[0]: (r[1], r[2]) for r in rows(reports.ticket_turnaround(t), "id", "net_hours", "net_days")}


def test_turnaround_cases(spark):
    cases = [
        ("t1", (2024, 1, 8, 9, 0, 0), (2024, 1, 8, 11, 30, 0)),
        ("t2", (2024, 1, 12, 16, 0, 0), (2024, 1, 15, 9, 0, 0)),
        ("t3", (2024, 1, 13, 10, 0, 0), (2024, 1, 14, 12, 0, 0)),
        ("t4", (2024, 1, 8, 18, 0, 0), (2024, 1, 9, 7, 0, 0)),
        ("t5", (2024, 1, 8, 8, 0, 59), (2024, 1, 8, 8, 1, 0)),
        ("t6", (2024, 1, 8, 11, 0, 0), (2024, 1, 8, 14, 0, 0)),
        ("t7", (2024, 1, 8, 11, 0, 0), (2024, 1, 8, 10, 0, 0)),
        ("t8", (2024, 1, 9, 10, 0, 0), (2024, 1, 8, 10, 0, 0)),
        ("t9", (2024, 3, 29, 16, 0, 0), (2024, 4, 1, 9, 0, 0)),
    ]
    got = run(spark, cases)
    want = {
        "t1": ("2.50", 1), "t2": ("2.00", 2), "t3": ("0.00", 0), "t4": ("0.00", 2), "t5": ("0.02", 1),
        "t6": ("3.00", 1), "t7": ("-1.00", 1), "t9": ("2.00", 2),
    }
    assert got == {g("t" + k): (Decimal(h), d) for k, (h, d) in want.items()}


def test_end_of_day_1440_wraps_to_midnight(spark):
    slots = [(PROFILE_OBJ, d, 480, 1440) for d in range(1, 6)]
    got = run(spark, [("t10", (2024, 1, 8, 9, 0, 0), (2024, 1, 10, 10, 0, 0))], slots)
    assert got == {g("tt10"): (Decimal("-16.00"), 3)}


def test_end_of_day_kept_when_not_wrapping(spark):
    from deskmetrics.config import DeskConfig

    slots = [(PROFILE_OBJ, d, 480, 1440) for d in range(1, 6)]
    t = tables(
        spark,
        tickets=[ticket("t10", created=utc(2024, 1, 8, 9, 0, 0), closed=utc(2024, 1, 10, 10, 0, 0), sla=SLA, priority=1)],
        slas=[(SLA, SLA_OBJ, "gold")],
        sla_levels=[(SLA_OBJ, 1, PROFILE)],
        time_profiles=[(PROFILE, PROFILE_OBJ, 110, "office hours")],
        time_zones=[(110, "W. Europe Standard Time", "Europe/Berlin")],
        working_slots=slots,
    )
    got = rows(reports.ticket_turnaround(t, DeskConfig(wrap_midnight=False)), "net_hours", "net_days")
    # 15 h on the first day, 16 h on the second, 2 h on the last.
    assert got == [(Decimal("33.00"), 3)]


def test_matched_zone_without_iana_id_fails_the_job(spark):
    import pytest

    t = tables(
        spark,
        tickets=[ticket("z", created=utc(2024, 1, 8, 9, 0, 0), closed=utc(2024, 1, 8, 10, 0, 0), sla=SLA, priority=1)],
        slas=[(SLA, SLA_OBJ, "gold")],
        sla_levels=[(SLA_OBJ, 1, PROFILE)],
        time_profiles=[(PROFILE, PROFILE_OBJ, 999, "unmapped")],
        time_zones=[(999, "Somewhere Standard Time", None)],
        working_slots=[(PROFILE_OBJ, 1, 480, 1020)],
    )
    with pytest.raises(Exception, match="no IANA zone id"):
        reports.ticket_turnaround(t).collect()


def test_open_ticket_aging_stops_the_clock_at_the_reference_time(spark):
    from deskmetrics.config import DeskConfig
    from deskmetrics.plans import analytics

    slots = [(PROFILE_OBJ, d, 480, 1020) for d in range(1, 6)]
    t = tables(
        spark,
        tickets=[
            ticket("open", created=utc(2024, 1, 8, 9, 0, 0), sla=SLA, priority=1),
            ticket("done", created=utc(2024, 1, 8, 9, 0, 0), closed=utc(2024, 1, 8, 10, 0, 0), sla=SLA, priority=1),
        ],
        slas=[(SLA, SLA_OBJ, "gold")],
        sla_levels=[(SLA_OBJ, 1, PROFILE)],
        time_profiles=[(PROFILE, PROFILE_OBJ, 110, "office hours")],
        time_zones=[(110, "W. Europe Standard Time", "Europe/Berlin")],
        working_slots=slots,
    )
    config = DeskConfig(as_of=utc(2024, 1, 9, 10, 0, 0))
    got = rows(analytics.open_ticket_aging(t, config), "id", "working_hours_open", "working_days_open", "age_band")
    # Monday 09:00-17:00 and Tuesday 08:00-10:00, local time.
    assert got == [(g("topen"), Decimal("10.00"), 2, "1-5 days")]


def test_agent_handle_time(spark):
    from deskmetrics.plans import analytics
    from tests.builders import entry

    u1, u2 = g("u1"), g("u2")
    t = tables(
        spark,
        tickets=[
            ticket("h1", created=utc(2024, 1, 8, 8, 0, 0), sla=SLA, priority=1),
            ticket("h2", created=utc(2024, 1, 8, 8, 0, 0), sla=SLA, priority=1),
        ],
        journal=[
            entry("h1", utc(2024, 1, 8, 9, 0, 0), 7, u1),
            entry("h1", utc(2024, 1, 8, 9, 0, 0), 11, u1),  # an e-mail at the same instant is not an accept
            entry("h1", utc(2024, 1, 8, 11, 30, 0), 3, u1, "<parameters />"),
            entry("h1", utc(2024, 1, 9, 9, 0, 0), 7, u2),
            entry("h1", utc(2024, 1, 9, 10, 0, 0), 8, u2),
            entry("h2", utc(2024, 1, 8, 9, 0, 0), 7, u1),
        ],
        slas=[(SLA, SLA_OBJ, "gold")],
        sla_levels=[(SLA_OBJ, 1, PROFILE)],
        time_profiles=[(PROFILE, PROFILE_OBJ, 110, "office hours")],
        time_zones=[(110, "W. Europe Standard Time", "Europe/Berlin")],
        working_slots=[(PROFILE_OBJ, d, 480, 1020) for d in range(1, 6)],
    )
    got = rows(analytics.agent_handle_time(t), "user_id", "n_accepts", "n_handled", "handle_hours", "avg_handle_hours")
    assert got == sorted([(u1, 2, 1, Decimal("2.50"), 2.5), (u2, 1, 1, Decimal("1.00"), 1.0)])
