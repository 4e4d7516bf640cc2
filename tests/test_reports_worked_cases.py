"""Worked cases of the reports, each built from a few literal rows (all made up)."""

import datetime as dt

from deskmetrics.plans import analytics, reports
from tests.builders import T0, entry, g, payload, rows, state, tables, ticket

H = dt.timedelta(hours=1)
U1, U2, R1, R2 = g("u1"), g("u2"), g("r1"), g("r2")
L1, L2, D, LD = g("l1"), g("l2"), g("d"), g("ld")
AS_OF = dt.datetime(2024, 9, 1)


# --- single contact ----------------------------------------------------------------------


def test_single_contact_cases(spark):
    t = tables(
        spark,
        tickets=[
            ticket("s1"), ticket("s2"), ticket("s3"), ticket("s4"), ticket("s5"), ticket("s6"),
            ticket("s7a", created=dt.datetime(2021, 9, 1)), ticket("s7b", created=dt.datetime(2021, 8, 31, 23, 59, 59)),
        ],
        ticket_states=[state(x, 204) for x in ("s1", "s2", "s4", "s5", "s6", "s7a", "s7b")] + [state("s3", 201)],
        journal=[
            entry("s1", T0, 7, U1), entry("s1", T0 + H, 8, U1),
            entry("s2", T0, 7, U1), entry("s2", T0 + H, 2, U1, payload(U2)),
            entry("s3", T0, 7, U1),
            entry("s4", T0, 4, U1),
            entry("s5", T0, 30, U2, payload(R1, U1)), entry("s5", T0 + H, 8, U1),
            entry("s6", T0, 2, U2, "<parameters><broken"), entry("s6", T0 + H, 8, U1),
            entry("s7a", T0, 7, U1), entry("s7a", T0 + H, 8, U1),
            entry("s7b", T0, 7, U1), entry("s7b", T0 + H, 8, U1),
        ],
    )
    got = rows(reports.single_contact_resolution(t))
    want = sorted([
        (g("ts1"), 1, 1), (g("ts2"), 1, 0), (g("ts3"), 0, 0), (g("ts5"), 1, 1), (g("ts6"), 1, 1), (g("ts7a"), 1, 1),
    ])
    assert got == want


def test_repeated_journal_rows_change_nothing(spark):
    base = [entry("s1", T0, 7, U1, entry_id=g("e1")), entry("s1", T0 + H, 8, U1, entry_id=g("e2"))]
    common = dict(tickets=[ticket("s1")], ticket_states=[state("s1", 204)])
    once = rows(reports.single_contact_resolution(tables(spark, journal=base, **common)))
    twice = rows(reports.single_contact_resolution(tables(spark, journal=base + base, **common)))
    assert once == twice == [(g("ts1"), 1, 1)]


# --- first-level resolution --------------------------------------------------------------


def _fls(spark, roles, closed=True, config_rows=None, tid="e"):
    journal = [entry(tid, T0 + i * H, 1 if i == 0 else 3, U1, payload(r)) for i, r in enumerate(roles)]
    return tables(
        spark,
        tickets=[ticket(tid)],
        ticket_states=[state(tid, 204 if closed else 201)],
        journal=journal,
        support_roles=[(L1, "first level", 10), (LD, "first level default", 10), (L2, "second level", 20), (D, "dispatch", None)],
        desk_config=config_rows if config_rows is not None else [(D, D.upper(), LD)],
    )


def flags(spark, *args, **kw):
    return rows(reports.first_level_resolution(_fls(spark, *args, **kw)))


def test_first_level_cases(spark):
    e = g("te")
    assert flags(spark, [L1]) == [(e, 1, 1, 1, 0)]
    assert flags(spark, [L1, L2], closed=False) == [(e, 0, 1, 0, 1)]
    assert flags(spark, [L1, L2, L1]) == [(e, 1, 1, 0, 1)]
    assert flags(spark, [D, L1]) == [(e, 1, 1, 1, 0)]
    assert flags(spark, [L2, L1]) == [(e, 1, 0, 0, 0)]
    assert flags(spark, [D]) == []
    assert flags(spark, [LD]) == [(e, 1, 1, 1, 0)]


def test_null_default_hides_every_non_first_level_role(spark):
    assert flags(spark, [L2, L1], config_rows=[(D, None, LD)]) == [(g("te"), 1, 1, 1, 0)]


def test_empty_config_excludes_nothing(spark):
    assert flags(spark, [D, L1], config_rows=[]) == [(g("te"), 1, 0, 0, 0)]


def test_mail_created_ticket_never_forwarded_has_no_row(spark):
    t = tables(
        spark,
        tickets=[ticket("m", role=L1)],
        ticket_states=[state("m", 204)],
        journal=[entry("m", T0, 18, U1), entry("m", T0 + H, 8, U1)],
        support_roles=[(L1, "first level", 10)],
        desk_config=[(D, D, D)],
    )
    assert rows(reports.first_level_resolution(t)) == []


# --- role history ------------------------------------------------------------------------


def test_role_history_cases(spark):
    t2 = T0 + 2 * H
    t = tables(
        spark,
        tickets=[ticket("h1", closed=t2, role=R2), ticket("h2", role=R1), ticket("h3")],
        journal=[
            entry("h1", T0, 1, U1, payload(R1)),
            entry("h1", T0 + H, 74, U1, payload(R1, R2, separate=False)),
            entry("h2", T0, 18, U1),
            entry("h3", T0 + H, 3, U1, "<parameters><oops"),
            entry("h3", T0 + H, 3, U1, "<parameters><oops"),
        ],
    )
    got = rows(reports.role_history(t))
    want = sorted(
        [
            (g("oh1"), T0, R1), (g("oh1"), T0 + H, R2), (g("oh1"), t2, R2),
            (g("oh2"), AS_OF, R1),
            (g("oh3"), T0 + H, None),
        ],
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )
    assert got == want


# --- active agents -----------------------------------------------------------------------


def _agents(spark, journal, role, mode):
    t = tables(spark, tickets=[ticket("a", role=role)], journal=journal)
    return rows(reports.active_agents(t, mode=mode), "user_id", "role_id", "journal_interactions")


def test_active_agents_cases(spark):
    a1 = [
        entry("a", T0, 1, U1, payload(R1)), entry("a", T0 + H, 7, U1),
        entry("a", T0 + 2 * H, 3, U1, payload(R2)), entry("a", T0 + 3 * H, 8, U2),
    ]
    assert _agents(spark, a1, R2, "current") == [(U2, R2, 1)]
    assert _agents(spark, a1, R2, "timeline") == sorted([(U1, R1, 1), (U2, R2, 1)])
    a2 = [entry("a", T0, 18, U1), entry("a", T0 + H, 7, U1)]
    assert _agents(spark, a2, R1, "current") == []
    assert _agents(spark, a2, R1, "timeline") == [(U1, R1, 1)]
    a3 = [entry("a", T0, 1, U1, payload(R1)), entry("a", T0 + H, 7, U1), entry("a", T0 + H, 11, U1)]
    assert _agents(spark, a3, R1, "current") == [(U1, R1, 1)]
    assert _agents(spark, a3, R1, "timeline") == [(U1, R1, 1)]
    a4 = [entry("a", T0, 1, U1, payload(R1)), entry("a", T0, 7, U1)]
    assert _agents(spark, a4, R1, "current") == [(U1, R1, 1)]
    assert _agents(spark, a4, None, "current") == []
    assert _agents(spark, a4, None, "timeline") == [(U1, R1, 1)]


def test_ignoring_null_defaults_brings_escalations_back(spark):
    from deskmetrics.config import DeskConfig

    t = _fls(spark, [L1, L2], config_rows=[(D, None, LD)])
    strict = rows(reports.first_level_resolution(t))
    lenient = rows(reports.first_level_resolution(t, DeskConfig(ignore_null_defaults=True)))
    assert strict == [(g("te"), 1, 1, 1, 0)]
    assert lenient == [(g("te"), 1, 1, 0, 1)]


def test_resolution_rates_by_other_keys(spark):
    t = _fls(spark, [L1])
    flags = reports.first_level_flags_by_ticket(t)
    got = rows(reports.resolution_rates(flags, by=["is_closed"]))
    assert got == [(1, 1, 1, 1.0, 0.0)]


# --- rollups -----------------------------------------------------------------------------


def test_escalation_paths_merge_repeats_and_stop_at_closure(spark):
    closed = T0 + 10 * H
    moves = {"p1": [L1, L1, R1], "p2": [L1, R1], "p3": [L1, L2], "p4": [R1, L1]}
    journal = [entry(tid, T0 + i * H, 1 if i == 0 else 3, U1, payload(r)) for tid, roles in moves.items() for i, r in enumerate(roles)]
    t = tables(
        spark,
        tickets=[ticket(tid, closed=closed) for tid in moves],
        ticket_states=[state(tid, 204) for tid in moves],
        journal=journal + [entry("p3", closed + H, 3, U1, payload(R1))],  # left first level only after closure
        support_roles=[(L1, "first", 10), (L2, "second", 10), (R1, "other", 20)],
        desk_config=[(D, D, D)],
    )
    assert [tuple(r) for r in analytics.escalation_paths(t).collect()] == [(f"{L1}>{R1}", 2, 0, None)]


def test_single_contact_rate_takes_the_earliest_channel(spark):
    t = tables(
        spark,
        tickets=[ticket("c1"), ticket("c2"), ticket("c3")],
        ticket_states=[state("c1", 204), state("c2", 204), state("c3", 201)],
        journal=[
            entry("c1", T0, 18, U1), entry("c1", T0 + H, 1, U1), entry("c1", T0 + H, 8, U1),
            entry("c2", T0, 18, U1), entry("c2", T0, 7, U1), entry("c2", T0 + H, 8, U2),
            entry("c3", T0, 7, U1),
        ],
    )
    month = dt.date(2024, 1, 1)
    assert rows(analytics.single_contact_rate_by_channel(t)) == [(month, "mail", 2, 2, 1, 0.5), (month, "unknown", 1, 0, 0, None)]
