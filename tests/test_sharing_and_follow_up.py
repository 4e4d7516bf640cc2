"""Pseudonyms, routing and repeat contacts on made-up tickets, users and texts."""

import datetime as dt
import hashlib
import hmac
import random

from pyspark.sql import functions as F

from deskmetrics.plans import follow_up, jobs, sharing
from tests.builders import T0, entry, g, payload, rows, tables


def test_tokens_match_known_vectors(spark):
    # The first two are vectors of RFC 4231, the last one has a key longer than a block.
    for key, text in ((b"\x0b" * 20, "Hi There"), (b"Jefe", "what do ya want for nothing?"), (b"k" * 100, "é")):
        frame = spark.createDataFrame([(text,), (None,)], "user STRING")
        found = [row.token for row in sharing.keyed_tokens(frame, key, token="user").collect()]
        assert found == [hmac.new(key, text.encode(), hashlib.sha256).hexdigest(), None]


def test_shared_journal_holds_no_users_and_no_text(spark):
    alice, bob, role = g("alice"), g("bob"), g("role")
    journal = [
        entry("1", T0, 7, alice.upper(), "<parameters>secret subject</parameters>", entry_id=g("e1").upper()),
        entry("1", T0, 7, alice.upper(), "<parameters>secret subject</parameters>", entry_id=g("e1")),
        entry("1", T0, 2, bob, payload(alice), entry_id=g("e2")),
        entry("1", T0, 30, None, payload(role, bob), entry_id=g("e3")),
        entry("1", T0, 11, bob, "body " + payload(alice), entry_id=g("e4")),
    ]
    desk = tables(spark, journal=journal)
    shared = sharing.pseudonymised_journal(desk.journal, b"one")
    found = {row.id: row for row in shared.collect()}
    assert set(found) == {g(f"e{i}") for i in range(1, 5)} and shared.columns == ["id", "object_id", "created_at", "action", "role_id", "agent", "target_user"]
    assert found[g("e1")].agent == found[g("e2")].target_user != found[g("e2")].agent == found[g("e3")].target_user
    assert found[g("e3")].role_id == role and found[g("e3")].agent is None and found[g("e4")].target_user is None
    text = str(found)
    assert alice not in text and bob not in text and "secret" not in text and "body" not in text
    other = {row.id: row.agent for row in sharing.pseudonymised_journal(desk.journal, b"two").collect()}
    assert other[g("e1")] != found[g("e1")].agent
    plan = shared._jdf.queryExecution().toString().lower()
    assert bytes(b ^ 0x36 for b in b"one\0\0").hex() not in plan and bytes(b ^ 0x5C for b in b"one\0\0").hex() not in plan


def test_stored_copy_keeps_its_tokens_with_one_secret(spark, data_dir):
    first, again = (rows(jobs.pseudonymised_journal(spark, f"{data_dir}/odd", secret="s")) for _ in range(2))
    assert first == again and len(first) == spark.read.parquet(f"{data_dir}/odd/journal.parquet").select(F.lower("id")).distinct().count()


SNAPSHOT = "Id STRING, `Sys-ObjectId` STRING, Category STRING, RecipientRole STRING, Initiator STRING, CreatedDate TIMESTAMP, ClosedDate TIMESTAMP"


def _snapshot(spark, tickets):
    """``(id, category, initiator, created, closed)`` as snapshot rows, hours after T0."""
    def at(hours):
        return None if hours is None else T0 + dt.timedelta(hours=hours)

    return spark.createDataFrame([(i, g("o" + i), c, g("r"), u, at(a), at(b)) for i, c, u, a, b in tickets], SNAPSHOT)


def test_repeats_count_within_the_bounds_only(spark):
    cases = {"same instant": (0, 0), "just after": (0.001, 1), "last moment": (168, 1), "too late": (168.001, 0), "before": (-5, 0)}
    for name, (hours, repeated) in cases.items():
        found = follow_up.repeat_contacts(_snapshot(spark, [("a", "c", "u", -10, 0), ("b", "C", "U", hours, None)]))
        assert rows(found, "n_closed", "n_repeated") == [(1, repeated)], name
    # A ticket dated as created after its closure is not its own repeat, but another one at that instant is.
    assert rows(follow_up.repeat_contacts(_snapshot(spark, [("a", "c", "u", 5, 0)])), "n_repeated") == [(0,)]
    assert rows(follow_up.repeat_contacts(_snapshot(spark, [("a", "c", "u", 5, 0), ("b", "c", "u", 5, None)])), "n_repeated") == [(1,)]


def test_repeats_match_brute_force(spark):
    rnd = random.Random(31)
    tickets = []
    for i in range(400):
        created = rnd.randint(0, 3000)
        tickets.append((f"t{i:03}", rnd.choice("cd"), rnd.choice("uvw"), created, rnd.choice([None, created + rnd.randint(-20, 300)])))
    want = sum(
        any(o[0] != t[0] and o[1:3] == t[1:3] and 0 < o[3] - t[4] <= 168 for o in tickets) for t in tickets if t[4] is not None
    )
    found = follow_up.repeat_contacts(_snapshot(spark, tickets)).agg(F.sum("n_closed"), F.sum("n_repeated")).first()
    assert tuple(found) == (sum(t[4] is not None for t in tickets), want)


def test_routing_finds_detours_and_shares_add_up(spark):
    other = g("x")
    snapshot = _snapshot(spark, [("a", "c", "u", 0, 9), ("b", "c", "u", 0, 9), ("d", "C", "u", 0, 9), ("e", "c", "u", 0, None)])
    snapshot = snapshot.withColumn("RecipientRole", F.when(F.col("Id") == "b", other.upper()).otherwise(F.col("RecipientRole")))
    journal = [
        entry("a", T0, 1, None, payload(other)), entry("a", T0 + dt.timedelta(hours=3), 3, None, payload(g("r"))),
        entry("a", T0 + dt.timedelta(hours=5), 3, None, payload(other)), entry("b", T0, 1, None, payload(other)),
    ]
    found = follow_up.category_routing(snapshot, tables(spark, journal=journal * 2).journal)
    assert rows(found) == sorted([("c", g("r"), 2, 2 / 3, 1, 3.0), ("c", other, 1, 1 / 3, 0, None)], key=lambda row: row[1])
