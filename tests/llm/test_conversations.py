"""Repair of conversations; all turns here are made up."""

import hashlib
import random
from functools import lru_cache

from deskmetrics.llm.conversations import RoleParser, apply_repairs, find_repairs, repair_conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, audit INT, position STRING"


def _cheapest(turns):
    """Cost and actions of the cheapest repair, by trying every action at every turn."""

    @lru_cache(None)
    def best(i, last, inserted):
        ways = [(0, "")] if i == len(turns) and last in ("", "a") else []

        def then(cost, letter, *rest):
            if way := best(*rest):
                ways.append((way[0] + cost, letter + way[1]))

        if inserted < 3:
            for role in FOLLOWS[last].replace("s", ""):
                then(3, "I", i, role, inserted + 1)
        if i < len(turns):
            initial, fault = turns[i]
            then(4, "D", i + 1, last, 0)
            for role in FOLLOWS[last] if fault not in ("blank", "duplicate") else "":
                broken = 3 if fault == "truncated" else 0
                if role == initial:
                    then(broken, "K", i + 1, role, 0)
                if role != "s":
                    then(3 + broken, "R", i + 1, role, 0)
        return min(ways, default=None)

    for i in range(len(turns), -1, -20):
        for last in FOLLOWS:
            best(i, last, 0)
    return best(0, "", 0)


def _parsed(turns):
    parser = RoleParser()
    for turn in turns:
        parser.read(*turn)
    return parser.repair()


def test_parser_finds_the_cheapest_repair():
    rng = random.Random(21)
    for _ in range(1500):
        turns = tuple((rng.choice("suuaaax"), rng.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(rng.randint(0, 11)))
        assert _parsed(turns) == _cheapest(turns), turns


def test_parser_keeps_long_undecided_repairs_apart():
    rng = random.Random(22)
    for roles in ("u", "x", "a", "uuua", "ux"):
        for faults in ([""], ["", "duplicate"]):
            turns = tuple((rng.choice(roles), rng.choice(faults)) for _ in range(300))
            assert _parsed(turns) == _cheapest(turns), roles


def _build(spark, rows):
    return spark.createDataFrame([(*row, 0, "x") for row in rows], SCHEMA)


def test_repaired_turns_and_faults(spark):
    turns = _build(spark, [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hi!"), (1, 5, "user", "More?"),
        (2, 0, "user", "a."), (2, 1, "user", "b."), (2, 1, "user", "b."), (2, 2, "assistant", " \n"),
        (3, None, None, None),
        (None, 1, "assistant", "cut off"), (None, None, "user", "first."),
    ])
    repairs = find_repairs(turns)
    assert {row.conv_id: tuple(row)[1:] for row in repairs.collect()} == {
        1: (2, 0, 0, 0, 0, 3, "KKKKI"),
        2: (0, 1, 1, 0, 2, 11, "KRDD"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 1, 0, 3, "KK"),
    }
    repaired = [tuple(row) for row in apply_repairs(turns, repairs).collect()]
    assert [row[1:] for row in repaired if row[0] == 1][-2:] == [(3, "user", "More?"), (4, "assistant", "")]
    assert [row[1:] for row in repaired if row[0] == 2] == [(0, "user", "a."), (1, "assistant", "b.")]
    assert not [row for row in repaired if row[0] == 3]
    hashes = {row.conv_id: row.repaired_sha256 for row in repair_conversations(turns).collect()}
    assert hashes[2] == hashlib.sha256(b"user:a.\nassistant:b.").hexdigest() and hashes[3] == hashlib.sha256(b"").hexdigest()


def test_sound_conversations_stay_as_they_are(spark):
    rows = [(i, turn, ["user", "assistant"][turn % 2], f"{'é' * 5000} {turn}.") for i in range(30) for turn in range(6)]
    found = repair_conversations(_build(spark, rows)).collect()
    assert len(found) == 30 and {(row.cost, row.audit) for row in found} == {(0, "KKKKKK")}
    assert repair_conversations(_build(spark, [])).count() == 0
