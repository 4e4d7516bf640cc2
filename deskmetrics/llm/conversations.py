"""Repair the structure of chat conversations with a generalised LR parser.

A sound conversation is empty, or an optional system turn followed by exchanges of one user
and one assistant turn. The parser reads a conversation's turns in order and may keep a turn,
delete it, give it another role or insert an empty one. Each action has a cost. All ways to
read the turns so far live in one graph-structured stack: ways that end in the same stack top
can continue alike, so only the cheapest of them stays, and of equally cheap ones the one whose
actions come first in the alphabet.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.storage import new_run_folder, write_table

#: What each action costs; a turn that breaks off costs ``BROKEN`` more unless it is deleted.
KEEP, REROLE, INSERT, DELETE, BROKEN = 0, 3, 3, 4, 3

#: The parser's table: the stack top that a role leads to. The tops are the empty stack, a
#: system turn, an open user turn and, as soon as its answer follows, complete exchanges.
SHIFTS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ACCEPTED = ("", "a")

_GAPS = " \t\n\x0b\x0c\r"
_NAMES = {"u": "user", "a": "assistant"}
_FOLDED = 0x100  # letters from here on stand for longer beginnings


def _offer(tops: dict, top: str, cost: int, audit: str) -> None:
    if top not in tops or (cost, audit) < tops[top]:
        tops[top] = cost, audit


def _with_inserts(tops: dict) -> dict:
    """The stack after up to two inserted turns; a third would lead back to where one was."""
    tops = dict(tops)
    for _ in range(2):
        for top, (cost, audit) in list(tops.items()):
            for role, to in SHIFTS[top].items():
                if role in _NAMES:
                    _offer(tops, to, cost + INSERT, audit + "I")
    return tops


@lru_cache(1 << 16)
def _read(tops: tuple, initial: str, fault: str) -> tuple[str, int, tuple]:
    """Read one turn: the actions that all ways now share, the cost they share, and the new tops."""
    after: dict = {}
    for top, (cost, audit) in _with_inserts({top: (cost, audit) for top, cost, audit in tops}).items():
        _offer(after, top, cost + DELETE, audit + "D")
        if fault in ("blank", "duplicate"):
            continue
        more = BROKEN if fault == "truncated" else 0
        for role, to in SHIFTS[top].items():
            if role == initial:
                _offer(after, to, cost + KEEP + more, audit + "K")
            elif role in _NAMES:
                _offer(after, to, cost + REROLE + more, audit + "R")
    shared, least = commonprefix([audit for _, audit in after.values()]), min(cost for cost, _ in after.values())
    return shared, least, tuple((top, cost - least, audit[len(shared) :]) for top, (cost, audit) in sorted(after.items()))


class RoleParser:
    """The cheapest repair of one conversation, read turn by turn in linear time and space."""

    def __init__(self):
        self.tops, self.cost, self.audit, self.folds = (("", 0, ""),), 0, [], []

    def read(self, initial: str, fault: str) -> None:
        shared, cost, self.tops = _read(self.tops, initial, fault)
        self.cost += cost
        if shared:
            self.audit.append(self._unfolded(shared))
            self.folds = [] if ord(shared[0]) >= _FOLDED else self.folds
        if len(self.tops[0][2]) > 16:
            self._fold()

    def _fold(self) -> None:
        """Replace long beginnings that differ by one letter each, in the same order.

        Ways to read the same turns differ before their last inserts, or only in those.
        """
        bases = sorted({audit.rstrip("I") for _, _, audit in self.tops})
        letters = {base: chr(_FOLDED + i) for i, base in enumerate(bases)}
        self.folds.append({letter: base for base, letter in letters.items()})
        self.tops = tuple((top, cost, letters[base := audit.rstrip("I")] + audit[len(base) :]) for top, cost, audit in self.tops)

    def _unfolded(self, audit: str) -> str:
        parts = []
        for fold in reversed(self.folds):
            if not audit or ord(audit[0]) < _FOLDED:
                break
            parts.append(audit[1:])
            audit = fold[audit[0]]
        return "".join([audit, *reversed(parts)])

    def repair(self) -> tuple[int, str]:
        """Cost and actions of the cheapest repair: one letter each for keep, delete, rerole and insert."""
        ends = _with_inserts({top: (cost, audit) for top, cost, audit in self.tops})
        cost, audit = min(ends[top] for top in ACCEPTED if top in ends)
        return self.cost + cost, "".join([*self.audit, self._unfolded(audit)])


def _in_order(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Each turn with its first fault, all turns of a conversation in order in one partition."""
    named = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    spread = named.repartition(F.col("conversation"))
    again = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn")))
    ending = F.right(F.rtrim("text", F.lit(_GAPS)), F.lit(1))
    fault = F.when(ending == "", "blank").when(F.col("copy") > 1, "duplicate").when(~ending.isin(".", "!", "?"), "truncated").otherwise("")
    return spread.withColumn("copy", again).withColumn("fault", fault)


_ORDER = ["conversation", "turn", "role", "text", "copy"]


def find_repairs(turns: DataFrame, *, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation with its faults and its cheapest repair.

    Turns are taken by turn number, those without one first, equal ones by role and text.
    Returns the conversation column, ``gaps`` (missing turn numbers between the first and the
    last), the number of turns whose first fault is ``blank`` (no text), ``duplicate`` (same role
    and text as an earlier turn) or ``truncated`` (no closing ``.``, ``!`` or ``?``), ``illegal``
    (neighbours whose roles don't follow each other), the repair's ``cost`` and its ``audit``:
    K, D, R or I for each turn kept, deleted, given another role or inserted.

    Roles count by their first letter: s, u or a; a missing role is none of them. Missing texts
    are blank and blank or duplicate turns are always deleted. Turns without a conversation id
    form a conversation of their own. Other columns are ignored; an empty table gives no rows.
    A conversation is read in one task, but as a stream: only its audit is held.
    """
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ordered = _in_order(turns, conversation_column, turn_column, role_column, text_column).sortWithinPartitions(*_ORDER)

    def work(batches):
        current, parser = None, None

        def report(kind: pa.DataType) -> pa.RecordBatch:
            count["cost"], audit = parser.repair()
            return pa.RecordBatch.from_arrays([pa.array([current], kind), *(pa.array([count[n]]) for n in numbers), pa.array([audit])], [conversation_column, *numbers, "audit"])

        for batch in batches:
            for conversation, turn, initial, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if parser is None or conversation != current:
                    if parser is not None:
                        yield report(batch.column(0).type)
                    current, parser, count, before, last = conversation, RoleParser(), dict.fromkeys(numbers, 0), None, None
                if fault:
                    count[fault] += 1
                if before is not None and before + initial not in ("su", "ua", "au"):
                    count["illegal"] += 1
                if last is not None and turn > last + 1:
                    count["gaps"] += turn - last - 1
                parser.read(initial, fault)
                before, last = initial, turn
            kind = batch.column(0).type
        if parser is not None:
            yield report(kind)

    schema = f"`{conversation_column}` {turns.schema[conversation_column].dataType.simpleString()}, {', '.join(f'{n} long' for n in numbers)}, audit string"
    return ordered.select("conversation", "turn", F.left("role", F.lit(1)), "fault").mapInArrow(work, schema)


def apply_repairs(turns: DataFrame, repairs: DataFrame, *, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The repaired conversations turn by turn: their column, ``position`` from 0, ``role`` and ``text``.

    ``repairs`` comes from :func:`find_repairs` on the same turns; its audit travels ahead of the
    conversation's turns, which then pass as a stream. The turns of a conversation stay together
    and in order. One from which every turn is deleted has no rows.
    """
    audits = repairs.select(F.col(conversation_column).alias("conversation"), "audit")
    rows = _in_order(turns, conversation_column, turn_column, role_column, text_column).drop("fault")
    both = rows.withColumn("audit", F.lit(None).cast("string")).unionByName(audits, allowMissingColumns=True)
    ordered = both.repartition(F.col("conversation")).sortWithinPartitions("conversation", F.col("audit").isNull(), *_ORDER[1:])

    def work(batches):
        out: list[tuple] = []
        current, audit, at, position, before = None, "", 0, 0, ""

        def turn(role: str, text: str) -> None:
            nonlocal position, before
            out.append((current, position, role, text))
            position, before = position + 1, role[:1]

        def other_role() -> str:
            return _NAMES["a" if before == "u" else "u"]

        def inserts() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                turn(other_role(), "")
                at += 1

        def flush(kind: pa.DataType) -> pa.RecordBatch:
            columns = [pa.array(column, of) for column, of in zip(list(zip(*out)) or [[]] * 4, (kind, pa.int64(), pa.string(), pa.string()))]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, [conversation_column, "position", "role", "text"])

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for conversation, role, text, plan in zip(*(column.to_pylist() for column in batch.columns)):
                if plan is not None:
                    inserts()
                    current, audit, at, position, before = conversation, plan, 0, 0, ""
                    continue
                inserts()
                if audit[at] != "D":
                    turn(role if audit[at] == "K" else other_role(), text)
                at += 1
            yield flush(kind)
        inserts()
        if out:
            yield flush(kind)

    schema = f"`{conversation_column}` {turns.schema[conversation_column].dataType.simpleString()}, position long, role string, text string"
    return ordered.select("conversation", "role", "text", "audit").mapInArrow(work, schema)


def repair_conversations(turns: DataFrame, **columns: str) -> DataFrame:
    """The rows of :func:`find_repairs` and ``repaired_sha256``, the hash of each repaired conversation.

    It covers the lines ``role:text``, joined by line feeds, in UTF-8. The found repairs are
    stored in the session's shared folder first.
    """
    spark, name = turns.sparkSession, columns.get("conversation_column", "conv_id")
    repairs = write_table(find_repairs(turns, **columns), new_run_folder(spark, "conversation-repairs"))

    def work(batches):
        current, digest, kind = None, None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conversation", "sha256"])

        for batch in batches:
            kind = batch.column(0).type
            for conversation, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 0:
                    if digest is not None:
                        yield row()
                    current, digest = conversation, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if digest is not None:
            yield row()

    digests = apply_repairs(turns, repairs, **columns).mapInArrow(work, f"conversation {turns.schema[name].dataType.simpleString()}, sha256 string")
    joined = repairs.join(digests, repairs[name].eqNullSafe(digests["conversation"]), "left")
    return joined.select(*repairs.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
