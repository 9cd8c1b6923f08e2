"""Repairing the structure of chat conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant in
turn, or nothing at all. Turns are kept, given another role or deleted, and
missing turns are inserted. Blank turns and repeats have to go; keeping a turn
that was cut off has a price.

Turns are dealt by conversation and sorted, so that a task reads one conversation
after the other and holds no more than a part of it. The cheapest edits for each
possible last role are all that is carried from turn to turn. What a turn adds to
them is one small number, from which the edits are read backwards at the end; for
giant conversations these numbers and the turns go to a scratch file of the task.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: A conversation's turns are kept in memory up to about this many characters.
PART_CHARS = 8 << 20
#: Characters in one batch of repaired turns.
BATCH_CHARS = 4 << 20
_BLANKS = " \t\n\x0b\f\r"

# Last role of the repaired turns so far: none, system, user or assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_INSERTED = {_NONE: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
#: A last role this much dearer than the best can never win: two inserted turns,
#: or one and a deletion, lead from any last role to where any other can go.
_HOPELESS = 8


class Turn(NamedTuple):
    """A turn after repair; inserted turns have no ``was`` and no ``turn``, deleted ones no ``role``."""

    conversation: str | None
    edit: str
    turn: str | None
    was: str | None
    role: str | None
    text: str
    fault: str | None


class _Edits:
    """Cheapest edits up to a turn, for each last role, as a table that fills on demand.

    A state has for each last role its cost above the cheapest and its place in
    the alphabetical order of edits. There are few different ones."""

    def __init__(self) -> None:
        self.states = [((0, 0), None, None, None)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[tuple[int, str, str | None], tuple[int, int]] = {}
        self.origins: list[tuple] = []  # for each step and last role: the one before, and the edits

    def step(self, state: int, initial: str, fault: str | None) -> tuple[int, int]:
        """The next state, and the number of this step."""
        key = (state, initial if initial in ("s", "u", "a") else "", fault)
        if key not in self.steps:
            self.steps[key] = self._new_step(*key)
        return self.steps[key]

    def _new_step(self, state: int, initial: str, fault: str | None) -> tuple[int, int]:
        found: dict[int, list] = {}
        for before, known in enumerate(self.states[state]):
            if known is None:
                continue
            cost, place = known
            last = before
            for inserts in range(3):
                options = [(last, "D", DELETE)]
                if fault not in ("blank", "duplicate"):
                    price = CUT_OFF if fault == "truncated" else 0
                    follows = _INSERTED[last]
                    options.append((follows, "R", RETYPE + price))
                    if initial == _NAMES[follows][0]:
                        options.append((follows, "K", price))
                    if initial == "s" and last == _NONE:
                        options.append((_SYSTEM, "K", price))
                for after, edit, extra in options:
                    found.setdefault(after, []).append((cost + inserts * INSERT + extra, place, "I" * inserts + edit, before))
                last = _INSERTED[last]
        best = {last: min(options) for last, options in found.items()}
        least = min(cost for cost, *_ in best.values())
        best = {last: option for last, option in best.items() if option[0] <= least + _HOPELESS}
        order = sorted(best, key=lambda last: best[last][1:3])
        new = tuple((best[last][0] - least, order.index(last)) if last in best else None for last in range(4))
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
        self.origins.append(tuple((best[last][3], best[last][2]) if last in best else None for last in range(4)))
        return self.numbers[new], len(self.origins) - 1

    def end(self, state: int) -> tuple[int, int]:
        """The last role that ends a sound conversation most cheaply, and the turns to insert after it."""
        inserts = {_NONE: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}
        known = [(k[0] + inserts[last] * INSERT, k[1], last) for last, k in enumerate(self.states[state]) if k]
        last = min(known)[2]
        return last, inserts[last]


class _Parts:
    """Values put away one after the other, all but the first in a scratch file."""

    def __init__(self) -> None:
        self.first, self.file, self.places = None, None, []

    def put(self, value) -> None:
        if not self.places:
            self.first = value
            self.places.append(0)
            return
        self.file = self.file or tempfile.TemporaryFile()  # has no name and goes with the task
        self.places.append(self.file.seek(0, 2))
        pickle.dump(value, self.file, pickle.HIGHEST_PROTOCOL)

    def get(self, i: int):
        if not i:
            return self.first
        self.file.seek(self.places[i])
        return pickle.load(self.file)


class _Conversation:
    """One conversation as it streams by."""

    def __init__(self, name: str | None, edits: _Edits) -> None:
        self.name, self.edits, self.state = name, edits, 0
        self.turns, self.steps, self.chars = [], array("H"), 0
        self.old_turns, self.old_steps = _Parts(), _Parts()

    def add(self, turn: str | None, role: str, text: str, fault: str | None) -> None:
        self.state, step = self.edits.step(self.state, role[:1], fault)
        self.steps.append(step)
        self.turns.append((turn, role, text, fault))
        self.chars += len(text) + 100
        if self.chars > PART_CHARS:
            self._put_away()

    def _put_away(self) -> None:
        self.old_turns.put(self.turns)
        self.old_steps.put(self.steps)
        self.turns, self.steps, self.chars = [], array("H"), 0

    def repaired(self) -> Iterator[Turn]:
        """All turns in order, with the edits that cost least; ties go to the first in the alphabet."""
        self._put_away()
        last, more = self.edits.end(self.state)
        chosen = _Parts()
        parts = range(len(self.old_steps.places))
        for part in reversed(parts):
            picked = []
            for step in reversed(self.old_steps.get(part)):
                last, edits = self.edits.origins[step][last]
                picked.append(edits)
            chosen.put(picked[::-1])
        for part in parts:
            for (turn, role, text, fault), edits in zip(self.old_turns.get(part), chosen.get(len(parts) - 1 - part)):
                for edit in edits:
                    new = _SYSTEM if edit == "K" and last == _NONE and role[:1] == "s" else _INSERTED[last]
                    if edit == "I":
                        yield Turn(self.name, "I", None, None, _NAMES[new], "", None)
                    elif edit == "D":
                        yield Turn(self.name, "D", turn, role, None, text, fault)
                        continue
                    else:
                        yield Turn(self.name, edit, turn, role, role if edit == "K" else _NAMES[new], text, fault)
                    last = new
        for _ in range(more):
            last = _INSERTED[last]
            yield Turn(self.name, "I", None, None, _NAMES[last], "", None)


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[Iterator[Turn]]:
    """The repaired turns of one conversation after the other."""
    edits, now = _Edits(), None
    for batch in batches:
        for name, turn, role, text, fault in zip(*(batch[c].tolist() for c in ("conversation", "turn", "role", "text", "fault"))):
            if now is None or now.name != name:
                if now is not None:
                    yield now.repaired()
                now = _Conversation(name, edits)
            now.add(turn, role, text, fault)
    if now is not None:
        yield now.repaired()


def _repaired_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, chars = [], 0
    for conversation in _conversations(batches):
        for place, turn in enumerate(conversation, 1):
            rows.append((place, *turn))
            chars += len(turn.text) + 100
            if chars > BATCH_CHARS:
                yield pd.DataFrame(rows, columns=["place", *Turn._fields])
                rows, chars = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=["place", *Turn._fields])


def _summary(turns: Iterator[Turn]) -> dict:
    """Faults, edits and checksum of one conversation."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    numbers = highest = illegal = cost = 0
    lowest = seen = initial = None
    audit, text = bytearray(), hashlib.sha256()
    start = b""
    for turn in turns:
        audit += turn.edit.encode()
        if turn.role is not None:
            text.update(start + f"{turn.role}:{turn.text}".encode())
            start = b"\n"
        cost += {"K": 0, "R": RETYPE, "D": DELETE, "I": INSERT}[turn.edit]
        if turn.edit == "I":
            continue
        if turn.fault:
            faults[turn.fault] += 1
            cost += CUT_OFF * (turn.fault == "truncated" and turn.edit != "D")
        illegal += initial is not None and initial + turn.was[:1] not in ("su", "ua", "au")
        initial = turn.was[:1]
        if turn.turn is not None and turn.turn != seen:
            seen, highest = turn.turn, int(turn.turn)
            lowest = highest if lowest is None else lowest
            numbers += 1
    gaps = 0 if lowest is None else highest - lowest + 1 - numbers
    return {"conversation": turn.conversation, "gaps": gaps, **faults, "illegal": illegal, "cost": cost, "audit": audit.decode(), "repaired_sha256": text.hexdigest()}


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = []
    for conversation in _conversations(batches):
        rows.append(_summary(conversation))
        if len(rows) == 1000:
            yield pd.DataFrame(rows)
            rows = []
    if rows:
        yield pd.DataFrame(rows)


def sorted_turns(conversations: DataFrame) -> DataFrame:
    """(conversation, turn, role, text, fault), each conversation whole and in order in one partition.

    The fault is the first that applies: ``blank``, ``duplicate`` (role and text
    occurred before) or ``truncated`` (doesn't end in a full stop, question or
    exclamation mark). Copies are found by a sort within the same partitions."""
    text = F.coalesce("text", F.lit(""))
    rows = conversations.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    rest = F.rtrim("text", F.lit(_BLANKS))
    fault = F.when(rest == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(rest, F.lit(1)).isin(".", "?", "!"), "truncated")
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    # As text, ids and turns pass through pandas unchanged where some are null.
    return rows.select(F.col("conv_id").cast("string").alias("conversation"), F.col("turn").cast("string"), "role", "text", fault.alias("fault"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, edit, turn, was, role, text, fault): every turn of ``conversations``
    (conv_id, turn, role, text) and those inserted, in order of ``place``.

    ``edit`` is K (kept), R (given the role ``role``), D (deleted, ``role`` is
    null) or I (inserted, with an empty text). Turns go by number, null first, then
    by role and text. Null roles and texts are empty; rows without a conv_id form one
    conversation; other columns are ignored; an empty table gives an empty result."""
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    schema = "place long, conversation string, edit string, turn string, was string, role string, text string, fault string"
    rows = sorted_turns(conversations).mapInPandas(_repaired_rows, schema)
    return rows.select(F.col("conversation").cast(id_type).alias("conv_id"), "place", "edit", F.col("turn").cast("long"), "was", "role", "text", "fault")


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps (turn numbers missing between the first and
    the last), turns that are blank, duplicate or truncated, illegal (neighbours whose
    roles don't follow each other), the cost of the repair, its edits as a string, and
    the SHA-256 of the repaired ``role:text`` lines.

    Odd rows count as in ``repair_conversations``."""
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    schema = (
        "conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, "
        "cost long, audit string, repaired_sha256 string"
    )
    rows = sorted_turns(conversations).mapInPandas(_summaries, schema)
    return rows.select(F.col("conversation").cast(id_type).alias("conv_id"), *rows.columns[1:])
