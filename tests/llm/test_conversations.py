"""Conversation repair against a search of all edits; all turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from cartwheel.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault string, edit string"
SOUND = re.compile(r"(s?(ua)+)?\Z")


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        rest = text.strip(" \t\n\x0b\f\r")
        kind = "blank" if not rest else "duplicate" if (role, text) in seen else None if rest[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append(kind)
    return out


def cheapest(turns):
    """Every way to insert up to two turns before each turn and at the end, and to edit each turn."""
    kinds, best = faults(turns), None
    actions = [["D"] if kind in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for kind in kinds]
    inserts = ["", "Iu", "Ia", "IuIa", "IaIu"]
    for chosen in product(*actions):
        price = sum({"K": 0, "D": 4}.get(a, 3) + 3 * (k == "truncated" and a != "D") for a, k in zip(chosen, kinds))
        for more in product(inserts, repeat=len(turns) + 1):
            cost = price + sum(3 * len(m) // 2 for m in more)
            if best is not None and cost > best[0]:
                continue
            roles, out, audit = "", [], ""
            for i, before in enumerate(more):
                for initial in before[1::2]:
                    roles, audit = roles + initial, audit + "I"
                    out.append(({"u": "user", "a": "assistant"}[initial], ""))
                if i < len(turns):
                    audit += chosen[i][0]
                    if chosen[i] != "D":
                        role = turns[i][1] if chosen[i] == "K" else {"u": "user", "a": "assistant"}[chosen[i][1]]
                        roles += role[:1] or "?"
                        out.append((role, turns[i][2]))
            if SOUND.match(roles):
                text = "\n".join(f"{r}:{t}" for r, t in out)
                found = (cost, audit, hashlib.sha256(text.encode()).hexdigest())
                best = found if best is None else min(best, found)
    return best


def expected(turns):
    kinds = faults(turns)
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")), illegal, *cheapest(turns))


@pytest.fixture(scope="module")
def chats():
    rng, rows = random.Random(8), []
    for conv in range(120):
        for _ in range(rng.choice([1, 2, 3, 4, 4])):
            text = rng.choice(["Hi.", "Hi.", "And", "Why?\n", " ", "", "a. b", "So!", "Ça"])
            rows.append((conv, rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), text))
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(3)


def test_audit_matches_a_search_of_all_edits(spark, chats):
    groups = defaultdict(list)
    for conv, *turn in chats:
        groups[conv].append(tuple(turn))
    got = {r["conv_id"]: tuple(r)[1:] for r in conversations.audit_conversations(table(spark, chats)).collect()}
    assert len(got) == len(groups)
    for conv, turns in groups.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        assert got[conv] == expected(turns), turns


def test_repaired_turns_are_sound(spark, chats):
    rows = conversations.repair_conversations(table(spark, chats)).collect()
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["conv_id"], r["place"])):
        groups[r["conv_id"]].append(r)
    for turns in groups.values():
        assert SOUND.match("".join(r["role"][0] for r in turns if r["role"]))
        assert [r["place"] for r in turns] == list(range(1, len(turns) + 1))
    assert sum(r["edit"] != "I" for r in rows) == len(chats)


def test_giant_conversations_use_the_scratch_file(spark, monkeypatch):
    rng = random.Random(4)
    turns = [(str(i), rng.choice(["user", "assistant"]), f"Turn {i}.", rng.choice([None, None, "truncated"])) for i in range(500)]

    def run():
        chat = conversations._Conversation("1", conversations._Edits())
        for turn in turns:
            chat.add(*turn)
        found = list(chat.repaired())
        return found, len(chat.old_turns.places)

    whole, parts = run()
    assert parts == 1
    monkeypatch.setattr(conversations, "PART_CHARS", 1000)
    split, parts = run()
    assert parts > 20 and split == whole


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, 2**60 + 1, "user", "Hi."), (5, None, None, "Yes."), (6, 1, "system", "Be kind.")]
    got = {r["conv_id"]: r for r in conversations.audit_conversations(table(spark, rows)).collect()}
    assert set(got) == {None, 5, 6}
    assert (got[None]["audit"], got[None]["blank"], got[None]["gaps"]) == ("DKI", 1, 0) and got[6]["audit"] == "D"
    turns = conversations.repair_conversations(table(spark, rows)).filter("conv_id IS NULL").collect()
    assert 2**60 + 1 in [r["turn"] for r in turns]
    assert conversations.audit_conversations(table(spark, rows).limit(0)).count() == 0
