"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import re
from random import Random

from tollgate.llm import conversations

# Made-up turns.
ROLES = ["system", "user", "assistant", "user", "assistant", None, "tool", ""]
TEXTS = ["Yes.", "No!", "Well", "", " \n", None, "So?  ", "é. ", "Fine.", "Good."]


def _faults(turns):
    faults = []
    for i, turn in enumerate(turns):
        visible = turn[1].strip(" \t\n\v\f\r")
        faults.append("blank" if not visible else "duplicate" if turn in turns[:i]
                      else None if visible[-1] in ".!?" else "truncated")
    return faults


def _cheapest(turns, faults):
    """(cost, audit, repaired turns) of the best of all repairs that cost no more than deleting everything."""
    found = []

    def search(i, cost, audit, kept):
        if cost > 2 * len(turns):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in kept)):
            found.append((cost, audit, kept))
        for role in ("user", "assistant"):
            search(i, cost + 5, audit + "I", [*kept, (role, "")])
        if i < len(turns):
            search(i + 1, cost + 2, audit + "D", kept)
            if faults[i] in (None, "truncated"):
                cost += 5 * (faults[i] == "truncated")
                search(i + 1, cost, audit + "K", [*kept, turns[i]])
                for role in ("user", "assistant"):
                    search(i + 1, cost + 1, audit + "R", [*kept, (role, turns[i][1])])

    search(0, 0, "", [])
    return min(found, key=lambda f: f[:2])


def _expected(turns):
    turns = [tuple(" " if v is None else v for v in turn) for turn in turns]
    faults = _faults(turns)
    cost, audit, kept = _cheapest(turns, faults)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    text = "\n".join(f"{role}:{text}" for role, text in kept)
    return (*[faults.count(f) for f in ("blank", "duplicate", "truncated")], sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256(text.encode()).hexdigest())


def _frame(spark, talks):
    rows = [(c, t, role, text, 1, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    Random(2).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int, edit string")


def test_cheapest_edits_of_made_up_conversations(spark):
    draw = Random(1)
    talks = {c: [(draw.choice(ROLES), draw.choice(TEXTS)) for _ in range(draw.randint(1, 6))] for c in range(300)}
    talks |= {1000 + c: [(draw.choice(ROLES[:5]), f"{i}{draw.choice(['.', '.', '.', ','])}") for i in range(7)]
              for c in range(100)}
    found = conversations.report(conversations.repair(_frame(spark, talks))).collect()
    assert {r["conv_id"]: tuple(r)[2:] for r in found} == {c: _expected(turns) for c, turns in talks.items()}


def test_repaired_turns(spark):
    talk = [("system", "Be brief."), ("user", "Hi."), ("user", "Hi."), ("user", "Well."), ("assistant", "")]
    rows = conversations.repair(_frame(spark, {7: talk})).collect()
    assert [(r["edit"], r["fault"], r["role"], r["text"]) for r in rows] == [
        ("K", None, "system", "Be brief."), ("K", None, "user", "Hi."), ("D", "duplicate", None, None),
        ("R", None, "assistant", "Well."), ("D", "blank", None, None)]


def test_gaps_and_missing_numbers(spark):
    rows = [(1, None, "user", "a."), (1, 3, "assistant", "b."), (1, 3, "assistant", "b."), (1, 7, "user", "c."),
            (2, None, "user", "a."), (None, 1, "user", "a.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in conversations.report(conversations.repair(turns)).collect()}
    assert (found[1]["gaps"], found[1]["duplicate"], found[2]["gaps"], found[None]["cost"]) == (3, 1, 0, 2)
    assert conversations.report(conversations.repair(turns.limit(0))).count() == 0


def test_edits_leave_memory_once_they_are_final():
    repairer, settled, most = conversations.Repairer(), 0, 0
    for i in range(20_000):
        settled += len(repairer.feed("user" if i % 2 == 0 else "assistant", None))
        most = max(most, i + 1 - settled)
    assert most < 10 and settled + len(repairer.finish()) == 20_000


def test_repairs_that_stay_tied_to_the_end():
    repairer = conversations.Repairer()
    edits = b"".join(repairer.feed("user", None) for _ in range(5_001)) + repairer.finish()
    assert edits == b"D" + b"KR" * 2_500
