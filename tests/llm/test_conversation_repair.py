"""Repairs of conversations against a search through all edits. The turns are made up, and
damaged on purpose."""

import hashlib
import re

import numpy as np
import pytest

from ledgerline.llm import conversation_repair
from ledgerline.llm.conversation_repair import BLANKS, COUNTS, repair_conversations

LEGAL = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
WHOLE = re.compile(r"(s?(ua)+)?")


def searched(turns):
    """Counts, cost, audit and hash of the least repair, by trying every edit everywhere."""
    faults, before = [], set()
    for _, role, text in turns:
        said = text.strip(BLANKS)
        faults.append("blank" if not said else "duplicate" if (role, text) in before else "" if said[-1] in ".!?" else "truncated")
        before.add((role, text))
    states = {("", 0): (0, "", ())}
    for place in range(len(turns) + 1):
        for _ in range(3):  # more inserts in a row never pay
            for (last, at), (cost, audit, out) in list(states.items()):
                if at == place:
                    for n in set(LEGAL[last]) & set(NAMES):
                        new = (cost + 2, audit + "I", (*out, f"{NAMES[n]}:"))
                        states[n, place] = min(states.get((n, place), new), new)
        if place == len(turns):
            break
        _, role, text = turns[place]
        for (last, at), (cost, audit, out) in list(states.items()):
            if at != place:
                continue
            options = [(last, cost + 3, "D", ())]
            if faults[place] in ("", "truncated"):
                cost += faults[place] == "truncated"
                options += [(n, cost + 2, "R", (f"{NAMES[n]}:{text}",)) for n in set(LEGAL[last]) & set(NAMES)]
                options += [(role[0], cost, "K", (f"{role}:{text}",))] if role[0] in LEGAL[last] else []
            for n, total, edit, line in options:
                new = (total, audit + edit, out + line)
                states[n, place + 1] = min(states.get((n, place + 1), new), new)
    cost, audit, out = min(v for (last, at), v in states.items() if at == len(turns) and last in ("", "a"))
    assert WHOLE.fullmatch("".join(x[0] for x in out))
    known = [t for t, _, _ in turns if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    counts = [gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost]
    return (*counts, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("block", [2, 64])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    random = np.random.default_rng(block)
    roles, texts = ["user", "assistant", "system", "tool", " "], ["Yes.", "No!", "cut", "", " \n", "Why?", "Well ..."]
    talks = {None: [(1, "user", "Hi."), (2, "assistant", "Hi.")]}
    for i in range(120):
        rows = [
            (None if random.random() < 0.1 else int(random.integers(0, 12)), roles[min(4, int(random.exponential()))], texts[random.integers(0, 7)])
            for _ in range(random.integers(1, 12))
        ]
        talks[i] = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    rows = [(i, *turn, 5) for i, talk in talks.items() for turn in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int").repartition(3)
    got = {r.conv_id: tuple(r[1:]) for r in repair_conversations(turns).collect()}
    assert got == {i: searched(talk) for i, talk in talks.items()}


def test_one_conversation_over_many_tasks(spark):
    """5,000 turns, half of them the same two sentences."""
    rows = [(1, i, "user" if i % 2 else "assistant", f"{i}." if i % 4 < 2 else "Same.") for i in range(5000)]
    (row,) = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert (row.gaps, row.blank, row.duplicate, row.illegal) == (0, 0, 2498, 0)
    assert len(row.audit.replace("I", "")) == 5000 and row.audit.count("D") >= 2498


def test_missing_values_and_no_rows(spark):
    kinds = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, None, None, None), (1, 3, "user", "Hi.")], kinds)
    (row,) = repair_conversations(turns).collect()
    assert [row[c] for c in COUNTS] + [row.audit] == [0, 1, 0, 0, 1, 5, "DKI"]
    assert repair_conversations(turns.where("false")).count() == 0
