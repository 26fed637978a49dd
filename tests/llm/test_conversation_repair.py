"""Conversation repair against trying all edits, on small conversations made up for the test."""

from __future__ import annotations

import itertools
import random
import re

from salience.llm.conversation_repair import repair_conversations

GOOD = re.compile(r"(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def best_edits(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cheapest edits of ``(role, text, fault)`` turns, by trying all of them."""
    choices = []
    for role, text, fault in turns:
        own = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            own += [(extra, "K", [(role, text)])] + [(extra + 1, "R", [(r, text)]) for r in NAMES.values()]
        inserts = [(0, "", [])] + [(5, "I", [(r, "")]) for r in NAMES.values()]
        choices += [inserts, own]
    choices.append([(0, "", [])] + [(5, "I", [(r, "")]) for r in NAMES.values()])
    found = []
    for pick in itertools.product(*choices):
        out = [t for p in pick for t in p[2]]
        if GOOD.fullmatch("".join(r[:1] or " " for r, _ in out)):
            found.append((sum(p[0] for p in pick), "".join(p[1] for p in pick), out))
    return min(found, key=lambda f: f[:2])


def expected(rows: list[tuple]) -> tuple:
    rows = [(t, r or "", x or "") for _, t, r, x in rows]
    seen, turns = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [sum(f == kind for *_, f in turns) for kind in ("blank", "duplicate", "truncated")]
    initials = [r[:1] for r, *_ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *faults, illegal, *best_edits(turns))


def test_repairs_are_the_cheapest(spark):
    draw = random.Random(5)
    rows = []
    for conv in range(400):
        for turn in range(draw.randint(1, 4)):
            role = draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = draw.choice(["Yes.", "No!", "Why? \n", "cut off", "", " \t", None, f"Turn {turn}.", "a\x0bb."])
            rows.append((conv, turn * draw.choice([1, 1, 2]) if turn else draw.choice([0, None]), role, text))
    by_conv = {c: list(g) for c, g in itertools.groupby(rows, key=lambda r: r[0])}
    # Turns with equal numbers have no order of their own; keep conversations where they are distinct.
    rows = [r for g in by_conv.values() if len({t for _, t, *_ in g}) == len(g) for r in g]
    rows.sort(key=lambda r: (r[0], r[1] is not None, r[1] or 0))
    want = {c: expected(list(g)) for c, g in itertools.groupby(rows, key=lambda r: r[0])}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r.conv_id: (*r[1:8], [tuple(t) for t in r.repaired]) for r in repair_conversations(turns).collect()}
    assert got == want and len(got) > 250


def test_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string, cost string, rows int"
    long = [(9, k, ("user", "assistant")[k % 2], f"Turn {k}.", "x", 1) for k in range(5000)]
    turns = spark.createDataFrame([(None, 0, "user", "Hi.", None, 1), (None, None, "user", "Hi.", None, 1), *long], schema)
    ids = spark.createDataFrame([(None,), (9,), (10,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(turns, ids).collect()}
    assert got[None].duplicate == 1 and got[None].audit == "DD"
    assert got[9].audit == "K" * 5000 and [t.text for t in got[9].repaired] == [r[3] for r in long]
    assert tuple(got[10])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert repair_conversations(turns.limit(0)).count() == 0


def test_of_equal_turns_the_later_one_goes(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes.")]
    (got,) = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert (got.duplicate, got.cost, got.audit) == (2, 4, "KDKD")
