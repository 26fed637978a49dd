"""The filter audit against running every order of the filters, on small rows made up for the test."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np

from salience.llm.filter_audit import audit_filters, bit_totals, weighted_totals


def fails(rows: list[tuple]) -> list[str]:
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        bad = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        bad += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        out.append(bad + "E" * any(i < doc_id and (t or "") == text for i, t, _ in rows))
    return out


def test_every_order_of_filters(spark):
    draw = random.Random(3)
    texts = [
        " ".join(draw.choice(["w", "Word", "é", "#", f"x{k}", f"y{k}"]) if k % draw.choice([1, 2, 9]) else f"z{k}" for k in range(n))
        for n in [*[draw.randint(150, 260) for _ in range(30)], 0, 1]
    ]
    rows = [(k, draw.choice([*texts, None]), draw.choice(["en", "de", "", None])) for k in range(200)]
    rows.append(rows[0])  # a repeated row
    marks = [(k, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for k in range(0, 200, 2)]
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "doc_id long, text string, lang string, n int, good string")
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs.repartition(3), labels).collect()}

    bad, known, want = fails(rows), {m[0]: m[1:] for m in marks}, {}
    for part in ("en", "de", ""):
        mine = [(b, known.get(i, (0, 0))) for (i, _, lang), b in zip(rows, bad) if (lang or "") == part]
        shares = Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[0]]
                left = [m for m in left if f not in m[0]]
                shares[f] += len(gone)
                want[part, order, step] = [
                    len(left), len(gone), sum(f in b for b, _ in mine) - len(gone), sum(b == f for b, _ in mine),
                    sum(m[1][0] == 1 for m in gone), sum(m[1][1] == 1 for m in gone),
                ]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(shares[order[step - 1]])
    assert got == {k: tuple(v) for k, v in want.items()}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_bits_are_added_up():
    draw = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 1000):
        words = draw.integers(0, 1 << 32, size, dtype=np.uint32)
        times = draw.integers(0, 9, size)
        bits = words[:, None] >> np.arange(32, dtype=np.uint32) & 1
        assert (bit_totals(words) == bits.sum(axis=0)).all()
        assert (weighted_totals(words, times) == (bits * times[:, None]).sum(axis=0)).all()
