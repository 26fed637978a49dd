"""Jobs with a search in them against trying everything, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from salience.operators.bursts import word_bursts
from salience.operators.collocations import collocations
from salience.operators.origins import carried_lines, line_origins
from salience.plans.coverage import summarize_by_coverage


@pytest.mark.parametrize("short_list", [1, 3, 50])
def test_coverage_chooses_the_largest_gain_each_time(spark, monkeypatch, short_list):
    draw = random.Random(8)
    words = [f"w{k}" for k in range(25)]
    rows = [(k, draw.choice(["a", "b", None]), " ".join(draw.choices(words, [1 / (k + 1) for k in range(25)], k=draw.randint(0, 7)))) for k in range(90)]
    rows += [(900, "a", None), (901, "only", "One Two"), (902, "a", rows[0][2])]
    want = []
    for group in {g for _, g, _ in rows}:
        mine = {i: set((t or "").split()) for i, g, t in rows if g == group}
        counts = Counter(w.lower() for i, g, t in rows if g == group for w in (t or "").split())
        covered = set()
        for rank in range(1, 7):
            gain, line = min((-sum(counts[w] for w in ws - covered), i) for i, ws in mine.items())
            if gain == 0:
                break
            covered |= mine[line]
            want.append((group, line, -gain, rank))
    lines = spark.createDataFrame(rows, "id long, topic string, sentence string").repartition(3)
    got = summarize_by_coverage(lines, ["id"], ["topic"], 6, short_list=short_list).drop("sentence")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    for words in (12, 0):  # only the most frequent words, or none, are sent to every task
        monkeypatch.setattr("salience.operators.scoring.SENT_WORDS", words)
        few = summarize_by_coverage(lines, ["id"], ["topic"], 6, short_list=short_list).drop("sentence")
        assert sorted(map(tuple, few.collect()), key=str) == sorted(want, key=str)
    assert summarize_by_coverage(lines, ["id"], ["topic"], 0).count() == summarize_by_coverage(lines.limit(0), ["id"], ["topic"]).count() == 0


def test_bursts_are_the_cheapest_states(spark):
    draw = random.Random(2)
    start, days, rows = dt.date(2026, 1, 1), [0, 1, 3, 4, 5, 8, 9], []
    for day in days:
        for word in range(30):
            often = draw.choice([0, 0, 1, 2, 30]) if word % 3 == 0 else draw.choice([1, 2, 3])
            rows.append((start + dt.timedelta(day), " ".join([f"W{word}."] * often)))
    rows += [(None, "w1 w1"), (start + dt.timedelta(2), " "), (start, None)]
    counts = {d: Counter(w.lower().strip(".") for day, t in rows if day == start + dt.timedelta(d) for w in (t or "").split()) for d in days}
    totals = [sum(counts[d].values()) for d in days]
    want = {}
    for word in sorted(set().union(*counts.values())):
        r = [counts[d][word] for d in days]
        p = sum(r) / sum(totals)

        def cost(state, k):
            q = p * (1 + state)
            return -(r[k] * math.log(q) + (totals[k] - r[k]) * math.log(1 - q))

        def total(states):
            entered = sum(s > before for before, s in zip((0, *states), states))
            return round(sum(cost(s, k) for k, s in enumerate(states)) + entered * math.log(len(days)), 9), sum(states)

        best = min(itertools.product((0, 1), repeat=len(days)), key=total)
        for on, run in itertools.groupby(range(len(days)), key=lambda k: best[k]):
            run = list(run)
            if on:
                span = tuple(start + dt.timedelta(days[k]) for k in (run[0], run[-1]))
                want[word, *span] = (sum(r[k] for k in run), pytest.approx(sum(cost(0, k) - cost(1, k) for k in run)))
    lines = spark.createDataFrame(rows, "day date, sentence string")
    got = {(b.word, b.first_day, b.last_day): (b.cnt, b.weight) for b in word_bursts(lines).collect()}
    assert got == want and len(got) > 5
    assert word_bursts(lines.limit(0)).count() == 0


def _carried_by_trying_all(old: str, new: str) -> list[int]:
    for size in range(min(len(old), len(new)), -1, -1):
        for places in itertools.combinations(range(len(new)), size):
            for sources in itertools.combinations(range(len(old)), size):
                if all(new[p] == old[s] for p, s in zip(places, sources)):
                    return [dict(zip(places, sources)).get(k, -1) for k in range(len(new))]
    raise AssertionError("the empty subsequence always fits")


def test_carried_lines_are_the_first_longest_subsequence():
    draw = random.Random(6)
    for _ in range(1500):
        old, new = ("".join(draw.choices("abc", k=draw.randint(0, 6))) for _ in range(2))
        assert carried_lines(old, new) == _carried_by_trying_all(old, new), (old, new)


def test_origins_follow_lines_through_revisions(spark):
    draw = random.Random(9)
    now, rows, want, rev = dt.datetime(2026, 1, 1), [], [], 0
    for article in range(25):
        before, origins, change = [], [], "create"
        for turn in range(draw.randint(1, 6)):
            rev += 1
            changed_at = now + dt.timedelta(hours=turn // 2)
            change = "create" if turn == 0 else draw.choice(["update"] * 8 + ["delete"])
            lines = draw.choices(["a", "b", "", "d e", "F"], k=draw.randint(1, 6)) + ["end"]
            lines = [] if change == "delete" else lines
            carried = _carried_by_trying_all(before, lines)
            origins = [(rev, changed_at) if k < 0 else origins[k] for k in carried]
            before = lines
            rows.append((article, rev, changed_at, change, draw.choice(["\n", "\r\n"]).join(lines) if lines else None))
        if change != "delete":
            want += [(article, k, line, *origin) for k, (line, origin) in enumerate(zip(before, origins))]
    schema = "article_id long, rev_id long, changed_at timestamp, change string, body string"
    got = line_origins(spark.createDataFrame(rows, schema).repartition(4))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_collocations_of_short_lines(spark):
    rows = [("x", t) for t in ["New York.", "new york", "New! York", "a", "", None, *[f"b{k} c{k}" for k in range(30)]]]
    got = collocations(spark.createDataFrame(rows, "topic string, sentence string"), ["topic"]).collect()
    assert [(r.first_word, r.second_word, r.cnt) for r in got] == [("new", "york", 3)]
