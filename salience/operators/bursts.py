"""Periods in which a word occurs far more often than usual.

Every day a word is either in its usual state or in a burst, in which it makes up
twice its usual share of all words. The sequence of states that explains its counts
best is found by dynamic programming over the days, for many words at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salience.functions.text import counted_words
from salience.plans.workspace import checkpointed

WORDS_AT_ONCE = 1024
_EQUAL = 1e-9  # costs this close are ties


def burst_days(counts: np.ndarray, totals: np.ndarray, all_words: float) -> tuple[np.ndarray, np.ndarray]:
    """For every word and day, whether it is in a burst, and by how much that is cheaper.

    ``counts`` has a row per word and a column per day, ``totals`` the occurrences
    of all words per day. A burst costs the logarithm of the number of days to enter.
    """
    usual = counts.sum(axis=1, keepdims=True) / all_words
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = counts * math.log(2) + (totals - counts) * np.log((1 - 2 * usual) / (1 - usual))
    possible = 2 * usual[:, 0] < 1
    gain[~possible] = -np.inf
    n, days = counts.shape
    enter = math.log(days)
    # Best gain so far that ends in each state, with the number of days spent in bursts.
    out, inside = np.zeros(n), np.full(n, -np.inf)
    out_days, in_days = np.zeros(n, int), np.zeros(n, int)
    left, stayed = np.zeros((days, n), bool), np.zeros((days, n), bool)
    for day in range(days):
        better = inside > out + _EQUAL
        equal = np.abs(inside - out) <= _EQUAL
        left[day] = better | (equal & (in_days < out_days))
        stays = inside > out - enter + _EQUAL
        equal = np.abs(inside - (out - enter)) <= _EQUAL
        stayed[day] = stays | (equal & (in_days < out_days))
        new_inside = np.where(stayed[day], inside, out - enter) + gain[:, day]
        new_in_days = np.where(stayed[day], in_days, out_days) + 1
        out, out_days = np.where(left[day], inside, out), np.where(left[day], in_days, out_days)
        inside, in_days = new_inside, new_in_days
    state = (inside > out + _EQUAL) | ((np.abs(inside - out) <= _EQUAL) & (in_days < out_days))
    burst = np.zeros((n, days), bool)
    for day in range(days - 1, -1, -1):
        burst[:, day] = state
        state = np.where(state, stayed[day], left[day])
    return burst, gain


def word_bursts(lines: DataFrame, day: str = "day", col: str = "sentence") -> DataFrame:
    """``(word, first_day, last_day, cnt, weight)``: one row per burst of a word.

    ``cnt`` is how often the word occurs in the burst, and ``weight`` by how much the
    burst explains this better than the word's usual share. Days without words don't
    count; lines without a day are left out. A word that makes up half of all
    words has no bursts. Of equally good explanations, the one with fewer days counts.

    A burst can only pay for being entered if the word occurs more than ``log2(days)``
    times; all other words are dropped before their days are put together. A
    word's counts take one number per day, however often it occurs.
    """
    daily = lines.filter(F.col(day).isNotNull()).select(F.col(day).alias("day"), F.explode(counted_words(col)).alias("word"))
    daily = checkpointed(daily.groupBy("word", "day").agg(F.count("*").alias("cnt")))
    # One row per calendar day.
    calendar = daily.groupBy("day").agg(F.sum("cnt").alias("cnt")).orderBy("day").collect()
    days, totals = [r["day"] for r in calendar], np.array([r["cnt"] for r in calendar], float)
    place = {d: k for k, d in enumerate(days)}
    words = daily.groupBy("word").agg(
        F.sum("cnt").alias("total"), F.collect_list("day").alias("days"), F.collect_list("cnt").alias("counts")
    ).filter(F.col("total") > math.log2(max(len(days), 1)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(k, WORDS_AT_ONCE) for b in batches for k in range(0, len(b), WORDS_AT_ONCE)):
            counts = np.zeros((len(part), len(days)))
            row = np.repeat(np.arange(len(part)), np.diff(part["days"].offsets.to_numpy()))
            column = [place[d] for d in part["days"].flatten().to_pylist()]
            counts[row, column] = part["counts"].flatten().to_numpy()
            burst, gain = burst_days(counts, totals, totals.sum())
            edges = np.diff(np.pad(burst.astype(np.int8), ((0, 0), (1, 1))), axis=1)
            word, first = np.nonzero(edges == 1)
            last = np.nonzero(edges == -1)[1] - 1
            spans = [(counts[w, a : b + 1].sum(), gain[w, a : b + 1].sum()) for w, a, b in zip(word, first, last)]
            yield pa.RecordBatch.from_arrays(
                [part["word"].take(pa.array(word)), pa.array([days[k] for k in first], pa.date32()),
                 pa.array([days[k] for k in last], pa.date32()), pa.array([int(c) for c, _ in spans], pa.int64()),
                 pa.array([float(g) for _, g in spans], pa.float64())],
                ["word", "first_day", "last_day", "cnt", "weight"],
            )

    return words.select("word", "days", "counts").mapInArrow(
        find, "word string, first_day date, last_day date, cnt bigint, weight double"
    )
