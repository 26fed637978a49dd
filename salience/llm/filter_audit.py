"""How text filters overlap: what each removes at any place in any order.

A document's faults decide which sets of filters it survives. With five filters
there are 32 sets, so a document becomes a word of 32 bits, one per set. Adding
up the words of all documents bit by bit gives the survivors of every set at once,
and from these follows what any filter removes after any others: no order of
filters is ever run.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")
COUNTED = ("every", "good", "toxic")


def text_faults(text: Column) -> Column:
    """The filters a text fails on its own, as bits: A few words, B repeated words, C capitals, D markup."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    n_words, capitals = F.size(words), F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    fails = (
        n_words < 200,
        100 * F.size(F.array_distinct(words)).cast("long") < 50 * n_words.cast("long"),
        100 * capitals.cast("long") > 3 * F.length(text).cast("long"),
        text.rlike("[#$%&*|]"),
    )
    return sum((f.cast("int") * (1 << k) for k, f in enumerate(fails)), F.lit(0))


# For every combination of faults, the word with a bit for each set of filters without any of them.
SURVIVES = np.array([sum(1 << s for s in range(SETS) if not s & faults) for faults in range(SETS)], np.uint32)


def bit_totals(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Three words are added to a sum and a carry word with a few bit operations,
    for all bits together. The carries are added in the same way, at twice the value.
    """
    totals, value = np.zeros(SETS, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            odd = a ^ b
            carries.append((a & b) | (odd & c))
            words = np.concatenate([odd ^ c, words[3 * third :]])
        for word in words:
            totals += value * (word >> np.arange(SETS, dtype=np.uint32) & 1).astype(np.int64)
        words, value = np.concatenate([*carries, words[:0]]), 2 * value
    return totals


def weighted_totals(words: np.ndarray, times: np.ndarray) -> np.ndarray:
    """``bit_totals`` with each word taken ``times`` times, by the binary digits of these."""
    digits = range(int(times.max(initial=0)).bit_length())
    return sum((bit_totals(words[times >> d & 1 == 1]) << d for d in digits), np.zeros(SETS, np.int64))


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch["part"].dictionary_encode()
        place = parts.indices.to_numpy()
        order = np.argsort(place, kind="stable")
        ends = np.searchsorted(place[order], np.arange(len(parts.dictionary) + 1))
        words = SURVIVES[batch["faults"].to_numpy()][order]
        times = [batch[c].to_numpy()[order] for c in COUNTED]
        totals = [
            [weighted_totals(words[low:high], t[low:high]) for low, high in zip(ends, ends[1:])] for t in times
        ]
        yield pa.RecordBatch.from_arrays(
            [parts.dictionary, *[pa.array([list(x) for x in t], pa.list_(pa.int64())) for t in totals]],
            ["part", *COUNTED],
        )


def set_survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, every, good, toxic``: documents that survive each set of filters, as arrays of 32.

    Set number ``s`` holds the filters whose bits are set in ``s``. ``good`` and
    ``toxic`` count the labelled documents among ``every``.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    text = F.coalesce("text", F.lit(""))
    marked = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_faults(text).alias("faults"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    marked = marked.groupBy(*marked.columns).agg(F.count("*").alias("n"))
    # A part's copies of a text become one row before they meet those of other parts.
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    copies = marked.groupBy("digest", "part", "faults").agg(
        F.min(F.struct(first.alias("first"), "n", "good", "toxic")).alias("least"),
        F.sum("n").alias("every"), *[F.sum(F.col(c) * F.col("n")).alias(c) for c in COUNTED[1:]],
    ).withColumn("original", F.expr("least.first = min(least.first) OVER (PARTITION BY digest)"))
    own = F.when(F.col("original"), F.col("least.n")).otherwise(0)
    kept = {"every": own, "good": own * F.col("least.good"), "toxic": own * F.col("least.toxic")}
    counts = F.array(
        F.struct("faults", *[kept[c].cast("long").alias(c) for c in COUNTED]),
        F.struct((F.col("faults") + COPY).alias("faults"), *[(F.col(c) - kept[c]).cast("long").alias(c) for c in COUNTED]),
    )
    words = copies.select("part", F.inline(counts)).filter("every > 0")
    sums = words.mapInArrow(_survivors, "part string, " + ", ".join(f"{c} array<long>" for c in COUNTED))
    return sums.groupBy("part").agg(
        *[F.array(*[F.sum(F.col(c)[s]) for s in range(SETS)]).alias(c) for c in COUNTED]
    )


def _steps() -> list[dict]:
    """Every step of every order of the filters: its place, the filter's bit, and the set that went before."""
    steps = []
    for order in map("".join, permutations(FILTERS)):
        bits = [1 << FILTERS.index(f) for f in order]
        steps += [
            {"filter_order": order, "step": k + 1, "bit": bit, "earlier": sum(bits[:k])} for k, bit in enumerate(bits)
        ]
    return steps


def _removed_in_all_orders(survivors: str, bit: int) -> Column:
    """What a filter removes, summed over all orders: each set before it stands in several of them."""
    total = F.lit(0)
    for s in range(SETS):
        if not s & bit:
            orders = factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count())
            total = total + orders * (F.col(survivors)[s] - F.col(survivors)[s | bit])
    return total


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, per language.

    ``docs`` has ``doc_id, text, lang`` and ``labels`` has ``doc_id, quality, toxic``.
    The filters drop documents with under 200 words (A), under half of them
    distinct (B), over 3% capitals A-Z (C), any of ``#$%&*|`` (D), and copies of a
    text with a smaller ``doc_id`` anywhere in the table (E). A null text is empty, a
    null language is the part ``''``, and a null ``doc_id`` counts as the largest.
    An empty table gives no rows.

    One row per ``part, filter_order, step``, with document counts: ``kept`` after
    the step, ``removed`` in it, ``redundant`` (fails the filter but went earlier),
    ``unique_fails`` (fails no other filter), ``good_lost`` and ``toxic_lost`` (removed
    here, by label), and ``shapley`` (removed by the filter, over all orders).
    """
    steps = F.from_json(F.lit(json.dumps(_steps())), "array<struct<filter_order: string, step: int, bit: int, earlier: int>>")
    shares = F.create_map(*[
        x for k in range(len(FILTERS)) for x in (F.lit(1 << k), _removed_in_all_orders("every", 1 << k))
    ])
    parts = set_survivors(docs, labels).withColumn("shares", shares)
    return parts.select("*", F.inline(steps)).withColumn("now", F.col("earlier") + F.col("bit")).selectExpr(
        "part", "filter_order", "step", "every[now] AS kept", "every[earlier] - every[now] AS removed",
        "(every[0] - every[bit]) - (every[earlier] - every[now]) AS redundant",
        f"every[{SETS - 1} - bit] - every[{SETS - 1}] AS unique_fails",
        "good[earlier] - good[now] AS good_lost", "toxic[earlier] - toxic[now] AS toxic_lost", "shares[bit] AS shapley",
    )
