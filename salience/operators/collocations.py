"""Neighbouring words that occur together more often than chance explains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salience.functions.text import counted_words
from salience.plans.workspace import checkpointed


def count_pairs(lines: DataFrame, by: Sequence[str], col: str = "sentence") -> DataFrame:
    """``(*by, first_word, second_word, cnt)``: occurrences of two counted words directly after one another."""
    words = lines.select(*by, counted_words(col).alias("words"))
    before_last = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.arrays_zip(
        F.slice("words", F.lit(1), before_last).alias("first_word"), F.slice("words", F.lit(2), before_last).alias("second_word")
    )
    return words.select(*by, F.inline(pairs)).groupBy(*by, "first_word", "second_word").agg(F.count("*").alias("cnt"))


def collocations(
    lines: DataFrame, by: Sequence[str], col: str = "sentence", least: int = 3, significance: float = 10.83
) -> DataFrame:
    """``(*by, first_word, second_word, cnt, g2)`` for the significant pairs of every group.

    A pair is tested with the log-likelihood ratio ``g2`` of its 2x2 table (is the first
    word this one, is the second that one), and kept if it occurs at least ``least``
    times, more often than expected, and ``g2`` reaches ``significance`` (10.83 is a
    level of 0.001). The group columns are never null.

    Lines are read once: how often a word comes first or second adds up from the
    pair counts, and only pairs that occur often enough look these totals up.
    """
    by = list(by)
    pairs = checkpointed(count_pairs(lines, by, col))
    firsts = pairs.groupBy(*by, "first_word").agg(F.sum("cnt").alias("first_total"))
    seconds = pairs.groupBy(*by, "second_word").agg(F.sum("cnt").alias("second_total"))
    total = pairs.groupBy(*by).agg(F.sum("cnt").alias("total"))
    often = pairs.filter(F.col("cnt") >= least)
    table = often.join(firsts, [*by, "first_word"]).join(seconds, [*by, "second_word"])
    table = table.join(total, by)

    rows = F.col("first_total"), F.col("total") - F.col("first_total")
    columns = F.col("second_total"), F.col("total") - F.col("second_total")
    both = F.col("cnt")
    observed = (
        (both, rows[0] - both),
        (columns[0] - both, rows[1] - columns[0] + both),
    )

    def expected(r: int, c: int) -> F.Column:
        return rows[r].cast("double") * columns[c].cast("double") / F.col("total")

    terms = [
        F.when(observed[r][c] > 0, observed[r][c] * F.log(observed[r][c] / expected(r, c))).otherwise(0.0)
        for r in (0, 1) for c in (0, 1)
    ]
    scored = table.withColumn("g2", 2 * (terms[0] + terms[1] + terms[2] + terms[3]))
    return scored.filter((both > expected(0, 0)) & (F.col("g2") >= significance)).select(
        *by, "first_word", "second_word", "cnt", "g2"
    )
