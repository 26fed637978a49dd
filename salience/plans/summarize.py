"""Summaries: count words, score every line, keep the best lines.

These compose the operators into the summarizer's jobs. The score of a line
never involves its text beyond tokenizing it; the N best lines are chosen on
``(ids, score)`` alone and only those N rows fetch their text back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salience.functions.text import IGNORED_PUNCTUATION
from salience.operators.counting import count_tokens
from salience.operators.ranking import top_n, top_n_per_group
from salience.operators.scoring import line_scores, own_line_scores

# Up to so many chosen lines, their ids are handed to the scan that fetches their text.
FETCHED_BY_ID = 10_000


def _order(ids: Sequence[str]) -> list:
    return [F.desc("score"), *[F.asc(i) for i in ids]]


def _with_text(
    best: DataFrame, lines: DataFrame, ids: Sequence[str], text_cols: Sequence[str], bounded: bool
) -> DataFrame:
    """Join the chosen rows back to their text on the unique line ids.

    A bounded top-N (at most ``FETCHED_BY_ID`` rows, the result itself) is
    computed once and held as a small local table. Its id values then filter
    the text side; Spark pushes those filters below the line split into the
    scan, where Parquet row-group statistics skip everything that cannot
    hold a chosen line, so the text is not read in full a second time.
    """
    extra = [c for c in text_cols if c not in best.columns]
    if not bounded:
        return lines.select(*ids, *extra).join(best, list(ids), "inner")
    spark = best.sparkSession
    chosen = best.collect()
    local = spark.createDataFrame(chosen, best.schema)
    keep = F.lit(True)
    for i in ids:
        keep = keep & F.col(i).isin(sorted({r[i] for r in chosen}))
    text = lines.filter(keep).select(*ids, *extra)
    return text.join(F.broadcast(local), list(ids), "inner")


def summarize_with_counts(
    lines: DataFrame,
    counts: DataFrame,
    ids: Sequence[str],
    n: int = 10,
    order_ids: Sequence[str] | None = None,
    col: str = "sentence",
    normalize: bool = False,
    text_cols: Sequence[str] | None = None,
) -> DataFrame:
    """The ``n`` best lines under a supplied count table ``(word, cnt)``.

    Returns ``(*ids, score, rank, sentence)``; ties break by ascending
    ``order_ids`` (default ``ids``). ``n = 0`` gives none, ``n < 0`` all.
    """
    order_ids = list(order_ids or ids)
    keep = list(dict.fromkeys([*ids, *order_ids]))
    scores = line_scores(lines, counts, keep, (), col, normalize)
    best = top_n(scores, n, _order(order_ids))
    bounded = 0 < n <= FETCHED_BY_ID
    return _with_text(best, lines, ids, text_cols or [col], bounded)


def summarize(
    lines: DataFrame,
    ids: Sequence[str],
    n: int = 10,
    order_ids: Sequence[str] | None = None,
    col: str = "sentence",
    lowercase: bool = True,
    patterns: Sequence[str] = IGNORED_PUNCTUATION,
    normalize: bool = False,
    text_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Count a corpus, then summarize it with its own counts (one lazy plan)."""
    counts = count_tokens(lines, (), col, lowercase, patterns)
    return summarize_with_counts(lines, counts, ids, n, order_ids, col, normalize, text_cols)


def summarize_per_group(
    lines: DataFrame,
    ids: Sequence[str],
    by: Sequence[str],
    n: int = 3,
    order_ids: Sequence[str] | None = None,
    col: str = "sentence",
    counts_by: Sequence[str] | None = None,
    text_cols: Sequence[str] | None = None,
    null_groups: bool = True,
) -> DataFrame:
    """The ``n`` best lines of every group of ``by``, with ``rank`` per group.

    Counts are taken per ``counts_by`` (default ``by``: each group scores
    with its own counts); pass ``()`` to score every group with corpus-wide
    counts. Null group values form their own group; pass
    ``null_groups=False`` when the group columns are never null.
    """
    by = list(by)
    counts_by = list(by if counts_by is None else counts_by)
    order_ids = list(order_ids or ids)
    keep = list(dict.fromkeys([*ids, *order_ids, *by, *counts_by]))
    if counts_by and counts_by == by:
        scores = own_line_scores(lines, keep, by, col, null_groups)
    else:
        scores = line_scores(lines, count_tokens(lines, counts_by, col), keep, counts_by, col, null_groups=null_groups)
    best = top_n_per_group(scores, by, n, _order(order_ids))
    return _with_text(best, lines, ids, text_cols or [col], bounded=False)
