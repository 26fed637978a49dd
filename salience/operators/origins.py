"""Which revision brought in each line of a text.

Consecutive revisions are compared line by line, every pair on its own. A longest
common subsequence of equal lines is carried over from one revision to the next, and
following the carried lines back gives their origin.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salience.functions.text import text_lines
from salience.operators.ranking import positions


def carried_lines(old: Sequence[str], new: Sequence[str]) -> list[int]:
    """For every line of ``new``, the place in ``old`` it is carried over from, or -1.

    Of several longest common subsequences, the one with the earliest places in ``new``
    is taken, then that with the earliest places in ``old``.
    """
    start = next((k for k, (a, b) in enumerate(zip(old, new)) if a != b), min(len(old), len(new)))
    origin = [*range(start), *[-1] * (len(new) - start)]
    old, new = old[start:], new[start:]
    if not old or not new:
        return origin
    numbers = {line: k for k, line in enumerate(dict.fromkeys(old))}
    a, b = np.array([numbers[x] for x in old]), np.array([numbers.get(x, -1) for x in new])
    # best[i, j] is the length for new[i:] and old[j:]; a step from j to j + 1 loses 0 or 1, which is kept as a bit.
    steps = np.zeros((len(b) + 1, (len(a) + 7) // 8), np.uint8)
    best = np.zeros(len(a) + 1, np.int32)
    for i in range(len(b) - 1, -1, -1):
        if b[i] >= 0:
            with_line = np.where(a == b[i], best[1:] + 1, best[:-1])
            best[:-1] = np.maximum.accumulate(with_line[::-1])[::-1]
        steps[i] = np.packbits(best[:-1] > best[1:])

    def length(i: int, j: int) -> int:
        return int(np.unpackbits(steps[i], count=len(a))[j:].sum())

    places = [np.flatnonzero(a == k) for k in range(len(numbers))]
    j, left = 0, int(best[0])
    for i, line in enumerate(b):
        if left == 0:
            break
        if line >= 0:
            later = places[line][np.searchsorted(places[line], j) :]
            if len(later) and 1 + length(i + 1, int(later[0]) + 1) == left:
                origin[start + i] = start + int(later[0])
                j, left = int(later[0]) + 1, left - 1
    return origin


def _carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 64):
            part = batch.slice(low, 64)
            origin = [carried_lines(a or [], b) for a, b in zip(part["old"].to_pylist(), part["new"].to_pylist())]
            yield pa.RecordBatch.from_arrays([part["rev_id"], pa.array(origin, pa.list_(pa.int32()))], ["rev_id", "carried"])


def with_older_text(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(rev_id, new, old)``: the lines of every revision and of the one before it, null for first revisions.

    First revisions join by their own id: by the missing older one, their texts would all meet in one task.
    """
    older = texts.select(F.col("rev_id").alias("old_id"), F.col("new").alias("old"))
    return texts.join(older.join(pairs.select("rev_id", "old_id"), "old_id").drop("old_id"), "rev_id", "left")


def line_origins(revisions: DataFrame) -> DataFrame:
    """``(article_id, line_no, sentence, origin_rev_id, origin_changed_at)`` for the lines of all current articles.

    ``revisions`` has ``article_id, rev_id, changed_at, change, body`` with unique ``rev_id``.
    They apply in order of ``changed_at``, then ``rev_id``. A ``delete`` or a null body has no
    lines, and an article whose last revision is a ``delete`` has no rows.

    Only the two bodies of a comparison meet in one row. What is put together per
    article are line numbers.
    """
    body = F.when(F.col("change") != "delete", F.col("body"))
    placed = positions(revisions.select("article_id", "rev_id", "changed_at", "change"), ["changed_at", "rev_id"], ["article_id"], "turn")
    texts = revisions.select("rev_id", text_lines(body).alias("new"))
    next_one = placed.select("article_id", (F.col("turn") + 1).alias("turn"), F.col("rev_id").alias("old_id"))
    pairs = placed.select("article_id", "turn", "rev_id").join(next_one, ["article_id", "turn"], "left")
    carried = with_older_text(texts, pairs).select("rev_id", "old", "new").mapInArrow(_carry, "rev_id bigint, carried array<int>")

    own = F.struct(F.col("rev_id"), F.col("changed_at"))
    history = placed.join(carried, "rev_id").groupBy("article_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "carried", own.alias("own")))).alias("steps"),
        F.max(F.struct("turn", "rev_id", "change")).alias("last"),
    ).filter("last.change <> 'delete'")
    none = F.array().cast("array<struct<rev_id: bigint, changed_at: timestamp>>")
    origins = F.reduce(
        "steps", none, lambda before, step: F.transform(step["carried"], lambda k: F.when(k < 0, step["own"]).otherwise(before[k]))
    )
    lines = history.select("article_id", F.col("last.rev_id").alias("rev_id"), origins.alias("origins")).join(texts, "rev_id")
    return lines.select("article_id", F.posexplode(F.arrays_zip(F.col("new"), F.col("origins"))).alias("line_no", "line")).select(
        "article_id", "line_no", F.col("line.new").alias("sentence"),
        F.col("line.origins.rev_id").alias("origin_rev_id"), F.col("line.origins.changed_at").alias("origin_changed_at"),
    )
