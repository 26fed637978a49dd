"""Summaries that don't repeat themselves.

Lines are chosen one after another: the next one is the line whose words that no
chosen line has yet are the most frequent in total. What a line can add only
shrinks as more lines are chosen, so an old figure is an upper bound of the new one.
Each pass over the corpus therefore hands a short list of the best lines of every
group to one small task, which goes on choosing from it for as long as no line
outside can be better. Few passes choose many lines, and the result is the same as
if every line were scored again after each choice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salience.functions.text import may_be_counted, raw_tokens
from salience.operators.counting import count_tokens
from salience.operators.ranking import top_n_per_group
from salience.operators.scoring import least_sent_count, lookup_word_counts
from salience.plans.workspace import checkpointed, fresh_dir


# Up to so many chosen or short-listed lines are sent to every task.
FEW_LINES = 100_000


def _stored(rows: DataFrame) -> DataFrame:
    path = fresh_dir(rows.sparkSession, "coverage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _renamed(rows: DataFrame, keys: Sequence[str], others: Sequence[str] = ()) -> DataFrame:
    return rows.select(*[F.col(c).alias(f"_{c}") for c in keys], *others)


def _same(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Equality of ``keys`` with the renamed ones of the other side; null equals null."""
    return reduce(and_, [rows[c].eqNullSafe(F.col(f"_{c}")) for c in keys])


def _sent_if_few(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= FEW_LINES else rows


def _choose(ids: list[str], keep: list[str], short_list: int):
    """Choose lines of one group's short list; the last line of a full list is the best of those outside."""

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        left = int(rows["_left"].iloc[0])
        words: dict[tuple, dict[str, int]] = {}
        places: dict[tuple, int] = {}
        for row in rows[[*ids, "_place", "word", "cnt"]].itertuples(index=False):
            line = tuple(row[: len(ids)])
            places[line] = row[-3]
            words.setdefault(line, {})[row[-2]] = row[-1]
        outside = next((line for line, place in places.items() if place > short_list), None)
        bound = None if outside is None else (-sum(words.pop(outside).values()), outside)
        chosen = []
        while words and len(chosen) < left:
            cost, line = min((-sum(w.values()), line) for line, w in words.items())
            if cost == 0 or (bound is not None and (cost, line) > bound):
                break
            covered = words.pop(line)
            chosen.append((*line, -cost, len(chosen)))
            for other in words.values():
                for word in covered.keys() & other.keys():
                    del other[word]
        out = pd.DataFrame(chosen, columns=[*ids, "gain", "_turn"])
        for name in keep:
            out[name] = rows[name].iloc[0]
        out["_left"] = left - len(chosen)
        return out[[*keep, *ids, "gain", "_turn", "_left"]]

    return choose


def _known_words(lines: DataFrame, ids: list[str], by: list[str], col: str) -> DataFrame:
    """``(*by, *ids, word, cnt)``: the distinct raw tokens of every line that are counted words of its group.

    The most frequent words are found in place, so few tokens are shuffled.
    """
    counts = checkpointed(count_tokens(lines, by, col))
    least = least_sent_count(counts)
    tokens = lines.select(*by, *ids, F.explode(F.array_distinct(raw_tokens(col))).alias("word"))
    looked = lookup_word_counts(tokens, F.broadcast(counts.filter(F.col("cnt") >= least)), "word", by)
    if least == 1:
        return _stored(looked.filter("cnt > 0"))
    looked = _stored(looked.filter((F.col("cnt") > 0) | may_be_counted("word")))
    rare = lookup_word_counts(looked.filter("cnt = 0").drop("cnt"), counts.filter(F.col("cnt") < least), "word", by)
    return looked.filter("cnt > 0").union(_stored(rare.filter("cnt > 0")))


def summarize_by_coverage(
    lines: DataFrame, ids: Sequence[str], by: Sequence[str], n: int = 5, col: str = "sentence", short_list: int = 50
) -> DataFrame:
    """At most ``n`` lines of every group of ``by`` that together cover its most frequent words.

    A line's gain is the count, within its group, of each distinct raw token that no
    line chosen before has (0 for tokens that are no counted word). The largest gain
    is chosen next, ties by the smallest ``ids`` (never null), until ``n`` lines are
    chosen or no line has a gain. Returns ``(*by, *ids, gain, rank, col)`` with
    ``rank`` in order of choice. Null group values form their own group. ``short_list``
    is how many lines of a group one task looks at; it doesn't change the result.
    """
    ids, by = list(ids), list(by)
    if n < 0:
        raise ValueError("n is the number of lines to choose, 0 or more")
    if not n:
        return lines.select(*by, *ids, F.lit(0).cast("bigint").alias("gain"), F.lit(1).alias("rank"), col).limit(0)
    known = _known_words(lines, ids, by, col)
    group_kinds = ", ".join(f"`{c}` {known.schema[c].dataType.simpleString()}" for c in [*by, *ids])

    chosen, covered, passes = None, None, 0
    while True:
        rest = known if covered is None else known.join(_sent_if_few(covered), _same(known, [*by, "word"]), "left_anti")
        gains = rest.groupBy(*by, *ids).agg(F.sum("cnt").alias("_gain"))
        best = top_n_per_group(gains, by, short_list + 1, [F.desc("_gain"), *ids], "_place")
        if chosen is None:
            best = best.withColumn("_left", F.lit(n))
        else:
            best = best.join(_renamed(chosen, by, ["_left"]).groupBy(*[f"_{c}" for c in by]).agg(F.min("_left").alias("_left")), _same(best, by))
        best = checkpointed(best.filter("_left > 0").select(*[F.col(c).alias(f"_{c}") for c in [*by, *ids]], "_place", "_left"))
        short = checkpointed(rest.join(_sent_if_few(best), _same(rest, [*by, *ids])).select(*by, *ids, "word", "cnt", "_place", "_left"))
        new = short.groupBy(*by).applyInPandas(_choose(ids, by, short_list), f"{group_kinds}, gain bigint, _turn int, _left int")
        new = checkpointed(new.withColumn("_pass", F.lit(passes)))
        # Words of the chosen lines: as many as these few lines have.
        picked = short.join(_renamed(new, [*by, *ids]), _same(short, [*by, *ids]), "left_semi")
        picked = _renamed(picked, [*by, "word"]).distinct()
        covered = checkpointed(picked if covered is None else covered.union(picked))
        chosen = new if chosen is None else checkpointed(chosen.union(new))
        passes += 1
        if new.filter("_left > 0").isEmpty():
            break
    ranked = checkpointed(_renamed(top_n_per_group(chosen, by, n, ["_pass", "_turn"]), [*by, *ids], ["gain", "rank"]))
    return lines.join(_sent_if_few(ranked), _same(lines, [*by, *ids])).select(*by, *ids, "gain", "rank", col)
