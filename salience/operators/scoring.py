"""Scoring lines against a word-count table.

A line's score is the sum, over its raw tokens, of the count of the
byte-equal word (0 when there is none); repeats add and blank lines score 0.

The lookup is an equi-join of token rows with the count table on the word.
Spark broadcasts the count table when its measured size allows, and falls
back to a shuffle join for a vocabulary too large to broadcast. There, every
occurrence of a very frequent word lands in one partition, which adaptive
execution splits into several tasks. It can do so only if both sides are
shuffled for the join itself, so the join also compares a hash of the word,
which the aggregation behind a fresh count table was not partitioned on.

Groups that are scored with their own counts need no lookup while one task can hold
their text: it is counted and scored in one place, and only the text travels. For larger
groups the most frequent words go to every task, and only the few other tokens travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salience.functions.text import (
    IGNORED_PUNCTUATION,
    counted_words,
    may_be_counted,
    raw_tokens,
)
from salience.operators.counting import count_tokens
from salience.plans.workspace import checkpointed

# Characters of text that a group may have to be counted and scored by one task.
GROUP_CHARS = 4_000_000
# Characters of text that one task gets on average, so that it can sort the words in memory.
TASK_CHARS = 8_000_000
# Rows of a count table that may be sent to every task.
SENT_WORDS = 500_000


def split_words(lines: DataFrame, keep: Sequence[str], col: str = "sentence") -> DataFrame:
    """One row per raw scoring token: ``(*keep, pos, token)``, ``pos`` from 0.

    Tokens split on space, tab, LF, VT, FF and CR with case and punctuation
    kept; no empty token is produced, so blank lines give no rows.
    """
    return lines.select(*keep, F.posexplode(raw_tokens(col)).alias("pos", "token"))


def lookup_word_counts(
    tokens: DataFrame,
    counts: DataFrame,
    token_col: str = "token",
    by: Sequence[str] = (),
    null_groups: bool = True,
) -> DataFrame:
    """Attach ``cnt`` to every token row: the count of the byte-equal word
    within the same ``by`` group, 0 when there is none.

    ``counts`` has ``(*by, word, cnt)`` with one row per group and word.
    With ``null_groups`` a null group value matches a null one (null-safe
    equality); pass False when the group columns are never null, which keeps
    the join keys plain columns.
    """
    by = list(by)

    def same(left, right):
        return left.eqNullSafe(right) if null_groups else left == right

    table = counts.select(
        *[F.col(b).alias(f"_cb_{b}") for b in by],
        F.col("word").alias("_cw"),
        F.xxhash64("word").alias("_ch"),
        F.col("cnt").cast("bigint").alias("_cc"),
    )
    cond = [tokens[token_col] == table["_cw"], F.xxhash64(tokens[token_col]) == table["_ch"]]
    cond += [same(tokens[b], table[f"_cb_{b}"]) for b in by]
    return tokens.join(table, cond, "left").withColumn("cnt", F.coalesce("_cc", F.lit(0)).cast("bigint")).drop(
        "_cc", "_cw", "_ch", *[f"_cb_{b}" for b in by]
    )


def line_scores(
    lines: DataFrame,
    counts: DataFrame,
    ids: Sequence[str],
    by: Sequence[str] = (),
    col: str = "sentence",
    normalize: bool = False,
    null_groups: bool = True,
) -> DataFrame:
    """``(*ids, *by, score)`` for every line, without the text.

    A line without tokens keeps one row with a null token, so it scores 0
    and needs no join to come back. With ``normalize`` the line is tokenized
    the way counting does (lowercase, ignored punctuation deleted).
    """
    ids, by = list(ids), list(by)
    keep = ids + [b for b in by if b not in ids]
    words = counted_words(col, True, IGNORED_PUNCTUATION) if normalize else raw_tokens(col)
    tokens = lines.select(*keep, F.explode_outer(words).alias("token"))
    looked = lookup_word_counts(tokens, counts, "token", by, null_groups=null_groups)
    return looked.groupBy(*keep).agg(F.sum("cnt").cast("bigint").alias("score"))


def least_sent_count(counts: DataFrame) -> int:
    """The count from which on words are frequent enough to be sent to every task.

    At most ``SENT_WORDS`` rows of ``counts`` have it; it is 1 if all of them may be sent.
    """
    sizes = counts.groupBy(F.floor(F.log2("cnt")).alias("size")).agg(F.count(F.lit(1)).alias("n")).collect()
    least, sent = max((r["size"] for r in sizes), default=-1) + 1, 0
    for size, n in sorted(map(tuple, sizes), reverse=True):
        sent += n
        if sent > SENT_WORDS:
            return 1 << least
        least = size
    return 1


def _large_group_scores(lines: DataFrame, ids: Sequence[str], by: Sequence[str], col: str, null_groups: bool) -> DataFrame:
    """``own_line_scores`` of groups of any size."""
    keep = list(ids) + [b for b in by if b not in ids]
    counts = checkpointed(count_tokens(lines, by, col))
    least = least_sent_count(counts)
    frequent = F.broadcast(counts.filter(F.col("cnt") >= least))
    tokens = lines.select(*keep, F.explode_outer(raw_tokens(col)).alias("token"))
    looked = lookup_word_counts(tokens, frequent, "token", by, null_groups).select(*keep, "cnt")
    if least > 1:
        rest = lookup_word_counts(tokens.filter(may_be_counted("token")), frequent, "token", by, null_groups).filter("cnt = 0").drop("cnt")
        rare = lookup_word_counts(rest, counts.filter(F.col("cnt") < least), "token", by, null_groups)
        looked = looked.union(rare.select(*keep, "cnt"))
    return looked.groupBy(*keep).agg(F.sum("cnt").cast("bigint").alias("score"))


def own_line_scores(
    lines: DataFrame, ids: Sequence[str], by: Sequence[str], col: str = "sentence", null_groups: bool = True
) -> DataFrame:
    """``(*ids, *by, score)`` for every line, scored with the word counts of its own group of ``by``.

    The text of a group of up to ``GROUP_CHARS`` characters goes to one task, which counts its
    words and scores its lines. Larger groups are counted and scored by many tasks.
    """
    ids, by = list(ids), list(by)
    keep = ids + [b for b in by if b not in ids]
    sizes = lines.groupBy(*[F.col(b).alias(f"_lb_{b}") for b in by]).agg(F.sum(F.length(col)).alias("_size")).transform(checkpointed)
    large = sizes.filter(F.col("_size") > GROUP_CHARS).drop("_size")
    chars = sizes.filter(F.col("_size") <= GROUP_CHARS).agg(F.sum("_size")).first()[0] or 0
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, chars // TASK_CHARS)
    is_large = [lines[b].eqNullSafe(large[f"_lb_{b}"]) for b in by]
    small = lines.join(F.broadcast(large), is_large, "left_anti").withColumn("_group", F.xxhash64(*by))
    small = small.select("_group", *keep, col).repartition(tasks, "_group")
    # Every line gives its words as they are counted, and its tokens as they are looked up.
    rows = small.withColumn("_counted", F.explode(F.array(F.lit(1), F.lit(0))))
    found = F.when(F.col("_counted") == 1, counted_words(col)).otherwise(raw_tokens(col))
    rows = rows.select("_group", *keep, "_counted", F.explode_outer(found).alias("token"))
    count = F.sum("_counted").over(Window.partitionBy("token", "_group", *by))
    rows = rows.withColumn("cnt", F.when(F.col("token").isNotNull(), count)).filter("_counted = 0")
    scores = rows.groupBy("_group", *keep).agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("score")).drop("_group")
    if large.isEmpty():
        return scores
    rest = lines.join(F.broadcast(large), is_large, "left_semi")
    return scores.union(_large_group_scores(rest, ids, by, col, null_groups))


def table_line_scores(lines: DataFrame, counts: DataFrame, ids: Sequence[str], table: str, col: str = "sentence") -> DataFrame:
    """``(*ids, table, score)`` for every line, scored with the one of many count tables that its column ``table`` names.

    ``counts`` has ``(table, word, cnt)``, and each table fits into one task. The lines of a table go
    to as many tasks as their text needs, each with a copy of the table, so no tokens are shuffled.
    """
    ids = list(ids)
    sizes = checkpointed(lines.groupBy(table).agg(F.coalesce(F.sum(F.length(col)), F.lit(0)).alias("_size")))
    chars = sizes.agg(F.sum("_size")).first()[0] or 0
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, chars // TASK_CHARS)
    # One short row per table.
    blocks = F.broadcast(sizes.select(table, (F.floor(F.col("_size") / GROUP_CHARS) + 1).alias("_blocks")))
    texts = lines.join(blocks, table).select(table, F.pmod(F.xxhash64(*ids), "_blocks").alias("_block"), *ids, F.col(col).alias("_text"), F.lit(None).cast("bigint").alias("cnt"))
    words = counts.join(blocks, table).select(
        table, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)).alias("_block"),
        *[F.lit(None).cast(lines.schema[i].dataType).alias(i) for i in ids], F.col("word").alias("_text"), "cnt",
    )
    rows = texts.union(words).repartition(tasks, table, "_block")
    found = F.when(F.col("cnt").isNull(), raw_tokens("_text")).otherwise(F.array("_text"))
    rows = rows.select(table, "_block", *ids, "cnt", F.explode_outer(found).alias("token"))
    count = F.max("cnt").over(Window.partitionBy("token", table, "_block"))
    rows = rows.withColumn("_count", F.when(F.col("token").isNotNull(), count)).filter("cnt IS NULL")
    return rows.groupBy(table, "_block", *ids).agg(F.coalesce(F.sum("_count"), F.lit(0)).cast("bigint").alias("score")).drop("_block")


def score_sentences(
    lines: DataFrame,
    counts: DataFrame,
    ids: Sequence[str],
    by: Sequence[str] = (),
    col: str = "sentence",
    normalize: bool = False,
) -> DataFrame:
    """Every line of ``lines`` with a ``score`` column; exactly one row per line.

    ``ids`` must identify a line uniquely; duplicate texts stay separate rows.
    Only ids travel through the token explode, join and sum; the sentence
    text joins back once at the end.
    """
    scores = line_scores(lines, counts, ids, by, col, normalize).select(*ids, "score")
    return lines.join(scores, list(ids), "inner")


def _best_first(ids: Sequence[str]) -> list:
    return [F.desc("score"), *[F.asc(i) for i in ids]]


def sort_sentences(scored: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Every scored line with ``pos``: its place from 0, best first, ties by ids."""
    from salience.operators.ranking import positions

    return positions(scored, _best_first(ids), name="pos")


def top_sentences(scored: DataFrame, ids: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` scored lines best first, with ``rank`` from 1 (``n < 0``: all)."""
    from salience.operators.ranking import top_n

    return top_n(scored, n, _best_first(ids))


def top_sentences_per_group(
    scored: DataFrame, ids: Sequence[str], by: Sequence[str], n: int = 10
) -> DataFrame:
    """The first ``n`` scored lines of every group of ``by``, with ``rank`` per group."""
    from salience.operators.ranking import top_n_per_group

    return top_n_per_group(scored, by, n, _best_first(ids))
