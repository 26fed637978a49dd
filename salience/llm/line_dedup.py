"""Removing passages that repeat across a corpus, line by line.

A passage is a run of whole lines with at least 50 words. Every text is read
in windows: from each line on, and up to each line, the shortest run of lines
with that many words. Any longer passage is made up of such windows, so it
repeats exactly where all of them do, whatever text surrounds it.

Windows are matched by 128 bits of their SHA-256 digests. One that stands at
an earlier place too is cut out; each stays at its first place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A passage has at least this many words; shorter repeats stay.
PASSAGE_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def line_windows(text: str) -> Column:
    """Array of the windows of a text column: first line, last line and digest."""
    lines = F.split(F.col(text), "\n", -1)
    # The line of every word. A line never needs more words than a passage has.
    words = F.flatten(F.transform(lines, lambda line, k: F.array_repeat(k, F.least(F.regexp_count(line, F.lit(WORD)), F.lit(PASSAGE_WORDS)))))

    def spans(at: Column) -> Column:
        line = lambda k: F.get(at, k)
        last = lambda k: k + (PASSAGE_WORDS - 1)
        edge = lambda k: (line(k - 1) < line(k)) | (line(last(k)) < line(last(k) + 1)) | (k == 0) | (last(k) == F.size(at) - 1)
        begins = F.filter(F.sequence(F.lit(0), F.greatest(F.size(at) - PASSAGE_WORDS, F.lit(0))), edge)
        found = F.transform(begins, lambda k: F.struct(line(k).alias("start"), line(last(k)).alias("end")))
        return F.when(F.size(at) >= PASSAGE_WORDS, F.array_distinct(found))

    def digested(digests: Column) -> Column:
        digest = lambda s: F.sha2(F.array_join(F.slice(digests, s["start"] + 1, s["end"] - s["start"] + 1), ""), 256)
        return F.transform(
            _let(words, spans),
            lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.unhex(F.substring(digest(s), 1, 32)).alias("digest")),
        )

    return _let(F.transform(lines, lambda line: F.sha2(line, 256)), digested)


def _merged(windows: Column) -> Column:
    """Passages made up of sorted windows that overlap or follow each other."""
    # Windows in the order of their first lines are in the order of their last lines too.
    apart = lambda k: F.coalesce(F.get(windows, k - 1)["end"] + 1 < F.get(windows, k)["start"], F.lit(True))
    starts = F.filter(windows, lambda _, k: apart(k))["start"]
    ends = F.filter(windows, lambda _, k: apart(k + 1))["end"]
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))


def _without(text: Column, passages: Column) -> Column:
    """The lines of ``text`` before, between and after the passages."""

    def kept(lines: Column) -> Column:
        low = lambda k: F.coalesce(F.get(passages, k - 1)["end"] + 1, F.lit(0))
        high = lambda k: F.coalesce(F.get(passages, k)["start"], F.size(lines))
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(passages)), lambda k: F.slice(lines, low(k) + 1, high(k) - low(k))))

    return F.array_join(_let(F.split(text, "\n", -1), kept), "\n")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text_col``, and ``removed_passages``.

    A repeat stays in the document with the smallest id that holds it, at its
    first place there (a null id comes first). ``removed_passages`` counts the
    passages cut out. Every row is returned, with all its columns: a text
    without repeats is unchanged, a null one stays null, and one made of
    repeats only becomes empty. Rows that are equal in id and text count as one
    document. A column ``removed_passages`` that ``docs`` has already is
    replaced.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"),
    )
    windows = rows.filter("text is not null").select("id", "text_hash", F.inline(line_windows("text")))
    place = lambda line: F.struct("id", "text_hash", line.alias("line"))
    repeated = (
        windows.groupBy("digest")
        .agg(F.min(place(F.col("start"))).alias("first"), F.max(place(F.col("start"))).alias("last"))
        .filter("first <> last")
        .select("digest", "first", F.hash("digest").alias("key"))
    )
    # The second key gives both sides an exchange, so a very common window can be split.
    # A window that overlaps its own first place is part of what stays.
    removed = (
        windows.withColumn("key", F.hash("digest"))
        .join(repeated, ["key", "digest"]).filter(place(2 * F.col("start") - F.col("end")) > F.col("first"))
        .groupBy(F.col("id").alias("from_id"), F.col("text_hash").alias("from_hash"))
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("windows"))
        .select("from_id", "from_hash", _let(F.col("windows"), _merged).alias("passages"))
    )
    same = F.col("id").eqNullSafe(F.col("from_id")) & (F.col("text_hash") == F.col("from_hash"))
    joined = rows.join(removed, same, "left")
    text = F.when(F.col("passages").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("passages")))
    return joined.select(
        *[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != "removed_passages"],
        F.coalesce(F.size("passages"), F.lit(0)).alias("removed_passages"),
    )
