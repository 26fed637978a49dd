"""Word counting: the normalizing tokenizer and the count table.

The count is term frequency (every occurrence counts), taken with a partial
aggregation before the shuffle, so even the most frequent word is combined
map-side and never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salience.functions.text import (
    IGNORED_PUNCTUATION,
    counted_words,
    delete_patterns,
)
from salience.operators.ranking import positions


def lowercase_text(lines: DataFrame, col: str = "sentence", out: str = "lowered") -> DataFrame:
    """Lowercase a text column (Unicode rules, independent of locale)."""
    return lines.withColumn(out, F.lower(F.col(col)))


def strip_patterns(
    lines: DataFrame,
    col: str = "sentence",
    patterns: Sequence[str] = IGNORED_PUNCTUATION,
    out: str = "stripped",
) -> DataFrame:
    """Delete every match of the patterns, inside words too, adding nothing."""
    return lines.withColumn(out, delete_patterns(col, patterns))


def tokenize_words(
    lines: DataFrame,
    keep: Sequence[str],
    col: str = "sentence",
    lowercase: bool = True,
    patterns: Sequence[str] = IGNORED_PUNCTUATION,
) -> DataFrame:
    """One row per counted word: ``(*keep, pos, word)`` with ``pos`` from 0."""
    return lines.select(
        *keep, F.posexplode(counted_words(col, lowercase, patterns)).alias("pos", "word")
    )


def count_tokens(
    lines: DataFrame,
    by: Sequence[str] = (),
    col: str = "sentence",
    lowercase: bool = True,
    patterns: Sequence[str] = IGNORED_PUNCTUATION,
) -> DataFrame:
    """``(*by, word, cnt)``: occurrences of each word, per group of ``by``.

    Null group values form their own group. Words compare as exact bytes.
    """
    words = lines.select(*by, F.explode(counted_words(col, lowercase, patterns)).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(
    lines: DataFrame,
    col: str = "sentence",
    lowercase: bool = True,
    patterns: Sequence[str] = IGNORED_PUNCTUATION,
) -> DataFrame:
    """The corpus word-count table ``(word, cnt)``, unsorted."""
    return count_tokens(lines, (), col, lowercase, patterns)


def sort_word_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``pos``: each word's place from 0 in ascending byte order of word.

    Spark compares binary-collated strings by their UTF-8 bytes, which is the
    order of the original count output ('Z' before 'a', 'z' before 'é').
    """
    return positions(counts, ["word"], by=by, name="pos")
