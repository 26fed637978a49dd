"""Column expressions for the text rules shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.

Two tokenizers exist on purpose. Counting lowercases a line, deletes the
ignored punctuation and splits on space, tab, LF, CR and form feed. Scoring
looks up the *raw* tokens of a line, split on those characters plus vertical
tab, with case and punctuation kept. A token such as ``The`` or ``cat,``
therefore never finds a count; that is the summarizer's defined behaviour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CRLF, a lone CR or a lone LF.
LINE_END = r"\r\n|\r|\n"
# Characters that separate counted words: space, tab, LF, CR, form feed.
COUNT_DELIMITERS = r"[ \t\n\r\f]+"
# Characters that separate raw scoring tokens: the above plus vertical tab.
SCORE_DELIMITERS = r"[ \t\n\x0B\f\r]+"
# Characters that counting deletes, wherever they stand: '.', ',' and '!'.
IGNORED_PUNCTUATION = ("[.,!]",)

BYTE_ORDER_MARK = "﻿"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_lines(text: str | Column) -> Column:
    """Array of the lines of a text.

    Lines end at CRLF, CR or LF; a final line end adds no line; null or empty
    text has no lines; blank lines inside the text are kept.
    """
    t = col_of(text)
    last = F.when(t.endswith("\r\n"), 2).when(t.endswith("\n") | t.endswith("\r"), 1).otherwise(0)
    body = F.substring(t, 1, F.length(t) - last)
    # Splitting at one plain character takes a fraction of the time of a regular expression.
    for end in ("\r\n", "\r"):
        body = F.replace(body, F.lit(end), F.lit("\n"))
    return F.when(t.isNull() | (t == ""), F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))


def strip_bom(text: str | Column) -> Column:
    """Drop one leading byte-order mark, as a text-file reader does."""
    t = col_of(text)
    return F.when(t.startswith(BYTE_ORDER_MARK), F.substring(t, 2, 1 << 30)).otherwise(t)


def delete_patterns(text: str | Column, patterns: Sequence[str] = IGNORED_PUNCTUATION) -> Column:
    """Delete every match of each regular expression, in list order."""
    out = col_of(text)
    for p in patterns:
        out = F.regexp_replace(out, p, "")
    return out


def normalize_for_counting(
    text: str | Column,
    lowercase: bool = True,
    patterns: Sequence[str] = IGNORED_PUNCTUATION,
) -> Column:
    """Lowercase (Unicode, locale-free) and delete the ignored characters."""
    out = col_of(text)
    if lowercase:
        out = F.lower(out)
    return delete_patterns(out, patterns)


def split_nonempty(text: str | Column, delimiters: str) -> Column:
    """Split on runs of the delimiter class and drop the empty edge pieces."""
    return F.array_remove(F.split(F.coalesce(col_of(text), F.lit("")), delimiters, -1), "")


def counted_words(
    text: str | Column,
    lowercase: bool = True,
    patterns: Sequence[str] = IGNORED_PUNCTUATION,
) -> Column:
    """Array of the words that counting takes from a line (never empty words)."""
    return split_nonempty(normalize_for_counting(text, lowercase, patterns), COUNT_DELIMITERS)


def raw_tokens(text: str | Column) -> Column:
    """Array of the raw tokens that scoring looks up (never empty tokens)."""
    return split_nonempty(text, SCORE_DELIMITERS)


def may_be_counted(token: str | Column) -> Column:
    """False for tokens that no counted word equals: those with an uppercase letter or ignored punctuation."""
    t = col_of(token)
    return (t == F.lower(t)) & ~t.rlike("|".join(IGNORED_PUNCTUATION))


def segment_array(text: str | Column) -> Column:
    """Array of sentence segments of a text.

    A break follows every '.', '!' or '?' that is followed by spaces or tabs
    (those are dropped), and at every line end. Pieces are trimmed of spaces
    and tabs and empty pieces dropped. Abbreviations are not special.
    """
    marked = F.regexp_replace(F.coalesce(col_of(text), F.lit("")), r"([.!?])[ \t]+", "$1\n")
    pieces = F.split(marked, LINE_END, -1)
    trimmed = F.transform(pieces, lambda p: F.regexp_replace(p, r"^[ \t]+|[ \t]+\z", ""))
    return F.filter(trimmed, lambda p: p != "")
