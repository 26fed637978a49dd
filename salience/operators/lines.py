"""Turning text columns into sentence rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salience.functions.text import segment_array, text_lines


def split_lines(
    docs: DataFrame,
    text_col: str = "text",
    line_col: str = "line_no",
    sentence_col: str = "sentence",
) -> DataFrame:
    """One row per line of ``text_col``, keeping every other column.

    Lines end at CRLF, CR or LF; a final line end adds none; null or empty
    text gives no rows; blank lines are kept and lines are returned unchanged.
    ``line_no`` counts from 0 within the row. This is a narrow ``Generate``:
    no shuffle, and the text column itself is not carried past it.
    """
    others = [c for c in docs.columns if c != text_col]
    return docs.select(
        *others,
        F.posexplode(text_lines(text_col)).alias(line_col, sentence_col),
    )


def segment_sentences(
    docs: DataFrame,
    text_col: str = "text",
    seg_col: str = "seg_no",
    sentence_col: str = "sentence",
) -> DataFrame:
    """One row per sentence segment of ``text_col``, keeping the other columns.

    A segment ends after '.', '!' or '?' followed by spaces or tabs, and at
    every line end; segments are trimmed of spaces and tabs and empty ones are
    dropped. ``seg_no`` counts from 0 in text order.
    """
    others = [c for c in docs.columns if c != text_col]
    return docs.select(
        *others,
        F.posexplode(segment_array(text_col)).alias(seg_col, sentence_col),
    )
