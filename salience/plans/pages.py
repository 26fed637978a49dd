"""Summaries of stored web pages (``pages``: page_id, url, html).

Pages are turned into text lines with built-in regular expressions only (no
fetching and no HTML parser in Python): scripts, styles and navigation are
dropped, and only the ``<article>`` element is kept when a page has one, with
its own header and asides. Other pages lose theirs, as those hold the site's
name and menus. Block tags become line ends, remaining tags are removed,
common entities are decoded, and lines are trimmed with blank ones dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salience.plans.summarize import summarize_per_group
from salience.sources.tables import read_table

# Elements whose content is never page text, and those that are only inside an article.
DROPPED_ELEMENTS = ("script", "style", "nav", "noscript")
SITE_ELEMENTS = ("header", "footer", "aside", "form")
# Tags that end a line of text.
BLOCK_TAGS = "p|div|header|footer|aside|form|br|h[1-6]|li|tr|section|article|blockquote|pre|ul|ol|table|title"
# Character entities decoded after tags are removed.
ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def html_text(html: str | Column) -> Column:
    """The visible text of a page, one line per block."""
    h = F.col(html) if isinstance(html, str) else html
    without = lambda tags, page: F.regexp_replace(page, rf"(?is)<({'|'.join(tags)})\b.*?</\1\s*>", "\n")
    h = without(DROPPED_ELEMENTS, F.regexp_replace(h, r"(?is)<!--.*?-->", ""))
    article = F.regexp_extract(h, r"(?is)<article\b[^>]*>(.*)</article\s*>", 1)
    h = F.when(article != "", article).otherwise(without(SITE_ELEMENTS, h))
    h = F.regexp_replace(h, f"(?i)</?({BLOCK_TAGS})\\b[^>]*>", "\n")
    h = F.regexp_replace(h, r"(?s)<[^>]*>", "")
    for entity, char in ENTITIES:
        h = F.regexp_replace(h, entity, char)
    return h


def page_lines(pages: DataFrame) -> DataFrame:
    """``(page_id, line_no, sentence)``: trimmed, non-blank text lines of every page."""
    pieces = F.split(html_text("html"), r"\r\n|\r|\n", -1)
    trimmed = F.transform(pieces, lambda p: F.trim(F.regexp_replace(p, r"[ \t ]+", " ")))
    kept = F.filter(trimmed, lambda p: p != "")
    return pages.select("page_id", F.posexplode(kept).alias("line_no", "sentence"))


def page_text_summary(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Every page's N best text lines under the page's own word counts."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "html"])
    lines = page_lines(pages)
    out = summarize_per_group(
        lines, ["page_id", "line_no"], ["page_id"], n, order_ids=["line_no"], null_groups=False
    )
    return out.select("page_id", "rank", "line_no", "score", "sentence")
