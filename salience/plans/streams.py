"""Streaming jobs run to the end of the available input.

Each function streams one table of ``tables_dir`` through a checkpointed
``foreachBatch`` job into fresh folders under the shared folder, then returns
the job's final result. Pointing the same job at a growing folder of feed
files and keeping its work folder resumes it where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salience.plans.workspace import fresh_dir
from salience.streaming import articles, feed

FEED = "line_feed.parquet"
REVISIONS = "article_revisions.parquet"


def ingest_line_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into a lines table, each valid message once."""
    work = fresh_dir(spark, "ingest")
    feed.ingest_lines(spark, tables_dir, work, file_glob=FEED)
    return feed.ingested(spark, work)


def stream_running_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into a running word-count table."""
    return feed.running_word_counts(spark, tables_dir, fresh_dir(spark, "running-counts"), file_glob=FEED)


def stream_word_counts_per_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into running word counts of every collection."""
    return feed.running_collection_word_counts(
        spark, tables_dir, fresh_dir(spark, "collection-counts"), file_glob=FEED
    )


def stream_hourly_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into word counts per hour of emission, late lines left out."""
    counts, _ = feed.hourly_word_counts(spark, tables_dir, fresh_dir(spark, "hourly"), file_glob=FEED)
    return counts


def stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed lines that come too late for their hour in the hourly stream."""
    late = feed.late_lines(spark, tables_dir, fresh_dir(spark, "late"), file_glob=FEED)
    return late.select("msg_id", "window_start", "emitted_at", "received_at")


def stream_daily_summary(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each UTC day's N best feed lines, emitted as the day closes."""
    out = feed.daily_summaries(spark, tables_dir, fresh_dir(spark, "daily-summary"), n, file_glob=FEED)
    return out.select("day", "msg_id", "score", "sentence", "rank")


def stream_daily_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each UTC day's K most frequent words, emitted as the day closes."""
    out = feed.daily_top_words(spark, tables_dir, fresh_dir(spark, "daily-words"), k, file_glob=FEED)
    return out.select("day", "word", "cnt", "rank")


def latest_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the revision log into a snapshot of current articles."""
    current, _ = articles.maintain_articles(
        spark, tables_dir, fresh_dir(spark, "articles"), with_counts=False, file_glob=REVISIONS
    )
    return current.select("article_id", "rev_id", "collection", "lang", "title", "body", "changed_at")


def article_word_counts_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the revision log, keeping the current articles' word counts by difference."""
    _, counts = articles.maintain_articles(
        spark, tables_dir, fresh_dir(spark, "article-counts"), file_glob=REVISIONS
    )
    return counts.select("word", F.col("cnt").cast("bigint"))


def article_summaries_incremental(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Stream the revision log, summarizing only the articles that each batch changes."""
    out = articles.maintain_summaries(spark, tables_dir, fresh_dir(spark, "article-summaries"), n, file_glob=REVISIONS)
    return out.select("article_id", "rank", "line_no", "score", "sentence")
