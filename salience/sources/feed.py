"""The line feed: one row per delivered message, redeliveries included.

A line is a distinct ``msg_id``. A message is taken from its earliest
delivery (deliveries arriving at the same time are copies of each other), so
the choice does not depend on the order rows are read in even if a
redelivery carries different content. Deduplication is one ``min_by``
aggregation keyed by ``msg_id``, partial before the shuffle, so copies that
land in the same input split are merged before they travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salience.plans.workspace import fresh_dir
from salience.sources.tables import read_table, spread

FEED_COLUMNS = (
    "msg_id",
    "collection",
    "doc_ref",
    "line_no",
    "sentence",
    "lang",
    "emitted_at",
    "received_at",
)


def distinct_messages(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per ``msg_id`` with ``columns`` taken from its earliest delivery."""
    cols = [c for c in columns if c != "msg_id"]
    if not cols:
        return feed.select("msg_id").distinct()
    first = feed.groupBy("msg_id").agg(
        F.min_by(F.struct(*cols), F.col("received_at")).alias("_first")
    )
    return first.select("msg_id", *[F.col(f"_first.{c}").alias(c) for c in cols])


def feed_lines(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("collection", "sentence")
) -> DataFrame:
    """``(msg_id, *columns)``: every message once, read with only those columns."""
    cols = ["msg_id", *[c for c in columns if c != "msg_id"]]
    raw = read_table(spark, tables_dir, "line_feed", [*cols, "received_at"] if "received_at" not in cols else cols)
    return distinct_messages(raw, cols)


def stored_feed_lines(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("collection", "sentence")
) -> DataFrame:
    """``feed_lines`` written to the shared folder and read from there.

    For jobs that read the lines more than once (to count, to score and to fetch text):
    repeated deliveries are then removed once, and each later read takes only the
    columns it needs.
    """
    path = fresh_dir(spark, "feed-lines")
    lines = feed_lines(spark, tables_dir, columns)
    lines.write.parquet(path)
    return spread(spark.read.schema(lines.schema).parquet(path))


def utc_day(ts: str = "emitted_at") -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))
