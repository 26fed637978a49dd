"""Streaming upserts of the article revision log.

The revision log is read as a stream. Each micro-batch is merged into a
snapshot table that keeps the current revision of every article: a newer
revision replaces the stored one, a revision older than the stored one is
ignored, and a delete is kept as a tombstone so that an older revision
logged later cannot bring the article back. Readers drop the tombstones.

The word counts of the current articles are maintained by difference: for
each article whose current revision changed in the batch, the counts of the
new body are added and those of the replaced body subtracted, and words
whose count reaches 0 leave the table.

Snapshot and counts are bucket tables (see :mod:`salience.streaming.state`):
the snapshot is bucketed by article and the counts by word, and a batch
reads and rewrites only the buckets it touches, each as a new version keyed
by the batch id. A replayed batch reads the versions from before it and
rewrites the same folders, so no revision is ever applied twice. A counts
bucket that empties keeps one marker row (null word) so that its new,
empty version is still found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from salience.operators.counting import count_tokens
from salience.operators.lines import split_lines
from salience.plans.summarize import summarize_per_group
from salience.sources.articles import latest_revisions, revision_order
from salience.streaming import state
from salience.streaming.feed import run_available

REVISION_SCHEMA = StructType(
    [
        StructField("rev_id", LongType()),
        StructField("article_id", LongType()),
        StructField("collection", StringType()),
        StructField("lang", StringType()),
        StructField("title", StringType()),
        StructField("body", StringType()),
        StructField("change", StringType()),
        StructField("changed_at", TimestampType()),
    ]
)
COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("cnt", LongType())])
DEFAULT_BUCKETS = 64


def read_revision_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The Parquet revision files of ``folder`` as a stream.

    With ``file_glob``, only the files and folders of part files in it that match.
    """
    reader = spark.readStream.schema(REVISION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob in the path matches single files and folders of part files alike.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}" if file_glob else folder)


def _body_counts(rows: DataFrame, sign: int) -> DataFrame:
    alive = rows.filter(F.col("change") != "delete").select("article_id", "body")
    counts = count_tokens(split_lines(alive, "body"), ())
    return counts.select("word", (F.col("cnt") * sign).alias("cnt"))


def maintain_articles(
    spark: SparkSession,
    source: str,
    work: str,
    with_counts: bool = True,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> tuple[DataFrame, DataFrame]:
    """Stream the revision log into the snapshot (and counts) tables.

    Returns ``(current articles, word counts)`` as of the last batch.
    """
    snap_dir, counts_dir = f"{work}/snapshot", f"{work}/counts"
    columns = REVISION_SCHEMA.fieldNames()

    def process(batch: DataFrame, batch_id: int) -> None:
        incoming = latest_revisions(batch.select(*columns)).select(*columns)
        incoming = incoming.withColumn("bucket", state.bucket_of("article_id", buckets)).persist()
        # At most ``buckets`` values reach the driver.
        touched = [r[0] for r in incoming.select("bucket").distinct().collect()]
        previous = state.read_buckets(spark, snap_dir, REVISION_SCHEMA, touched, batch_id)
        merged = latest_revisions(previous.unionByName(incoming.drop("bucket"))).select(*columns)
        state.write_buckets(merged.withColumn("bucket", state.bucket_of("article_id", buckets)), snap_dir, batch_id)
        if with_counts:
            _update_counts(incoming.drop("bucket"), previous, batch_id)
        incoming.unpersist()

    def _update_counts(incoming: DataFrame, previous: DataFrame, batch_id: int) -> None:
        old = previous.select(
            "article_id", revision_order().alias("_old"), F.col("body").alias("_old_body"),
            F.col("change").alias("_old_change"),
        )
        newer = incoming.withColumn("_new", revision_order()).join(old, "article_id", "left").filter(
            F.col("_old").isNull() | (F.col("_new") > F.col("_old"))
        )
        added = _body_counts(newer, 1)
        replaced = _body_counts(
            newer.filter(F.col("_old").isNotNull()).select(
                "article_id", F.col("_old_body").alias("body"), F.col("_old_change").alias("change")
            ),
            -1,
        )
        delta = (
            added.unionByName(replaced).groupBy("word").agg(F.sum("cnt").alias("cnt"))
            .withColumn("bucket", state.bucket_of("word", buckets)).persist()
        )
        touched = [r[0] for r in delta.select("bucket").distinct().collect()]
        before = state.read_buckets(spark, counts_dir, COUNT_SCHEMA, touched, batch_id).filter(
            F.col("word").isNotNull()
        ).withColumn("bucket", state.bucket_of("word", buckets))
        after = (
            before.unionByName(delta)
            .groupBy("bucket", "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
            .filter(F.col("cnt") != 0)
        )
        markers = delta.select("bucket").distinct().select(
            F.lit(None).cast("string").alias("word"), F.lit(0).cast("bigint").alias("cnt"), "bucket"
        )
        state.write_buckets(after.select("word", "cnt", "bucket").unionByName(markers), counts_dir, batch_id)
        delta.unpersist()

    run_available(read_revision_stream(spark, source, file_glob, files_per_batch), process, f"{work}/checkpoint")
    snapshot = state.read_buckets(spark, snap_dir, REVISION_SCHEMA)
    current = snapshot.filter(F.col("change") != "delete").drop("change")
    counts = state.read_buckets(spark, counts_dir, COUNT_SCHEMA).filter(F.col("word").isNotNull())
    return current, counts


SUMMARY_SCHEMA = StructType(
    [
        StructField("article_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("rev_id", LongType()),
        StructField("rank", IntegerType()),
        StructField("line_no", IntegerType()),
        StructField("score", LongType()),
        StructField("sentence", StringType()),
    ]
)


def _newest(rows: DataFrame) -> DataFrame:
    """The summary rows of each article's latest revision."""
    latest = F.max(revision_order()).over(Window.partitionBy("article_id"))
    return rows.withColumn("_latest", latest).filter(revision_order() == F.col("_latest")).drop("_latest")


def maintain_summaries(
    spark: SparkSession,
    source: str,
    work: str,
    n: int = 3,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the ``n`` best lines of every current article while revisions stream in.

    A batch summarizes only the articles for which it has a later revision than the
    stored one, and appends their new summaries, which replace the old ones for
    readers. An article that is deleted or has no lines leaves one row without a
    rank, which tells what revision was applied last; readers leave it out.
    """
    base, columns = f"{work}/summaries", REVISION_SCHEMA.fieldNames()

    def process(batch: DataFrame, batch_id: int) -> None:
        incoming = latest_revisions(batch.select(*columns)).select(*columns).persist()
        stored = state.read_merged(spark, base, SUMMARY_SCHEMA, lambda rows: rows, batch_id - 1)
        applied = stored.join(incoming.select("article_id"), "article_id", "left_semi").groupBy("article_id").agg(
            F.max(revision_order()).alias("applied")
        )
        newer = incoming.join(applied, "article_id", "left").filter(
            F.col("applied").isNull() | (revision_order() > F.col("applied"))
        )
        lines = split_lines(newer.filter(F.col("change") != "delete").select("article_id", "body"), "body")
        best = summarize_per_group(
            lines, ["article_id", "line_no"], ["article_id"], n, order_ids=["line_no"], null_groups=False
        )
        rows = newer.select("article_id", "changed_at", "rev_id").join(best, "article_id", "left")
        state.append_changes(rows, base, SUMMARY_SCHEMA, _newest, batch_id)
        incoming.unpersist()

    run_available(read_revision_stream(spark, source, file_glob, files_per_batch), process, f"{work}/checkpoint")
    return state.read_merged(spark, base, SUMMARY_SCHEMA, _newest).filter(F.col("rank").isNotNull())
