"""Streaming jobs over the line feed.

The feed is read with ``readStream`` under its declared schema and processed
by ``foreachBatch`` sinks with a checkpoint, so a stopped job resumes where
it left off. Each micro-batch:

1. collapses the deliveries of a message inside the batch (the earliest
   delivery wins);
2. looks its messages up in the job's log of accepted deliveries. A message
   seen for the first time enters; one that was delivered even earlier than
   the accepted delivery takes its place; all others change nothing;
3. does the job's own work on these changes. A replaced delivery comes with
   ``sign`` -1, so its words are taken back and its line leaves its table.

The result therefore doesn't depend on how deliveries fall into batches. The
lookup reads two narrow columns of the log.

All writes are keyed by the batch id (see :mod:`salience.streaming.state`),
so replaying a batch neither loses nor repeats a line.

Event-time rules are explicit in the data: a line belongs to the UTC hour
(or day) of ``emitted_at`` and is late when its first delivery arrived at or
after the window's end plus the allowed lateness. Since the feed arrives in
arrival order, the largest ``received_at`` seen so far acts as the
watermark: a window whose end plus lateness lies at or before it is closed
and is emitted. Only a delivery that changes a closed window corrects it later.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from salience.functions.text import counted_words
from salience.operators.counting import count_tokens
from salience.operators.ranking import top_n_per_group
from salience.plans.summarize import summarize_per_group
from salience.sources.feed import FEED_COLUMNS, distinct_messages, utc_day
from salience.streaming import state

FEED_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("collection", StringType()),
        StructField("doc_ref", StringType()),
        StructField("line_no", IntegerType()),
        StructField("sentence", StringType()),
        StructField("lang", StringType()),
        StructField("emitted_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)
BATCH = StructField("batch", LongType())
TAKEN_BACK_SCHEMA = StructType(
    [StructField("msg_id", LongType()), StructField("received_at", TimestampType()), BATCH]
)
LINE_SCHEMA = StructType([*FEED_SCHEMA.fields, StructField("day", DateType()), StructField("batch", LongType())])
COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("cnt", LongType())])
COLLECTION_COUNT_SCHEMA = StructType([StructField("collection", StringType()), *COUNT_SCHEMA.fields])
HOUR_COUNT_SCHEMA = StructType(
    [StructField("window_start", TimestampType()), StructField("word", StringType()), StructField("cnt", LongType())]
)
WATERMARK_SCHEMA = StructType([StructField("watermark", TimestampType())])

DAY_LINE_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("sentence", StringType()),
        StructField("day", DateType()),
        BATCH,
    ]
)
LATE_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("window_start", TimestampType()),
        StructField("emitted_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("sign", LongType()),
    ]
)

DEFAULT_LATENESS = timedelta(hours=2)


def _days(spark: SparkSession, base: str) -> list[str]:
    """The ``day=`` partitions present under a folder, as ISO date strings."""
    return [n[4:] for n in state.subfolders(spark, base) if n.startswith("day=")]


def utc_hour_start(ts: str = "emitted_at") -> F.Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(F.col(ts)) / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    )


def read_feed_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The Parquet feed files of ``folder`` as a stream.

    With ``file_glob``, only the files and folders of part files in it that match.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob in the path matches single files and folders of part files alike.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}" if file_glob else folder)


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


@contextmanager
def message_changes(
    batch: DataFrame, batch_id: int, log_dir: str, keep: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """The deliveries by which this batch changes the set of messages, with ``day`` and ``sign``.

    ``sign`` is 1 for a delivery that is accepted and -1 for one it replaces, of
    which the columns ``keep`` are known (the others are null). Each message is
    in the set once, with the earliest delivery of this batch and all before it.
    """
    spark = batch.sparkSession
    kept = [f for f in FEED_SCHEMA.fields if f.name in ("msg_id", "received_at", *keep)]
    log = state.read_log(spark, log_dir, StructType([*kept, BATCH])).filter(F.col("batch") < batch_id)
    # The batch is read by several writes; keep it for the length of the batch.
    messages = distinct_messages(batch, FEED_COLUMNS).persist()
    known = log.select("msg_id", "received_at").join(messages.select("msg_id"), "msg_id", "left_semi")
    known = known.groupBy("msg_id").agg(F.min("received_at").alias("before"))
    accepted = messages.join(known, "msg_id", "left").filter("before IS NULL OR received_at < before").persist()
    state.append_batch(accepted.select(*[f.name for f in kept], F.lit(batch_id).cast("bigint").alias("batch")), log_dir)
    changes = accepted.drop("before").withColumn("sign", F.lit(1).cast("bigint"))
    replaced = accepted.filter("before IS NOT NULL").select("msg_id", F.col("before").alias("received_at"))
    if not replaced.isEmpty():
        old = log.drop("batch").join(replaced, ["msg_id", "received_at"]).withColumn("sign", F.lit(-1).cast("bigint"))
        changes = changes.unionByName(old, allowMissingColumns=True)
    yield changes.withColumn("day", utc_day()).withColumn("batch", F.lit(batch_id).cast("bigint"))
    accepted.unpersist()
    messages.unpersist()


def _word_changes(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """How much the count of each word, per group of ``by``, changes."""
    words = changes.select(*by, "sign", F.explode(counted_words("sentence")).alias("word"))
    return words.groupBy(*by, "word").agg(F.sum("sign").alias("cnt")).filter("cnt <> 0")


def _standing(lines: DataFrame, taken_back: DataFrame) -> DataFrame:
    """Lines whose delivery was not replaced by an earlier one."""
    return lines.join(taken_back.select("msg_id", "received_at"), ["msg_id", "received_at"], "left_anti")


def ingest_lines(spark: SparkSession, source: str, work: str, file_glob: str | None = None, files_per_batch: int | None = None) -> str:
    """Keep each valid feed line once in a lines table partitioned by emitted day.

    Valid lines have a sentence and a document. The others go to a
    quarantine table with the reason. Returns the lines table's folder; it and the
    quarantine may hold deliveries replaced later, which :func:`ingested` leaves out.
    """
    lines_dir, quarantine_dir = f"{work}/lines", f"{work}/quarantine"

    def process(batch: DataFrame, batch_id: int) -> None:
        with message_changes(batch, batch_id, f"{work}/seen") as changes:
            fresh = changes.filter("sign = 1").drop("sign")
            ok = F.col("sentence").isNotNull() & F.col("doc_ref").isNotNull()
            state.append_batch(fresh.filter(ok), lines_dir, ["day"])
            reason = F.when(F.col("sentence").isNull(), "no_sentence").otherwise("no_document")
            bad = fresh.filter(~ok).select("msg_id", reason.alias("reason"), "received_at", "day", "batch")
            state.append_batch(bad, quarantine_dir, ["day"])
            state.append_batch(changes.filter("sign = -1").select("msg_id", "received_at", "batch"), f"{work}/taken_back")

    run_available(read_feed_stream(spark, source, file_glob, files_per_batch), process, f"{work}/checkpoint")
    return lines_dir


def ingested(spark: SparkSession, work: str, table: str = "lines") -> DataFrame:
    """The ``lines`` or the ``quarantine`` that ``ingest_lines`` keeps in ``work``, as they stand."""
    reason = [StructField("reason", StringType())]
    columns = LINE_SCHEMA.fields if table == "lines" else [*TAKEN_BACK_SCHEMA.fields[:2], *reason]
    lines = state.read_log(spark, f"{work}/{table}", StructType(columns))
    names = [f.name for f in columns if f.name not in ("day", "batch")]
    return _standing(lines, state.read_log(spark, f"{work}/taken_back", TAKEN_BACK_SCHEMA)).select(*names)


def _running_counts(
    spark: SparkSession, source: str, work: str, schema: StructType, file_glob: str | None, files_per_batch: int | None
) -> DataFrame:
    by = [c for c in schema.fieldNames() if c not in ("word", "cnt")]

    def process(batch: DataFrame, batch_id: int) -> None:
        with message_changes(batch, batch_id, f"{work}/seen", ["sentence", *by]) as changes:
            state.add_differences(_word_changes(changes, by), f"{work}/counts", schema, "cnt", batch_id)

    run_available(read_feed_stream(spark, source, file_glob, files_per_batch), process, f"{work}/checkpoint")
    return state.read_sums(spark, f"{work}/counts", schema, "cnt")


def running_word_counts(
    spark: SparkSession, source: str, work: str, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Keep a word-count table over every distinct line received, updated per batch."""
    return _running_counts(spark, source, work, COUNT_SCHEMA, file_glob, files_per_batch)


def running_collection_word_counts(
    spark: SparkSession, source: str, work: str, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the word counts of each collection, as summaries of a live feed need them."""
    return _running_counts(spark, source, work, COLLECTION_COUNT_SCHEMA, file_glob, files_per_batch)


def _advance_watermark(spark: SparkSession, base: str, batch_id: int, batch: DataFrame):
    """Store and return the largest arrival time seen up to this batch (a scalar)."""
    previous = state.read_version(spark, base, batch_id - 1, WATERMARK_SCHEMA)
    seen = batch.select(F.max("received_at").alias("watermark"))
    mark = previous.unionByName(seen).agg(F.max("watermark").alias("watermark"))
    state.write_version(mark, base, batch_id)
    return state.read_version(spark, base, batch_id, WATERMARK_SCHEMA).first()["watermark"]


def _window_changes(changes: DataFrame, lateness: timedelta) -> tuple[DataFrame, DataFrame]:
    """Changes on time and late ones, with the ``window_start`` and ``closes`` of their hour."""
    placed = changes.withColumn("window_start", utc_hour_start()).withColumn("closes", _hour_closes(lateness))
    return placed.filter("received_at < closes"), placed.filter("received_at >= closes")


def _hour_closes(lateness: timedelta) -> F.Column:
    return F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")


def hourly_word_counts(
    spark: SparkSession,
    source: str,
    work: str,
    lateness: timedelta = DEFAULT_LATENESS,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Word counts per UTC hour of emission, closing each hour after ``lateness``.

    Returns ``(counts, late)``: the counts of every hour (closed hours as
    emitted, with any later correction, and hours still open at the end of the
    input as they stand), and the late lines sent to the side table.
    """
    open_dir, closed_dir = f"{work}/open", f"{work}/closed"

    def process(batch: DataFrame, batch_id: int) -> None:
        with message_changes(batch, batch_id, f"{work}/seen", ["sentence", "emitted_at"]) as changes:
            on_time, late = _window_changes(changes, lateness)
            state.add_differences(late, f"{work}/late", LATE_SCHEMA, "sign", batch_id)
            previous = state.read_version(spark, open_dir, batch_id - 1, HOUR_COUNT_SCHEMA)
            merged = previous.unionByName(_word_changes(on_time, ["window_start"])).groupBy("window_start", "word").agg(
                F.sum("cnt").alias("cnt")
            ).filter("cnt <> 0")
            limit = _advance_watermark(spark, f"{work}/watermark", batch_id, batch)
            is_closed = F.lit(False) if limit is None else _hour_closes(lateness) <= F.lit(limit)
            # An hour is emitted whole when it closes; what changes it later is emitted as a difference.
            state.append_batch(merged.filter(is_closed).withColumn("batch", F.lit(batch_id).cast("bigint")), closed_dir)
            state.write_version(merged.filter(~is_closed), open_dir, batch_id)

    run_available(read_feed_stream(spark, source, file_glob, files_per_batch), process, f"{work}/checkpoint")
    closed = state.read_log(spark, closed_dir, HOUR_COUNT_SCHEMA).select(*HOUR_COUNT_SCHEMA.fieldNames())
    counts = closed.unionByName(state.latest_version(spark, open_dir, HOUR_COUNT_SCHEMA))
    counts = counts.groupBy("window_start", "word").agg(F.sum("cnt").alias("cnt")).filter("cnt <> 0")
    return counts, state.read_sums(spark, f"{work}/late", LATE_SCHEMA, "sign").drop("sign")


def late_lines(
    spark: SparkSession,
    source: str,
    work: str,
    lateness: timedelta = DEFAULT_LATENESS,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The lines that come too late for their hour, without counting any words."""

    def process(batch: DataFrame, batch_id: int) -> None:
        with message_changes(batch, batch_id, f"{work}/seen", ["emitted_at"]) as changes:
            _, late = _window_changes(changes, lateness)
            state.add_differences(late, f"{work}/late", LATE_SCHEMA, "sign", batch_id)

    run_available(read_feed_stream(spark, source, file_glob, files_per_batch), process, f"{work}/checkpoint")
    return state.read_sums(spark, f"{work}/late", LATE_SCHEMA, "sign").drop("sign")


def _daily_job(
    spark: SparkSession,
    source: str,
    work: str,
    emit: Callable[[DataFrame], DataFrame],
    out_schema: StructType,
    lateness: timedelta,
    file_glob: str | None,
    files_per_batch: int | None,
) -> DataFrame:
    """Collect each UTC day's on-time lines; when the day closes, ``emit`` its result.

    A delivery that changes the lines of a day emitted before has it emitted
    again, in place of the earlier result.
    """
    lines_dir, out_dir, emitted_dir, back_dir = f"{work}/lines", f"{work}/out", f"{work}/emitted", f"{work}/taken_back"
    allowed = F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")
    closes = F.timestamp_micros((F.unix_date("day").cast("bigint") + 1) * F.lit(86_400_000_000)) + allowed
    emitted_schema = StructType([StructField("day", DateType()), BATCH])

    def lines_of(days: list, upto: int) -> DataFrame:
        lines = state.read_log(spark, lines_dir, DAY_LINE_SCHEMA).filter(F.col("day").isin(days) & (F.col("batch") <= upto))
        back = state.read_log(spark, back_dir, TAKEN_BACK_SCHEMA).filter(F.col("batch") <= upto)
        return _standing(lines, back).select("msg_id", "sentence", "day")

    def emitted_before(batch_id: int) -> set[str]:
        log = state.read_log(spark, emitted_dir, emitted_schema).filter(F.col("batch") < batch_id)
        return {str(r["day"]) for r in log.select("day").distinct().collect()}  # one row per day

    def process(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("bigint").alias("batch")
        with message_changes(batch, batch_id, f"{work}/seen", ["emitted_at"]) as changes:
            on_time = changes.filter(F.col("received_at") < closes)
            state.append_batch(on_time.filter("sign = 1").select(*DAY_LINE_SCHEMA.fieldNames()), lines_dir, ["day"])
            state.append_batch(on_time.filter("sign = -1").select("msg_id", "received_at", "batch"), back_dir)
            changed = {str(r["day"]) for r in on_time.select("day").distinct().collect()}
        limit = _advance_watermark(spark, f"{work}/watermark", batch_id, batch)
        if limit is None:
            return
        # Day folders are listed, not scanned: one entry per day.
        before = emitted_before(batch_id)
        days = [d for d in _days(spark, lines_dir) if d not in before or d in changed]
        closed = spark.createDataFrame([(d,) for d in days], "day string").select(F.to_date("day").alias("day"))
        closed = [r["day"] for r in closed.filter(closes <= F.lit(limit)).collect()]
        if closed:
            state.append_batch(emit(lines_of(closed, batch_id)).withColumn("batch", number), out_dir, ["day"])
            done = spark.createDataFrame([(d,) for d in closed], "day date").withColumn("batch", number)
            state.append_batch(done, emitted_dir)

    run_available(read_feed_stream(spark, source, file_glob, files_per_batch), process, f"{work}/checkpoint")
    last = state.read_log(spark, emitted_dir, emitted_schema).groupBy("day").agg(F.max("batch").alias("batch"))
    done = state.read_log(spark, out_dir, StructType([*out_schema.fields, BATCH])).join(F.broadcast(last), ["day", "batch"])
    # Days still open when the input ends are reported as they stand.
    pending = sorted(set(_days(spark, lines_dir)) - emitted_before(1 << 62))
    names = out_schema.fieldNames()
    return done.select(*names).unionByName(emit(lines_of(pending, 1 << 62)).select(*names))


def daily_summaries(
    spark: SparkSession,
    source: str,
    work: str,
    n: int = 5,
    lateness: timedelta = DEFAULT_LATENESS,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Each UTC day's N best lines under that day's own word counts."""

    def emit(lines: DataFrame) -> DataFrame:
        out = summarize_per_group(lines, ["msg_id"], ["day"], n)
        return out.select("day", "msg_id", "score", "sentence", "rank")

    schema = StructType([
        StructField("day", DateType()), StructField("msg_id", LongType()), StructField("score", LongType()),
        StructField("sentence", StringType()), StructField("rank", IntegerType()),
    ])
    return _daily_job(spark, source, work, emit, schema, lateness, file_glob, files_per_batch)


def daily_top_words(
    spark: SparkSession,
    source: str,
    work: str,
    k: int = 10,
    lateness: timedelta = DEFAULT_LATENESS,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Each UTC day's K most frequent words, ties by byte order of word."""

    def emit(lines: DataFrame) -> DataFrame:
        counts = count_tokens(lines, ["day"])
        top = top_n_per_group(counts, ["day"], k, [F.desc("cnt"), F.asc("word")])
        return top.select("day", "word", "cnt", "rank")

    schema = StructType([
        StructField("day", DateType()), StructField("word", StringType()),
        StructField("cnt", LongType()), StructField("rank", IntegerType()),
    ])
    return _daily_job(spark, source, work, emit, schema, lateness, file_glob, files_per_batch)


__all__ = [
    "FEED_SCHEMA",
    "counted_words",
    "daily_summaries",
    "daily_top_words",
    "hourly_word_counts",
    "ingest_lines",
    "ingested",
    "late_lines",
    "running_collection_word_counts",
    "running_word_counts",
]
