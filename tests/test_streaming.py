"""Streaming jobs: several batches, redeliveries across batches, and resuming."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from salience.plans import streams
from salience.plans.feed import quarantine_line_feed
from salience.streaming import articles, feed, state
from salience.streaming.articles import REVISION_SCHEMA
from salience.streaming.feed import FEED_SCHEMA

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def msg(msg_id, sentence, doc_ref="wire/1", minutes=0, delay_min=1, line_no=0):
    emitted = T0 + dt.timedelta(minutes=minutes)
    return (msg_id, "wire", doc_ref, line_no, sentence, "en", emitted, emitted + dt.timedelta(minutes=delay_min))


# Made-up feed deliveries in arrival order, split into three files.
BATCHES = [
    [msg(1, "the cat sat"), msg(2, "The dog, the cat!"), msg(3, None)],
    [msg(1, "the cat sat", delay_min=5), msg(4, "a dog", doc_ref=None), msg(5, "cat cat", minutes=30)],
    [msg(6, "late the", minutes=0, delay_min=200), msg(2, "The dog, the cat!", delay_min=9), msg(7, "")],
]


def write_file(spark, rows, schema, folder, name):
    """Write ``rows`` as one Parquet file ``folder/name`` (a stream source folder)."""
    tmp = os.path.join(folder + "-tmp", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(os.path.join(tmp, part), os.path.join(folder, name))


def stage(spark, scratch, upto):
    src = os.path.join(scratch, "src")
    for i in range(upto):
        if not os.path.exists(os.path.join(src, f"b{i}.parquet")):
            write_file(spark, BATCHES[i], FEED_SCHEMA, src, f"b{i}.parquet")
    return src


def test_ingest_resumes_without_repeats(spark, scratch):
    work = os.path.join(scratch, "work")
    src = stage(spark, scratch, 2)
    feed.ingest_lines(spark, src, work, file_glob="*.parquet", files_per_batch=1)
    src = stage(spark, scratch, 3)
    lines_dir = feed.ingest_lines(spark, src, work, file_glob="*.parquet", files_per_batch=1)
    got = spark.read.parquet(lines_dir)
    assert sorted(r.msg_id for r in got.collect()) == [1, 2, 5, 6, 7]
    first = {r.msg_id: r.received_at for r in got.collect()}
    assert first[1] == T0 + dt.timedelta(minutes=1)
    bad = spark.read.parquet(os.path.join(work, "quarantine")).collect()
    assert sorted((r.msg_id, r.reason) for r in bad) == [(3, "no_sentence"), (4, "no_document")]


def test_running_counts_ignore_redeliveries(spark, scratch):
    src = stage(spark, scratch, 3)
    counts = feed.running_word_counts(
        spark, src, os.path.join(scratch, "work"), file_glob="*.parquet", files_per_batch=1
    )
    got = {r.word: r.cnt for r in counts.collect()}
    assert got == {"the": 4, "cat": 4, "sat": 1, "dog": 2, "a": 1, "late": 1}


def test_hourly_counts_send_late_lines_aside(spark, scratch):
    src = stage(spark, scratch, 3)
    counts, late = feed.hourly_word_counts(
        spark, src, os.path.join(scratch, "work"), file_glob="*.parquet", files_per_batch=1
    )
    assert [r.msg_id for r in late.collect()] == [6]
    got = {(r.window_start.hour, r.word): r.cnt for r in counts.collect()}
    assert got[(10, "cat")] == 4 and (10, "late") not in got


def test_article_snapshot_and_counts(spark, scratch):
    t = dt.datetime(2026, 1, 1)
    rows = [
        [(1, 10, "wire", "en", "A", "a b", "create", t), (2, 11, "wire", "en", "B", "b c", "create", t)],
        [(3, 10, "wire", "en", "A", "a a", "update", t + dt.timedelta(days=2)),
         (4, 11, "wire", "en", None, None, "delete", t + dt.timedelta(days=2))],
        # An older revision logged late is ignored, also for a deleted article.
        [(5, 10, "wire", "en", "A", "zzz", "update", t + dt.timedelta(days=1)),
         (6, 11, "wire", "en", "B", "old", "update", t + dt.timedelta(days=1))],
    ]
    src = os.path.join(scratch, "revs")
    for i, batch in enumerate(rows):
        write_file(spark, batch, REVISION_SCHEMA, src, f"b{i}.parquet")
    current, counts = articles.maintain_articles(
        spark, src, os.path.join(scratch, "work"), file_glob="*.parquet", files_per_batch=1
    )
    assert [(r.article_id, r.rev_id) for r in current.collect()] == [(10, 3)]
    assert {r.word: r.cnt for r in counts.collect()} == {"a": 2}
    assert F is not None


def test_streams_read_a_table_of_part_files(spark, sf001, scratch):
    """A folder of part files gives the rows of the single file."""
    spark.read.parquet(os.path.join(sf001, "line_feed.parquet")).repartition(3).write.parquet(
        os.path.join(scratch, "line_feed.parquet")
    )
    one, many = (streams.ingest_line_feed(spark, d) for d in (sf001, scratch))
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).isEmpty()


def test_quarantine_of_a_clean_feed_is_empty(spark, scratch):
    write_file(spark, [msg(1, "the cat sat")], FEED_SCHEMA, scratch, "line_feed.parquet")
    assert quarantine_line_feed(spark, scratch).collect() == []


def _redelivered() -> list[tuple]:
    """Made-up deliveries, many of them repeated with other texts, times, documents or collections."""
    draw = random.Random(11)
    rows = []
    for msg_id in range(120):
        emitted = T0 + dt.timedelta(hours=draw.randint(0, 60))
        for _ in range(draw.choice([1, 1, 2, 3])):
            text = draw.choice([None, "", "The cat.", "a dog", f"cat {msg_id}", "dog cat the", "the, the!"])
            sent = emitted + dt.timedelta(hours=draw.choice([0, 0, 0, 1, 30]))
            arrived = sent + dt.timedelta(minutes=draw.choice([1, 7, 170, 185, 2000]), seconds=len(rows))
            rows.append((msg_id, draw.choice(["wire", "web"]), draw.choice(["d/1", "d/2", None]), 1, text, "en", sent, arrived))
    draw.shuffle(rows)
    return rows


JOBS = {
    "lines": lambda s, src, work, **kw: (feed.ingest_lines(s, src, work, **kw), feed.ingested(s, work))[1],
    "invalid lines": lambda s, src, work, **kw: (feed.ingest_lines(s, src, work, **kw), feed.ingested(s, work, "quarantine"))[1],
    "word counts": feed.running_word_counts,
    "collection counts": feed.running_collection_word_counts,
    "hourly counts": lambda *a, **kw: feed.hourly_word_counts(*a, **kw)[0],
    "late lines": feed.late_lines,
    "daily summaries": feed.daily_summaries,
    "daily words": feed.daily_top_words,
}


@pytest.mark.parametrize("job", sorted(JOBS))
def test_batches_do_not_matter(spark, scratch, job):
    """Deliveries in any order, over several batches and a restart, give what one batch gives."""
    rows = _redelivered()
    whole, parts, work = (os.path.join(scratch, name) for name in ("whole", "parts", "work"))
    write_file(spark, rows, FEED_SCHEMA, whole, "all.parquet")
    want = JOBS[job](spark, whole, os.path.join(scratch, "once"), file_glob="*.parquet")
    for files in [(0, 1), (2,)]:
        for k in files:
            write_file(spark, rows[k::3], FEED_SCHEMA, parts, f"b{k}.parquet")
        got = JOBS[job](spark, parts, work, file_glob="*.parquet", files_per_batch=1)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []


def test_sums_are_merged_now_and_then(spark, scratch):
    schema = "word string, cnt long"
    kinds = spark.createDataFrame([], schema).schema
    for batch in range(5):
        rows = [("all", 1), ("once", 1 if batch == 1 else 0), ("gone", [1, 0, -1, 0, 0][batch])]
        state.add_differences(spark.createDataFrame(rows, schema), scratch, kinds, "cnt", batch, merge_every=2)
        state.add_differences(spark.createDataFrame(rows, schema), scratch, kinds, "cnt", batch, merge_every=2)  # replayed
    assert state.subfolders(spark, f"{scratch}/merged") == ["v=000000000001", "v=000000000003"]
    assert {r.word: r.cnt for r in state.read_sums(spark, scratch, kinds, "cnt").collect()} == {"all": 5, "once": 1}
    assert {r.word: r.cnt for r in state.read_sums(spark, scratch, kinds, "cnt", 1).collect()} == {"all": 2, "once": 1, "gone": 1}


def test_a_partition_is_written_to_few_files(spark, scratch):
    rows = spark.range(0, 800, 1, 8).select("id", (F.col("id") % 20).alias("day"), F.lit(0).alias("batch"))
    state.append_batch(rows, f"{scratch}/log", ["day"])
    written = spark.read.parquet(f"{scratch}/log")
    assert written.count() == 800 and len(written.inputFiles()) == 20
