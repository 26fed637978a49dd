"""The physical plans keep the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from salience.functions.text import text_lines
from salience.operators.counting import count_tokens, word_count
from salience.operators.ranking import top_n, top_n_per_group
from salience.operators.origins import with_older_text
from salience.operators.scoring import line_scores, own_line_scores, table_line_scores
from salience.plans import conversations, documents, feed


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scoring_stays_in_the_jvm(spark, sf001):
    plan = plan_of(documents.documents_score_sentences(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_counting_reads_only_the_text_and_combines_map_side(spark, sf001):
    plan = plan_of(documents.documents_word_count(spark, sf001))
    assert "ReadSchema: struct<text:string>" in plan
    assert "partial_count" in plan


def test_per_group_top_n_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(documents.documents_summarize_per_document(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_n_text_fetch_is_pushed_into_the_scan(spark, sf001):
    plan = plan_of(documents.documents_summarize(spark, sf001))
    assert "PushedFilters: [In(doc_id" in plan


def test_feed_dedupe_aggregates_partially(spark, sf001):
    plan = plan_of(feed.feed_word_counts(spark, sf001))
    assert "partial_min_by" in plan or "partial_" in plan
    assert "EvalPython" not in plan


def test_scoring_with_own_counts_splits_a_hot_word(spark):
    """Both join sides are shuffled for the join, as splitting a skewed partition needs."""
    lines = spark.range(0, 20_000, 1, 8).select(F.col("id"), F.lit("the the the the the the a").alias("sentence"))
    lines = lines.withColumn("sentence", F.concat_ws(" ", "sentence", F.col("id").cast("string")))
    settings = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        scores = line_scores(lines, word_count(lines), ["id"])
        assert scores.filter("score > 0").count() == 20_000
        scores.collect()
        assert "skew=true" in scores._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_conversation_tokens_do_not_carry_their_line(spark, sf001):
    plan = plan_of(conversations.conversation_summaries(spark, sf001))
    carried = re.findall(r", \[([^\[\]]*)\], true, \[token", plan)
    assert carried and not any("sentence" in columns for columns in carried)


def test_feed_text_is_deduplicated_once(spark, sf001):
    """Jobs that read the feed's lines several times read them from one deduplicated copy."""
    for job in (feed.feed_summary, feed.feed_summary_per_document, feed.collection_default_summaries, feed.missed_token_rate):
        assert "min_by" not in plan_of(job(spark, sf001))


def test_any_n_is_limited_before_the_shuffle(spark):
    rows = spark.range(0, 50_000, 1, 8).select("id", (F.col("id") % 3).alias("kind"))
    best = top_n_per_group(rows, ["kind"], 12_000, [F.desc("id")])
    assert "WindowGroupLimit" in plan_of(best) and best.count() == 36_000
    first = top_n(rows, 12_000, [F.desc("id")])
    assert [r["rank"] for r in first.orderBy("rank").filter("rank in (1, 12000)").collect()] == [1, 12_000]
    assert first.count() == 12_000 and top_n(rows, 0, ["id"]).count() == top_n_per_group(rows, ["kind"], 0, ["id"]).count() == 0


def test_groups_with_own_counts_shuffle_texts_not_tokens(spark, sf001, monkeypatch):
    assert "hashpartitioning(token" not in plan_of(documents.documents_summarize_per_document(spark, sf001))
    rows = [(i, None if i % 5 == 0 else i % 5, ["the cat, The the", "", None, "a cat sat.", "the\x0bcat a"][i % 7 % 5]) for i in range(300)]
    lines = spark.createDataFrame(rows, "id long, part long, sentence string")
    want = sorted(map(str, line_scores(lines, count_tokens(lines, ["part"]), ["id"], ["part"]).collect()))
    for chars in (10**6, 440, 0):  # no group, some groups and all groups are large
        monkeypatch.setattr("salience.operators.scoring.GROUP_CHARS", chars)
        assert sorted(map(str, own_line_scores(lines, ["id"], ["part"]).collect())) == want


def test_large_groups_send_frequent_words_to_every_task(spark, monkeypatch):
    rows = [(i, None if i % 5 == 0 else i % 5, ["the cat, The the", "", None, f"a cat sat on {i % 50}.", f"the\x0bcat a {i % 50}"][i % 7 % 5]) for i in range(300)]
    lines = spark.createDataFrame(rows, "id long, part long, sentence string")
    want = sorted(map(str, line_scores(lines, count_tokens(lines, ["part"]), ["id"], ["part"]).collect()))
    monkeypatch.setattr("salience.operators.scoring.GROUP_CHARS", 0)
    for words in (10**6, 20, 0):  # all words, the frequent ones and none are sent
        monkeypatch.setattr("salience.operators.scoring.SENT_WORDS", words)
        scores = own_line_scores(lines, ["id"], ["part"])
        assert sorted(map(str, scores.collect())) == want
        assert words != 10**6 or not re.search(r"Exchange hashpartitioning\([^)]*token", scores._jdf.queryExecution().toString())


def test_documents_of_the_feed_shuffle_texts_not_tokens(spark, sf001):
    assert "hashpartitioning(token" not in plan_of(feed.feed_summary_per_document(spark, sf001))


def test_a_small_count_file_spares_shuffling_tokens(spark, sf001):
    plan = plan_of(documents.documents_summarize_with_count_file(spark, sf001, n=20_000))
    assert "hashpartitioning(token" not in plan


def test_lines_meet_their_count_table_without_shuffling_tokens(spark, monkeypatch):
    texts = ["the cat, The the", "", None, "a cat sat.", "the\x0bcat a"]
    lines = spark.createDataFrame([(i, i % 3, texts[i % 5]) for i in range(90)], "id long, part long, sentence string")
    counts = spark.createDataFrame([(0, "the", 5), (0, "", 9), (0, "cat,", -2), (1, "cat", 7), (1, "The", 1 << 40)], "part long, word string, cnt long")
    want = sorted(map(str, line_scores(lines, counts, ["id"], ["part"]).select("id", "part", "score").collect()))
    for chars in (10**6, 100):  # one task and several tasks for each table
        monkeypatch.setattr("salience.operators.scoring.GROUP_CHARS", chars)
        scores = table_line_scores(lines, counts, ["id"], "part")
        assert sorted(map(str, scores.select("id", "part", "score").collect())) == want
        assert "hashpartitioning(token" not in plan_of(scores)


def test_first_revisions_are_compared_by_many_tasks(spark):
    texts = spark.range(400).select(F.col("id").alias("rev_id"), F.array(F.lit("a line")).alias("new"))
    pairs = spark.range(400).select(F.col("id").alias("rev_id"), F.when(F.col("id") % 10 == 0, F.col("id") + 1).alias("old_id"))
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        compared = with_older_text(texts, pairs)
        rows = compared.groupBy(F.spark_partition_id()).count().collect()
        assert compared.filter("old is not null").count() == 40
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
    assert sum(r["count"] for r in rows) == 400 and max(r["count"] for r in rows) < 120


def test_groups_are_dealt_to_more_tasks_as_the_text_grows(spark, monkeypatch):
    lines = spark.range(400).select("id", (F.col("id") % 50).alias("part"), F.lit("a few words of text").alias("sentence"))
    want = sorted(map(str, own_line_scores(lines, ["id"], ["part"]).collect()))
    monkeypatch.setattr("salience.operators.scoring.TASK_CHARS", 190)
    scores = own_line_scores(lines, ["id"], ["part"])
    assert re.search(r"hashpartitioning\(_group#\d+L, 40\)", plan_of(scores))
    assert sorted(map(str, scores.collect())) == want


def test_lines_are_split_without_regular_expressions(spark):
    texts = [(None,), ("",), ("\n",), ("\r\n",), ("a\r",), ("a\n\n",), ("a\r\r\nb",), ("é\n\rb\r\n\n",)]
    split = spark.createDataFrame(texts, "text string").select(text_lines("text").alias("lines"))
    assert [r.lines for r in split.collect()] == [[], [], [""], [""], ["a"], ["a", ""], ["a", "", "b"], ["é", "", "b", ""]]
    plan = plan_of(split)
    assert "regexp" not in plan and r"\r|" not in plan
