"""Jobs over the line feed (``line_feed``) and its ``collections``.

Every message counts once (see :mod:`salience.sources.feed`); a null
sentence counts as an empty line. Lines are identified by ``msg_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salience.functions.text import counted_words
from salience.operators.bursts import word_bursts
from salience.operators.centrality import central_sentences
from salience.operators.collocations import collocations
from salience.operators.counting import count_tokens, word_count
from salience.operators.phrases import find_phrases, write_phrase_index
from salience.operators.ranking import positions, top_n_per_group
from salience.operators.scoring import line_scores, lookup_word_counts
from salience.plans.coverage import summarize_by_coverage
from salience.plans.summarize import summarize, summarize_per_group, summarize_with_counts
from salience.plans.workspace import checkpointed, fresh_dir
from salience.sinks.text_files import write_summary
from salience.sources.feed import distinct_messages, feed_lines, stored_feed_lines, utc_day
from salience.sources.tables import read_table

INT32_MAX = 2_147_483_647


def feed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over every distinct feed line."""
    return word_count(feed_lines(spark, tables_dir, ["sentence"])).select("word", "cnt")


def feed_summary(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The N best feed lines under the feed's own counts, ties by msg_id."""
    out = summarize(stored_feed_lines(spark, tables_dir, ["sentence"]), ["msg_id"], n)
    return out.select("msg_id", "score", "sentence", "rank")


def feed_summary_per_document(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each document's N best lines under that document's own counts.

    One document may hold a large share of the feed; its counts are spread
    over (document, word) keys and its top-N is limited per task first.
    """
    lines = stored_feed_lines(spark, tables_dir, ["doc_ref", "line_no", "sentence"]).filter(
        F.col("doc_ref").isNotNull()
    )
    out = summarize_per_group(
        lines, ["msg_id"], ["doc_ref"], n, order_ids=["line_no", "msg_id"], null_groups=False
    )
    return out.select("doc_ref", "msg_id", "line_no", "score", "sentence", "rank")


def feed_summary_per_collection(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each collection's N best lines under that collection's own counts."""
    lines = stored_feed_lines(spark, tables_dir, ["collection", "sentence"])
    out = summarize_per_group(lines, ["msg_id"], ["collection"], n, null_groups=False)
    return out.select("collection", "msg_id", "score", "sentence", "rank")


def feed_top_sentences_per_lang(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The N best lines per language (null is a group), scored with feed-wide counts."""
    lines = stored_feed_lines(spark, tables_dir, ["lang", "sentence"])
    out = summarize_per_group(lines, ["msg_id"], ["lang"], n, counts_by=())
    return out.select("lang", "msg_id", "score", "sentence", "rank")


def nonredundant_collection_summaries(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """For every collection, N lines that cover its most frequent words without repeating them."""
    lines = stored_feed_lines(spark, tables_dir, ["collection", "sentence"])
    return summarize_by_coverage(lines, ["msg_id"], ["collection"], n).select(
        "collection", "rank", "msg_id", "gain", "sentence"
    )


def collection_default_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured collection summarized at its own length ``default_n``.

    ``default_n = 0`` gives no lines and a negative one keeps all. Since the
    length differs per collection (and may be "all"), ranks come from range
    partitioning rather than a per-collection window, so the largest
    collection is never sorted in one task.
    """
    # The collections table is a fixed configuration list that does not grow.
    config = read_table(spark, tables_dir, "collections", ["collection", "default_n"], False)
    lines = stored_feed_lines(spark, tables_dir, ["collection", "sentence"])
    counts = count_tokens(lines, ["collection"])
    scores = line_scores(lines, counts, ["msg_id"], ["collection"], null_groups=False)
    scores = scores.join(F.broadcast(config), "collection", "inner")
    placed = positions(scores, [F.desc("score"), "msg_id"], by=["collection"], name="_pos")
    kept = placed.filter((F.col("default_n") < 0) | (F.col("_pos") < F.col("default_n")))
    ranked = kept.withColumn("rank", (F.col("_pos") + 1).cast("int"))
    text = lines.select("msg_id", "sentence")
    return text.join(ranked, "msg_id", "inner").select(
        "collection", "msg_id", "score", "sentence", "rank"
    )


def vocabulary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: distinct lines, word occurrences, distinct words, words seen once."""
    lines = stored_feed_lines(spark, tables_dir, ["collection", "sentence"])
    counts = count_tokens(lines, ["collection"])
    words = counts.groupBy("collection").agg(
        F.sum("cnt").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.count(F.when(F.col("cnt") == 1, 1)).alias("hapax"),
    )
    n_lines = lines.groupBy("collection").agg(F.count(F.lit(1)).alias("lines"))
    out = n_lines.join(words, "collection", "left")
    return out.select(
        "collection",
        "lines",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
        F.coalesce("hapax", F.lit(0)).cast("bigint").alias("hapax"),
    )


def top_words_per_collection(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Each collection's K most frequent words, ties by byte order of word."""
    counts = count_tokens(feed_lines(spark, tables_dir, ["collection", "sentence"]), ["collection"])
    top = top_n_per_group(counts, ["collection"], k, [F.desc("cnt"), F.asc("word")])
    return top.select("collection", "rank", "word", "cnt")


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct words per collection (each message once)."""
    raw = feed_lines(spark, tables_dir, ["collection", "sentence"])
    words = raw.select("collection", F.explode(counted_words("sentence")).alias("word"))
    return words.groupBy("collection").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("estimate")
    )


def approx_top_words(
    spark: SparkSession, tables_dir: str, k: int = 20, tracked: int = 100_000
) -> DataFrame:
    """The K most frequent feed words from one pass with bounded memory.

    Spark's frequent-items sketch follows up to ``tracked`` words at a time.
    For T word occurrences its estimates are off by less than
    3.5 T / ``tracked``, and are exact while there are fewer distinct words.
    """
    lines = feed_lines(spark, tables_dir, ["sentence"])
    words = lines.select(F.explode(counted_words("sentence")).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top").alias("word", "est_cnt")).withColumn("est_cnt", F.col("est_cnt").cast("double"))


def missed_token_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection, how many raw tokens find no count under feed-wide counts."""
    from salience.functions.text import raw_tokens

    lines = stored_feed_lines(spark, tables_dir, ["collection", "sentence"])
    counts = word_count(lines)
    tokens = lines.select("msg_id", "collection", F.explode_outer(raw_tokens("sentence")).alias("token"))
    looked = lookup_word_counts(tokens, counts)
    per = looked.groupBy("collection").agg(
        F.count("token").alias("tokens"),
        F.count(F.when(F.col("token").isNotNull() & (F.col("cnt") == 0), 1)).alias("misses"),
    )
    rate = F.when(F.col("tokens") > 0, F.col("misses") / F.col("tokens"))
    return per.select("collection", "tokens", "misses", rate.cast("double").alias("miss_rate"))


def repeated_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence texts (exact bytes) found in two or more messages, and in how many documents."""
    lines = feed_lines(spark, tables_dir, ["doc_ref", "sentence"]).filter(
        F.col("sentence").isNotNull()
    )
    grouped = lines.groupBy("sentence").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("doc_ref").alias("n_docs")
    )
    return grouped.filter(F.col("n_lines") >= 2).select("sentence", "n_lines", "n_docs")


def score_overflow_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose exact score does not fit a 32-bit signed integer."""
    lines = stored_feed_lines(spark, tables_dir, ["sentence"])
    scores = line_scores(lines, word_count(lines), ["msg_id"])
    return scores.filter(F.col("score") > INT32_MAX).select("msg_id", "score")


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once: deliveries, distinct arrivals, first and last."""
    raw = read_table(spark, tables_dir, "line_feed", ["msg_id", "received_at"])
    per = raw.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("received_at").alias("distinct_arrivals"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per.filter(F.col("deliveries") > 1)


def invalid_messages(feed: DataFrame) -> DataFrame:
    """``(msg_id, reason, received_at)`` for messages lacking a sentence or a document."""
    msgs = distinct_messages(feed, ["msg_id", "sentence", "doc_ref", "received_at"])
    reason = F.when(F.col("sentence").isNull(), "no_sentence").when(
        F.col("doc_ref").isNull(), "no_document"
    )
    return msgs.select("msg_id", reason.alias("reason"), "received_at").filter(
        F.col("reason").isNotNull()
    )


def quarantine_line_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the messages that cannot become lines to a quarantine table, and read it."""
    raw = read_table(spark, tables_dir, "line_feed", ["msg_id", "sentence", "doc_ref", "received_at"])
    out = fresh_dir(spark, "feed-quarantine")
    invalid_messages(raw).write.mode("errorifexists").partitionBy("reason").parquet(out)
    schema = "msg_id bigint, received_at timestamp, reason string"
    return spark.read.schema(schema).parquet(out).select("msg_id", "reason", "received_at")


def summary_from_sampled_counts(
    spark: SparkSession, tables_dir: str, n: int = 10, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Summarize the feed with word counts estimated from a sample of its lines.

    Counting a very large corpus is the expensive half of a summary; here the
    counts come from a Bernoulli sample of the lines, scaled by 1/fraction.
    Every line is still scored and ranked. Sampling is the feature: the
    estimated counts, not the set of lines, are approximate.
    """
    lines = stored_feed_lines(spark, tables_dir, ["sentence"])
    sampled = word_count(lines.sample(fraction=fraction, seed=seed))
    scaled = sampled.select(
        "word", F.round(F.col("cnt") / F.lit(fraction)).cast("bigint").alias("cnt")
    )
    out = summarize_with_counts(lines, scaled, ["msg_id"], n)
    return out.select("rank", "msg_id", "score", "sentence")


def collocations_per_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed expressions of every collection: neighbouring words that go together beyond chance."""
    return collocations(feed_lines(spark, tables_dir, ["collection", "sentence"]), ["collection"])


def central_sentences_per_collection(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """How central every sentence of a collection is; each collection's N most central ones are written as its summary."""
    ranked = checkpointed(central_sentences(feed_lines(spark, tables_dir, ["collection", "sentence"]), ["collection"]))
    best = top_n_per_group(ranked.withColumnRenamed("centrality", "score"), ["collection"], n, [F.desc("score"), "sentence"])
    write_summary(best, fresh_dir(spark, "central-sentences"), by=["collection"])
    return ranked


def feed_word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each word of the feed was in the news, by UTC day of emission."""
    lines = feed_lines(spark, tables_dir, ["emitted_at", "sentence"])
    return word_bursts(lines.select(utc_day("emitted_at").alias("day"), "sentence"))


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the feed, then find in it how the titles of articles begin.

    Searched are the first two and the first three words of every title.
    """
    path = fresh_dir(spark, "phrase-index")
    write_phrase_index(feed_lines(spark, tables_dir, ["sentence"]), "msg_id", path)
    titles = read_table(spark, tables_dir, "article_revisions", ["title"]).select(counted_words("title").alias("title"))
    starts = titles.select("title", F.explode(F.array(F.lit(2), F.lit(3))).alias("n"))
    starts = starts.filter(F.size("title") >= F.col("n")).select(F.slice("title", F.lit(1), F.col("n")).alias("words"))
    return find_phrases(spark, path, starts).withColumnRenamed("line", "msg_id")
