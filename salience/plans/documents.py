"""Jobs over the ``documents`` table (doc_id, text, lang, source, n_chars).

Every job splits the documents into lines (a line is identified by
``(doc_id, line_no)``), counts the words of the lines and scores the lines,
following the summarizer's rules. Each function takes the SparkSession and
the folder holding the tables, and returns a lazy DataFrame unless it has to
write files first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salience.functions.text import IGNORED_PUNCTUATION, raw_tokens
from salience.operators.counting import (
    count_tokens,
    lowercase_text,
    sort_word_counts,
    strip_patterns,
    tokenize_words,
    word_count,
)
from salience.operators.lines import segment_sentences, split_lines
from salience.operators.ranking import positions, top_n
from salience.operators.scoring import (
    line_scores,
    lookup_word_counts,
    score_sentences,
    split_words,
)
from salience.plans.summarize import summarize, summarize_per_group, summarize_with_counts
from salience.plans.workspace import checkpointed, fresh_dir
from salience.sinks.text_files import write_summary, write_word_counts
from salience.sources.count_files import load_count_lines
from salience.sources.tables import read_table
from salience.sources.text_files import read_lines_in_order

IDS = ["doc_id", "line_no"]
# A saved count file of up to so many words is sent to every task whole.
BROADCAST_WORDS = 500_000


def document_lines(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, line_no, sentence, *extra)`` for every line of every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", *extra])
    return split_lines(docs, "text")


def documents_split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document line with its document's language and source."""
    lines = document_lines(spark, tables_dir, ("lang", "source"))
    return lines.select("doc_id", "line_no", "sentence", "lang", "source")


def documents_lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line lowercased, the first step of counting."""
    return lowercase_text(document_lines(spark, tables_dir)).select(*IDS, "lowered")


def documents_strip_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with '.', ',' and '!' deleted, the second step of counting."""
    return strip_patterns(document_lines(spark, tables_dir)).select(*IDS, "stripped")


def documents_tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted word of every line, with its position in the line."""
    return tokenize_words(document_lines(spark, tables_dir), IDS)


def documents_split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw scoring token of every line, with its position in the line."""
    return split_words(document_lines(spark, tables_dir), IDS)


def documents_lookup_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw token with the count of the byte-equal counted word (0 if none)."""
    lines = document_lines(spark, tables_dir)
    counts = word_count(lines)
    tokens = split_words(lines, IDS)
    return lookup_word_counts(tokens, counts).select(*IDS, "pos", "token", "cnt")


def documents_count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word per language (null language is a group)."""
    lines = document_lines(spark, tables_dir, ("lang",))
    return count_tokens(lines, ["lang"]).select("lang", "word", "cnt")


def documents_word_count(
    spark: SparkSession,
    tables_dir: str,
    lowercase: bool = True,
    patterns: tuple[str, ...] = IGNORED_PUNCTUATION,
) -> DataFrame:
    """The documents' word-count table; lowercasing and deletions are options."""
    return word_count(document_lines(spark, tables_dir), "sentence", lowercase, patterns)


def documents_sort_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-count table with each word's place in byte order."""
    counts = word_count(document_lines(spark, tables_dir))
    return sort_word_counts(counts).select("pos", "word", "cnt")


def documents_score_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line scored with the documents' own counts, raw tokens looked up."""
    lines = document_lines(spark, tables_dir)
    return score_sentences(lines, word_count(lines), IDS).select(*IDS, "score", "sentence")


def documents_score_sentences_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line scored over the words counting takes from it."""
    lines = document_lines(spark, tables_dir)
    scored = score_sentences(lines, word_count(lines), IDS, normalize=True)
    return scored.select(*IDS, "score", "sentence")


def documents_scoring_mode_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and normalized score of every line side by side."""
    lines = document_lines(spark, tables_dir)
    counts = word_count(lines)
    raw = line_scores(lines, counts, IDS).withColumnRenamed("score", "raw_score")
    norm = line_scores(lines, counts, IDS, normalize=True).withColumnRenamed("score", "norm_score")
    return raw.join(norm, IDS, "inner").select(*IDS, "raw_score", "norm_score")


def documents_sort_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored line with its place, best first, ties by (doc_id, line_no)."""
    lines = document_lines(spark, tables_dir)
    scores = line_scores(lines, word_count(lines), IDS)
    placed = positions(scores, [F.desc("score"), "doc_id", "line_no"], name="pos")
    text = lines.select(*IDS, "sentence")
    return text.join(placed, IDS, "inner").select("pos", *IDS, "score", "sentence")


def documents_top_sentences(spark: SparkSession, tables_dir: str, n: int = 25) -> DataFrame:
    """The N best lines: N rows, not N distinct scores."""
    out = summarize(document_lines(spark, tables_dir), IDS, n)
    return out.select("rank", *IDS, "score", "sentence")


def documents_summarize(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The summary: the N best lines under the documents' own word counts."""
    out = summarize(document_lines(spark, tables_dir), IDS, n)
    return out.select("rank", *IDS, "score", "sentence")


def documents_top_sentences_per_lang(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The N best lines of each language, scored with corpus-wide counts."""
    lines = document_lines(spark, tables_dir, ("lang",))
    out = summarize_per_group(lines, IDS, ["lang"], n, counts_by=())
    return out.select("lang", "rank", *IDS, "score", "sentence")


def documents_summarize_per_document(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """A summary of every document under its own word counts."""
    lines = document_lines(spark, tables_dir)
    out = summarize_per_group(lines, IDS, ["doc_id"], n, order_ids=["line_no"], null_groups=False)
    return out.select("doc_id", "rank", "line_no", "score", "sentence")


def documents_zero_score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines scoring 0, each with why: no token at all, or no token matched."""
    lines = document_lines(spark, tables_dir)
    scores = line_scores(lines, word_count(lines), IDS).filter(F.col("score") == 0)
    zero = lines.join(scores, IDS, "inner")
    reason = F.when(F.size(raw_tokens("sentence")) == 0, "blank").otherwise("unmatched")
    return zero.select(*IDS, reason.alias("reason"), "sentence")


def documents_score_quantiles(
    spark: SparkSession, tables_dir: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate line-score quantiles (rank error about 1/10000 of the lines)."""
    lines = document_lines(spark, tables_dir)
    scores = line_scores(lines, word_count(lines), IDS)
    qs = [float(q) for q in quantiles]
    est = scores.agg(F.percentile_approx("score", qs, 10000).alias("_s"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_s").alias("score"))
    return est.select(F.inline(pairs)).select(
        F.col("q").cast("double"), F.col("score").cast("bigint")
    )


def documents_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents cut into sentence segments, one per row."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return segment_sentences(docs).select("doc_id", "seg_no", "sentence")


def documents_summarize_segmented(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The summary computed over sentence segments instead of raw lines."""
    segs = documents_segments(spark, tables_dir)
    out = summarize(segs, ["doc_id", "seg_no"], n)
    return out.select("rank", "doc_id", "seg_no", "score", "sentence")


def documents_summarize_with_count_file(
    spark: SparkSession, tables_dir: str, path: str | None = None, n: int = 10
) -> DataFrame:
    """The N best lines under one saved count file instead of their own counts.

    The file is read as the original loader does: up to its first malformed
    line, a later line for a word winning. Without ``path`` the first saved
    file in byte order of path is used.
    """
    count_lines = read_table(spark, tables_dir, "count_lines", ["path", "line_no", "raw"])
    if path is None:
        chosen = count_lines.select(F.min("path")).scalar()
        count_lines = count_lines.filter(F.col("path") == chosen)
    else:
        count_lines = count_lines.filter(F.col("path") == F.lit(path))
    counts = checkpointed(load_count_lines(count_lines, "stop").select("word", "cnt"))
    if counts.count() <= BROADCAST_WORDS:
        # Without the hint, all tokens of the corpus are shuffled before Spark sees how small the file is.
        counts = F.broadcast(counts)
    out = summarize_with_counts(document_lines(spark, tables_dir), counts, IDS, n)
    return out.select("rank", *IDS, "score", "sentence")


def documents_write_word_counts_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' count table as ``word<TAB>count`` text, and read it back.

    Returns the written lines in file order with ``line_no`` from 0.
    """
    out = fresh_dir(spark, "word-counts")
    write_word_counts(word_count(document_lines(spark, tables_dir)), out)
    return read_lines_in_order(spark, out)


def documents_write_summary_file(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Write the ten best lines as one ``score<TAB>sentence`` file, and read it back."""
    out = fresh_dir(spark, "summary")
    write_summary(documents_summarize(spark, tables_dir, n), out, single_file=n >= 0)
    back = read_lines_in_order(spark, out)
    return back.select((F.col("line_no") + 1).cast("int").alias("rank"), "line")


__all__ = [name for name in dir() if name.startswith("documents_")] + ["document_lines", "top_n"]
