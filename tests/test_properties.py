"""Laws the summarizer's results obey, checked on the odd tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from salience.operators.counting import tokenize_words, word_count
from salience.operators.lines import split_lines
from salience.operators.scoring import line_scores, score_sentences
from salience.sources.tables import read_table

IDS = ["doc_id", "line_no"]


def odd_lines(spark, odd):
    return split_lines(read_table(spark, odd, "documents", ["doc_id", "text"]), "text")


def test_counts_add_up_to_the_words(spark, odd):
    lines = odd_lines(spark, odd)
    total = word_count(lines).agg(F.sum("cnt")).first()[0]
    assert total == tokenize_words(lines, IDS).count()


def test_scoring_keeps_every_line(spark, odd):
    lines = odd_lines(spark, odd)
    assert score_sentences(lines, word_count(lines), IDS).count() == lines.count()


def test_doubling_the_corpus_doubles_counts_and_scores(spark, odd):
    lines = odd_lines(spark, odd)
    offset = lines.agg(F.max("doc_id")).first()[0] + 1
    doubled = lines.unionByName(lines.withColumn("doc_id", F.col("doc_id") + offset))
    once = {r.word: r.cnt for r in word_count(lines).collect()}
    twice = {r.word: r.cnt for r in word_count(doubled).collect()}
    assert twice == {w: 2 * c for w, c in once.items()}
    s1 = {(r.doc_id, r.line_no): r.score for r in line_scores(lines, word_count(lines), IDS).collect()}
    s2 = {(r.doc_id, r.line_no): r.score for r in line_scores(doubled, word_count(doubled), IDS).collect()}
    assert all(s2[k] == 2 * v for k, v in s1.items())


def test_results_do_not_depend_on_partitioning(spark, odd):
    lines = odd_lines(spark, odd)
    a = line_scores(lines.repartition(1), word_count(lines.repartition(1)), IDS)
    b = line_scores(lines.repartition(7), word_count(lines.repartition(3)), IDS)
    assert sorted(a.collect()) == sorted(b.collect())


def test_normalized_scores_sum_to_squared_counts(spark, odd):
    lines = odd_lines(spark, odd)
    counts = word_count(lines)
    squares = counts.agg(F.sum(F.col("cnt") * F.col("cnt"))).first()[0]
    total = line_scores(lines, counts, IDS, normalize=True).agg(F.sum("score")).first()[0]
    assert total == squares
