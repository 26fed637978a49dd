"""Small hand-built inputs with values worked out from the summarizer's rules."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from salience.operators.counting import word_count
from salience.operators.lines import split_lines
from salience.operators.scoring import score_sentences
from salience.plans.summarize import summarize, summarize_per_group, summarize_with_counts
from salience.sources.text_files import read_sentences
from salience.plans.corpus import _parse_count_output

SAMPLE = "apple banana banana a\nbanana b\npanther c\nbanana d"
IDS = ["doc_id", "line_no"]


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, start=1)), "doc_id bigint, text string")


def lines_of(spark, texts):
    return split_lines(docs(spark, texts), "text")


def counts_df(spark, pairs):
    return spark.createDataFrame(pairs, "word string, cnt bigint")


def test_sample_counts_and_scores(spark):
    lines = lines_of(spark, [SAMPLE, SAMPLE])
    counts = {r.word: r.cnt for r in word_count(lines).collect()}
    assert counts == {"a": 2, "apple": 2, "b": 2, "banana": 8, "c": 2, "d": 2, "panther": 2}
    scored = score_sentences(lines, word_count(lines), IDS).collect()
    by_text = {}
    for r in scored:
        by_text.setdefault(r.sentence, []).append(r.score)
    assert by_text == {
        "apple banana banana a": [20, 20],
        "banana b": [10, 10],
        "panther c": [4, 4],
        "banana d": [10, 10],
    }


def test_sample_from_files(spark, scratch):
    for name in ("test1.txt", "test2.txt"):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(SAMPLE)
    lines = read_sentences(spark, scratch)
    assert lines.count() == 8
    out = summarize(lines, ["file", "block_start", "line_no"], n=-1).collect()
    assert sorted(r.score for r in out) == [4, 4, 10, 10, 10, 10, 20, 20]


def test_supplied_counts(spark):
    lines = lines_of(spark, ["apple apple apple"])
    assert [r.score for r in score_sentences(lines, counts_df(spark, [("apple", 5)]), IDS).collect()] == [15]
    empty = counts_df(spark, [])
    assert [r.score for r in score_sentences(lines, empty, IDS).collect()] == [0]


CASES = ["The cat sat.", "the cat, the dog!", "Dog? cat", "", "... !!", "3.14 1,000 u.s.a a,b"]


def test_case_and_punctuation(spark):
    # One document holding the six lines; the empty line sits in the middle of the text.
    lines = lines_of(spark, ["\n".join(CASES)])
    counts = {r.word: r.cnt for r in word_count(lines).collect()}
    assert counts == {"1000": 1, "314": 1, "ab": 1, "cat": 3, "dog": 1, "dog?": 1, "sat": 1, "the": 3, "usa": 1}
    raw = {r.line_no: r.score for r in score_sentences(lines, word_count(lines), IDS).collect()}
    norm = {r.line_no: r.score for r in score_sentences(lines, word_count(lines), IDS, normalize=True).collect()}
    assert [raw[i] for i in range(6)] == [3, 6, 3, 0, 0, 0]
    assert [norm[i] for i in range(6)] == [7, 10, 4, 0, 0, 4]


def test_whitespace_and_accents(spark):
    texts = ["  x\ty  ", "x\fy", "x\xa0y", "Été été"]
    lines = lines_of(spark, texts)
    counts = {r.word: r.cnt for r in word_count(lines).collect()}
    assert counts == {"x": 2, "x\xa0y": 1, "y": 2, "été": 2}
    raw = {r.doc_id: r.score for r in score_sentences(lines, word_count(lines), IDS).collect()}
    norm = {r.doc_id: r.score for r in score_sentences(lines, word_count(lines), IDS, normalize=True).collect()}
    assert [raw[i] for i in (1, 2, 3, 4)] == [4, 4, 1, 2]
    assert [norm[i] for i in (1, 2, 3, 4)] == [4, 4, 1, 4]


def test_locale_free_lowercase(spark):
    lines = lines_of(spark, ["İSTANBUL ΟΔΟΣ"])
    assert {r.word for r in word_count(lines).collect()} == {"i̇stanbul", "οδος"}


@pytest.mark.parametrize(
    "n,scores",
    [(0, []), (1, [20]), (3, [20, 20, 10]), (10, [20, 20, 10, 10, 10, 10, 4, 4]), (-1, [20, 20, 10, 10, 10, 10, 4, 4])],
)
def test_limits_and_ties(spark, n, scores):
    out = summarize(lines_of(spark, [SAMPLE, SAMPLE]), IDS, n).orderBy("rank").collect()
    assert [r.score for r in out] == scores
    assert [r.rank for r in out] == list(range(1, len(scores) + 1))
    if n == 3:
        assert [(r.doc_id, r.line_no) for r in out] == [(1, 0), (2, 0), (1, 1)]


def test_top_n_is_prefix_of_top_n_plus_one(spark):
    lines = lines_of(spark, [SAMPLE, "banana apple\n\npanther", SAMPLE])
    full = [(r.doc_id, r.line_no) for r in summarize(lines, IDS, -1).orderBy("rank").collect()]
    for n in range(1, len(full) + 1):
        got = [(r.doc_id, r.line_no) for r in summarize(lines, IDS, n).orderBy("rank").collect()]
        assert got == full[:n]


COUNT_FILE = "apple\t5\npear 2 extra\napple\t7\nneg\t-3\nbroken\nplum\t4\n"


def test_scores_do_not_wrap(spark):
    lines = lines_of(spark, ["apple apple"])
    scored = score_sentences(lines, counts_df(spark, [("apple", 2_000_000_000)]), IDS).collect()
    assert scored[0].score == 4_000_000_000


def test_vertical_tab_word_survives_the_pipeline(spark):
    out = summarize(lines_of(spark, ["a m\x0bn z"]), IDS, 1).collect()
    assert out[0].score == 2


def test_read_text_files(spark, scratch):
    with open(os.path.join(scratch, "a.txt"), "wb") as f:
        f.write(b"\xef\xbb\xbfa\r\nb\rc\n\nd\n")
    with open(os.path.join(scratch, "_x"), "w") as f:
        f.write("hidden\n")
    with open(os.path.join(scratch, ".y"), "w") as f:
        f.write("hidden\n")
    with gzip.open(os.path.join(scratch, "g.txt.gz"), "wt") as f:
        f.write("zipped\n")
    got = read_sentences(spark, scratch).orderBy("file", "block_start", "line_no").collect()
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file), []).append(r.sentence)
    assert by_file == {"a.txt": ["a", "b", "c", "", "d"], "g.txt.gz": ["zipped"]}


def test_split_lines_edges(spark):
    df = spark.createDataFrame([(1, "a\n\nb\n"), (2, ""), (3, None), (4, "x\r\ny\rz")], "doc_id bigint, text string")
    got = [(r.doc_id, r.line_no, r.sentence) for r in split_lines(df, "text").orderBy("doc_id", "line_no").collect()]
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (4, 0, "x"), (4, 1, "y"), (4, 2, "z")]


def test_groups(spark):
    lines = lines_of(spark, ["a a\nb", "b b b b\na"])
    corpus = summarize_per_group(lines, IDS, ["doc_id"], 10, counts_by=()).collect()
    own = summarize_per_group(lines, IDS, ["doc_id"], 10).collect()
    assert {(r.doc_id, r.line_no): r.score for r in corpus} == {(1, 0): 6, (1, 1): 5, (2, 0): 20, (2, 1): 3}
    assert {(r.doc_id, r.line_no): r.score for r in own} == {(1, 0): 4, (1, 1): 1, (2, 0): 16, (2, 1): 1}


def test_single_group_equals_flagship(spark):
    lines = lines_of(spark, [SAMPLE + "\nbanana apple\n\n"])
    flagship = [(r.line_no, r.score, r.rank) for r in summarize(lines, IDS, 3).collect()]
    grouped = [(r.line_no, r.score, r.rank) for r in summarize_per_group(lines, IDS, ["doc_id"], 3, order_ids=["line_no"]).collect()]
    assert sorted(flagship) == sorted(grouped)


def test_summarize_with_counts_keeps_text(spark):
    lines = lines_of(spark, ["apple pie\nplain", "apple apple"])
    out = summarize_with_counts(lines, counts_df(spark, [("apple", 5)]), IDS, 2).orderBy("rank").collect()
    assert [(r.sentence, r.score) for r in out] == [("apple apple", 10), ("apple pie", 5)]
    assert F is not None


def test_count_output_keeps_a_word_with_a_next_line_character(spark):
    rows = spark.createDataFrame([("a\u0085b\t3",)], "value string")
    assert [tuple(r) for r in _parse_count_output(rows).collect()] == [("a\u0085b", 3)]
