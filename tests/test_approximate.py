"""Approximate and open-ended jobs, checked against exact brute-force answers."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salience.operators.ranking import positions, top_n_per_group
from salience.plans import documents, feed, pages
from salience.plans.pages import html_text, page_lines


def exact_feed_counts(spark, tables_dir):
    return {(r.word): r.cnt for r in feed.feed_word_counts(spark, tables_dir).collect()}


def test_distinct_words_within_five_percent(spark, odd):
    est = {r.collection: r.estimate for r in feed.approx_distinct_words(spark, odd).collect()}
    exact = {r.collection: r.distinct_words for r in feed.vocabulary_stats(spark, odd).collect()}
    for collection, n in exact.items():
        if n:
            assert abs(est[collection] - n) <= 0.05 * n


@pytest.mark.parametrize("tracked, error", [(100_000, 1 / 10_000), (256, 3.5 / 256)])
def test_top_words_within_bound(spark, sf001, tracked, error):
    exact = exact_feed_counts(spark, sf001)
    total = sum(exact.values())
    got = {r.word: r.est_cnt for r in feed.approx_top_words(spark, sf001, k=20, tracked=tracked).collect()}
    kth = sorted(exact.values(), reverse=True)[19]
    assert len(got) == 20
    for word, est in got.items():
        assert exact[word] >= kth - 2 * error * total
        assert abs(est - exact[word]) <= error * total


def test_score_quantiles_rank_error(spark, sf001):
    got = {r.q: r.score for r in documents.documents_score_quantiles(spark, sf001).collect()}
    scores = sorted(r.score for r in documents.documents_score_sentences(spark, sf001).collect())
    n = len(scores)
    for q, s in got.items():
        lo = sum(1 for x in scores if x < s)
        hi = sum(1 for x in scores if x <= s)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sampled_counts_with_full_sample_equal_feed_summary(spark, sf001):
    full = feed.summary_from_sampled_counts(spark, sf001, n=10, fraction=1.0).collect()
    exact = feed.feed_summary(spark, sf001, n=10).collect()
    assert sorted((r.rank, r.msg_id, r.score) for r in full) == sorted((r.rank, r.msg_id, r.score) for r in exact)


def test_articles_keep_their_headlines(spark):
    pages = [
        (1, "<header>Site</header><nav>Menu</nav><article><header><h1>Headline</h1></header>Body<aside>Note</aside><nav>Next</nav></article><footer>Legal</footer>"),
        (2, "<header>Site</header><p>Body</p><!-- <article>old</article> --><aside>Links</aside>"),
    ]
    got = page_lines(spark.createDataFrame(pages, "page_id int, html string")).orderBy("page_id", "line_no").collect()
    assert [(r.page_id, r.sentence) for r in got] == [(1, "Headline"), (1, "Body"), (1, "Note"), (2, "Body")]


def test_page_text(spark):
    # A made-up page: navigation and a script around an article.
    html = (
        "<html><head><title>T</title><script>var x = 1;</script></head><body><nav>Home | About</nav>"
        "<article><h1>Big news</h1><p>The cat &amp; the dog.</p><p>  </p><div>Second <b>line</b></div></article>"
        "<footer>contact</footer></body></html>"
    )
    df = spark.createDataFrame([(1, html)], "page_id bigint, html string")
    got = [r.sentence for r in page_lines(df).orderBy("line_no").collect()]
    assert got == ["Big news", "The cat & the dog.", "Second line"]
    assert html_text is not None


def test_page_summaries_cover_every_page(spark, sf001):
    out = pages.page_text_summary(spark, sf001)
    per_page = out.groupBy("page_id").agg(F.max("rank").alias("m")).collect()
    assert per_page and all(r.m <= 3 for r in per_page)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 5)), min_size=0, max_size=40))
def test_positions_match_sorting(spark, rows):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g string, v int, id int")
    got = {r.id: r.pos for r in positions(df, [F.desc("v"), "id"], by=["g"]).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        members = sorted((-v, i) for i, (gg, v) in enumerate(rows) if gg == g)
        want.update({i: p for p, (_, i) in enumerate(members)})
    assert got == want
    big_n = top_n_per_group(df, ["g"], 5000, [F.desc("v"), "id"]).collect()
    assert {r.id: r.rank - 1 for r in big_n} == want
    assert os.sep
