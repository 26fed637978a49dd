"""DuckDB statements of what the article jobs return (view ``article_revisions``)."""

from __future__ import annotations

from salience.plans import sql_rules as R

_CURRENT = "cur AS (" + R.current_articles() + ")"
_LINES = _CURRENT + ", lines AS (" + R.lines_of("cur", "body", "article_id, collection") + ")"

CURRENT_ARTICLES_SQL = (
    f"WITH {_CURRENT} SELECT article_id, rev_id, collection, lang, title, body, changed_at FROM cur"
)

ARTICLE_LINES_SQL = f"WITH {_LINES} SELECT article_id, line_no, sentence FROM lines"

ARTICLE_SUMMARIES_SQL = (
    f"WITH {_LINES}, {R.scored('lines', 'article_id, line_no', by='article_id')} "
    "SELECT article_id, CAST(row_number() OVER (PARTITION BY article_id ORDER BY score DESC, line_no) AS INTEGER) "
    "AS rank, line_no, score, sentence FROM scored QUALIFY rank <= 3"
)

COLLECTION_ARTICLE_SUMMARIES_SQL = (
    f"WITH {_LINES}, {R.scored('lines', 'article_id, line_no', by='collection')} "
    "SELECT collection, CAST(row_number() OVER (PARTITION BY collection ORDER BY score DESC, article_id, line_no) "
    "AS INTEGER) AS rank, article_id, line_no, score, sentence FROM scored QUALIFY rank <= 5"
)

CURRENT_ARTICLE_WORD_COUNTS_SQL = (
    f"WITH {_LINES} SELECT word, count(*) AS cnt FROM "
    f"(SELECT unnest({R.counted_words('sentence')}) AS word FROM lines) GROUP BY word"
)

REVISION_WORD_DELTAS_SQL = (
    "WITH revs AS (SELECT rev_id, article_id, body, lag(rev_id) OVER (PARTITION BY article_id "
    "ORDER BY changed_at, rev_id) AS prev_rev FROM article_revisions), "
    f"wc AS (SELECT rev_id, word, count(*) AS cnt FROM (SELECT rev_id, unnest({R.counted_words('body')}) AS word "
    "FROM revs) GROUP BY rev_id, word), "
    "d AS (SELECT r.rev_id, r.article_id, w.word, w.cnt FROM revs r JOIN wc w ON w.rev_id = r.rev_id "
    "UNION ALL SELECT r.rev_id, r.article_id, w.word, -w.cnt FROM revs r JOIN wc w ON w.rev_id = r.prev_rev) "
    "SELECT rev_id, article_id, word, CAST(sum(cnt) AS BIGINT) AS delta FROM d GROUP BY rev_id, article_id, word "
    "HAVING sum(cnt) <> 0"
)

CROSS_CORPUS_SUMMARY_SQL = (
    f"WITH {_LINES}, acounts AS (SELECT word, count(*) AS cnt FROM "
    f"(SELECT unnest({R.counted_words('sentence')}) AS word FROM lines) GROUP BY word), "
    "feed AS (SELECT DISTINCT ON (msg_id) msg_id, sentence FROM line_feed ORDER BY msg_id, received_at), "
    "tok AS (SELECT msg_id, unnest(" + R.raw_tokens("sentence") + ") AS token FROM feed), "
    "tot AS (SELECT t.msg_id, sum(c.cnt) AS total FROM tok t JOIN acounts c ON t.token = c.word GROUP BY t.msg_id), "
    "sc AS (SELECT f.msg_id, f.sentence, CAST(coalesce(total, 0) AS BIGINT) AS score FROM feed f "
    "LEFT JOIN tot USING (msg_id)) "
    "SELECT CAST(row_number() OVER (ORDER BY score DESC, msg_id) AS INTEGER) AS rank, msg_id, score, sentence "
    "FROM sc QUALIFY rank <= 10"
)

SUMMARY_QUALITY_SQL = (
    f"WITH {_LINES}, {R.scored('lines', 'article_id, line_no', by='article_id')}, "
    "best AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY score DESC, line_no) <= 3), "
    f"chosen AS (SELECT article_id, w AS word, count(*) AS c FROM (SELECT article_id, unnest({R.counted_words('sentence')}) "
    "AS w FROM best) GROUP BY ALL), "
    "f AS (SELECT article_id, cnt, coalesce(c, 0) AS c, sum(cnt) OVER (PARTITION BY article_id) AS n, "
    "sum(coalesce(c, 0)) OVER (PARTITION BY article_id) AS m FROM counts LEFT JOIN chosen USING (article_id, word)), "
    "g AS (SELECT *, cnt / n AS p, CASE WHEN m > 0 THEN c / m ELSE 0 END AS q FROM f) "
    "SELECT article_id, CAST(n AS BIGINT) AS words, CAST(m AS BIGINT) AS summary_words, CASE WHEN m = 0 THEN 1.0 ELSE "
    "sum(p * log2(2 * p / (p + q)) + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2 END AS divergence "
    "FROM g GROUP BY article_id, n, m"
)
