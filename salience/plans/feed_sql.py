"""DuckDB statements of what the feed jobs return (views ``line_feed``, ``collections``)."""

from __future__ import annotations

from salience.plans import sql_rules as R

_FIRST = (
    "msgs AS (SELECT DISTINCT ON (msg_id) msg_id, collection, doc_ref, line_no, sentence, lang, emitted_at, "
    "received_at FROM line_feed ORDER BY msg_id, received_at)"
)
_LINES = _FIRST + ", lines AS (SELECT * FROM msgs)"
_SCORED = _LINES + ", " + R.scored("lines", "msg_id")


def _per_group(group: str, n: int, order: str, by_counts: bool = True, where: str = "") -> str:
    lines = _FIRST + f", lines AS (SELECT * FROM msgs {where})"
    return (
        f"WITH {lines}, {R.scored('lines', 'msg_id', by=group if by_counts else '')} "
        f"SELECT *, CAST(row_number() OVER (PARTITION BY {group} ORDER BY score DESC, {order}) AS INTEGER) AS rank "
        f"FROM scored QUALIFY rank <= {n}"
    )


FEED_WORD_COUNTS_SQL = f"WITH {_SCORED} SELECT word, cnt FROM counts"

COLLECTION_WORD_COUNTS_SQL = (
    f"WITH {_LINES}, {R.scored('lines', 'msg_id', by='collection')} SELECT collection, word, cnt FROM counts"
)

FEED_SUMMARY_SQL = (
    f"WITH {_SCORED} SELECT msg_id, score, sentence, CAST(row_number() OVER (ORDER BY score DESC, msg_id) "
    "AS INTEGER) AS rank FROM scored QUALIFY rank <= 10"
)

FEED_SUMMARY_PER_DOCUMENT_SQL = (
    "SELECT doc_ref, msg_id, line_no, score, sentence, rank FROM ("
    + _per_group("doc_ref", 3, "line_no, msg_id", where="WHERE doc_ref IS NOT NULL") + ")"
)

FEED_SUMMARY_PER_COLLECTION_SQL = (
    "SELECT collection, msg_id, score, sentence, rank FROM (" + _per_group("collection", 5, "msg_id") + ")"
)

FEED_TOP_LINES_PER_LANG_SQL = (
    "SELECT lang, msg_id, score, sentence, rank FROM (" + _per_group("lang", 3, "msg_id", by_counts=False) + ")"
)

COLLECTION_DEFAULT_SUMMARIES_SQL = (
    f"WITH {_LINES}, {R.scored('lines', 'msg_id', by='collection')} "
    "SELECT s.collection, s.msg_id, s.score, s.sentence, CAST(s.rank AS INTEGER) AS rank FROM "
    "(SELECT *, row_number() OVER (PARTITION BY collection ORDER BY score DESC, msg_id) AS rank FROM scored) s "
    "JOIN collections c ON s.collection = c.collection WHERE c.default_n < 0 OR s.rank <= c.default_n"
)

VOCABULARY_STATS_SQL = (
    f"WITH {_LINES}, {R.scored('lines', 'msg_id', by='collection')}, "
    "w AS (SELECT collection, sum(cnt) AS tokens, count(*) AS distinct_words, "
    "count(*) FILTER (WHERE cnt = 1) AS hapax FROM counts GROUP BY collection), "
    "l AS (SELECT collection, count(*) AS lines FROM lines GROUP BY collection) "
    "SELECT l.collection, l.lines, CAST(coalesce(w.tokens, 0) AS BIGINT) AS tokens, "
    "CAST(coalesce(w.distinct_words, 0) AS BIGINT) AS distinct_words, CAST(coalesce(w.hapax, 0) AS BIGINT) AS hapax "
    "FROM l LEFT JOIN w USING (collection)"
)

TOP_WORDS_PER_COLLECTION_SQL = (
    f"WITH {_LINES}, {R.scored('lines', 'msg_id', by='collection')} "
    "SELECT collection, CAST(row_number() OVER (PARTITION BY collection ORDER BY cnt DESC, word) AS INTEGER) AS rank, "
    "word, cnt FROM counts QUALIFY rank <= 20"
)

MISSED_TOKEN_RATE_SQL = (
    f"WITH {_SCORED}, c AS (SELECT collection, msg_id FROM lines), "
    "t AS (SELECT c.collection, count(tokens.token) AS tokens, "
    "count(tokens.token) FILTER (WHERE counts.word IS NULL) AS misses FROM c "
    "LEFT JOIN tokens USING (msg_id) LEFT JOIN counts ON tokens.token = counts.word GROUP BY c.collection) "
    "SELECT collection, tokens, misses, CASE WHEN tokens > 0 THEN misses / tokens END AS miss_rate FROM t"
)

REPEATED_SENTENCES_SQL = (
    f"WITH {_LINES} SELECT sentence, count(*) AS n_lines, count(DISTINCT doc_ref) AS n_docs FROM lines "
    "WHERE sentence IS NOT NULL GROUP BY sentence HAVING count(*) >= 2"
)

SCORE_OVERFLOW_LINES_SQL = f"WITH {_SCORED} SELECT msg_id, score FROM scored WHERE score > 2147483647"

REDELIVERY_REPORT_SQL = (
    "SELECT msg_id, count(*) AS deliveries, count(DISTINCT received_at) AS distinct_arrivals, "
    "min(received_at) AS first_received, max(received_at) AS last_received FROM line_feed "
    "GROUP BY msg_id HAVING count(*) > 1"
)

FEED_QUARANTINE_SQL = (
    f"WITH {_FIRST} SELECT msg_id, CASE WHEN sentence IS NULL THEN 'no_sentence' ELSE 'no_document' END AS reason, "
    "received_at FROM msgs WHERE sentence IS NULL OR doc_ref IS NULL"
)

INGESTED_LINES_SQL = (
    f"WITH {_FIRST} SELECT msg_id, collection, doc_ref, line_no, sentence, lang, emitted_at, received_at "
    "FROM msgs WHERE sentence IS NOT NULL AND doc_ref IS NOT NULL"
)

_HOURLY = (
    _FIRST + ", lines AS (SELECT *, date_trunc('hour', emitted_at) AS window_start, "
    "received_at >= date_trunc('hour', emitted_at) + INTERVAL 3 HOUR AS late FROM msgs)"
)

HOURLY_WORD_COUNTS_SQL = (
    f"WITH {_HOURLY} SELECT window_start, word, count(*) AS cnt FROM "
    f"(SELECT window_start, unnest({R.counted_words('sentence')}) AS word FROM lines WHERE NOT late) "
    "GROUP BY window_start, word"
)

LATE_LINES_SQL = f"WITH {_HOURLY} SELECT msg_id, window_start, emitted_at, received_at FROM lines WHERE late"

_DAILY = (
    _FIRST + ", lines AS (SELECT msg_id, sentence, CAST(emitted_at AS DATE) AS day FROM msgs "
    "WHERE received_at < CAST(emitted_at AS DATE) + INTERVAL 26 HOUR)"
)

DAILY_SUMMARY_SQL = (
    f"WITH {_DAILY}, {R.scored('lines', 'msg_id', by='day')} "
    "SELECT day, msg_id, score, sentence, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, msg_id) "
    "AS INTEGER) AS rank FROM scored QUALIFY rank <= 5"
)

DAILY_TOP_WORDS_SQL = (
    f"WITH {_DAILY}, {R.scored('lines', 'msg_id', by='day')} "
    "SELECT day, word, cnt, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, word) AS INTEGER) AS rank "
    "FROM counts QUALIFY rank <= 10"
)


def _coverage(n: int) -> str:
    """One round of choosing after another: drop covered words, take the largest gain."""
    rounds = [
        f"known AS MATERIALIZED (SELECT DISTINCT t.collection, t.msg_id, t.token AS word, c.cnt FROM "
        f"(SELECT collection, msg_id, unnest({R.raw_tokens('sentence')}) AS token FROM lines) t "
        "JOIN counts c ON t.token = c.word AND t.collection = c.collection)",
        "rest0 AS (SELECT * FROM known)",
    ]
    for k in range(1, n + 1):
        rounds += [
            f"pick{k} AS MATERIALIZED (SELECT collection, {k} AS rank, msg_id, gain FROM (SELECT collection, msg_id, "
            f"CAST(sum(cnt) AS BIGINT) AS gain FROM rest{k - 1} GROUP BY ALL) "
            "QUALIFY row_number() OVER (PARTITION BY collection ORDER BY gain DESC, msg_id) = 1)",
            f"rest{k} AS MATERIALIZED (SELECT r.* FROM rest{k - 1} r WHERE NOT EXISTS (SELECT 1 FROM pick{k} p "
            "JOIN known w USING (collection, msg_id) WHERE w.collection = r.collection AND w.word = r.word))",
        ]
    picks = " UNION ALL ".join(f"SELECT * FROM pick{k}" for k in range(1, n + 1))
    return (
        f"WITH {_LINES}, {R.scored('lines', 'msg_id', by='collection')}, {', '.join(rounds)} "
        f"SELECT p.collection, p.rank, p.msg_id, p.gain, l.sentence FROM ({picks}) p JOIN lines l USING (msg_id)"
    )


NONREDUNDANT_SUMMARIES_SQL = _coverage(5)

_WORDS = _FIRST + f", texts AS (SELECT msg_id, collection, {R.counted_words('sentence')} AS w FROM msgs)"

COLLOCATIONS_SQL = (
    f"WITH {_WORDS}, pairs AS (SELECT collection, w[i] AS first_word, w[i + 1] AS second_word, count(*) AS cnt FROM "
    "(SELECT collection, w, unnest(range(1, len(w))) AS i FROM texts) GROUP BY ALL), "
    "t AS (SELECT *, CAST(sum(cnt) OVER (PARTITION BY collection, first_word) AS DOUBLE) AS r, "
    "CAST(sum(cnt) OVER (PARTITION BY collection, second_word) AS DOUBLE) AS c, "
    "CAST(sum(cnt) OVER (PARTITION BY collection) AS DOUBLE) AS n FROM pairs), "
    "cells AS (SELECT *, unnest([{'o': cnt, 'e': r * c / n}, {'o': r - cnt, 'e': r * (n - c) / n}, "
    "{'o': c - cnt, 'e': (n - r) * c / n}, {'o': n - r - c + cnt, 'e': (n - r) * (n - c) / n}]) AS cell FROM t "
    "WHERE cnt >= 3 AND cnt > r * c / n) "
    "SELECT collection, first_word, second_word, cnt, "
    "2 * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END) AS g2 FROM cells "
    "GROUP BY ALL HAVING g2 >= 10.83"
)

TITLE_STARTS_SQL = (
    f"WITH {_WORDS}, titles AS (SELECT DISTINCT {R.counted_words('title')} AS t FROM article_revisions), "
    "searches AS (SELECT DISTINCT t[1:n] AS s FROM titles, (SELECT unnest([2, 3]) AS n) WHERE len(t) >= n), "
    "places AS (SELECT msg_id, w, unnest(range(1, len(w))) AS i FROM texts) "
    "SELECT array_to_string(s, ' ') AS phrase, msg_id, CAST(i - 1 AS INTEGER) AS position FROM places "
    "JOIN searches ON w[i] = s[1] AND w[i + 1] = s[2] WHERE w[i:i + len(s) - 1] = s"
)
