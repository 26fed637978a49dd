"""DuckDB statements of what the ``documents`` jobs return.

Each constant is one query over a view named ``documents`` (and
``count_lines`` where stated); the tests run them and compare.
"""

from __future__ import annotations

from salience.plans import sql_rules as R

_LINES = "lines AS (" + R.lines_of("documents", "text", "doc_id, lang, source") + ")"
_SCORED = _LINES + ", " + R.scored("lines", "doc_id, line_no")


def _top(n: int) -> str:
    return (
        f"WITH {_SCORED} SELECT CAST(rank AS INTEGER) AS rank, doc_id, line_no, score, sentence FROM "
        f"(SELECT *, row_number() OVER (ORDER BY score DESC, doc_id, line_no) AS rank FROM scored) "
        f"WHERE rank <= {n}"
    )


DOCUMENT_LINES_SQL = f"WITH {_LINES} SELECT doc_id, line_no, sentence, lang, source FROM lines"

LOWERCASED_LINES_SQL = f"WITH {_LINES} SELECT doc_id, line_no, {R.lowered('sentence')} AS lowered FROM lines"

STRIPPED_LINES_SQL = (
    f"WITH {_LINES} SELECT doc_id, line_no, regexp_replace(sentence, '[.,!]', '', 'g') AS stripped FROM lines"
)

COUNTED_WORDS_SQL = (
    f"WITH {_LINES} SELECT doc_id, line_no, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, "
    f"unnest(w) AS word FROM (SELECT doc_id, line_no, {R.counted_words('sentence')} AS w FROM lines)"
)

RAW_TOKENS_SQL = (
    f"WITH {_LINES} SELECT doc_id, line_no, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, "
    f"unnest(w) AS token FROM (SELECT doc_id, line_no, {R.raw_tokens('sentence')} AS w FROM lines)"
)

TOKEN_COUNTS_SQL = (
    f"WITH {_SCORED}, pos_tokens AS ("
    f"SELECT doc_id, line_no, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS token "
    f"FROM (SELECT doc_id, line_no, {R.raw_tokens('sentence')} AS w FROM lines)) "
    "SELECT t.doc_id, t.line_no, t.pos, t.token, CAST(coalesce(c.cnt, 0) AS BIGINT) AS cnt "
    "FROM pos_tokens t LEFT JOIN counts c ON t.token = c.word"
)

WORD_COUNTS_PER_LANG_SQL = (
    f"WITH {_LINES} SELECT lang, word, count(*) AS cnt FROM "
    f"(SELECT lang, unnest({R.counted_words('sentence')}) AS word FROM lines) GROUP BY lang, word"
)

WORD_COUNTS_SQL = f"WITH {_SCORED} SELECT word, cnt FROM counts"

SORTED_WORD_COUNTS_SQL = (
    f"WITH {_SCORED} SELECT CAST(row_number() OVER (ORDER BY word) - 1 AS BIGINT) AS pos, word, cnt FROM counts"
)

LINE_SCORES_SQL = f"WITH {_SCORED} SELECT doc_id, line_no, score, sentence FROM scored"

NORMALIZED_LINE_SCORES_SQL = (
    f"WITH {_LINES}, {R.scored('lines', 'doc_id, line_no', normalize=True)} "
    "SELECT doc_id, line_no, score, sentence FROM scored"
)

SCORING_MODES_SQL = (
    f"WITH {_SCORED}, {R.scored('lines', 'doc_id, line_no', normalize=True, prefix='n_', counts='counts')} "
    "SELECT r.doc_id, r.line_no, r.score AS raw_score, n.score AS norm_score "
    "FROM scored r JOIN n_scored n USING (doc_id, line_no)"
)

SORTED_LINE_SCORES_SQL = (
    f"WITH {_SCORED} SELECT CAST(row_number() OVER (ORDER BY score DESC, doc_id, line_no) - 1 AS BIGINT) AS pos, "
    "doc_id, line_no, score, sentence FROM scored"
)

TOP_25_LINES_SQL = _top(25)

SUMMARY_SQL = _top(10)

TOP_LINES_PER_LANG_SQL = (
    f"WITH {_SCORED} SELECT lang, CAST(rank AS INTEGER) AS rank, doc_id, line_no, score, sentence FROM "
    "(SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, doc_id, line_no) AS rank FROM scored) "
    "WHERE rank <= 3"
)

SUMMARY_PER_DOCUMENT_SQL = (
    f"WITH {_LINES}, {R.scored('lines', 'doc_id, line_no', by='doc_id')} "
    "SELECT doc_id, CAST(rank AS INTEGER) AS rank, line_no, score, sentence FROM "
    "(SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, line_no) AS rank FROM scored) "
    "WHERE rank <= 3"
)

ZERO_SCORE_LINES_SQL = (
    f"WITH {_SCORED} SELECT doc_id, line_no, CASE WHEN len({R.raw_tokens('sentence')}) = 0 "
    "THEN 'blank' ELSE 'unmatched' END AS reason, sentence FROM scored WHERE score = 0"
)

_SEGMENTS = (
    "segs AS (SELECT doc_id, CAST(generate_subscripts(s, 1) - 1 AS INTEGER) AS seg_no, unnest(s) AS sentence "
    "FROM (SELECT doc_id, list_filter(list_transform(string_split_regex(regexp_replace(coalesce(text, ''), "
    r"'([.!?])[ \t]+', '\1' || chr(10), 'g'), '\r\n|\r|\n'), lambda x: trim(x, ' ' || chr(9))), lambda x: x <> '') AS s "
    "FROM documents))"
)

SEGMENTS_SQL = f"WITH {_SEGMENTS} SELECT doc_id, seg_no, sentence FROM segs"

SEGMENT_SUMMARY_SQL = (
    f"WITH {_SEGMENTS}, lines AS (SELECT * FROM segs), {R.scored('lines', 'doc_id, seg_no')} "
    "SELECT CAST(rank AS INTEGER) AS rank, doc_id, seg_no, score, sentence FROM "
    "(SELECT *, row_number() OVER (ORDER BY score DESC, doc_id, seg_no) AS rank FROM scored) WHERE rank <= 10"
)

WRITTEN_COUNT_FILE_SQL = (
    f"WITH {_SCORED} SELECT CAST(row_number() OVER (ORDER BY word) - 1 AS BIGINT) AS line_no, "
    "word || chr(9) || CAST(cnt AS VARCHAR) AS line FROM counts"
)

WRITTEN_SUMMARY_FILE_SQL = (
    f"WITH top AS ({_top(10)}) SELECT rank, CAST(score AS VARCHAR) || chr(9) || sentence AS line FROM top"
)

SUMMARY_WITH_FIRST_COUNT_FILE_SQL = (
    f"WITH {_LINES}, parsed AS ({R.count_fields()}), "
    "chosen AS (SELECT * FROM parsed WHERE path = (SELECT min(path) FROM count_lines)), "
    "stop AS (SELECT min(line_no) AS first_bad FROM chosen WHERE reason IS NOT NULL), "
    "supplied AS (SELECT word, arg_max(cnt, line_no) AS cnt FROM chosen WHERE reason IS NULL "
    "AND line_no < coalesce((SELECT first_bad FROM stop), 2147483647) GROUP BY word), "
    f"{R.scored('lines', 'doc_id, line_no', counts='supplied')} "
    "SELECT CAST(rank AS INTEGER) AS rank, doc_id, line_no, score, sentence FROM "
    "(SELECT *, row_number() OVER (ORDER BY score DESC, doc_id, line_no) AS rank FROM scored) WHERE rank <= 10"
)
