"""DuckDB statements of what the corpus-file and count-file jobs return."""

from __future__ import annotations

from salience.plans import sql_rules as R

_LINES = "files AS (" + R.data_files() + "), lines AS (" + R.lines_of("files", "content", "file_id, folder, name") + ")"

FILE_INVENTORY_SQL = (
    "SELECT file_id, NOT (starts_with(name, '_') OR starts_with(name, '.')) AS is_data, "
    "starts_with(content, '﻿') AS has_bom, "
    "CASE (CAST(k_crlf AS INT) + CAST(k_cr AS INT) + CAST(k_lf AS INT)) WHEN 0 THEN 'none' "
    "WHEN 1 THEN (CASE WHEN k_crlf THEN 'CRLF' WHEN k_cr THEN 'CR' ELSE 'LF' END) ELSE 'mixed' END AS line_end, "
    "CAST(CASE WHEN content = '' THEN 0 ELSE len(" + R.line_array("content") + ") END AS BIGINT) AS n_lines, "
    r"regexp_matches(content, '[\r\n]$') AS final_line_end "
    r"FROM (SELECT *, contains(content, chr(13) || chr(10)) AS k_crlf, "
    r"regexp_matches(content, '\r([^\n]|$)') AS k_cr, regexp_matches(content, '(^|[^\r])\n') AS k_lf FROM corpus_files)"
)

CORPUS_LINES_SQL = f"WITH {_LINES} SELECT file_id, folder, name, line_no, sentence FROM lines"

FOLDER_SUMMARIES_SQL = (
    f"WITH {_LINES}, {R.scored('lines', 'file_id, line_no', by='folder')} "
    "SELECT folder, name, line_no, score, sentence, CAST(row_number() OVER (PARTITION BY folder "
    "ORDER BY score DESC, name, line_no) AS INTEGER) AS rank FROM scored QUALIFY rank <= 10"
)

FOLDER_WORD_COUNTS_SQL = (
    f"WITH {_LINES} SELECT folder, word, count(*) AS cnt FROM "
    f"(SELECT folder, unnest({R.counted_words('sentence')}) AS word FROM lines) GROUP BY folder, word"
)

_LARGEST = (
    "(SELECT folder FROM corpus_files WHERE NOT (starts_with(name, '_') OR starts_with(name, '.')) "
    "GROUP BY folder ORDER BY sum(size_bytes) DESC, folder LIMIT 1)"
)

LARGEST_FOLDER_SUMMARY_SQL = (
    f"WITH {_LINES.replace('lines AS (', 'all_lines AS (')}, lines AS (SELECT * FROM all_lines WHERE folder = {_LARGEST}), "
    f"{R.scored('lines', 'file_id, line_no')} "
    "SELECT name, line_no, score, sentence, CAST(row_number() OVER (ORDER BY score DESC, name, line_no) AS INTEGER) "
    "AS rank FROM scored QUALIFY rank <= 10"
)

_LONGEST_COUNT_FILE = "(SELECT path FROM count_lines GROUP BY path ORDER BY count(*) DESC, path LIMIT 1)"

LARGEST_FOLDER_WITH_COUNT_FILE_SQL = (
    f"WITH {_LINES.replace('lines AS (', 'all_lines AS (')}, lines AS (SELECT * FROM all_lines WHERE folder = {_LARGEST}), "
    f"parsed AS ({R.count_fields()}), chosen AS (SELECT * FROM parsed WHERE path = {_LONGEST_COUNT_FILE}), "
    "stop AS (SELECT min(line_no) AS first_bad FROM chosen WHERE reason IS NOT NULL), "
    "supplied AS (SELECT word, arg_max(cnt, line_no) AS cnt FROM chosen WHERE reason IS NULL "
    "AND line_no < coalesce((SELECT first_bad FROM stop), 2147483647) GROUP BY word), "
    f"{R.scored('lines', 'file_id, line_no', counts='supplied')} "
    "SELECT name, line_no, score, sentence, CAST(row_number() OVER (ORDER BY score DESC, name, line_no) AS INTEGER) "
    "AS rank FROM scored QUALIFY rank <= 10"
)

COUNT_FILES_SKIP_SQL = (
    f"WITH parsed AS ({R.count_fields()}) SELECT path, word, arg_max(cnt, line_no) AS cnt FROM parsed "
    "WHERE reason IS NULL GROUP BY path, word"
)

COUNT_FILES_STOP_SQL = (
    f"WITH parsed AS ({R.count_fields()}), stop AS (SELECT path, min(line_no) AS first_bad FROM parsed "
    "WHERE reason IS NOT NULL GROUP BY path) SELECT p.path, p.word, arg_max(p.cnt, p.line_no) AS cnt "
    "FROM parsed p LEFT JOIN stop s USING (path) WHERE p.reason IS NULL AND (s.first_bad IS NULL OR p.line_no < s.first_bad) "
    "GROUP BY p.path, p.word"
)

BAD_COUNT_LINES_SQL = (
    f"WITH parsed AS ({R.count_fields()}) SELECT entry_id, path, line_no, raw, reason FROM parsed "
    "WHERE reason IS NOT NULL"
)

RUN_STATUS_SQL = (
    "WITH inputs AS (SELECT folder AS p FROM corpus_files UNION SELECT folder || name FROM corpus_files), "
    "uses AS (SELECT run_id, submitted_at, unnest([counts_out, summary_out]) AS p FROM summary_runs), "
    "reused AS (SELECT DISTINCT u.run_id FROM uses u JOIN uses e ON u.p = e.p AND "
    "(e.submitted_at < u.submitted_at OR (e.submitted_at = u.submitted_at AND e.run_id < u.run_id))), "
    "paths AS (SELECT DISTINCT path FROM count_lines) "
    "SELECT r.run_id, CASE "
    "WHEN r.input_path NOT IN (SELECT p FROM inputs) THEN 'missing_input' "
    "WHEN r.counts_out = r.summary_out OR r.run_id IN (SELECT run_id FROM reused) THEN 'output_exists' "
    "WHEN r.n_arg IS NULL OR NOT regexp_full_match(r.n_arg, '[+-]?[0-9]+') OR TRY_CAST(r.n_arg AS INTEGER) IS NULL "
    "THEN 'bad_n' "
    "WHEN r.counts_file IS NULL OR NOT (r.counts_file IN (SELECT path FROM paths) "
    "OR r.counts_file = r.counts_out || '/part-r-00000') THEN 'missing_counts' ELSE 'ok' END AS status "
    "FROM summary_runs r"
)

CONVERSATION_SUMMARIES_SQL = (
    "WITH rows AS (SELECT row_number() OVER () AS row_id, * FROM conversations), "
    "lines AS (" + R.lines_of("rows", "text", "row_id, conv_id, turn, role") + "), "
    + R.scored("lines", "row_id, line_no", by="conv_id")
    + " SELECT conv_id, CAST(row_number() OVER (PARTITION BY conv_id ORDER BY score DESC, turn, line_no, sentence) "
    "AS INTEGER) AS rank, turn, role, line_no, score, sentence FROM scored QUALIFY rank <= 3"
)

ALL_RUNS_WITH_COUNT_FILES_SQL = (
    f"WITH {_LINES.replace('lines AS (', 'all_lines AS (')}, parsed AS ({R.count_fields()}), "
    "runs AS (SELECT run_id, input_path, counts_file, CAST(n_arg AS INTEGER) AS n FROM summary_runs "
    "WHERE regexp_full_match(n_arg, '[+-]?[0-9]+') AND TRY_CAST(n_arg AS INTEGER) IS NOT NULL "
    "AND counts_file IN (SELECT path FROM count_lines)), "
    "bad AS (SELECT path, min(line_no) AS first_bad FROM parsed WHERE reason IS NOT NULL GROUP BY path), "
    "saved AS (SELECT path, word, arg_max(cnt, line_no) AS cnt FROM parsed LEFT JOIN bad USING (path) "
    "WHERE reason IS NULL AND line_no < coalesce(first_bad, 2147483647) GROUP BY path, word), "
    "supplied AS (SELECT run_id, word, cnt FROM runs JOIN saved ON counts_file = path), "
    "lines AS (SELECT r.run_id, r.n, l.* FROM runs r JOIN all_lines l ON r.input_path IN (l.folder, l.folder || l.name)), "
    f"{R.scored('lines', 'run_id, file_id, line_no', by='run_id', counts='supplied')} "
    "SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY score DESC, name, file_id, line_no) AS INTEGER) "
    "AS rank, file_id, name, line_no, score, sentence FROM scored QUALIFY n < 0 OR rank <= n"
)
