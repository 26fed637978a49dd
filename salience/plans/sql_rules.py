"""The text rules written once more as DuckDB SQL, for checking the jobs.

These fragments state what the Spark jobs compute in an independent engine.
DuckDB's ``lower`` maps 'İ' to a plain 'i' and never produces a final
sigma; the lowercase fragment first rewrites those two cases the way
locale-free Unicode lowercasing does ('İ' becomes 'i' with a combining dot
above; a capital sigma ending a word becomes 'ς').
"""

from __future__ import annotations


def lowered(x: str) -> str:
    return (
        "lower(regexp_replace(replace(" + x + ", 'İ', 'i̇'), "
        r"'(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'))"
    )


def counted_words(x: str) -> str:
    """List of counted words of a line (lowercase, '.,!' deleted, split)."""
    return (
        "regexp_extract_all(regexp_replace(" + lowered("coalesce(" + x + ", '')") + ", '[.,!]', '', 'g'), "
        r"'[^ \t\n\r\f]+')"
    )


def raw_tokens(x: str) -> str:
    """List of raw scoring tokens of a line."""
    return "regexp_extract_all(coalesce(" + x + r", ''), '[^ \t\n\x0B\f\r]+')"


def line_array(x: str) -> str:
    """Lines of a text: split at CRLF, CR or LF after removing one final line end."""
    return "string_split_regex(regexp_replace(" + x + r", '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')"


def lines_of(table: str, text: str, keep: str, where: str = "") -> str:
    """SELECT of ``keep, line_no, sentence`` over non-empty texts of ``table``."""
    cond = f"{text} IS NOT NULL AND {text} <> ''" + (f" AND ({where})" if where else "")
    return (
        f"SELECT {keep}, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS line_no, unnest(a) AS sentence "
        f"FROM (SELECT {keep}, {line_array(text)} AS a FROM {table} WHERE {cond})"
    )


def scored(lines: str, ids: str, by: str = "", normalize: bool = False, prefix: str = "", counts: str = "") -> str:
    """CTEs ``{prefix}counts``, ``{prefix}tokens``, ``{prefix}totals`` and ``{prefix}scored``.

    Lines come from the CTE named ``lines``; ``scored`` is every line with a
    ``score``. ``by`` (comma separated, may be empty) groups the counts and a
    line scores with its own group's counts; null group values match each
    other. ``counts`` names an existing ``(*by, word, cnt)`` CTE to score
    with instead of the lines' own counts.
    """
    by_cols = [b.strip() for b in by.split(",") if b.strip()]
    by_sel = "".join(f"{b}, " for b in by_cols)
    by_join = "".join(f" AND t.{b} IS NOT DISTINCT FROM c.{b}" for b in by_cols)
    id_cols = [i.strip() for i in ids.split(",")]
    t_ids = ", ".join("t." + i for i in id_cols)
    tok = counted_words("sentence") if normalize else raw_tokens("sentence")
    ctes = []
    if not counts:
        counts = f"{prefix}counts"
        ctes.append(
            f"{counts} AS (SELECT {by_sel}w AS word, count(*) AS cnt FROM "
            f"(SELECT {by_sel}unnest({counted_words('sentence')}) AS w FROM {lines}) GROUP BY ALL)"
        )
    ctes.append(f"{prefix}tokens AS (SELECT {ids}, {by_sel}unnest({tok}) AS token FROM {lines})")
    ctes.append(
        f"{prefix}totals AS (SELECT {t_ids}, sum(c.cnt) AS total "
        f"FROM {prefix}tokens t JOIN {counts} c ON t.token = c.word{by_join} GROUP BY {t_ids})"
    )
    ctes.append(
        f"{prefix}scored AS (SELECT l.*, CAST(coalesce(total, 0) AS BIGINT) AS score "
        f"FROM {lines} l LEFT JOIN {prefix}totals USING ({ids}))"
    )
    return ", ".join(ctes)


def current_articles() -> str:
    return (
        "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY article_id "
        "ORDER BY changed_at DESC, rev_id DESC) AS rn FROM article_revisions) WHERE rn = 1 AND change <> 'delete'"
    )


def data_files() -> str:
    """Data files of ``corpus_files`` with a leading byte-order mark removed."""
    return (
        "SELECT file_id, folder, name, CASE WHEN starts_with(content, '﻿') THEN substr(content, 2) "
        "ELSE content END AS content FROM corpus_files WHERE NOT (starts_with(name, '_') OR starts_with(name, '.'))"
    )


def count_fields() -> str:
    """``count_lines`` with the parsed ``word``, ``cnt`` and ``reason`` columns."""
    fields = r"string_split_regex(regexp_replace(raw, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')"
    return (
        "SELECT *, f[1] AS word, CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') "
        "THEN TRY_CAST(f[2] AS BIGINT) END AS cnt, "
        "CASE WHEN len(f) < 2 THEN 'too_few_fields' WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') "
        "OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'bad_count' END AS reason "
        f"FROM (SELECT *, {fields} AS f FROM count_lines)"
    )
