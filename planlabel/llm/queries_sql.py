"""Brute-force DuckDB reference implementations of some of the corpus queries."""


def _split_words_sql(text_expr: str) -> str:
    return rf"regexp_extract_all({text_expr}, '[^\x20\x09-\x0D]+')"


def _ascii_lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


_TEXT_SQL = "coalesce(text, '')"
_LINES_SQL = f"""
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split({_TEXT_SQL}, chr(10)) AS parts FROM documents)
"""

EXACT_COPY_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(body) AS text_sha256
FROM (SELECT doc_id, {_ascii_lower_sql(_TEXT_SQL)} AS body FROM documents)
WINDOW copies AS (PARTITION BY body)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[first:first + 2], ' ')
        FOR first IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0
    ]) AS shingles
    FROM (SELECT doc_id, {_split_words_sql(_ascii_lower_sql(_TEXT_SQL))} AS words FROM documents)
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

DEDUPLICATED_LINES = f"""
WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place, list_distinct({_split_words_sql(_ascii_lower_sql("line"))}) AS words
    FROM ({_LINES_SQL})
), entries AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM lines
), matched AS (
    SELECT later.place
    FROM entries later JOIN entries earlier USING (word)
    WHERE earlier.place < later.place AND 5 * least(earlier.size, later.size) >= 4 * greatest(earlier.size, later.size)
    GROUP BY later.place, earlier.place, later.size, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
), rewritten AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') AS remainder,
           count(*) FILTER (len(words) > 0) AS n_lines, count(*) FILTER (removed) AS n_removed_lines
    FROM (SELECT *, place IN (FROM matched) AS removed FROM lines)
    GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN remainder END AS text, n_lines, n_removed_lines
FROM documents JOIN rewritten USING (doc_id)
"""

QUALITY_VERDICTS = f"""
WITH texts AS (
    SELECT doc_id, {_TEXT_SQL} AS body, {_split_words_sql(_TEXT_SQL)} AS words, count(*) OVER (PARTITION BY source) AS host_documents
    FROM documents
), windows AS (
    SELECT doc_id, first, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY first)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeat_words
    FROM (
        SELECT doc_id, unnest(range(first, first + 3)) AS place
        FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
    )
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, line, len(normalised) AS size,
           count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) AS holders
    FROM (SELECT *, {_split_words_sql("regexp_replace(lower(line), '[0-9]+', '0', 'g')")} AS normalised FROM ({_LINES_SQL}))
    WHERE len(normalised) > 0
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines, count(*) FILTER (frequent) AS removed_lines,
           sum(size) FILTER (frequent)::BIGINT AS removed_words
    FROM (SELECT *, holders > 4 AND 200 * holders > host_documents AS frequent FROM lines JOIN texts USING (doc_id))
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(dup_lines, 0) AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words, coalesce(removed_lines, 0) AS n_removed_lines,
           coalesce(removed_words, 0) AS n_removed_words, 100 * n_removed_words > 60 * n_words AS depleted
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_counts USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, NOT (base_failed OR depleted) AS kept,
       n_removed_lines, n_removed_words, depleted
FROM measures
"""
