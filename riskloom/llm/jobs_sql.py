"""Brute-force DuckDB reference queries for the deduplication jobs."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS folded FROM documents)
WINDOW copies AS (PARTITION BY folded)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM split
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id
"""

WITHOUT_REPEATED_PASSAGES = f"""
WITH
split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM words
),
judged AS (
    SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
),
marked AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
