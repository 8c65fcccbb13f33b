"""Brute-force DuckDB implementations of the corpus jobs that can be fully expressed in SQL."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WHITESPACE_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_NORMALISED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_GROUPS = f"""WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WHITESPACE_WORD_PATTERN}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""

BENCHMARK_OVERLAP = f"""WITH
worded AS (SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[n:n + 9], ' ') FOR n IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM (SELECT item_id, {_NORMALISED_WORDS} AS words FROM benchmark) WHERE len(words) > 0),
stretches AS (
    SELECT doc_id, unnest(starts) AS start,
           unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN starts]) AS passage
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts
          FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM worded))),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM stretches JOIN windows USING (passage))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
