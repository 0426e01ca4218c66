"""Brute-force DuckDB reference queries that compute the expected results of selected corpus jobs."""

BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents UNION SELECT 'item', item_id, text FROM benchmark
),
words AS (SELECT side, id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words FROM texts),
widths AS (SELECT DISTINCT least(len(words), 5) AS width FROM words WHERE side = 'item' AND len(words) > 0),
shingles AS (
    SELECT DISTINCT side, id,
        unnest([array_to_string(words[k : k + width - 1], ' ') FOR k IN range(1, len(words) - width + 2)]) AS shingle
    FROM words JOIN widths ON side = 'document' OR width = least(len(words), 5)
),
items AS (SELECT id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles FROM shingles WHERE side = 'item')
SELECT shingles.id AS doc_id, items.id AS item_id, count(*) AS n_shared, n_shingles,
    count(*) / n_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE side = 'document'
GROUP BY shingles.id, items.id, n_shingles
HAVING containment >= 0.8
"""

_WORDS_SQL = r"SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"

REPEATED_PASSAGES_REPORT_SQL = f"""
WITH texts AS ({_WORDS_SQL}),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN sha256(string_agg(word, ' ') OVER ahead) END AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE texts AS ({_WORDS_SQL}),
grams AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[k : k + 4], ' ') FOR k IN range(1, greatest(len(words) - 3, 2))]) AS gram
    FROM texts WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b ON a.gram = b.gram AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING count(*) / (a.size + b.size - count(*)) >= 0.8
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM reached GROUP BY doc_id
"""
