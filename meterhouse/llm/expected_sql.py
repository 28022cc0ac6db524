"""DuckDB reference queries that compute the expected results for testing the Spark jobs.

They compare all pairs, so they are only suitable for small tables.
"""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Connected components via transitive closure. Expects ``links`` to contain each edge in both directions.
_COMPONENTS_CTE = """
reach(a, b) AS (FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
classes AS (
    SELECT a, least(a, min(b)) AS component_id, (SELECT count(*) FROM links WHERE links.a = reach.a) AS n_links
    FROM reach GROUP BY a
)"""

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(text=_ASCII_LOWER_SQL)} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[n:n + 2], ' ') FOR n IN range(1, last_start + 1)]) AS shingles
    FROM (SELECT *, greatest(len(words) - 2, least(len(words), 1)) AS last_start FROM split)
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links(a, b) AS (
    SELECT x.doc_id, y.doc_id FROM postings x JOIN postings y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY x.doc_id, y.doc_id, x.size, y.size HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))
),{_COMPONENTS_CTE}
SELECT
    doc_id, len(shingles) AS n_shingles, coalesce(component_id, doc_id) AS component_id, coalesce(n_links, 0) AS n_links
FROM sets LEFT JOIN classes ON a = doc_id
"""

REPEATED_PASSAGE_REMOVAL_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS is_whole FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows)
)
SELECT
    doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_CAPTURES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(html) AS size, sha1(html) AS hex, min(page_id) OVER (PARTITION BY html) AS first_id
    FROM (SELECT page_id, coalesce(html, '') AS html FROM pages)
)
SELECT
    page_id, size AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[(('0x' || substr(hex, n // 4 * 5 + 1, 5))::INT >> 15 - n % 4 * 5) % 32 + 1]
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""
