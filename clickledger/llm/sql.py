"""DuckDB SQL reference implementations of selected jobs, used by the tests to verify job output.

The queries favour obvious correctness over performance and use brute-force pairwise comparison.
"""

_A_TO_Z_LOWERED = "translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_A_TO_Z_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                                    FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_A_TO_Z_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), windows AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS phrase
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), runs AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM docs)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + width)) AS word
          FROM runs JOIN windows USING (phrase, width))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, ifnull(words_hit, 0) AS n_hit, ifnull(len(items), 0) AS n_items,
       sha256(ifnull(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

PAGE_ARCHIVE = """
WITH payloads AS (
    SELECT page_id, ifnull(html, '') AS payload, CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
           nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + CAST('0b' || substr(bits, i, 5) AS INTEGER), 1)
                        FOR i IN range(1, 160, 5)], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
